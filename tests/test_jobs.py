"""Whole jobs: every layer written, reruns replace instead of appending, answers match the reports."""

from __future__ import annotations

import contextlib
import io

from salesmart.operators import publish
from salesmart.plans import jobs
from salesmart.plans.mart import SalesMart
from salesmart.plans import queries as q
from tests.conftest import delivery


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_build_writes_layers_and_reruns_replace(spark, tmp_path):
    data_dir = delivery("odd")
    warehouse = str(tmp_path / "warehouse")
    first = jobs.build(spark, data_dir, warehouse)
    counts = {name: df.count() for name, df in first.items()}
    second = jobs.build(spark, data_dir, warehouse)
    assert {name: df.count() for name, df in second.items()} == counts
    assert counts["store_sales_detail"] == spark.read.parquet(f"{data_dir}/sales_order_detail.parquet").count()
    assert counts["publish_orders"] == q.publish_orders(spark, data_dir).count()
    assert [tuple(r) for r in second["answer_top_color_per_year"].orderBy("Year").collect()] == [
        tuple(r) for r in q.top_color_per_year(spark, data_dir).collect()
    ]
    assert _rows(second["answer_avg_lead_time_by_category"]) == _rows(q.avg_lead_time_by_category(spark, data_dir))
    for name in ("raw_products", "raw_sales_header", "raw_sales_detail"):
        assert spark.table(name).count() > 0


def test_compat_build_answers_the_compat_question(spark, tmp_path):
    data_dir = delivery("sf0.001")
    answer = jobs.sales_mart_build_compat(spark, data_dir, str(tmp_path / "warehouse"))
    assert [tuple(r) for r in answer.collect()] == [
        tuple(r) for r in q.avg_lead_time_by_category_compat(spark, data_dir).collect()
    ]
    assert "SalesOrderID" not in spark.table("publish_orders_compat").columns


def test_quarantine_and_valid_rows_make_up_the_input(spark, tmp_path):
    data_dir = delivery("odd")
    warehouse = str(tmp_path / "warehouse")
    quarantined = jobs.header_validation_quarantine(spark, data_dir, warehouse).count()
    valid = spark.table("store_sales_header_valid").count()
    assert valid + quarantined == spark.read.parquet(f"{data_dir}/sales_order_header.parquet").count()


def test_order_buckets_make_the_publish_join_shuffle_free(spark, tmp_path):
    data_dir = delivery("sf0.001")
    tables = jobs.build(spark, data_dir, str(tmp_path / "warehouse"), order_buckets=4)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = publish.publish_orders(tables["store_sales_detail"], tables["store_sales_header"])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            plan.explain()
        text = out.getvalue()
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert _rows(plan) == _rows(q.publish_orders(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_salted_header_join_gives_the_same_rows(spark):
    data_dir = delivery("odd")
    mart = SalesMart(spark, data_dir)
    salted = publish.publish_orders(mart.store_sales_detail, mart.store_sales_header, salt_buckets=8)
    assert _rows(salted) == _rows(q.publish_orders(spark, data_dir))


def test_results_of_two_deliveries_stay_readable(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first, second = (jobs.header_validation_quarantine(spark, delivery(d), warehouse) for d in ("odd", "sf0.001"))
    for result, name in ((first, "odd"), (second, "sf0.001")):
        assert _rows(result) == _rows(jobs.header_validation_quarantine(spark, delivery(name), str(tmp_path / name)))

"""Streaming jobs over hand-built line files: late lines, restarts, and equality with the batch reports.

All rows below are made up for these tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.plans import queries as q
from salesmart.plans.mart import SalesMart
from salesmart.schemas import RAW_PRODUCTS, RAW_SALES_DETAIL, RAW_SALES_HEADER
from salesmart.streaming import orders_stream as st

D = Decimal


def _product(pid, color, cat):
    return (pid, "Item", "N-1", "True", color, 1, 1, D("1"), D("2"), None, None, None, None, cat, "Gloves")


def test_late_line_updates_its_old_year_and_restart_adds_no_copies(spark, tmp_path):
    root = tmp_path / "delivery"
    spark.createDataFrame([_product(1, "Red", "Bikes"), _product(2, None, None)], RAW_PRODUCTS).write.parquet(
        str(root / "products.parquet")
    )
    headers = [
        (1, "2022-03-01", "2022-03-04", "True", "A", 1, "5", D("1")),
        (2, "2023-05-02", "2023-05-09", "False", "B", 2, None, D("2")),
        (3, "2024-01-05", None, "True", "C", 3, "7", D("3")),
    ]
    spark.createDataFrame(headers, RAW_SALES_HEADER).write.parquet(str(root / "sales_order_header.parquet"))
    first = [(2, 10, 1, 1, D("10"), D("0")), (3, 11, 2, 2, D("5"), D("1")), (99, 12, 1, 1, D("3"), D("0"))]
    late = [(1, 13, 3, 1, D("7"), D("0")), (2, 10, 1, 1, D("10"), D("0"))]
    spark.createDataFrame(first + late, RAW_SALES_DETAIL).write.parquet(str(root / "sales_order_detail.parquet"))

    mart = SalesMart(spark, str(root))
    landing, work = tmp_path / "landing", tmp_path / "work"
    for batch in (first, late):
        spark.createDataFrame(batch, RAW_SALES_DETAIL).coalesce(1).write.mode("append").parquet(str(landing))
        for start in (
            lambda lines: st.publish_orders_stream(lines, mart.store_sales_header, str(work / "orders"), str(work / "c1")),
            lambda lines: st.revenue_by_color_year_stream(
                lines, mart.store_sales_header, mart.store_products, str(work / "revenue"), str(work / "c2")
            ),
            lambda lines: st.avg_lead_time_by_category_stream(
                lines, mart.store_sales_header, mart.store_products, str(work / "lead"), str(work / "c3")
            ),
        ):
            start(st.line_stream(spark, str(landing), max_files_per_trigger=1))

    revenue = {(r.Year, r.Color): r.TotalRevenue for r in st.current_state(spark, str(work / "revenue")).collect()}
    assert revenue == {(2022, "Red"): D("21"), (2023, "Red"): D("20")}
    published = sorted(r.SalesOrderDetailID for r in spark.read.parquet(str(work / "orders")).collect())
    assert published == sorted(r.SalesOrderDetailID for r in q.publish_orders(spark, str(root)).collect())
    assert published == [10, 10, 11, 13]
    lead = [tuple(r) for r in st.current_state(spark, str(work / "lead")).collect()]
    assert lead == [tuple(r) for r in q.avg_lead_time_by_category(spark, str(root)).collect()]

    # A write that stopped half-way, made up here: files of a state that was never entered.
    spark.createDataFrame([(2099, "Red", D("1"))], "Year int, Color string, TotalRevenue decimal(38,4)").write.parquet(str(work / "revenue" / "state-99-stopped"))
    again = {(r.Year, r.Color): r.TotalRevenue for r in st.current_state(spark, str(work / "revenue")).collect()}
    assert again == revenue


def test_lines_wait_for_their_header(spark, tmp_path):
    lines, headers = str(tmp_path / "lines"), str(tmp_path / "headers")
    first, second = ((n, "2024-01-05", "2024-01-08", "True", "A", n, None, D("1")) for n in (1, 2))
    arrivals = [([(1, 10, 1, 1, D("5"), D("0")), (2, 11, 1, 1, D("5"), D("0"))], [first]), ([(1, 12, 1, 1, D("5"), D("0"))], [second, first])]
    for new_lines, new_headers in arrivals:
        spark.createDataFrame(new_lines, RAW_SALES_DETAIL).write.mode("append").parquet(lines)
        spark.createDataFrame(new_headers, RAW_SALES_HEADER).write.mode("append").parquet(headers)
        st.publish_arriving_orders(st.line_stream(spark, lines), st.header_stream(spark, headers), str(tmp_path / "orders"), str(tmp_path / "state"), state_partitions=2)
    # The first header came twice, so its lines count twice.
    assert sorted(r.SalesOrderDetailID for r in spark.read.parquet(str(tmp_path / "orders")).collect()) == [10, 10, 11, 12, 12]


def test_arrivals_are_kept_as_few_folders_and_a_stopped_batch_adds_no_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "MERGED_BATCHES", 2)
    lines, headers, kept = str(tmp_path / "lines"), str(tmp_path / "headers"), tmp_path / "state"
    spark.createDataFrame([], RAW_SALES_HEADER).write.parquet(headers)

    write_once = st._write_once

    def write_and_stop(df, table_dir, folder):
        write_once(df, table_dir, folder)
        if table_dir.endswith("orders"):
            raise InterruptedError

    def run():
        st.publish_arriving_orders(st.line_stream(spark, lines), st.header_stream(spark, headers), str(tmp_path / "orders"), str(kept))

    for day in range(5):
        spark.createDataFrame([(n, 10 * day + n, 1, 1, D("5"), D("0")) for n in range(4)], RAW_SALES_DETAIL).write.mode("append").parquet(lines)
        if day:
            spark.createDataFrame([(day - 1, "2024-01-05", "2024-01-08", "True", "A", 1, None, D("1"))], RAW_SALES_HEADER).write.mode("append").parquet(headers)
        if day == 3:  # the orders are written, then the batch stops
            with monkeypatch.context() as patched:
                patched.setattr(st, "_write_once", write_and_stop)
                with pytest.raises(StreamingQueryException):
                    run()
        run()
    published = sorted(r.SalesOrderDetailID for r in spark.read.parquet(str(tmp_path / "orders")).collect())
    assert published == sorted(10 * day + n for day in range(5) for n in range(4))
    assert st._folders(0, 4) == ["batch=4", "merged=3"]
    assert spark.read.parquet(str(kept / "arrived" / "merged=3")).count() == 4 * 4 + 3
    assert not list(kept.glob("state/*"))  # no state store, which takes a look-up for every row

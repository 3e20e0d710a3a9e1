"""Similar products, customers of a period and clustered storage, against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.operators import clustering, customer_days, lookalikes
from salesmart.plans import jobs
from salesmart.plans.mart import SalesMart
from tests.conftest import delivery


def similar_pairs(products):
    pieces = defaultdict(list)
    for product, text in products:
        text = re.sub(r"[ \t\r\n]+", " ", (text or "").lower()).strip(" ")
        if len(text) > 2:
            pieces[product].append({text[i : i + 3] for i in range(len(text) - 2)})
    for a in pieces:
        for b in pieces:
            if a < b:
                best = max(len(x & y) / len(x | y) for x in pieces[a] for y in pieces[b])
                if best >= 0.8:
                    yield a, b, round(best, 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_lookalikes(spark, folder):
    products = SalesMart(spark, delivery(folder)).store_products
    expected = sorted(similar_pairs([tuple(r) for r in products.select("ProductID", "ProductDesc").collect()]))
    assert sorted((a, b, round(s, 9)) for a, b, s in lookalikes.lookalikes(products).collect()) == expected


def test_lookalikes_of_odd_texts(spark):
    texts = [None, "", "ab", "abc", "ABC ", "Lamp 10 x", "lamp\t10  X", "lamp 10 y", "é" * 40, "é" * 41, "Größe 44 blau, lang", "größe 44 blau, lang!", "x" + "yz" * 3000, "yz" * 3000, "😀 smile bell", "😀 smile bells"]
    rows = [(i % 14, t) for i, t in enumerate(texts * 2)]
    found = lookalikes.lookalikes(spark.createDataFrame(rows, "ProductID bigint, ProductDesc string")).collect()
    assert sorted((a, b, round(s, 9)) for a, b, s in found) == sorted(similar_pairs(rows))


def test_few_names_are_compared_in_vain(spark):
    # Names made up for this test: all share rare pieces with many others, few are alike.
    names = [f"{kind} {thing} {n}" for kind in ("Urban", "Classic", "Heavy") for thing in ("Pedal", "Helmet", "Bottle") for n in range(100, 999, 7)]
    texts = spark.createDataFrame(enumerate(names), "id bigint, text string").select("id", lookalikes._pieces(F.col("text")).alias("pieces"))
    candidates = lookalikes._candidates(lookalikes._rarest(texts, 80), 80).cache()
    similar = lookalikes._compared(candidates, texts, 80).count()
    assert similar == len(list(similar_pairs(enumerate(names))))
    assert 0 < candidates.count() <= 1.5 * similar
    candidates.unpersist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_of_any_period(spark, tmp_path, folder):
    bought = [tuple(r) for r in SalesMart(spark, delivery(folder)).publish_orders().select("OrderDate", "CustomerID").dropna().distinct().collect()]
    months = sorted({d.replace(day=1) for d, _ in bought})
    found = {(r.first_month, r.last_month): r.customers for r in jobs.customers_in_any_period(spark, delivery(folder), str(tmp_path)).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), customers in found.items():
        exact = len({c for d, c in bought if a <= d.replace(day=1) <= b})
        assert abs(customers - exact) <= 0.05 * exact
    days = sorted({d for d, _ in bought})
    periods = spark.createDataFrame([(days[3], days[-5]), (days[7], days[8])], "first_day date, last_day date")
    for a, b, customers in customer_days.customers_between(spark.table("daily_customers"), periods).collect():
        assert abs(customers - len({c for d, c in bought if a <= d <= b})) <= 0.05 * customers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clustered_orders(spark, tmp_path, folder):
    report = {r.filter_column: r for r in jobs.clustered_order_table(spark, delivery(folder), str(tmp_path)).collect()}
    stored, published = spark.table("clustered_orders"), SalesMart(spark, delivery(folder)).publish_orders()
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, published.collect()))
    files = defaultdict(list)
    for file, *row in stored.select("_metadata.file_path", *report).collect():
        files[file].append(row)
    for i, (column, r) in enumerate(report.items()):
        spans = [[x[i] for x in rows if x[i] is not None] for rows in files.values()]
        values = {v for span in spans for v in span}
        assert (r.table_rows, r.value_count, r.part_count) == (published.count(), len(values), len(files)) and len(files) >= 64
        assert r.parts_read == pytest.approx(sum(min(s) <= v <= max(s) for s in spans if s for v in values) / len(values))
        assert r.parts_read <= r.part_count / 2


def test_clustering_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], "day date, n bigint")
    clustering.clustered(none, ["day", "n"], 8).write.parquet(str(tmp_path / "none"))
    [row] = clustering.parts_read(spark.read.parquet(str(tmp_path / "none")), "n").collect()
    assert (row.table_rows, row.value_count, row.parts_read) == (0, 0, None)

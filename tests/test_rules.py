"""Hand-built deliveries that reach every branch of the cleaning and publishing rules.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import rounded_mean
from salesmart.plans import jobs
from salesmart.plans import queries as q
from salesmart.schemas import RAW_PRODUCTS, RAW_SALES_DETAIL, RAW_SALES_HEADER

D = Decimal
LONG_DESC = "Long touring frame description " * 400


def product(pid, flag, color, cat, sub, desc="Item"):
    return (pid, desc, " FR-1234 ", flag, color, 10, 5, D("1.0000"), D("2.0000"), None, None, None, None, cat, sub)


PRODUCTS = [
    product(1, "True", " Red ", "Bikes", "Gloves"),
    product(2, "False", "Blue", None, "Socks", desc=" Café racer "),
    product(3, None, None, None, " Helmets "),
    product(4, "true", "Black", "  ", "Road Frames", desc=LONG_DESC),
    product(5, "1", "  ", None, "Wheels"),
    product(6, "True", "N/A", None, "Caps"),
    product(7, " True", "Red", "  ", "Bib-Shorts"),
    product(8, "False", "Blue", None, "road frames"),
    product(9, "False", "Black", None, None),
    product(10, "True", "Red", None, "Socks\t"),
]

HEADERS = [
    (10, "2023-01-02", "2023-01-09", "True", " AC-1 ", 1, "279.0", D("10.0000")),
    (11, "2023-01-06", "2023-01-09", "true", "AC-2", 2, None, D("5.0000")),
    (12, "2024-01-06", "2024-01-06", None, "AC-3", 3, "x", None),
    (13, "2024-02", None, "False", "AC-4", 4, " 7 ", D("1.0000")),
    (14, "6/1/2024", "2024-06-03", "True", "AC-5", 5, "279.9", D("2.0000")),
    (15, "2024-01-09", "2024-01-08", "", "AC-6", 6, "5", D("3.0000")),
    (16, "2024-01-08", "2024-01-12", "True", "AC-7", 7, "5", D("4.0000")),
    (17, " 2024-03-04 00:00:00 ", "2024-03-05T10:00:00", "True", "AC-8", 8, "2.79e2", D("0.0000")),
    (18, "2021-02-30", "unknown", "True", "AC-9", 9, "9999999999", D("0.0000")),
    (19, "2024-3-7", "", "True", "AC-9", 9, "-12.5", D("0.0000")),
]

DETAILS = [
    (10, 1, 2, 1, D("100"), D("0.1")),
    (10, 2, 1, 3, D("900"), D("0")),
    (11, 3, 3, 2, D("50"), D("0")),
    (12, 4, 1, 2, D("80"), D("0")),
    (13, 5, 4, 4, D("20"), D("0")),
    (14, 6, 1, 1, D("10.005"), D("0")),
    (15, 7, -1, 7, D("30"), D("0")),
    (11, 8, 1, 5, D("7"), D("0")),
    (10, 9, 1, 99, D("500"), D("0")),
    (77, 10, 1, 1, D("500"), D("0")),
    (11, 11, 1, 1, D("40"), None),
    (10, 12, 1, 6, D("5"), D("0")),
]


@pytest.fixture(scope="module")
def delivery_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivery")
    for name, rows, schema in [
        ("products", PRODUCTS, RAW_PRODUCTS),
        ("sales_order_header", HEADERS, RAW_SALES_HEADER),
        ("sales_order_detail", DETAILS, RAW_SALES_DETAIL),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_store_products_trims_spaces_only_and_reads_flags_exactly(spark, delivery_dir):
    rows = by_key(q.store_products(spark, delivery_dir).collect(), "ProductID")
    assert rows[1].Color == "Red" and rows[1].MakeFlag is True
    assert rows[2].ProductDesc == "Café racer"
    assert rows[4].ProductDesc == LONG_DESC.strip(" ")
    assert rows[5].Color == ""
    assert rows[3].Color is None and rows[3].MakeFlag is False
    assert [rows[i].MakeFlag for i in (4, 5, 7)] == [False, False, False]
    assert rows[10].ProductSubCategoryName == "Socks\t"
    assert rows[1].ProductNumber == "FR-1234"


def test_publish_product_fills_colour_and_backfills_category(spark, delivery_dir):
    rows = by_key(q.publish_product(spark, delivery_dir).collect(), "ProductID")
    expected = {
        1: ("Red", "Bikes"),
        2: ("Blue", "Clothing"),
        3: ("N/A", "Accessories"),
        4: ("Black", "Components"),
        5: ("", "Components"),
        6: ("N/A", None),
        7: ("Red", ""),
        8: ("Blue", None),
        9: ("Black", None),
        10: ("Red", None),
    }
    assert {k: (r.Color, r.ProductCategoryName) for k, r in rows.items()} == expected


def test_store_header_parses_dates_flags_and_salesperson_text(spark, delivery_dir):
    rows = by_key(q.store_sales_header(spark, delivery_dir).collect(), "SalesOrderID")
    assert rows[10].SalesPersonID == 279 and rows[14].SalesPersonID == 279
    assert rows[13].SalesPersonID == 7 and rows[12].SalesPersonID is None
    assert rows[17].SalesPersonID is None and rows[18].SalesPersonID is None
    assert rows[19].SalesPersonID == -12
    assert rows[13].OrderDate == dt.date(2024, 2, 1) and rows[13].ShipDate is None
    assert rows[14].OrderDate is None
    assert rows[17].OrderDate == dt.date(2024, 3, 4) and rows[17].ShipDate == dt.date(2024, 3, 5)
    assert rows[18].OrderDate is None and rows[18].ShipDate is None
    assert rows[19].OrderDate == dt.date(2024, 3, 7) and rows[19].ShipDate is None
    assert [rows[i].OnlineOrderFlag for i in (10, 11, 12, 15)] == [True, False, False, False]
    assert rows[10].AccountNumber == "AC-1"


def test_lead_times_exact_and_compat(spark, delivery_dir):
    exact = {r.SalesOrderID: r.LeadTimeInBusinessDays for r in q.business_days_exact_orders(spark, delivery_dir).collect()}
    compat = {r.SalesOrderID: r.LeadTimeInBusinessDays for r in q.business_days_compat_orders(spark, delivery_dir).collect()}
    assert [exact[i] for i in (10, 11, 12, 13, 14, 15, 16)] == [5, 1, 0, None, None, -1, 4]
    assert [compat[i] for i in (10, 11, 12, 13, 14, 15, 16)] == [5, 3, -1, None, None, 1, 4]


def test_extended_price_uses_discount_amount(spark, delivery_dir):
    rows = {r.SalesOrderDetailID: r.TotalLineExtendedPrice for r in q.line_extended_price(spark, delivery_dir).collect()}
    assert rows[1] == D("199.8") and rows[7] == D("-30") and rows[11] is None


def test_publish_orders_drops_orphan_lines_only(spark, delivery_dir):
    df = q.publish_orders(spark, delivery_dir)
    ids = sorted(r.SalesOrderDetailID for r in df.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12]
    assert df.columns[0] == "SalesOrderID" and len(df.columns) == 15
    assert len(q.publish_orders_compat(spark, delivery_dir).columns) == 14


def test_question_one(spark, delivery_dir):
    rows = [tuple(r) for r in q.top_color_per_year(spark, delivery_dir).collect()]
    assert rows == [(None, "Red", D("10.01")), (2023, "Red", D("199.80")), (2024, "Black", D("80.00"))]
    assert [tuple(r) for r in jobs.sql_over_published(spark, delivery_dir).collect()] == rows


def test_revenue_by_colour_keeps_blank_colour_and_drops_placeholder(spark, delivery_dir):
    rows = {(r.Year, r.Color): r.TotalRevenue for r in q.revenue_by_color_year(spark, delivery_dir).collect()}
    assert rows == {
        (None, "Red"): D("10.005"),
        (2023, ""): D("7"),
        (2023, "Blue"): D("150"),
        (2023, "Red"): D("199.8"),
        (2024, "Black"): D("80"),
        (2024, "Blue"): D("80"),
        (2024, "Red"): D("-30"),
    }


def test_question_two_exact_and_compat(spark, delivery_dir):
    exact = [tuple(r) for r in q.avg_lead_time_by_category(spark, delivery_dir).collect()]
    assert exact == [("Accessories", 5.0, 1), ("Bikes", 3.0, 2), ("Components", 1.0, 1), ("Clothing", 0.5, 2), ("", -1.0, 1)]
    compat = {r[0]: (r[1], r[2]) for r in q.avg_lead_time_by_category_compat(spark, delivery_dir).collect()}
    assert compat == {"Accessories": (5.0, 1), "Bikes": (4.0, 2), "Components": (3.0, 1), "Clothing": (1.0, 2), "": (1.0, 1)}


def test_key_audits(spark, delivery_dir):
    assert [tuple(r) for r in q.foreign_key_audit_order(spark, delivery_dir).collect()] == [(77, 1)]
    assert [tuple(r) for r in q.foreign_key_audit_product(spark, delivery_dir).collect()] == [(99, 1)]
    assert q.primary_key_audit_products(spark, delivery_dir).count() == 0
    lonely = sorted(r.SalesOrderID for r in q.orders_without_lines(spark, delivery_dir).collect())
    assert lonely == [16, 17, 18, 19]


def test_quarantine_reasons(spark, delivery_dir):
    rows = {r.SalesOrderID: r.reason for r in jobs.header_validation_quarantine(spark, delivery_dir).collect()}
    assert rows == {14: "bad_order_date", 18: "bad_order_date", 19: "bad_ship_date"}


def test_cast_failure_counts_add_up(spark, delivery_dir):
    rows = by_key(q.cast_failure_report(spark, delivery_dir).collect(), "column_name")
    assert tuple(rows["OrderDate"][2:]) == (0, 2, 8)
    assert tuple(rows["ShipDate"][2:]) == (1, 2, 7)
    assert tuple(rows["SalesPersonID"][2:]) == (1, 3, 6)


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    cases = [(201, 200, 1.01), (-201, 200, -1.01), (1, 3, 0.33), (2, 3, 0.67), (1, 8, 0.13), (-1, 8, -0.13), (0, 5, 0.0)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]


def test_repeated_product_doubles_its_lines(spark, delivery_dir, tmp_path):
    root = tmp_path / "twice"
    rows = PRODUCTS + [product(1, "True", " Red ", "Bikes", "Gloves")]
    spark.createDataFrame(rows, RAW_PRODUCTS).write.parquet(str(root / "products.parquet"))
    for name in ("sales_order_header", "sales_order_detail"):
        spark.read.parquet(f"{delivery_dir}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    audit = [tuple(r) for r in q.primary_key_audit_products(spark, str(root)).collect()]
    assert audit == [(1, 2, 1)]
    revenue = {(r.Year, r.Color): r.TotalRevenue for r in q.revenue_by_color_year(spark, str(root)).collect()}
    assert revenue[(2023, "Red")] == D("399.6")

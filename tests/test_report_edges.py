"""Edge cases of the colour share and year-over-year reports on hand-built revenue rows.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.operators import reports

D = Decimal
SCHEMA = "Year int, Color string, TotalRevenue decimal(38,4)"


def test_share_is_null_for_a_zero_year_and_a_null_revenue(spark):
    rows = [
        (2020, "Red", D("10")), (2020, "Blue", D("-10")),
        (2021, "Red", None), (2021, "Blue", D("30")), (2021, "", D("-10")),
        (None, "Red", D("5")),
    ]
    got = {(r.Year, r.Color): r.share for r in reports.color_revenue_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[(2020, "Red")] is None and got[(2020, "Blue")] is None
    assert got[(2021, "Red")] is None
    assert got[(2021, "Blue")] == 1.5 and got[(2021, "")] == -0.5
    assert got[(None, "Red")] == 1.0


def test_previous_year_is_the_calendar_year_before(spark):
    rows = [
        (2019, "Red", D("10")), (2021, "Red", D("25")), (2022, "Red", D("20")),
        (2021, "red", D("7")), (None, "Red", D("1")), (2022, "Blue", None), (2021, "Blue", D("3")),
    ]
    got = {
        (r.Year, r.Color): (r.PrevYearRevenue, r.change)
        for r in reports.color_revenue_yoy(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert (None, "Red") not in got
    assert got[(2019, "Red")] == (None, None)
    assert got[(2021, "Red")] == (None, None)
    assert got[(2022, "Red")] == (D("25"), D("-5"))
    assert got[(2021, "red")] == (None, None)
    assert got[(2022, "Blue")] == (D("3"), None)


ORDERS = "SalesOrderID long, CustomerID long, ProductID long, OrderDate date, TotalLineExtendedPrice decimal(31,4)"


def test_rankings_put_null_revenue_last_and_break_ties_by_id(spark):
    day = dt.date(2023, 5, 1)
    rows = [
        (1, 30, 300, day, D("10")), (2, 20, 200, day, D("10")),
        (3, 10, 100, day, None), (4, 40, 400, day, D("-5")),
        (5, 20, 200, day, D("0")), (6, None, None, day, D("99")),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    customers = [(r.rank, r.CustomerID, r.TotalRevenue, r.OrderCount) for r in reports.top_customers(orders, 3).collect()]
    assert customers == [(1, 20, D("10"), 2), (2, 30, D("10"), 1), (3, 40, D("-5"), 1)]
    products = [(r.rank, r.ProductID) for r in reports.top_products_per_year(orders, 10).orderBy("rank").collect()]
    assert products == [(1, 200), (2, 300), (3, 400), (4, 100)]
    colours = spark.createDataFrame(
        [(2023, "Blue", D("5")), (2023, "Azure", D("5")), (2023, "Red", None), (2023, "Grey", D("7"))], SCHEMA
    )
    ranked = [(r.rank, r.Color) for r in reports.rank_colors_in_year(colours).orderBy("rank").collect()]
    assert ranked == [(1, "Grey"), (2, "Azure"), (3, "Blue"), (4, "Red")]
    top = [(r.Year, r.Color, r.TotalRevenue) for r in reports.top_color_per_year(colours).collect()]
    assert top == [(2023, "Grey", D("7.00"))]

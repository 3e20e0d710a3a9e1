"""Demand forecasts: counted by hand on small rows, and no worse than last year's units on whole deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import demand
from salesmart.plans import jobs
from tests.conftest import delivery


def test_units_by_month(spark):
    day = dt.date(2023, 5, 9)
    rows = [(1, 7, day, 2), (1, 7, day, 2), (2, 7, day, -5), (3, 7, None, 1), (4, 8, day, None), (5, 9, day, 1), (6, None, day, 1)]
    orders = spark.createDataFrame(rows, "SalesOrderDetailID long, ProductID long, OrderDate date, OrderQty int")
    products = spark.createDataFrame([(7,), (7,), (8,), (None,)], "ProductID long")
    month = 2023 * 12 + 4
    got = {tuple(r) for r in demand.monthly_units(orders, products).collect()}
    assert got == {(7, month, -3), (7, None, 1), (8, month, 0)}


def test_only_earlier_sales_count(spark):
    units = spark.createDataFrame([(1, 88, 12), (1, 99, 24), (1, 100, 1000), (2, 100, 5)], "ProductID long, month_no int, units long")
    rows = {r.month_no: r for r in demand.forecasts(units, 100).collect()}
    assert sorted(rows) == list(range(100, 112)) and {r.ProductID for r in rows.values()} == {1}
    assert (rows[100].baseline_units, rows[111].baseline_units, rows[105].mean, rows[105].half_year_mean) == (12, 24, 3.0, 4.0)
    assert demand.best_method(units, 50) == demand.YEAR_AGO


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_forecast_is_no_worse_than_last_year(spark, tmp_path, name):
    rows = jobs.product_demand_forecast(spark, delivery(name), str(tmp_path)).collect()
    assert rows and len({(r.ProductID, r.month) for r in rows}) == len(rows) and len({r.month for r in rows}) == 12
    assert all(r.forecast_units >= 0 for r in rows)
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) <= sum(abs(r.baseline_units - r.actual_units) for r in rows)
    coming = spark.table("demand_forecast")
    months = sorted(r.month for r in coming.select("month").distinct().collect())
    assert len(months) == 12 and months[0] > max(r.month for r in rows) and coming.where("forecast_units IS NULL OR forecast_units < 0").isEmpty()


def test_no_sales(spark, tmp_path):
    for name in ("products", "sales_order_header", "sales_order_detail"):
        spark.read.parquet(f"{delivery('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.product_demand_forecast(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()

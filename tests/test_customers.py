"""The customer table against a plain union of identifiers, and reorder forecasts against the share of all customers."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import customers
from salesmart.plans import jobs
from salesmart.plans.mart import SalesMart
from tests.conftest import delivery

HEADER = "SalesOrderID long, CustomerID long, AccountNumber string, OrderDate date"


def plain_master(headers):
    """Customers by merging sets of identifiers, one order after the other."""
    orders = {h.SalesOrderID: h for h in headers}.values()
    groups = []
    for h in orders:
        own = {("id", h.CustomerID)} if h.CustomerID is not None else set()
        own |= {("account", h.AccountNumber)} if h.AccountNumber else set()
        if own:
            met = [g for g in groups if g[0] & own]
            groups = [g for g in groups if not g[0] & own] + [(own.union(*[g[0] for g in met]), [h, *[o for g in met for o in g[1]]])]
    out = set()
    for names, placed in groups:
        ids, accounts = (sorted(v for k, v in names if k == kind) for kind in ("id", "account"))
        dates = [o.OrderDate for o in placed if o.OrderDate] or [None]
        out.add((ids[0] if ids else None, accounts[0] if accounts else None, len(ids), len(accounts), len(placed), min(dates), max(dates)))
    return out


def test_chains_of_orders_make_one_customer(spark):
    day = dt.date(2024, 1, 5)
    rows = [
        (1, 10, "B", day), (1, 10, "B", day), (2, 11, "B", None), (3, 11, "A", dt.date(2023, 1, 1)), (4, None, "A", day),
        (5, 12, None, None), (6, 12, "", day), (7, None, "lone", None), (8, None, None, day), (9, None, "", day), (10, 13, "b", day),
    ]
    headers = spark.createDataFrame(rows, HEADER)
    got = {tuple(r)[1:] for r in customers.customer_master(customers.customer_identifiers(headers)).collect()}
    assert got == plain_master(headers.collect())
    assert (10, "A", 2, 2, 4, dt.date(2023, 1, 1), day) in got and (None, "lone", 0, 1, 1, None, None) in got and len(got) == 4


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_customer_master_equals_plain_merging(spark, tmp_path, name):
    rows = [tuple(r) for r in jobs.customer_master_build(spark, delivery(name), str(tmp_path)).collect()]
    headers = SalesMart(spark, delivery(name)).store_sales_header.select("SalesOrderID", "CustomerID", "AccountNumber", "OrderDate").collect()
    assert len(rows) == len(set(rows)) and set(rows) == plain_master(headers)
    identifiers = spark.table("customer_identifiers")
    assert identifiers.select("CustomerID", "AccountNumber").distinct().count() == identifiers.count() == sum(r[2] + r[3] for r in rows)


def test_only_earlier_orders_count(spark):
    start = dt.date(2024, 1, 1)
    before = [(1, start - dt.timedelta(days=d), 1) for d in (1, 200, 400)] + [(2, start - dt.timedelta(days=300), 1)]
    later = [(2, start, 5), (3, start, 1), (1, start + dt.timedelta(days=90), 1)]
    schema = "CustomerID long, OrderDate date, orders long"
    with_later = {r.CustomerID: r for r in customers.reorder_probability(spark.createDataFrame(before + later, schema), start).collect()}
    without = {r.CustomerID: r for r in customers.reorder_probability(spark.createDataFrame(before, schema), start).collect()}
    assert {c: r.ordered for c, r in with_later.items()} == {1: False, 2: True}
    assert {c: r.probability for c, r in with_later.items()} == {c: r.probability for c, r in without.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_forecast_beats_the_share_of_all_customers(spark, tmp_path, name):
    rows = jobs.customer_reorder_forecast(spark, delivery(name), str(tmp_path)).collect()
    orders = spark.table("customer_order_days").collect()
    last = max(o.OrderDate for o in orders)
    start, before = (last - dt.timedelta(days=d) for d in (89, 179))
    known = {o.CustomerID for o in orders if o.OrderDate < before}
    share = len(known & {o.CustomerID for o in orders if before <= o.OrderDate < start}) / len(known)
    again = {o.CustomerID for o in orders if o.OrderDate >= start}
    assert {r.CustomerID: r.ordered for r in rows} == {o.CustomerID: o.CustomerID in again for o in orders if o.OrderDate < start}
    assert all(0 <= r.probability <= 1 for r in rows)
    errors = [((r.probability - r.ordered) ** 2, (share - r.ordered) ** 2) for r in rows]
    assert sum(e for e, _ in errors) < 0.8 * sum(b for _, b in errors)
    ahead = spark.table("reorder_forecast")
    assert {r.CustomerID for r in ahead.collect()} == {o.CustomerID for o in orders} and ahead.where("probability IS NULL").isEmpty()


def test_no_orders(spark, tmp_path):
    spark.read.parquet(f"{delivery('sf0.001')}/sales_order_header.parquet").limit(0).write.parquet(f"{tmp_path}/sales_order_header.parquet")
    assert jobs.customer_reorder_forecast(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert jobs.customer_master_build(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()

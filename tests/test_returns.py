"""Returns matched to purchases, against a plain loop over each customer's lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from random import Random

import pytest

from salesmart.operators.returns import match_returns
from salesmart.plans.mart import SalesMart
from tests.conftest import delivery

COLUMNS = ("CustomerID", "ProductID", "OrderDate", "SalesOrderDetailID", "OrderQty")
SCHEMA = "CustomerID bigint, ProductID bigint, OrderDate date, SalesOrderDetailID bigint, OrderQty int"


def one_by_one(lines):
    """Take units from the oldest purchase with units left, line after line."""
    found, stock = Counter(), defaultdict(list)
    for customer, product, day, line, qty in sorted(set(lines), key=lambda r: (r[2] or dt.date.min, r[3])):
        purchases = stock[customer, product] if None not in (customer, product, day) else []
        if (qty or 0) > 0:
            purchases.append([line, qty])
        left = -min(qty or 0, 0)
        while left and purchases:
            units = min(left, purchases[0][1])
            found[line, purchases[0][0], units] += 1
            left, purchases[0][1] = left - units, purchases[0][1] - units
            if not purchases[0][1]:
                purchases.pop(0)
        if left:
            found[line, None, left] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_returns(spark, folder):
    orders = SalesMart(spark, delivery(folder)).publish_orders()
    expected = one_by_one([tuple(r) for r in orders.select(*COLUMNS).collect()])
    assert expected and Counter(map(tuple, match_returns(orders).collect())) == expected


def test_many_returns_of_few_products(spark):
    random, day = Random(4), dt.date(2024, 1, 1)
    lines = [(random.choice([1, 2, 3, None]), random.choice([7, 8, None]), random.choice([None, *[day + dt.timedelta(d) for d in range(40)]]), i, random.choice([None, 0, 1, 1, 2, 5, -1, -1, -2, -7])) for i in range(900)]
    orders = spark.createDataFrame([*lines, *lines[::3]], SCHEMA).repartition(5)
    assert Counter(map(tuple, match_returns(orders).collect())) == one_by_one(lines)
    assert match_returns(orders.limit(0)).count() == 0

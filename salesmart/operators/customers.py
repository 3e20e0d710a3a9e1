"""The customer table that no extract delivers, and forecasts of who will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import components

PERIOD_DAYS = 90
PAST_PERIODS = 4  # a year, so that no season weighs more than another
PRIOR_CUSTOMERS = 10  # a class counts for itself as far as it has more customers than this


def customer_identifiers(headers: DataFrame) -> DataFrame:
    """One row per customer id and account number found in ``headers``, with the ``customer`` that it belongs to.

    Identifiers of one order belong to one customer, and so do those that any
    chain of orders links. Each row holds a ``CustomerID`` or an
    ``AccountNumber``; blank account numbers are none. ``order_count`` counts
    an order with both under its customer id alone, so that counts add up to
    all orders with an identifier. Copies of a header count once.
    """
    found = headers.dropDuplicates(["SalesOrderID"]).groupBy("CustomerID", F.expr("nullif(AccountNumber, '')").alias("AccountNumber")).agg(
        F.count(F.lit(1)).alias("order_count"), F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order")
    )
    by_id, by_account = F.concat(F.lit("id "), F.col("CustomerID").cast("string")), F.concat(F.lit("account "), F.col("AccountNumber"))
    linked = components(found.select(by_id.alias("a"), by_account.alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    dates = ["first_order", "last_order"]
    ids = found.where("CustomerID IS NOT NULL").select("CustomerID", F.lit(None).cast("string").alias("AccountNumber"), "order_count", *dates)
    accounts = found.where("AccountNumber IS NOT NULL").select(
        F.lit(None).cast("bigint").alias("CustomerID"), "AccountNumber", F.when(F.col("CustomerID").isNull(), F.col("order_count")).otherwise(0).alias("order_count"), *dates
    )
    return (
        ids.unionByName(accounts).groupBy("CustomerID", "AccountNumber")
        .agg(F.sum("order_count").alias("order_count"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))
        .withColumn("node", F.coalesce(by_id, by_account))
        .join(linked, "node", "left")
        .select(F.coalesce("component", "node").alias("customer"), "CustomerID", "AccountNumber", "order_count", *dates)
    )


def customer_master(identifiers: DataFrame) -> DataFrame:
    """One row per customer: its smallest id and account number, how many it has of each, and its orders."""
    return identifiers.groupBy("customer").agg(
        F.min("CustomerID").alias("CustomerID"), F.min("AccountNumber").alias("AccountNumber"),
        F.count("CustomerID").alias("customer_ids"), F.count("AccountNumber").alias("account_numbers"),
        F.sum("order_count").alias("order_count"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
    )


def order_days(headers: DataFrame) -> DataFrame:
    """``orders`` of every customer by date. Copies of a header count once; orders without a customer or date don't count."""
    known = headers.select("SalesOrderID", "CustomerID", "OrderDate").where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL")
    return known.dropDuplicates(["SalesOrderID"]).groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("orders"))


def customers_at(days: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Every customer with an order before a start: whether it ``ordered`` in the period from there, and its habits until then.

    ``often`` grows by one each time the number of earlier orders doubles, and
    ``idle`` each time the days since the last one do, in periods: 0 within the
    last period, then 1, 2 and so on.
    """
    start, before = F.col("start"), F.col("OrderDate") < F.col("start")
    seen = days.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))).where(F.col("OrderDate") < F.date_add(start, PERIOD_DAYS))
    habits = seen.groupBy("start", "CustomerID").agg(
        F.max(~before).alias("ordered"), F.sum(F.when(before, F.col("orders"))).alias("earlier"), F.max(F.when(before, F.col("OrderDate"))).alias("last_order")
    )
    idle_periods = F.expr(f"datediff(start, last_order) div {PERIOD_DAYS}")
    return habits.where("earlier > 0").select(
        "start", "CustomerID", "ordered", F.floor(F.log2("earlier")).cast("int").alias("often"), F.floor(F.log2(idle_periods + 1)).cast("int").alias("idle")
    )


def reorder_probability(days: DataFrame, start: dt.date) -> DataFrame:
    """Every customer with an order before ``start``, with ``ordered`` and the ``probability`` of an order in the period from there.

    The probability is the share that ordered again among customers of the same
    habits, over the periods of the year before ``start``. Classes with few
    customers lean on all that order as often, and these on all customers.
    Nothing from ``start`` on has a part in it. With no earlier period to learn
    from, it is a half.
    """
    past = customers_at(days, [start - dt.timedelta(days=PERIOD_DAYS * (i + 1)) for i in range(PAST_PERIODS)])
    again = F.sum(F.col("ordered").cast("int"))
    classes = past.groupBy("often", "idle").agg(F.count(F.lit(1)).alias("customers"), again.alias("again"))
    by_often = classes.groupBy("often").agg(F.sum("customers").alias("often_customers"), F.sum("again").alias("often_again"))
    overall = past.agg(F.count(F.lit(1)), again).first()
    share = (overall[1] or 0) / overall[0] if overall[0] else 0.5

    def leaning(again: str, customers: str, prior: Column) -> Column:
        none = F.lit(0)
        return (F.coalesce(again, none) + prior * PRIOR_CUSTOMERS) / (F.coalesce(customers, none) + PRIOR_CUSTOMERS)

    probability = leaning("again", "customers", leaning("often_again", "often_customers", F.lit(share)))
    return customers_at(days, [start]).join(by_often, "often", "left").join(classes, ["often", "idle"], "left").select(
        "CustomerID", "ordered", probability.alias("probability")
    )

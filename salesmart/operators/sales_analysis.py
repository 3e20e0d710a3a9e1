"""Analyses beyond the standing reports: revenue control, baskets, customer retention and order backlog.

Repeated rows are reduced to one per key, or to a count, before any join, so
copies change no figure that should not follow them and add no joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_date, extended_price
from salesmart.operators.reports import top_per_group
from salesmart.operators.tasks import FEW_TASKS, dealt
from salesmart.schemas import COLOR_PLACEHOLDER


def revenue_reconciliation(store_detail: DataFrame, store_header: DataFrame, publish_product: DataFrame) -> DataFrame:
    """Rows and value of the order lines at seven stages from delivery to the colour report, with the change at each.

    Joins repeat a line for every copy of its header and every version of its
    product. Here each distinct line is joined once, to the number of these,
    and every stage is a sum over lines weighted by how often it holds them.
    Rows that share a line id are copies. Always seven rows, also without data.
    """
    price = extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias("price")
    lines = store_detail.groupBy("SalesOrderDetailID", "SalesOrderID", "ProductID", price).agg(F.count(F.lit(1)).alias("copies"))
    headers = store_header.groupBy("SalesOrderID").agg(F.count(F.lit(1)).alias("headers"))
    products = publish_product.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("Color") != COLOR_PLACEHOLDER).alias("known_versions")
    )
    published = F.col("copies") * F.col("headers")
    stages = {
        "distinct_lines": F.lit(1).cast("bigint"),
        "delivered_lines": F.col("copies"),
        "with_header": F.when(F.col("headers").isNotNull(), F.col("copies")),
        "published": published,
        "with_product": F.when(F.col("versions").isNotNull(), published),
        "joined_product": published * F.col("versions"),
        "known_color": published * F.col("known_versions"),
    }
    totals = lines.join(headers, "SalesOrderID", "left").join(products, "ProductID", "left").agg(
        *[F.coalesce(F.sum(times), F.lit(0)).cast("bigint").alias(f"{name}_rows") for name, times in stages.items()],
        *[F.coalesce(F.sum(F.col("price") * times), F.lit(0)).cast("decimal(38,4)").alias(f"{name}_amount") for name, times in stages.items()],
    )
    rows = [
        F.struct(
            F.lit(i).alias("stage"), F.lit(name).alias("stage_name"), F.col(f"{name}_rows").alias("row_count"), F.col(f"{name}_amount").alias("amount")
        )
        for i, name in enumerate(stages, 1)
    ]
    in_order = Window.orderBy("stage")  # over seven rows
    return totals.select(F.inline(F.array(*rows))).select(
        "*",
        (F.col("row_count") - F.lag("row_count").over(in_order)).alias("row_change"),
        (F.col("amount") - F.lag("amount").over(in_order)).cast("decimal(38,4)").alias("amount_change"),
    )


def frequently_bought_together(store_detail: DataFrame, store_products: DataFrame, n: int = 10, tasks: int = 0) -> DataFrame:
    """For each product the ``n`` others bought in the most orders with it, and how far that exceeds chance (``lift``).

    Lines with a positive quantity of a product in the master count, once for
    each order and product. Every pair is formed and counted once, and turned
    both ways only after counting. Ties go to the smaller companion id. Orders
    are dealt out to this number of ``tasks`` if there are many, and pairs, of
    which lines give about three each, to four times as many.
    """
    bought = dealt(store_detail.where("OrderQty > 0").select("SalesOrderID", "ProductID"), tasks, "SalesOrderID")
    baskets = bought.join(store_products.select("ProductID"), "ProductID", "left_semi").distinct()
    others = baskets.select("SalesOrderID", F.col("ProductID").alias("CompanionProductID"))
    met = baskets.join(others, "SalesOrderID").where("ProductID < CompanionProductID").select("ProductID", "CompanionProductID")
    pairs = dealt(met, 4 * tasks if tasks > FEW_TASKS else 0, *met.columns).groupBy(*met.columns).agg(F.count(F.lit(1)).alias("shared_orders"))
    turned = F.array(
        F.struct(F.col("ProductID"), F.col("CompanionProductID")),
        F.struct(F.col("CompanionProductID").alias("ProductID"), F.col("ProductID").alias("CompanionProductID")),
    )
    both_ways = pairs.select("shared_orders", F.inline(turned))
    top = top_per_group(both_ways, ["ProductID"], [F.desc("shared_orders"), F.asc("CompanionProductID")], n)
    orders = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    all_orders = baskets.agg(F.count_distinct("SalesOrderID").cast("double")).scalar()
    companion = orders.select(F.col("ProductID").alias("CompanionProductID"), F.col("orders").alias("companion_orders"))
    return top.join(orders, "ProductID").join(companion, "CompanionProductID").select(
        "ProductID", "rank", "CompanionProductID", "shared_orders",
        (F.col("shared_orders") * all_orders / (F.col("orders") * F.col("companion_orders"))).alias("lift"),
    )


def customer_cohort_retention(store_header: DataFrame, store_detail: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered in that and each later month.

    Orders without a line, a customer or a date don't count. A customer is one
    row with the set of their months, so their cohort needs no second pass.
    """
    known = store_header.where(F.col("CustomerID").isNotNull()).select("SalesOrderID", "CustomerID", F.trunc("OrderDate", "month").alias("month"))
    with_lines = known.join(store_detail.select("SalesOrderID").distinct(), "SalesOrderID", "left_semi")
    months = with_lines.groupBy("CustomerID").agg(F.collect_set("month").alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", since.alias("months_since"), "customers", size.alias("cohort_size")).withColumn(
        "retention", F.col("customers") / F.col("cohort_size")
    )


def daily_order_backlog(raw_header: DataFrame) -> DataFrame:
    """Orders placed, shipped and still waiting to ship on every day from the first order date to the last.

    A delivered ship date that cannot be read says nothing about the order, so
    such orders are left out, as are those without an order date; no ship date
    at all means not yet shipped. Only sums per day are put in order.
    """
    orders = (
        raw_header.select(
            "SalesOrderID", as_date(F.col("OrderDate")).alias("placed_on"), as_date(F.col("ShipDate")).alias("shipped_on"), F.col("ShipDate").isNotNull().alias("dated")
        )
        .groupBy("SalesOrderID")
        .agg(F.max("placed_on").alias("placed_on"), F.max("shipped_on").alias("shipped_on"), F.max("dated").alias("dated"))
        .where("placed_on IS NOT NULL AND (shipped_on IS NOT NULL OR NOT dated)")
    )
    waits = F.expr("cast(shipped_on IS NULL OR shipped_on > placed_on AS bigint)")
    events = F.array(
        F.struct(F.col("placed_on").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped"), waits.alias("change")),
        F.struct(F.col("shipped_on").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("shipped"), (-waits).alias("change")),
    )
    days = orders.select(F.inline(events)).where("day IS NOT NULL").groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "shipped", "change")])
    everything, in_order = Window.partitionBy(), Window.orderBy("day")  # over one row per day
    ordered_on = F.when(F.col("placed") > 0, F.col("day"))
    known = days.select(
        F.col("day").alias("start"), "placed", "shipped", F.sum("change").over(in_order).alias("waiting"),
        F.min(ordered_on).over(everything).alias("first"), F.max(ordered_on).over(everything).alias("last"), F.lead("day").over(in_order).alias("next"),
    ).where("start BETWEEN first AND last")
    # Days without any event keep what was waiting before.
    until = F.expr("greatest(start, least(last, coalesce(date_sub(next, 1), last)))")
    on_start = F.col("day") == F.col("start")
    return known.withColumn("day", F.explode(F.sequence("start", until))).select(
        "day", *[F.when(on_start, F.col(c)).otherwise(0).alias(c) for c in ("placed", "shipped")], "waiting"
    )

"""Money in order lines: freight shared out, unusual prices, audit samples, and one table for drilling down.

Money is counted in whole steps of 0.0001 wherever it is divided, so results
add up to the last digit and don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import extended_price, order_year
from salesmart.functions.measures import order_month
from salesmart.operators.tasks import dealt

STEPS = 10_000  # in one unit of money
CHUNK_IDS = 2_000  # line ids that are put in order at a time


def _steps(amount: Column) -> Column:
    return (amount * STEPS).cast("decimal(38,0)")


def _money(steps: Column, kind: str) -> Column:
    return (steps.cast("decimal(38,4)") / F.lit(STEPS)).cast(kind)


def allocate_freight(orders: DataFrame) -> DataFrame:
    """Share each order's freight out over its lines in proportion to their value, to the last digit.

    Shares are cut to whole steps, and the steps left over go to the lines that
    lost most by the cut, ties to the smaller line id. Lines of no or negative
    value get a share only if the whole order has none above; then all lines
    get the same. Negative freight is shared like its absolute value; a null
    freight gives null shares. ``orders`` are published lines, copies of which
    count once. Freight in steps times a line's value in steps may have 38
    digits.
    """
    lines = orders.select("SalesOrderID", "SalesOrderDetailID", "TotalOrderFreight", "TotalLineExtendedPrice").dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])
    order = Window.partitionBy("SalesOrderID")
    value = _steps(F.greatest(F.coalesce("TotalLineExtendedPrice", F.lit(0)), F.lit(0)))
    weighed = lines.withColumn("value", value).withColumn("weight", F.when(F.max("value").over(order) > 0, F.col("value")).otherwise(1).cast("decimal(38,0)"))
    freight = _steps(F.abs("TotalOrderFreight"))
    product = (freight.cast("decimal(19,0)") * F.col("weight").cast("decimal(28,0)")).cast("decimal(38,0)")
    shared = weighed.withColumn("whole", F.sum("weight").over(order).cast("decimal(38,0)")).withColumn("product", product)
    cut = shared.withColumn("lost", F.col("product") % F.col("whole")).withColumn("share", ((F.col("product") - F.col("lost")) / F.col("whole")).cast("decimal(38,0)"))
    most_lost = order.orderBy(F.desc("lost"), "SalesOrderDetailID")
    extra = (F.row_number().over(most_lost) <= freight - F.sum("share").over(order)).cast("int")
    signed = F.when(F.col("TotalOrderFreight") < 0, -1).otherwise(1) * (F.col("share") + extra)
    return cut.select("SalesOrderID", "SalesOrderDetailID", "TotalOrderFreight", _money(signed, "decimal(19,4)").alias("AllocatedFreight"))


def price_outliers(store_detail: DataFrame, store_products: DataFrame, factor: int = 2) -> DataFrame:
    """Lines sold for less than 1/``factor`` of their product's usual price, or more than ``factor`` times it.

    The usual price is the median over the product's lines, found exactly from
    the number of lines at each price, so a best-seller's lines are counted in
    their own tasks and only its price list comes together. Where it is not
    positive, every line with another price is listed. Lines without a price,
    or of a product missing from the master, don't count; copies count once.
    """
    net = (F.col("UnitPrice") - F.col("UnitPriceDiscount")).cast("decimal(20,4)").alias("net_price")
    priced = store_detail.select("SalesOrderDetailID", "ProductID", net).where("net_price IS NOT NULL").distinct()
    lines = priced.join(store_products.select("ProductID").distinct(), "ProductID", "left_semi")
    product = Window.partitionBy("ProductID")
    counts = lines.groupBy("ProductID", "net_price").agg(F.count(F.lit(1)).alias("lines"))
    upper_half = F.sum("lines").over(product.orderBy("net_price")) * 2 >= F.sum("lines").over(product)
    usual = counts.withColumn("upper_half", upper_half).where("upper_half").groupBy("ProductID").agg(F.min("net_price").alias("usual_price"))
    price, median = F.col("net_price"), F.col("usual_price")
    unusual = F.when(median > 0, (price * factor < median) | (price > median * factor)).otherwise(price != median)
    return lines.join(usual, "ProductID").where(unusual).select("SalesOrderDetailID", "ProductID", "net_price", "usual_price")


def sample_by_value(store_detail: DataFrame, draws: int = 1000, start: str = "0.6180", tasks: int = 0) -> DataFrame:
    """Draw order lines so that each unit of money is equally likely.

    Lines of positive value lie end to end by line id, and every
    ``sampling_interval`` of money one draw falls, the first after the fraction
    ``start`` of an interval. A line longer than the interval is always drawn,
    and a rerun draws the same lines. Values are summed up in chunks of line ids
    and then over chunks, so no task sees all lines. Only chunks on which a draw
    falls, at most ``draws``, are then laid out line by line. The lines are shuffled
    by chunk, to this number of ``tasks`` if there are many. Copies count once.
    """
    amount = extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias("amount")
    valued = store_detail.select("SalesOrderDetailID", amount, F.floor(F.col("SalesOrderDetailID") / CHUNK_IDS).alias("chunk")).where("amount > 0")
    lines = dealt(valued.repartition("chunk"), tasks, "chunk").distinct()
    chunks = lines.groupBy("chunk").agg(F.sum("amount").cast("decimal(38,4)").alias("total"))
    before_chunk = F.sum("total").over(Window.orderBy("chunk")) - F.col("total")  # over one row per chunk
    everything = F.sum("total").over(Window.partitionBy())
    interval = F.ceil(_steps(everything) / draws).cast("decimal(38,0)")
    first = F.floor(F.col("interval") * F.lit(start).cast("decimal(10,4)")).cast("decimal(38,0)")

    def draws_before(place: Column) -> Column:
        """How many draws fall below this place: the distance to the first one in intervals, rounded up."""
        distance = (place - first).cast("decimal(38,0)")
        rest = F.pmod(distance, F.col("interval"))
        return F.when(distance > 0, ((distance - rest) / F.col("interval")).cast("bigint") + (rest > 0).cast("bigint")).otherwise(0)

    def draws_on(before: Column, amount: str) -> Column:
        return draws_before(before + _steps(F.col(amount))) - draws_before(before)

    placed = chunks.select("chunk", "total", before_chunk.alias("chunk_before"), interval.alias("interval"))
    drawn = placed.where(draws_on(_steps(F.col("chunk_before")), "total") > 0).drop("total")
    within = F.sum("amount").over(Window.partitionBy("chunk").orderBy("SalesOrderDetailID")) - F.col("amount")
    laid = lines.join(F.broadcast(drawn), "chunk").withColumn("before", _steps(F.col("chunk_before") + within))
    hits = draws_on(F.col("before"), "amount")
    return laid.withColumn("hits", hits).where("hits > 0").select(
        "SalesOrderDetailID", "amount", _money(F.col("before"), "decimal(38,4)").alias("amount_before"),
        _money(F.col("interval"), "decimal(38,4)").alias("sampling_interval"), F.col("hits").cast("bigint").alias("hits"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue, lines and orders at every level from the grand total to month and to subcategory.

    ``lines`` are published lines joined with their products. An order has one
    date but several products, so orders are first reduced to one row for each
    product level; those can then be counted, and added up over time, without
    looking at order ids again.
    """
    products = ["ProductCategoryName", "ProductSubCategoryName"]
    dated = lines.select("SalesOrderID", order_year("OrderDate").alias("Year"), order_month("OrderDate").alias("Month"), *products, "TotalLineExtendedPrice")
    order = [F.col(c) for c in ("SalesOrderID", "Year", "Month")]
    category, subcategory = (F.col(c) for c in products)
    by_order = dated.groupingSets([[*order, category, subcategory], [*order, category], order], *order, category, subcategory).agg(
        F.grouping(products[0]).alias("all_categories"), F.grouping(products[1]).alias("all_subcategories"),
        F.sum("TotalLineExtendedPrice").cast("decimal(38,4)").alias("revenue"), F.count(F.lit(1)).alias("lines"),
    )
    level = F.when(F.col("all_categories") == 1, "all").when(F.col("all_subcategories") == 1, "category").otherwise("subcategory")
    by_month = by_order.groupBy("Year", "Month", level.alias("product_level"), *products).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders")
    )
    year, month = F.col("Year"), F.col("Month")
    group = [F.col(c) for c in ("product_level", *products)]
    totals = by_month.groupingSets([[*group, year, month], [*group, year], group], *group, year, month).agg(
        F.grouping("Year").alias("all_years"), F.grouping("Month").alias("all_months"),
        F.sum("revenue").cast("decimal(38,4)").alias("TotalRevenue"), F.sum("lines").alias("line_count"), F.sum("orders").alias("order_count"),
    )
    time_level = F.when(F.col("all_years") == 1, "all").when(F.col("all_months") == 1, "year").otherwise("month")
    return totals.select(time_level.alias("time_level"), "product_level", "Year", "Month", *products, "TotalRevenue", "line_count", "order_count")

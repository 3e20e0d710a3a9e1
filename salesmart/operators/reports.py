"""Reports over the published tables.

Aggregations run partial-then-final, so a hot key (one product or account
holding a large share of lines) is reduced inside each task before the
shuffle. Rankings run on aggregated rows only; top-k per group lets Spark
keep k rows per group in each task before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import extended_price, order_month, order_year, rounded_mean
from salesmart.functions.rules import where_known
from salesmart.functions.workdays import business_days
from salesmart.operators.conform import store_sales_header
from salesmart.schemas import COLOR_PLACEHOLDER

REVENUE = "TotalLineExtendedPrice"
LEAD = "LeadTimeInBusinessDays"


def _sum_revenue(name: str = "TotalRevenue") -> Column:
    return F.sum(REVENUE).cast("decimal(38,4)").alias(name)


def _count_rows(name: str) -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def revenue_by_year(lines: DataFrame, by: str = "Color", exclude: str | None = COLOR_PLACEHOLDER) -> DataFrame:
    """Unrounded revenue per order year and ``by``; lines whose ``by`` equals ``exclude`` are left out.

    A null order date forms a null-year group. Revenue is null when every line
    price of the group is null.
    """
    if exclude is not None:
        lines = where_known(lines, by, exclude)
    return lines.groupBy(order_year("OrderDate").alias("Year"), F.col(by)).agg(_sum_revenue())


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each partition by ``order``; no gaps, no shared ranks."""
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int"))


def top_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each partition by ``order``, with their rank.

    Filtering directly on row_number lets Spark insert a per-task group limit
    ahead of the shuffle, so at most ``n`` rows per group and task travel.
    """
    return rank_within(df, partition, order).where(F.col("rank") <= n)


def revenue_order(key: str) -> list[Column]:
    """Highest revenue first, null revenue last, ties to the smaller key."""
    return [F.col("TotalRevenue").desc_nulls_last(), F.col(key).asc()]


def rank_colors_in_year(revenue: DataFrame) -> DataFrame:
    """Number colours within each year by revenue, highest first, null revenue last, ties to the smaller colour."""
    return rank_within(revenue, ["Year"], revenue_order("Color")).select("Year", "Color", "TotalRevenue", "rank")


def top_color_per_year(revenue: DataFrame) -> DataFrame:
    """The colour with the highest revenue per year, rounded half away from zero to 2 places, by year."""
    top = top_per_group(revenue, ["Year"], revenue_order("Color"), n=1)
    return top.select(
        "Year", "Color", F.round("TotalRevenue", 2).cast("decimal(37,2)").alias("TotalRevenue")
    ).orderBy(F.col("Year").asc_nulls_first())


def _lead_summary(grouped, count_name: str):
    """Integer sum and count of non-null lead times per group.

    Counting the lead column skips nulls, so no row filter on the lead time
    is needed: such a filter would be pushed into the header scan and
    re-evaluate the date parsing there. Groups with no lead time are dropped.
    """
    return grouped.agg(
        F.sum(LEAD).alias("_total"), F.count(LEAD).cast("bigint").alias(count_name)
    ).where(F.col(count_name) > 0)


def lead_time_by(lines: DataFrame, by: str, count_name: str = "OrderCount", order: bool = True) -> DataFrame:
    """Mean lead time per non-null ``by`` over rows with a lead time, rounded half away from zero to 2 places.

    ``count_name`` counts the rows averaged. Sorted by the rounded mean
    descending, then ``by`` ascending, unless ``order`` is false.
    """
    out = _lead_summary(lines.where(F.col(by).isNotNull()).groupBy(by), count_name)
    out = out.select(
        by, rounded_mean("_total", count_name).alias("AvgLeadTimeInBusinessDays"), count_name
    )
    if order:
        out = out.orderBy(F.col("AvgLeadTimeInBusinessDays").desc(), F.col(by).asc())
    return out


def lead_time_by_year(orders: DataFrame) -> DataFrame:
    """Mean lead time per order year over lines with a lead time, rounded half away from zero."""
    out = _lead_summary(orders.groupBy(order_year("OrderDate").alias("Year")), "OrderCount")
    return out.select("Year", rounded_mean("_total", "OrderCount").alias("AvgLeadTimeInBusinessDays"), "OrderCount")


def lead_time_by_online_flag(store_header: DataFrame, store_detail: DataFrame, compat: bool = False) -> DataFrame:
    """Mean lead time of online versus other orders, each order with a line counted once.

    Copies of a header are identical, so one value per order is kept.
    """
    with_lines = store_header.join(store_detail.select("SalesOrderID").distinct(), "SalesOrderID", "left_semi")
    per_order = (
        with_lines.select(
            "SalesOrderID",
            "OnlineOrderFlag",
            business_days("OrderDate", "ShipDate", compat=compat).alias(LEAD),
        )
        .groupBy("SalesOrderID")
        .agg(F.max("OnlineOrderFlag").alias("OnlineOrderFlag"), F.max(LEAD).alias(LEAD))
    )
    out = _lead_summary(per_order.groupBy("OnlineOrderFlag"), "order_count")
    return out.select(
        "OnlineOrderFlag", rounded_mean("_total", "order_count").alias("AvgLeadTimeInBusinessDays"), "order_count"
    )


def revenue_by_category_year(lines: DataFrame) -> DataFrame:
    """Revenue and line count per order year and category; null and '' are groups of their own."""
    return lines.groupBy(order_year("OrderDate").alias("Year"), "ProductCategoryName").agg(
        _sum_revenue(), _count_rows("line_count")
    )


def revenue_by_year_month(orders: DataFrame) -> DataFrame:
    """Revenue, line count and distinct orders per order year and month; a null date is one group."""
    return orders.groupBy(order_year("OrderDate").alias("Year"), order_month("OrderDate").alias("Month")).agg(
        _sum_revenue(),
        _count_rows("line_count"),
        F.countDistinct("SalesOrderID").cast("bigint").alias("order_count"),
    )


def cumulative_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Month revenue and year-to-date revenue at the end of each month present."""
    monthly = (
        orders.where(F.col("OrderDate").isNotNull())
        .groupBy(order_year("OrderDate").alias("Year"), order_month("OrderDate").alias("Month"))
        .agg(_sum_revenue("MonthRevenue"))
    )
    to_date = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "Year", "Month", "MonthRevenue", F.sum("MonthRevenue").over(to_date).cast("decimal(38,4)").alias("YearToDateRevenue")
    )


def revenue_by_sales_person_year(orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders per order year and salesperson; null is a group."""
    return orders.groupBy(order_year("OrderDate").alias("Year"), "SalesPersonID").agg(
        _sum_revenue(), F.countDistinct("SalesOrderID").cast("bigint").alias("OrderCount")
    )


def color_revenue_share(revenue: DataFrame) -> DataFrame:
    """Each colour's share of its year's revenue, as a double; null when undefined."""
    year_total = F.sum("TotalRevenue").over(Window.partitionBy("Year"))
    share = F.col("TotalRevenue").cast("double") / year_total.cast("double")
    return revenue.select(
        "Year",
        "Color",
        "TotalRevenue",
        F.when(year_total.isNotNull() & (year_total != 0), share).alias("share"),
    )


def color_revenue_yoy(revenue: DataFrame) -> DataFrame:
    """Revenue against the same colour's revenue in the calendar year before."""
    by_color = Window.partitionBy("Color").orderBy("Year")
    prior_year = F.lag("Year").over(by_color)
    prior_revenue = F.lag("TotalRevenue").over(by_color)
    dated = revenue.where(F.col("Year").isNotNull())
    out = dated.select(
        "Year",
        "Color",
        "TotalRevenue",
        F.when(prior_year == F.col("Year") - 1, prior_revenue).cast("decimal(38,4)").alias("PrevYearRevenue"),
    )
    return out.withColumn("change", (F.col("TotalRevenue") - F.col("PrevYearRevenue")).cast("decimal(38,4)"))


def revenue_by_color(lines: DataFrame) -> DataFrame:
    """Revenue per known colour over all years, ranked.

    The ranking window has no partition; its input is one row per colour,
    bounded by the product master, not by order volume.
    """
    totals = where_known(lines, "Color").groupBy("Color").agg(_sum_revenue())
    return rank_within(totals, [], revenue_order("Color")).select("Color", "TotalRevenue", "rank")


def top_customers(orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue, ranked; ties to the smaller id.

    The limit is a distributed top-k (each task keeps ``n``), so only
    ``n`` rows per task reach the final merge.
    """
    per_customer = (
        orders.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(_sum_revenue(), F.countDistinct("SalesOrderID").cast("bigint").alias("OrderCount"))
    )
    top = per_customer.orderBy(*revenue_order("CustomerID")).limit(n)
    return rank_within(top, [], revenue_order("CustomerID")).select("rank", "CustomerID", "TotalRevenue", "OrderCount")


def top_products_per_year(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue per order year, ties to the smaller id."""
    per_product = (
        orders.where(F.col("ProductID").isNotNull())
        .groupBy(order_year("OrderDate").alias("Year"), "ProductID")
        .agg(_sum_revenue(), _count_rows("line_count"))
    )
    return top_per_group(per_product, ["Year"], revenue_order("ProductID"), n).select(
        "Year", "rank", "ProductID", "TotalRevenue", "line_count"
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Per order: lines, subtotal, freight taken once (never summed over lines) and total due."""
    per_order = orders.groupBy("SalesOrderID").agg(
        _count_rows("line_count"),
        F.sum(REVENUE).cast("decimal(38,4)").alias("SubTotal"),
        F.max("TotalOrderFreight").alias("Freight"),
    )
    return per_order.withColumn("TotalDue", (F.col("SubTotal") + F.col("Freight")).cast("decimal(38,4)"))


def freight_by_year(store_header: DataFrame) -> DataFrame:
    """Freight per order year, each distinct order counted once (copies are identical)."""
    per_order = store_header.groupBy("SalesOrderID").agg(
        F.max("OrderDate").alias("OrderDate"), F.max("Freight").alias("Freight")
    )
    return per_order.groupBy(order_year("OrderDate").alias("Year")).agg(
        _count_rows("order_count"), F.sum("Freight").cast("decimal(29,4)").alias("TotalFreight")
    )


def unshipped_orders(raw_header: DataFrame, store_detail: DataFrame) -> DataFrame:
    """Orders whose delivered ship date is null, with their line count and open line value.

    Unreadable ship-date text is not unshipped. Lines are first restricted to
    open orders by a semi-join (a broadcast filter while the open orders are
    few), then summed per order; that aggregate's partitioning feeds the join.
    """
    open_orders = (
        store_sales_header(raw_header.where(F.col("ShipDate").isNull()))
        .groupBy("SalesOrderID")
        .agg(F.max("OrderDate").alias("OrderDate"))
    )
    open_lines = store_detail.join(open_orders.select("SalesOrderID"), "SalesOrderID", "left_semi")
    lines = open_lines.groupBy("SalesOrderID").agg(
        _count_rows("line_count"),
        F.sum(extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount")).cast("decimal(38,4)").alias("OpenAmount"),
    )
    joined = open_orders.join(lines, "SalesOrderID", "left")
    return joined.select(
        "SalesOrderID",
        "OrderDate",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "OpenAmount",
    )


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sold: lines, units, revenue, and whether the product master knows it."""
    per_product = (
        orders.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(_count_rows("line_count"), F.sum("OrderQty").cast("bigint").alias("units"), _sum_revenue())
    )
    known = products.select("ProductID").distinct().withColumn("_known", F.lit(True))
    return per_product.join(known, "ProductID", "left").select(
        "ProductID", "line_count", "units", "TotalRevenue", F.coalesce("_known", F.lit(False)).alias("in_master")
    )


def approx_distinct_customers_by_year(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order year (HyperLogLog++), with the exact line count."""
    return (
        orders.where(F.col("CustomerID").isNotNull())
        .groupBy(order_year("OrderDate").alias("Year"))
        .agg(
            F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("Customers"),
            _count_rows("line_count"),
        )
    )


def approx_lead_time_quantiles(lines: DataFrame, by: str = "ProductCategoryName", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lead time per ``by``; rank error about 1/accuracy.

    The percentile sketch and the count both skip null lead times, so groups
    are formed over the rows that have one.
    """
    q = F.percentile_approx(LEAD, [0.5, 0.9], accuracy)
    out = (
        lines.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(q.alias("_q"), F.count(LEAD).cast("bigint").alias("OrderCount"))
        .where(F.col("OrderCount") > 0)
    )
    return out.select(
        by,
        F.col("_q")[0].cast("bigint").alias("LeadTimeP50"),
        F.col("_q")[1].cast("bigint").alias("LeadTimeP90"),
        "OrderCount",
    )


def returns_by_year(orders: DataFrame) -> DataFrame:
    """Returned units and value per order year and product: lines with a negative quantity."""
    returned = orders.where(F.col("OrderQty") < 0)
    return returned.groupBy(order_year("OrderDate").alias("Year"), "ProductID").agg(
        _count_rows("return_lines"),
        (-F.sum("OrderQty")).cast("bigint").alias("returned_units"),
        _sum_revenue("ReturnedValue"),
    )


def account_concentration(store_header: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per account, with the account's share of all orders.

    Orders are distinct SalesOrderID of the headers (lines or not); revenue
    comes from the published lines. Both sides are summed per account and
    combined by one more grouping (a null account is a group), so no join is
    needed; the total is a scalar subquery.
    """
    order_accounts = store_header.groupBy("SalesOrderID").agg(F.max("AccountNumber").alias("AccountNumber"))
    counted = order_accounts.groupBy("AccountNumber").agg(
        _count_rows("order_count"), F.lit(None).cast("decimal(38,4)").alias("TotalRevenue")
    )
    revenue = orders.groupBy("AccountNumber").agg(F.lit(None).cast("bigint").alias("order_count"), _sum_revenue())
    total_orders = order_accounts.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_account = counted.unionByName(revenue).groupBy("AccountNumber").agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
    )
    return per_account.select(
        "AccountNumber",
        "order_count",
        "TotalRevenue",
        (F.col("order_count").cast("double") / total_orders).alias("order_share"),
    )


def sales_summary(lines: DataFrame) -> DataFrame:
    """One row per order year, colour and category: revenue, lead-time sum and lead-time count.

    Both questions can be answered from this small table, so a job that
    needs both reads and joins the order lines once.
    """
    return lines.groupBy(order_year("OrderDate").alias("Year"), "Color", "ProductCategoryName").agg(
        _sum_revenue(),
        F.sum(LEAD).alias("LeadTimeTotal"),
        F.count(LEAD).cast("bigint").alias("LeadTimeCount"),
    )


def top_color_from_summary(summary: DataFrame) -> DataFrame:
    """Question 1 from a sales summary: sums of partial sums equal the sums over lines."""
    revenue = (
        where_known(summary, "Color")
        .groupBy("Year", "Color")
        .agg(F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"))
    )
    return top_color_per_year(revenue)


def lead_time_from_summary(summary: DataFrame) -> DataFrame:
    """Question 2 from a sales summary: the rounded mean of summed lead times over summed counts."""
    out = (
        summary.where(F.col("ProductCategoryName").isNotNull())
        .groupBy("ProductCategoryName")
        .agg(F.sum("LeadTimeTotal").alias("_total"), F.sum("LeadTimeCount").cast("bigint").alias("OrderCount"))
        .where(F.col("OrderCount") > 0)
    )
    return out.select(
        "ProductCategoryName", rounded_mean("_total", "OrderCount").alias("AvgLeadTimeInBusinessDays"), "OrderCount"
    ).orderBy(F.col("AvgLeadTimeInBusinessDays").desc(), F.col("ProductCategoryName").asc())


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``; planned as a distributed top-k, not a full sort."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)

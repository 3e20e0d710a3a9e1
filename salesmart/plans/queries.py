"""One function per report or review, each taking (spark, data_dir).

``data_dir`` is a delivery folder holding the three sales extracts
(products, sales_order_header, sales_order_detail) as Parquet; the line-item
day-count check also reads the shared ``orders`` and ``lineitem`` tables.
Each function returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import (
    as_date,
    as_flag,
    as_int,
    backfill,
    business_days_compat,
    business_days_exact,
    clean_text,
    extended_price,
    fill_missing,
    order_year,
    where_known,
    where_present,
)
from salesmart.operators import audit, lookalikes, order_finance, publish, reports, returns, sales_analysis
from salesmart.plans.mart import SalesMart, extract_path
from salesmart.schemas import RAW_SALES_DETAIL, RAW_SALES_HEADER
from salesmart.sources.extracts import read_extract_with_position


def _mart(spark: SparkSession, data_dir: str) -> SalesMart:
    return SalesMart(spark, data_dir)


# ---- store layer -------------------------------------------------------------------------


def store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed product master; every delivered row kept."""
    return _mart(spark, data_dir).store_products


def store_sales_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order headers: dates, flag and salesperson id parsed from text."""
    return _mart(spark, data_dir).store_sales_header


def store_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines; every delivered row kept."""
    return _mart(spark, data_dir).store_sales_detail


# ---- single rules, shown next to their input --------------------------------------------------


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product description and colour without outer spaces; blanks become '' and tabs or no-break spaces stay."""
    raw = _mart(spark, data_dir).raw_products
    return raw.select("ProductID", clean_text("ProductDesc").alias("ProductDesc"), clean_text("Color").alias("Color"))


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson id text beside its integer value: the integer part of plain decimal text, null for anything else or beyond 32 bits."""
    raw = _mart(spark, data_dir).raw_sales_header
    return raw.select("SalesOrderID", "SalesPersonID", as_int("SalesPersonID").alias("SalesPersonIDValue"))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and ship date text beside the dates they give; unreadable or impossible dates give null."""
    raw = _mart(spark, data_dir).raw_sales_header
    return raw.select(
        "SalesOrderID",
        "OrderDate",
        "ShipDate",
        as_date("OrderDate").alias("OrderDateValue"),
        as_date("ShipDate").alias("ShipDateValue"),
    )


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online-order flag text beside its boolean: true only for the exact text 'True'."""
    raw = _mart(spark, data_dir).raw_sales_header
    return raw.select("SalesOrderID", "OnlineOrderFlag", as_flag("OnlineOrderFlag").alias("OnlineOrderFlagValue"))


def fill_missing_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product colour with null replaced by 'N/A'; blanks and other values unchanged."""
    store = _mart(spark, data_dir).store_products
    return store.select("ProductID", fill_missing("Color").alias("Color"))


def backfill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored category and subcategory of every product beside the category the rules give."""
    store = _mart(spark, data_dir).store_products
    return store.select(
        "ProductID",
        "ProductCategoryName",
        "ProductSubCategoryName",
        backfill("ProductCategoryName", "ProductSubCategoryName").alias("CategoryValue"),
    )


def line_extended_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended price of every order line, quantity times unit price less the per-unit discount."""
    detail = _mart(spark, data_dir).store_sales_detail
    return detail.select(
        "SalesOrderDetailID",
        extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias("TotalLineExtendedPrice"),
    )


def _header_lead_time(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    header = _mart(spark, data_dir).store_sales_header
    return header.select("SalesOrderID", "OrderDate", "ShipDate", fn("OrderDate", "ShipDate").alias("LeadTimeInBusinessDays"))


def business_days_exact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weekday count between order and ship date of every header row."""
    return _header_lead_time(spark, data_dir, business_days_exact)


def business_days_compat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older approximate count for every header row."""
    return _header_lead_time(spark, data_dir, business_days_compat)


def business_days_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weekday count from order date to ship date of every line item with an order.

    Spans of thousands of days in either direction cost the same as one day.
    """
    orders = spark.read.parquet(f"{data_dir.rstrip('/')}/orders.parquet").select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").cast("date").alias("OrderDate")
    )
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/lineitem.parquet").select(
        "l_orderkey", "l_linenumber", F.col("l_shipdate").cast("date").alias("ShipDate")
    )
    joined = items.join(orders, "l_orderkey", "inner")
    return joined.select(
        "l_orderkey",
        "l_linenumber",
        "OrderDate",
        "ShipDate",
        business_days_exact("OrderDate", "ShipDate").alias("business_days"),
    )


def order_year_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each order date, the grouping key of the colour report."""
    header = _mart(spark, data_dir).store_sales_header
    return header.select("SalesOrderID", "OrderDate", order_year("OrderDate").alias("Year"))


# ---- publish layer and its joins --------------------------------------------------------------


def publish_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published product master: colours filled, categories derived where missing."""
    return _mart(spark, data_dir).publish_product


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published order lines: lines joined to headers with exact lead time and line price."""
    return _mart(spark, data_dir).publish_orders()


def publish_orders_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published order lines in the older form: approximate lead time, no SalesOrderID."""
    return _mart(spark, data_dir).publish_orders(compat=True)


def join_detail_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines joined with their typed headers, before any derived value."""
    mart = _mart(spark, data_dir)
    return publish.join_detail_header(mart.store_sales_detail, mart.store_sales_header)


def join_orders_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published lines with the colour, category and subcategory of their product: the base of the reports."""
    return _mart(spark, data_dir).lines_with_product()


def filter_known_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published products whose colour is known (neither null nor 'N/A')."""
    return where_known(_mart(spark, data_dir).publish_product, "Color")


def filter_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base rows with both a category and a lead time, the rows question 2 averages.

    There is a lead time exactly where both dates are known, so the dates are tested and not the formula.
    """
    return where_present(_mart(spark, data_dir).lines_with_product(), "ProductCategoryName", "OrderDate", "ShipDate")


def preview_publish_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five published products with the smallest ProductID."""
    return reports.preview(_mart(spark, data_dir).publish_product, "ProductID")


def preview_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five published order lines with the smallest SalesOrderDetailID."""
    return reports.preview(_mart(spark, data_dir).publish_orders(), "SalesOrderDetailID")


# ---- the two questions and their relatives ------------------------------------------------------


def revenue_by_color_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per order year and known colour, the input of question 1."""
    return reports.revenue_by_year(_mart(spark, data_dir).lines_with_product(), "Color")


def rank_colors_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colours numbered within each order year by revenue, highest first, ties to the smaller colour."""
    return reports.rank_colors_in_year(revenue_by_color_year(spark, data_dir))


def top_color_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: the colour with the highest revenue in each order year."""
    return reports.top_color_per_year(revenue_by_color_year(spark, data_dir))


def avg_lead_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: mean exact lead time per product category, over order lines."""
    return reports.lead_time_by(_mart(spark, data_dir).lines_with_product(), "ProductCategoryName")


def avg_lead_time_by_category_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 with the older approximate lead time."""
    return reports.lead_time_by(_mart(spark, data_dir).lines_with_product(compat=True), "ProductCategoryName")


def revenue_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per known colour over all years, with its rank."""
    return reports.revenue_by_color(_mart(spark, data_dir).lines_with_product())


def color_revenue_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known colour's share of its order year's revenue."""
    return reports.color_revenue_share(revenue_by_color_year(spark, data_dir))


def color_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per colour against the same colour's revenue in the calendar year before."""
    return reports.color_revenue_yoy(revenue_by_color_year(spark, data_dir))


def revenue_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per order year and published category."""
    return reports.revenue_by_category_year(_mart(spark, data_dir).lines_with_product())


def lead_time_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exact lead time per product subcategory, over order lines."""
    return reports.lead_time_by(_mart(spark, data_dir).lines_with_product(), "ProductSubCategoryName", order=False)


def lead_time_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exact lead time per order year, over order lines."""
    return reports.lead_time_by_year(_mart(spark, data_dir).publish_orders())


def lead_time_by_online_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exact lead time of online versus other orders, each order counted once."""
    mart = _mart(spark, data_dir)
    return reports.lead_time_by_online_flag(mart.store_sales_header, mart.store_sales_detail)


def approx_lead_time_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lead time per category, with the exact line count."""
    return reports.approx_lead_time_quantiles(_mart(spark, data_dir).lines_with_product())


# ---- order-level reports ------------------------------------------------------------------------


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders per order month."""
    return reports.revenue_by_year_month(_mart(spark, data_dir).whole_orders())


def cumulative_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month revenue and year-to-date revenue at the end of each order month."""
    return reports.cumulative_revenue_by_month(_mart(spark, data_dir).publish_orders())


def revenue_by_sales_person_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per salesperson and order year."""
    return reports.revenue_by_sales_person_year(_mart(spark, data_dir).whole_orders())


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest revenue, ranked."""
    return reports.top_customers(_mart(spark, data_dir).publish_orders(), n=100)


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each order year, ranked."""
    return reports.top_products_per_year(_mart(spark, data_dir).publish_orders(), n=10)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: lines, subtotal, freight taken once, and total due."""
    return reports.order_totals(_mart(spark, data_dir).whole_orders())


def freight_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight charged per order year, each order counted once."""
    return reports.freight_by_year(_mart(spark, data_dir).store_sales_header)


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders (no ship date delivered) with their line count and open line value."""
    mart = _mart(spark, data_dir)
    return reports.unshipped_orders(mart.raw_sales_header, mart.store_sales_detail)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product sold: lines, units and revenue, and whether the product master knows it."""
    mart = _mart(spark, data_dir)
    return reports.product_sales(mart.publish_orders(), mart.store_products)


def approx_distinct_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order year, with the exact line count."""
    return reports.approx_distinct_customers_by_year(_mart(spark, data_dir).publish_orders())


# ---- data review -------------------------------------------------------------------------------


def primary_key_audit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids that are null or carried by several rows, with row and version counts."""
    return audit.key_violations(_mart(spark, data_dir).raw_products, "ProductID")


def primary_key_audit_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that are null or carried by several header rows, with row and version counts."""
    return audit.key_violations(_mart(spark, data_dir).raw_sales_header, "SalesOrderID")


def primary_key_audit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids that are null or carried by several line rows, with row and version counts."""
    return audit.key_violations(_mart(spark, data_dir).raw_sales_detail, "SalesOrderDetailID")


def foreign_key_audit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids used by lines but absent from the headers: the lines the header join drops."""
    mart = _mart(spark, data_dir)
    return audit.orphans(mart.store_sales_detail, mart.store_sales_header, "SalesOrderID")


def foreign_key_audit_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used by lines but absent from the product master."""
    mart = _mart(spark, data_dir)
    return audit.orphans(mart.store_sales_detail, mart.store_products, "ProductID")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers no line refers to, which vanish from the published order table."""
    mart = _mart(spark, data_dir)
    return audit.headers_without_lines(mart.store_sales_header, mart.store_sales_detail)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted header column: null deliveries, failed conversions and successes."""
    raw = _mart(spark, data_dir).raw_sales_header
    columns = ["OrderDate", "ShipDate", "SalesPersonID"]
    pairs = raw.select(
        *[F.col(c).alias(f"{c}__raw") for c in columns],
        as_date("OrderDate").alias("OrderDate"),
        as_date("ShipDate").alias("ShipDate"),
        as_int("SalesPersonID").alias("SalesPersonID"),
    )
    return audit.conversion_failures(pairs, "sales_order_header", columns)


def category_backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For products lacking a category: which subcategories got which category, and how many rows."""
    return audit.backfill_summary(_mart(spark, data_dir).store_products)


def negative_lead_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped before they were ordered, with days early and the weekday count."""
    return audit.negative_lead_orders(_mart(spark, data_dir).store_sales_header)


# ---- further reviews and reports ------------------------------------------------------------------


def product_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products re-sent with a different price, colour or other attribute."""
    return audit.product_version_conflicts(_mart(spark, data_dir).raw_products)


def discount_above_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines discounted below zero."""
    return audit.discount_above_price(_mart(spark, data_dir).store_sales_detail)


def returns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and value per order year and product."""
    return reports.returns_by_year(_mart(spark, data_dir).publish_orders())


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all orders, and revenue, per account."""
    mart = _mart(spark, data_dir)
    return reports.account_concentration(mart.store_sales_header, mart.whole_orders())


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered after a line with a higher line id: late or re-sent lines, in delivery order."""
    lines = read_extract_with_position(spark, extract_path(data_dir, "sales_order_detail"), RAW_SALES_DETAIL)
    columns = ["delivery_file", "delivery_row", "SalesOrderDetailID", "SalesOrderID", "ProductID"]
    return audit.late_arrivals(lines.select(*columns), key="SalesOrderDetailID")


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers delivered after a header with a higher order id: orders that arrived late."""
    headers = read_extract_with_position(spark, extract_path(data_dir, "sales_order_header"), RAW_SALES_HEADER)
    return audit.late_arrivals(
        headers.select("delivery_file", "delivery_row", "SalesOrderID", "OrderDate"), key="SalesOrderID"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the delivered order lines, traced to the revenue of the colour report."""
    mart = _mart(spark, data_dir)
    return sales_analysis.revenue_reconciliation(mart.store_sales_detail, mart.store_sales_header, mart.publish_product)


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought in the same order, per product."""
    mart = _mart(spark, data_dir)
    return sales_analysis.frequently_bought_together(mart.store_sales_detail, mart.store_products, tasks=mart.line_tasks)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered again, by month of their first order."""
    mart = _mart(spark, data_dir)
    return sales_analysis.customer_cohort_retention(mart.store_sales_header, mart.store_sales_detail)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed, shipped and waiting on each calendar day."""
    return sales_analysis.daily_order_backlog(_mart(spark, data_dir).raw_sales_header)


# ---- money in order lines -----------------------------------------------------------------


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier purchases each returned unit was taken from."""
    mart = _mart(spark, data_dir)
    return returns.match_returns(mart.whole_orders(), mart.line_tasks)


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's freight, shared out over its lines."""
    return order_finance.allocate_freight(_mart(spark, data_dir).whole_orders())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines sold for less than half or more than twice their product's usual price."""
    mart = _mart(spark, data_dir)
    return order_finance.price_outliers(mart.store_sales_detail, mart.store_products)


def audit_sample_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thousand draws from the value of all order lines."""
    mart = _mart(spark, data_dir)
    return order_finance.sample_by_value(mart.store_sales_detail, tasks=mart.line_tasks)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at every level of time and product."""
    return order_finance.revenue_rollup(_mart(spark, data_dir).lines_with_product())


def product_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products whose descriptions are nearly the same."""
    return lookalikes.lookalikes(_mart(spark, data_dir).store_products)

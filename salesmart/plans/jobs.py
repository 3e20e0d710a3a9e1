"""Whole jobs: load, type, publish and persist the layers, then answer the questions.

Persisted layers are Parquet tables at stable locations under a warehouse
folder (by default below the cluster's shared ``spark.checkpoint.dir``) and
are replaced by every run, which writes new folders and takes over the names. Each step reads the previous layer back from
storage, so a lost executor recomputes from files, not from the raw scans.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from salesmart.operators import audit, clustering, customer_days, customers, demand, publish, reports
from salesmart.operators.tasks import dealt
from salesmart.plans.mart import SalesMart
from salesmart.schemas import EXTRACTS
from salesmart.sources.layers import job_dir, register_layer, write_table

# SQL text of question 1 over the published views: the top colour per order year.
TOP_COLOR_PER_YEAR_SQL = """
SELECT Year, Color, CAST(ROUND(TotalRevenue, 2) AS DECIMAL(37, 2)) AS TotalRevenue
FROM (
    SELECT year(OrderDate) AS Year,
           Color,
           SUM(TotalLineExtendedPrice) AS TotalRevenue,
           ROW_NUMBER() OVER (
               PARTITION BY year(OrderDate)
               ORDER BY SUM(TotalLineExtendedPrice) DESC NULLS LAST, Color ASC
           ) AS position
    FROM publish_orders JOIN publish_product USING (ProductID)
    WHERE Color <> 'N/A'
    GROUP BY year(OrderDate), Color
)
WHERE position = 1
ORDER BY Year ASC NULLS FIRST
"""


def warehouse_dir(spark: SparkSession) -> str:
    """Default home of the persisted layers: a stable folder under the shared work folder."""
    return job_dir(spark, "warehouse")


def _qualified(spark: SparkSession, name: str) -> str:
    """Catalog-qualified table name, so a session view of the same name never shadows it."""
    return f"{spark.catalog.currentDatabase()}.{name}"


def persist(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: str,
    buckets: dict[str, tuple[int, str]] | None = None,
) -> dict[str, DataFrame]:
    """Write each table to ``<warehouse>/<name>`` as a named Parquet table; returns them read back.

    ``buckets`` maps a table name to (bucket count, column) for tables to be
    written bucketed. All tables are written at once, so that small ones don't
    leave the cluster idle.
    """
    buckets = buckets or {}

    def write(name: str) -> DataFrame:
        return write_table(tables[name], _qualified(spark, name), f"{warehouse.rstrip('/')}/{name}", bucket_by=buckets.get(name))

    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        writes = {name: pool.submit(inheritable_thread_target(spark)(write), name) for name in tables}
    return {name: done.result() for name, done in writes.items()}


def order_bucketing(order_buckets: int | None) -> dict[str, tuple[int, str]]:
    """Bucket the store header and lines alike on SalesOrderID, or nothing when ``order_buckets`` is None.

    Bucketing makes the header join of the publish step, and any later join
    or grouping of the two on SalesOrderID, free of shuffles. It suits order
    keys without extreme skew: a bucketed join runs each bucket as one task,
    so a single order holding a large share of lines is not split at runtime
    the way adaptive skew handling splits a shuffled join. Off by default.
    """
    if not order_buckets:
        return {}
    return {name: (order_buckets, "SalesOrderID") for name in ("store_sales_header", "store_sales_detail")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def counts_read_back(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per persisted table with its row count, counted from storage in one Spark job."""
    return _union(
        [
            spark.table(_qualified(spark, name)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in names
        ]
    )


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 1: register the three extracts as raw_ views with declared schemas; report rows and columns."""
    mart = SalesMart(spark, data_dir)
    raw = mart.raw_layer()
    register_layer(raw)
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for name, df in raw.items()
        ]
    )


def layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every layer as a session view and count each through SQL on its name.

    Views: raw_products, raw_sales_header, raw_sales_detail, store_products,
    store_sales_header, store_sales_detail, publish_product, publish_orders.
    One row per view with its row count; all counts run as one Spark job.
    """
    mart = SalesMart(spark, data_dir)
    layers = {**mart.raw_layer(), **mart.store_layer(), **mart.publish_layer()}
    register_layer(layers)
    return _union(
        [spark.sql(f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}") for name in layers]
    )


def _key_stats(df: DataFrame, key: str, orphan: str | None = None) -> DataFrame:
    """One row: row count, repeated non-null keys, rows with a null key, and orphan rows.

    Rows are counted per key first (partial counts per task), then summed.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.sum(F.col(orphan).cast("bigint")) if orphan else F.lit(0)).alias("_orphans"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum("_orphans"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def flag_orphan_lines(detail: DataFrame, header: DataFrame, products: DataFrame, name: str = "_orphan") -> DataFrame:
    """Order lines with ``name`` true when their order or their product is unknown (null ids are not orphans)."""
    orders = header.select("SalesOrderID").distinct().withColumn("_has_order", F.lit(True))
    items = products.select("ProductID").distinct().withColumn("_has_product", F.lit(True))
    flagged = detail.join(orders, "SalesOrderID", "left").join(items, "ProductID", "left")
    orphan = (F.col("SalesOrderID").isNotNull() & F.col("_has_order").isNull()) | (
        F.col("ProductID").isNotNull() & F.col("_has_product").isNull()
    )
    return flagged.withColumn(name, orphan).drop("_has_order", "_has_product")


def store_layer_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Task 2: write the typed store tables and report size and key problems of each.

    Primary keys: ProductID, SalesOrderID, SalesOrderDetailID. Foreign keys:
    the SalesOrderID and ProductID of order lines.
    """
    mart = SalesMart(spark, data_dir)
    store = persist(spark, mart.store_layer(), warehouse or warehouse_dir(spark))
    rows = []
    for _, store_name, _, key in EXTRACTS.values():
        df = store[store_name]
        if store_name == "store_sales_detail":
            flagged = flag_orphan_lines(
                dealt(df.select("SalesOrderDetailID", "SalesOrderID", "ProductID"), mart.line_tasks, "SalesOrderID"),
                dealt(store["store_sales_header"].select("SalesOrderID"), mart.line_tasks, "SalesOrderID"),
                store["store_products"],
            )
            stats = _key_stats(dealt(flagged.select(key, "_orphan"), mart.line_tasks, key), key, "_orphan")
        else:
            stats = _key_stats(df.select(key), key)
        rows.append(
            stats.select(
                F.lit(store_name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "row_count",
                "duplicate_keys",
                "null_keys",
                "orphan_rows",
            )
        )
    return _union(rows)


def layer_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, order_buckets: int | None = None
) -> DataFrame:
    """Persist the store and publish layers as Parquet tables; report row counts read back.

    ``order_buckets`` optionally buckets the store header and lines on
    SalesOrderID (see ``order_bucketing``).
    """
    warehouse = warehouse or warehouse_dir(spark)
    mart = SalesMart(spark, data_dir)
    store = persist(spark, mart.store_layer(), warehouse, order_bucketing(order_buckets))
    published = {
        "publish_product": publish.publish_product(store["store_products"]),
        "publish_orders": publish.publish_orders(store["store_sales_detail"], store["store_sales_header"]),
    }
    persist(spark, published, warehouse)
    return counts_read_back(spark, [*store, *published])


def build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    compat: bool = False,
    order_buckets: int | None = None,
    salt_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """The nightly job end to end; returns every persisted table and both answers, read back.

    Reads the three extracts with declared schemas, registers the raw views,
    writes the store layer, publishes from the written store tables and
    writes the publish layer. The published lines are then read and joined
    once, into a small summary per order year, colour and category, from
    which both answers are written. ``compat=True`` publishes the order lines
    and question 2 with the older approximate lead time. ``order_buckets``
    optionally buckets the store header and lines on SalesOrderID (see
    ``order_bucketing``); ``salt_buckets`` salts the header join of the
    publish step (see ``publish.with_header``).
    """
    warehouse = warehouse or warehouse_dir(spark)
    mart = SalesMart(spark, data_dir)
    register_layer(mart.raw_layer())
    store = persist(spark, mart.store_layer(), warehouse, order_bucketing(order_buckets))
    orders_name = "publish_orders_compat" if compat else "publish_orders"
    published = persist(
        spark,
        {
            "publish_product": publish.publish_product(store["store_products"]),
            orders_name: publish.publish_orders(
                store["store_sales_detail"], store["store_sales_header"], compat, salt_buckets
            ),
        },
        warehouse,
    )
    lines = publish.join_orders_product(published[orders_name], published["publish_product"])
    suffix = "_compat" if compat else ""
    summaries = persist(spark, {f"sales_summary{suffix}": reports.sales_summary(lines)}, warehouse)
    summary = summaries[f"sales_summary{suffix}"]
    answers = persist(
        spark,
        {
            "answer_top_color_per_year": reports.top_color_from_summary(summary),
            f"answer_avg_lead_time_by_category{suffix}": reports.lead_time_from_summary(summary),
        },
        warehouse,
    )
    return {**store, **published, **summaries, **answers}


def sales_mart_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whole job with the exact lead time; returns question 1 (question 2 is written beside it)."""
    tables = build(spark, data_dir, warehouse, compat=False)
    return tables["answer_top_color_per_year"].orderBy(F.col("Year").asc_nulls_first())


def sales_mart_build_compat(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whole job with the older approximate lead time; returns question 2 in that form (question 1 is written beside it)."""
    tables = build(spark, data_dir, warehouse, compat=True)
    return tables["answer_avg_lead_time_by_category_compat"].orderBy(
        F.col("AvgLeadTimeInBusinessDays").desc(), F.col("ProductCategoryName").asc()
    )


def header_validation_quarantine(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write readable headers as a typed table and unreadable ones, with a reason, to a quarantine table."""
    warehouse = warehouse or warehouse_dir(spark)
    valid, quarantined = audit.split_headers(SalesMart(spark, data_dir).raw_sales_header)
    written = persist(
        spark, {"store_sales_header_valid": valid, "quarantine_sales_header": quarantined}, warehouse
    )
    return written["quarantine_sales_header"]


def product_demand_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a forecast of monthly units per product for the coming year; return how good it would have been for the last one.

    The latest twelve months are held out: their forecasts are learned from
    earlier sales alone, by the method that did best in the year before them,
    and stand beside the units sold and those of a year earlier. The table
    ``demand_forecast`` covers the twelve months after the latest and uses all
    sales. Without any dated sale both are empty.
    """
    warehouse = warehouse or warehouse_dir(spark)
    mart = SalesMart(spark, data_dir)
    monthly = demand.monthly_units(mart.publish_orders(), mart.store_products)
    units = persist(spark, {"monthly_units": monthly}, warehouse)["monthly_units"].where("month_no IS NOT NULL")
    following = (units.agg(F.max("month_no")).first()[0] or 0) + 1
    held_out = following - 12
    month = demand.first_day(F.col("month_no")).alias("month")
    coming = demand.forecasts(units, following).select("ProductID", month, F.col(demand.best_method(units, held_out)).alias("forecast_units"))
    persist(spark, {"demand_forecast": coming}, warehouse)
    return demand.with_actual(demand.forecasts(units, held_out), units).select(
        "ProductID", month, "actual_units", "baseline_units", F.col(demand.best_method(units, held_out - 12)).alias("forecast_units")
    )


def customer_master_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the customer table that no extract delivers: who placed the orders, under which ids and account numbers.

    Writes ``customer_master``, one row per customer, and ``customer_identifiers``,
    which names the customer of every customer id and account number by the
    column ``customer`` that both tables have.
    """
    warehouse = warehouse or warehouse_dir(spark)
    found = customers.customer_identifiers(SalesMart(spark, data_dir).store_sales_header)
    identifiers = persist(spark, {"customer_identifiers": found}, warehouse)["customer_identifiers"]
    return persist(spark, {"customer_master": customers.customer_master(identifiers)}, warehouse)["customer_master"].drop("customer")


def customer_reorder_forecast(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write how likely each customer is to order within 90 days of the latest order; return how good that would have been for the last 90.

    The returned forecasts are learned from orders before the last 90 days
    alone, and stand beside whether the customer did order. The table
    ``reorder_forecast`` looks ahead and uses all orders. Without any dated
    order of a known customer both are empty.
    """
    warehouse = warehouse or warehouse_dir(spark)
    found = customers.order_days(SalesMart(spark, data_dir).store_sales_header)
    days = persist(spark, {"customer_order_days": found}, warehouse)["customer_order_days"]
    following = (days.agg(F.max("OrderDate")).first()[0] or dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    persist(spark, {"reorder_forecast": customers.reorder_probability(days, following).drop("ordered")}, warehouse)
    return customers.reorder_probability(days, following - dt.timedelta(days=customers.PERIOD_DAYS))


def clustered_order_table(spark: SparkSession, data_dir: str, warehouse: str | None = None, parts: int = 256) -> DataFrame:
    """Write the published lines ordered for filters on date, product and customer; return how much of the table each kind of filter reads."""
    columns = ["OrderDate", "ProductID", "CustomerID"]
    orders = clustering.clustered(SalesMart(spark, data_dir).publish_orders(), columns, parts)
    stored = persist(spark, {"clustered_orders": orders}, warehouse or warehouse_dir(spark))["clustered_orders"]
    return _union([clustering.parts_read(stored, c) for c in columns])


def customers_in_any_period(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write one summary of customers per day, and tell from these alone how many bought in every span of whole months."""
    summaries = customer_days.daily_customers(SalesMart(spark, data_dir).publish_orders())
    kept = persist(spark, {"daily_customers": summaries}, warehouse or warehouse_dir(spark))["daily_customers"]
    found = customer_days.customers_between(kept, customer_days.month_spans(kept))
    return found.select(F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "customers")


def sql_over_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 asked in SQL over the publish layer registered by name."""
    mart = SalesMart(spark, data_dir)
    register_layer({"publish_product": mart.publish_product, "publish_orders": mart.publish_orders()})
    return spark.sql(TOP_COLOR_PER_YEAR_SQL)

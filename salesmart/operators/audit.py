"""Data review: key checks, conversion failures and quarantine of unreadable rows.

Every audit aggregates before it joins, so a key carried by a third of all
rows reaches the shuffle as one partial count per task, never as its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.casts import as_date
from salesmart.functions.measures import extended_price
from salesmart.functions.rules import backfill
from salesmart.functions.workdays import business_days_exact
from salesmart.operators.conform import store_sales_header


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by two or more rows.

    One row per offending value (all null keys together form one row), with
    ``row_count`` (rows carrying it, exact repeats included) and
    ``distinct_versions`` (distinct whole rows among them, nulls equal). An
    empty result means the key holds.
    """
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    offending = per_key.where(F.col("_key").isNull() | (F.col("row_count") >= 2))
    # Whole rows are compared for offending keys only, so the large shuffle carries keys and counts.
    rows = df.join(offending.select("_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi").distinct()
    versions = rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
    return versions.join(offending, F.col(key).eqNullSafe(F.col("_key"))).select(key, "row_count", "distinct_versions")


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Non-null ``key`` values of ``child`` with no match in ``parent``, with their row counts.

    The child is counted per key first, so the anti-join sees one row per key
    value; the count's partitioning on the key is reused by the join.
    """
    parent_key = parent_key or key
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    )
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return counts.join(keys, key, "left_anti")


def headers_without_lines(store_header: DataFrame, store_detail: DataFrame) -> DataFrame:
    """Distinct order headers that no order line carries, with their dates and freight."""
    line_orders = store_detail.select("SalesOrderID").distinct()
    lonely = store_header.join(line_orders, "SalesOrderID", "left_anti")
    return lonely.groupBy("SalesOrderID").agg(
        F.max("OrderDate").alias("OrderDate"),
        F.max("ShipDate").alias("ShipDate"),
        F.max("Freight").alias("Freight"),
    )


def conversion_failures(pairs: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """How many delivered values each text-to-type conversion left null.

    ``pairs`` holds, for each name in ``columns``, the delivered text as
    ``<name>__raw`` and the typed value as ``<name>``. A blank that gives null
    counts as failed. One pass computes every count; the result has one row
    per column, and the three counts of a row add up to the row count.
    """
    aggs = []
    for name in columns:
        raw_c, typed_c = F.col(f"{name}__raw"), F.col(name)
        aggs += [
            F.count(F.when(raw_c.isNull(), 1)).alias(f"{name}__nulls"),
            F.count(F.when(raw_c.isNotNull() & typed_c.isNull(), 1)).alias(f"{name}__failed"),
            F.count(F.when(raw_c.isNotNull() & typed_c.isNotNull(), 1)).alias(f"{name}__ok"),
        ]
    stack_args = ", ".join(f"'{name}', `{name}__nulls`, `{name}__failed`, `{name}__ok`" for name in columns)
    return pairs.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {stack_args}) as (column_name, raw_nulls, failed, converted)"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("raw_nulls").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.col("converted").cast("bigint"),
    )


def quarantine_reason(raw_order_date: str = "OrderDate", raw_ship_date: str = "ShipDate"):
    """Why a raw header row is set aside, or null when it is valid.

    An order date that gives no date (null or unreadable) is 'bad_order_date';
    otherwise ship-date text that is present but gives no date is
    'bad_ship_date'. A null ship date means unshipped and is valid.
    """
    order_ok = as_date(F.col(raw_order_date)).isNotNull()
    ship_bad = F.col(raw_ship_date).isNotNull() & as_date(F.col(raw_ship_date)).isNull()
    return F.when(~order_ok, F.lit("bad_order_date")).when(ship_bad, F.lit("bad_ship_date"))


def split_headers(raw_header: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw headers into typed valid rows and quarantined raw rows with a reason.

    The two parts are disjoint and together hold every input row, repeats included.
    """
    marked = raw_header.withColumn("reason", quarantine_reason())
    valid = store_sales_header(marked.where(F.col("reason").isNull()).drop("reason"))
    quarantined = marked.where(F.col("reason").isNotNull()).select(
        "SalesOrderID", "OrderDate", "ShipDate", "reason"
    )
    return valid, quarantined


def negative_lead_orders(store_header: DataFrame) -> DataFrame:
    """Distinct orders shipped before they were ordered, with days early and the weekday count."""
    early = store_header.where(
        F.col("OrderDate").isNotNull() & F.col("ShipDate").isNotNull() & (F.col("ShipDate") < F.col("OrderDate"))
    )
    per_order = early.groupBy("SalesOrderID").agg(
        F.max("OrderDate").alias("OrderDate"), F.max("ShipDate").alias("ShipDate")
    )
    return per_order.select(
        "SalesOrderID",
        "OrderDate",
        "ShipDate",
        F.datediff("OrderDate", "ShipDate").alias("days_early"),
        business_days_exact("OrderDate", "ShipDate").alias("LeadTimeInBusinessDays"),
    )


def backfill_summary(store_products: DataFrame) -> DataFrame:
    """For products lacking a category: which subcategories got which category, and how many rows.

    Covers rows whose stored category is null or ''. The published category
    follows from the stored pair, so it rides along in the grouping key.
    """
    lacking = store_products.where(F.col("ProductCategoryName").isNull() | (F.col("ProductCategoryName") == ""))
    return (
        lacking.select(
            F.col("ProductCategoryName").alias("stored_category"),
            "ProductSubCategoryName",
            backfill("ProductCategoryName", "ProductSubCategoryName").alias("ProductCategoryName"),
        )
        .groupBy("stored_category", "ProductSubCategoryName", "ProductCategoryName")
        .agg(F.count(F.lit(1)).cast("bigint").alias("product_rows"))
    )


def product_version_conflicts(raw_products: DataFrame) -> DataFrame:
    """Products received more than once in differing versions, with what differs.

    One row per ProductID carried by two or more distinct whole rows: how many
    rows and versions, how many distinct list prices and colours (a missing
    colour counts as one), and the price range. Identical repeats are not conflicts.
    """
    versions = raw_products.groupBy(*raw_products.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_product = versions.groupBy("ProductID").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.countDistinct("ListPrice").cast("bigint").alias("distinct_list_prices"),
        F.countDistinct(F.struct(F.trim("Color"))).cast("bigint").alias("distinct_colors"),
        F.min("ListPrice").alias("min_list_price"),
        F.max("ListPrice").alias("max_list_price"),
    )
    return per_product.where(F.col("distinct_versions") > 1)


def discount_above_price(store_detail: DataFrame) -> DataFrame:
    """Order lines whose per-unit discount exceeds the unit price, so their value is negative for a sale."""
    return store_detail.where(F.col("UnitPriceDiscount") > F.col("UnitPrice")).select(
        "SalesOrderID",
        "SalesOrderDetailID",
        "ProductID",
        "OrderQty",
        "UnitPrice",
        "UnitPriceDiscount",
        extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias("TotalLineExtendedPrice"),
    )


def late_arrivals(lines: DataFrame, key: str = "SalesOrderID", chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows whose ``key`` is smaller than the largest ``key`` delivered before them.

    ``lines`` carries ``delivery_file`` and ``delivery_row``; delivery order is
    by file, then row. The running maximum is computed in chunks of
    ``chunk_rows`` consecutive rows: one small table holds each chunk's
    maximum and the maximum of all chunks before it, and inside a chunk a
    window over at most ``chunk_rows`` rows gives the maximum of the rows
    before. No window group holds more than one chunk of rows; the chunk table
    has one row per chunk.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col("delivery_row") / F.lit(chunk_rows)).cast("bigint"))
    chunk_max = chunked.groupBy("delivery_file", "_chunk").agg(F.max(key).alias("_chunk_max"))
    before_chunk = Window.orderBy("delivery_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.select(
        "delivery_file", "_chunk", F.max("_chunk_max").over(before_chunk).alias("_before_chunk")
    )
    before_row = (
        Window.partitionBy("delivery_file", "_chunk").orderBy("delivery_row").rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = chunked.withColumn("_before_row", F.max(key).over(before_row))
    joined = ranked.join(chunk_prefix, ["delivery_file", "_chunk"], "inner")
    newest_before = F.greatest("_before_chunk", "_before_row")
    return joined.where(F.col(key) < newest_before).select(
        "delivery_file",
        "delivery_row",
        key,
        *[c for c in lines.columns if c not in ("delivery_file", "delivery_row", key)],
        newest_before.alias(f"newest_{key}_before"),
    )

"""Revenue by order year and colour, kept up to date from what each delivery changes.

Of lines and headers only what the report needs is kept: order, product and
value, and order and year. New lines with all headers of their orders, and
earlier lines with new headers, are what a delivery changes by year and product.
A product that comes again with another colour moves its revenue by two changes,
one taking it from the old colour and one giving it to the new. Only products
with a change are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from salesmart.functions import extended_price, order_year
from salesmart.operators.publish import publish_product
from salesmart.schemas import COLOR_PLACEHOLDER
from salesmart.sources.kept_tables import KeptTables


def _layout(*keys: str) -> StructType:
    """``keys`` with their types, then the sums: ``amount`` adds up values that are not null, ``valued`` counts these, and ``lines`` counts all."""
    kinds = {"Year": IntegerType(), "Color": StringType(), "amount": DecimalType(38, 4)}
    return StructType([StructField(c, kinds.get(c, LongType())) for c in keys])


MEASURES = ("amount", "valued", "lines")
HEADERS, COLORS = _layout("SalesOrderID", "Year", "headers"), _layout("ProductID", "Color", "versions")
LINES, SALES, REPORT = _layout("SalesOrderID", "ProductID", *MEASURES), _layout("Year", "ProductID", *MEASURES), _layout("Year", "Color", *MEASURES)


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    """Sums by ``keys``; groups without any line left are gone."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,4)" if c == "amount" else "bigint").alias(c) for c in MEASURES]).where("lines != 0")


def _times(df: DataFrame, factor) -> DataFrame:
    return df.withColumns({c: (F.col(c) * factor).cast("decimal(38,4)" if c == "amount" else "bigint") for c in MEASURES})


def _sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Sums by year and product; each header of an order counts its lines once more."""
    return _times(lines.join(headers, "SalesOrderID"), F.col("headers")).select(*SALES.fieldNames())


def _by_color(sales: DataFrame, colors: DataFrame) -> DataFrame:
    known = colors.where(F.col("Color") != COLOR_PLACEHOLDER)
    return _times(sales.join(known, "ProductID"), F.col("versions")).select(*REPORT.fieldNames())


def start_report(spark: SparkSession, table_dir: str) -> None:
    """Begin an empty report in a new folder."""
    KeptTables.start(spark, table_dir)


def apply_delivery(name: str, store_products: DataFrame, store_header: DataFrame, store_detail: DataFrame, table_dir: str) -> None:
    """Change the report by one delivery, which ``name`` tells from all others; apply deliveries one after the other.

    A delivery that was applied before changes nothing. Lines and headers are
    added to those that came before, repeats included. The rows of a product
    replace all its earlier ones, so its versions have to come together.
    """
    kept = KeptTables(store_header.sparkSession, table_dir)
    if any(r.name == name for r in kept.applied):
        return
    blocks = kept.touched(store_header, store_detail)
    value = extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount")
    came = {
        "headers": store_header.select("SalesOrderID", order_year("OrderDate").alias("Year"), F.lit(1).cast("bigint").alias("headers")),
        "lines": store_detail.select(
            "SalesOrderID", "ProductID", F.coalesce(value, F.lit(0)).cast("decimal(38,4)").alias("amount"), value.isNotNull().cast("bigint").alias("valued"), F.lit(1).cast("bigint").alias("lines")
        ),
    }
    headers, lines = (kept.write(name, df, blocks) for name, df in came.items())
    old_headers, old_lines = kept.read("headers", HEADERS, blocks), kept.read("lines", LINES, blocks)
    change = _sales(lines, headers.unionByName(old_headers)).unionByName(_sales(old_lines, headers))
    changed = kept.write("sales_changes", _with_changes(change))

    old_sales, old_colors, old_report = kept.read_whole("sales", SALES), kept.read_whole("colors", COLORS), kept.read_whole("report", REPORT)
    sales = kept.write("sales", _summed(old_sales.unionByName(changed), "Year", "ProductID"))
    new_colors = publish_product(store_products).groupBy("ProductID", "Color").agg(F.count(F.lit(1)).alias("versions"))
    colors = kept.write("colors", old_colors.join(new_colors.select("ProductID").distinct(), "ProductID", "left_anti").select(*COLORS.fieldNames()).unionByName(new_colors))

    affected = changed.select("ProductID").unionByName(store_products.select("ProductID")).distinct()
    now, then = (_by_color(s.join(affected, "ProductID", "left_semi"), c) for s, c in ((sales, colors), (old_sales, old_colors)))
    kept.write("report", _summed(old_report.unionByName(now).unionByName(_times(then, F.lit(-1))), "Year", "Color"))
    kept.gather("headers", HEADERS, blocks)
    kept.gather("lines", LINES, blocks)
    kept.enter(blocks, name)


def _with_changes(change: DataFrame) -> DataFrame:
    """Signed sums by year and product, without those that stay as they are."""
    sums = change.groupBy("Year", "ProductID").agg(*[F.sum(c).cast("decimal(38,4)" if c == "amount" else "bigint").alias(c) for c in MEASURES])
    return sums.where("amount != 0 OR valued != 0 OR lines != 0")


def report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Year, Color and exact TotalRevenue after the last applied delivery."""
    kept = KeptTables(spark, table_dir).read_whole("report", REPORT)
    return kept.select("Year", "Color", F.when(F.col("valued") > 0, F.col("amount")).alias("TotalRevenue"))

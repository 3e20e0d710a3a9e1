"""Store layer to publish layer: the product table, the order-line table and their joins.

Join strategy is left to Spark: with adaptive execution on, a side whose
measured size is under the broadcast threshold is broadcast and anything
larger takes a sort-merge join, with skewed keys split at runtime. Nothing
here forces a broadcast, because order headers grow with order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import extended_price
from salesmart.functions.rules import backfill, fill_missing
from salesmart.functions.workdays import business_days
from salesmart.schemas import STORE_PRODUCTS

DETAIL_COLUMNS = ["SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount"]
HEADER_COLUMNS = ["OrderDate", "ShipDate", "OnlineOrderFlag", "AccountNumber", "CustomerID", "SalesPersonID"]

PUBLISH_ORDERS_COLUMNS = [
    *DETAIL_COLUMNS,
    *HEADER_COLUMNS,
    "TotalOrderFreight",
    "LeadTimeInBusinessDays",
    "TotalLineExtendedPrice",
]


def publish_product(store_products: DataFrame) -> DataFrame:
    """Product master with null colours set to 'N/A' and missing categories derived from the subcategory."""
    cols = []
    for name in STORE_PRODUCTS.fieldNames():
        if name == "Color":
            cols.append(fill_missing("Color").alias("Color"))
        elif name == "ProductCategoryName":
            cols.append(backfill("ProductCategoryName", "ProductSubCategoryName").alias("ProductCategoryName"))
        else:
            cols.append(F.col(name))
    return store_products.select(*cols)


def with_header(detail: DataFrame, header: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Inner many-to-one join of order lines with their headers on SalesOrderID.

    Lines without a header and headers without lines drop out; k copies of a
    header give k copies of each of its lines.

    ``salt_buckets=n`` spreads every order over n join keys: each line gets a
    salt from a hash of its line id (the same on any retry), and each header
    row is repeated once per salt value. One order holding a large share of
    lines is then joined by n tasks instead of one, at the price of an n-fold
    header side. Exact copies of one line share a line id and so stay
    together. Use it where adaptive skew-join handling is unavailable; the
    rows are the same either way.
    """
    if not salt_buckets or salt_buckets <= 1:
        return detail.join(header, "SalesOrderID", "inner")
    salted_lines = detail.withColumn("_salt", F.pmod(F.xxhash64("SalesOrderDetailID"), F.lit(salt_buckets)))
    salts = F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")
    salted_headers = header.withColumn("_salt", F.explode(salts))
    return salted_lines.join(salted_headers, ["SalesOrderID", "_salt"], "inner").drop("_salt")


def join_detail_header(store_detail: DataFrame, store_header: DataFrame) -> DataFrame:
    """The plain typed join: six line columns, then the seven other header columns."""
    return with_header(store_detail, store_header).select(
        *DETAIL_COLUMNS, *HEADER_COLUMNS, "Freight"
    )


def publish_orders(
    store_detail: DataFrame, store_header: DataFrame, compat: bool = False, salt_buckets: int | None = None
) -> DataFrame:
    """Order lines joined with their headers, with lead time and extended line price.

    The lead time depends only on the header, so it is computed once per
    header row before the join instead of once per line. ``compat=True``
    reproduces the older layout: approximate lead time and no SalesOrderID.
    ``salt_buckets`` salts the header join (see ``with_header``).
    """
    header = store_header.select(
        "SalesOrderID",
        *HEADER_COLUMNS,
        F.col("Freight").alias("TotalOrderFreight"),
        business_days("OrderDate", "ShipDate", compat=compat).alias("LeadTimeInBusinessDays"),
    )
    joined = with_header(store_detail, header, salt_buckets).withColumn(
        "TotalLineExtendedPrice", extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount")
    )
    columns = PUBLISH_ORDERS_COLUMNS[1:] if compat else PUBLISH_ORDERS_COLUMNS
    return joined.select(*columns)


def with_product(orders: DataFrame, product: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Inner join of order lines with the product master on ProductID, the base of the reports.

    Null and unknown products drop out; a product received twice gives each of
    its lines once per version. ``columns`` picks the product attributes kept.
    """
    keep = columns or ["Color", "ProductCategoryName", "ProductSubCategoryName"]
    return orders.join(product.select("ProductID", *keep), "ProductID", "inner")


def join_orders_product(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Published lines with colour, category and subcategory, in the report base layout.

    The compat order table has no SalesOrderID; the layout then starts at the line key.
    """
    joined = with_product(orders, product)
    wanted = [
        "SalesOrderID",
        "SalesOrderDetailID",
        "ProductID",
        "OrderDate",
        "LeadTimeInBusinessDays",
        "TotalLineExtendedPrice",
        "Color",
        "ProductCategoryName",
        "ProductSubCategoryName",
    ]
    return joined.select(*[c for c in wanted if c in joined.columns])

"""Raw layer to store layer: typing and trimming, one projection per table.

Each store table keeps every raw row (exact repeats and re-exports included);
cleaning never filters. The projections are pure column expressions, so Spark
collapses them into the scan and later steps prune columns through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.casts import as_date, as_flag, as_int, conform_value
from salesmart.functions.text import clean_text
from salesmart.schemas import (
    PRODUCT_TEXT_COLUMNS,
    STORE_PRODUCTS,
    STORE_SALES_DETAIL,
    STORE_SALES_HEADER,
)


def _typed(df: DataFrame, name: str, target):
    """``name`` of ``df`` brought to ``target`` type, tolerant of an inferred source type."""
    return conform_value(F.col(name), df.schema[name].dataType, target).alias(name)


def _text(df: DataFrame, name: str):
    """Store text: outer spaces removed. A column a reader typed (e.g. as a number) is rendered as text first."""
    c = F.col(name)
    if df.schema[name].dataType.typeName() != "string":
        c = c.cast("string")
    return clean_text(c).alias(name)


def _flag(df: DataFrame, name: str):
    """Exact 'True' text gives true; a reader that already produced booleans keeps them, null as false."""
    if df.schema[name].dataType.typeName() == "boolean":
        return F.coalesce(F.col(name), F.lit(False)).alias(name)
    return as_flag(F.col(name)).alias(name)


def store_products(raw: DataFrame) -> DataFrame:
    """Type and trim the product master: eight trimmed text columns, one flag, typed numbers."""
    cols = []
    for field in STORE_PRODUCTS.fields:
        if field.name in PRODUCT_TEXT_COLUMNS:
            cols.append(_text(raw, field.name))
        elif field.name == "MakeFlag":
            cols.append(_flag(raw, field.name))
        else:
            cols.append(_typed(raw, field.name, field.dataType))
    return raw.select(*cols)


def store_sales_header(raw: DataFrame) -> DataFrame:
    """Type order headers: text dates to dates, the online flag to boolean, salesperson text to int."""
    def date_of(name):
        if raw.schema[name].dataType.typeName() == "string":
            return as_date(F.col(name)).alias(name)
        return F.col(name).try_cast("date").alias(name)

    def int_of(name):
        if raw.schema[name].dataType.typeName() == "string":
            return as_int(F.col(name)).alias(name)
        return F.col(name).try_cast("int").alias(name)

    return raw.select(
        _typed(raw, "SalesOrderID", STORE_SALES_HEADER["SalesOrderID"].dataType),
        date_of("OrderDate"),
        date_of("ShipDate"),
        _flag(raw, "OnlineOrderFlag"),
        _text(raw, "AccountNumber"),
        _typed(raw, "CustomerID", STORE_SALES_HEADER["CustomerID"].dataType),
        int_of("SalesPersonID"),
        _typed(raw, "Freight", STORE_SALES_HEADER["Freight"].dataType),
    )


def store_sales_detail(raw: DataFrame) -> DataFrame:
    """Type order lines: 64-bit ids, int quantity, decimal(19,4) money; values unchanged."""
    return raw.select(*[_typed(raw, f.name, f.dataType) for f in STORE_SALES_DETAIL.fields])


__all__ = ["store_products", "store_sales_detail", "store_sales_header"]

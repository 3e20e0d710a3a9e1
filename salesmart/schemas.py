"""Declared layouts of the three sales extracts and of the typed store layer.

The raw schemas are bound to delivered files by position, never by header
name, so the order of the fields below is part of the agreement with the
sender. Keys are 64-bit because order and line ids outgrow 32 bits at volume.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(19, 4)
WEIGHT = DecimalType(8, 2)

RAW_PRODUCTS = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("ProductDesc", StringType()),
        StructField("ProductNumber", StringType()),
        StructField("MakeFlag", StringType()),
        StructField("Color", StringType()),
        StructField("SafetyStockLevel", IntegerType()),
        StructField("ReorderPoint", IntegerType()),
        StructField("StandardCost", MONEY),
        StructField("ListPrice", MONEY),
        StructField("Size", StringType()),
        StructField("SizeUnitMeasureCode", StringType()),
        StructField("Weight", WEIGHT),
        StructField("WeightUnitMeasureCode", StringType()),
        StructField("ProductCategoryName", StringType()),
        StructField("ProductSubCategoryName", StringType()),
    ]
)

RAW_SALES_HEADER = StructType(
    [
        StructField("SalesOrderID", LongType()),
        StructField("OrderDate", StringType()),
        StructField("ShipDate", StringType()),
        StructField("OnlineOrderFlag", StringType()),
        StructField("AccountNumber", StringType()),
        StructField("CustomerID", LongType()),
        StructField("SalesPersonID", StringType()),
        StructField("Freight", MONEY),
    ]
)

RAW_SALES_DETAIL = StructType(
    [
        StructField("SalesOrderID", LongType()),
        StructField("SalesOrderDetailID", LongType()),
        StructField("OrderQty", IntegerType()),
        StructField("ProductID", LongType()),
        StructField("UnitPrice", MONEY),
        StructField("UnitPriceDiscount", MONEY),
    ]
)

STORE_PRODUCTS = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("ProductDesc", StringType()),
        StructField("ProductNumber", StringType()),
        StructField("MakeFlag", BooleanType()),
        StructField("Color", StringType()),
        StructField("SafetyStockLevel", IntegerType()),
        StructField("ReorderPoint", IntegerType()),
        StructField("StandardCost", MONEY),
        StructField("ListPrice", MONEY),
        StructField("Size", StringType()),
        StructField("SizeUnitMeasureCode", StringType()),
        StructField("Weight", WEIGHT),
        StructField("WeightUnitMeasureCode", StringType()),
        StructField("ProductCategoryName", StringType()),
        StructField("ProductSubCategoryName", StringType()),
    ]
)

STORE_SALES_HEADER = StructType(
    [
        StructField("SalesOrderID", LongType()),
        StructField("OrderDate", DateType()),
        StructField("ShipDate", DateType()),
        StructField("OnlineOrderFlag", BooleanType()),
        StructField("AccountNumber", StringType()),
        StructField("CustomerID", LongType()),
        StructField("SalesPersonID", IntegerType()),
        StructField("Freight", MONEY),
    ]
)

STORE_SALES_DETAIL = RAW_SALES_DETAIL

# Extract name -> (raw table name, store table name, declared schema, primary key).
EXTRACTS = {
    "products": ("raw_products", "store_products", RAW_PRODUCTS, "ProductID"),
    "sales_order_header": ("raw_sales_header", "store_sales_header", RAW_SALES_HEADER, "SalesOrderID"),
    "sales_order_detail": ("raw_sales_detail", "store_sales_detail", RAW_SALES_DETAIL, "SalesOrderDetailID"),
}

# Product text columns that lose their outer spaces in the store layer.
PRODUCT_TEXT_COLUMNS = (
    "ProductDesc",
    "ProductNumber",
    "Color",
    "Size",
    "SizeUnitMeasureCode",
    "WeightUnitMeasureCode",
    "ProductCategoryName",
    "ProductSubCategoryName",
)

# Text that marks a flag as set; the comparison is exact and case-sensitive.
FLAG_TRUE_TEXT = "True"

# Placeholder written where a product has no colour.
COLOR_PLACEHOLDER = "N/A"

# Category rules, tried in order, first match wins. Each rule is
# (category, exact subcategory names, substring that also matches or None).
CATEGORY_RULES = (
    ("Clothing", ("Gloves", "Shorts", "Socks", "Tights", "Vests"), None),
    ("Accessories", ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps"), None),
    ("Components", ("Wheels", "Saddles"), "Frames"),
)

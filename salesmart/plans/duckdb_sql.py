"""The reports restated as DuckDB SQL over the delivered tables, for checking the Spark plans.

Each constant is a complete query over views named products,
sales_order_header and sales_order_detail (and orders and lineitem for the
line-item day count). The typing rules of the store layer are written once
as CTE fragments and shared. Rounding of means works in integers, as in the
Spark plans, and dates are parsed by the same text rules.
"""

from __future__ import annotations

# Store-layer typing of the three extracts.
_STORE = r"""
store_products AS (
    SELECT ProductID,
           trim(ProductDesc, ' ') AS ProductDesc,
           trim(ProductNumber, ' ') AS ProductNumber,
           coalesce(MakeFlag = 'True', false) AS MakeFlag,
           trim(Color, ' ') AS Color,
           SafetyStockLevel, ReorderPoint, StandardCost, ListPrice,
           trim(Size, ' ') AS Size,
           trim(SizeUnitMeasureCode, ' ') AS SizeUnitMeasureCode,
           Weight,
           trim(WeightUnitMeasureCode, ' ') AS WeightUnitMeasureCode,
           trim(ProductCategoryName, ' ') AS ProductCategoryName,
           trim(ProductSubCategoryName, ' ') AS ProductSubCategoryName
    FROM products
),
header_text AS (
    SELECT *,
           regexp_replace(OrderDate, '^\s+|\s+$', '', 'g') AS od_t,
           regexp_replace(ShipDate, '^\s+|\s+$', '', 'g') AS sd_t,
           regexp_replace(SalesPersonID, '^\s+|\s+$', '', 'g') AS sp_t
    FROM sales_order_header
),
header_parts AS (
    SELECT *,
           regexp_extract(od_t, '(?s)^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([ T].*)?)?)?$', ['y', 'x1', 'm', 'x2', 'd']) AS od_p,
           regexp_full_match(od_t, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') AND od_t NOT LIKE '0000%' AS od_ok,
           regexp_extract(sd_t, '(?s)^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([ T].*)?)?)?$', ['y', 'x1', 'm', 'x2', 'd']) AS sd_p,
           regexp_full_match(sd_t, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') AND sd_t NOT LIKE '0000%' AS sd_ok
    FROM header_text
),
store_sales_header AS (
    SELECT SalesOrderID,
           CASE WHEN od_ok THEN try_cast(od_p.y || '-' || lpad(coalesce(nullif(od_p.m, ''), '1'), 2, '0') || '-'
                                         || lpad(coalesce(nullif(od_p.d, ''), '1'), 2, '0') AS DATE) END AS OrderDate,
           CASE WHEN sd_ok THEN try_cast(sd_p.y || '-' || lpad(coalesce(nullif(sd_p.m, ''), '1'), 2, '0') || '-'
                                         || lpad(coalesce(nullif(sd_p.d, ''), '1'), 2, '0') AS DATE) END AS ShipDate,
           coalesce(OnlineOrderFlag = 'True', false) AS OnlineOrderFlag,
           trim(AccountNumber, ' ') AS AccountNumber,
           CustomerID,
           CASE WHEN regexp_full_match(sp_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)')
                THEN try_cast(coalesce(nullif(regexp_extract(sp_t, '^([+-]?[0-9]+)', 1), ''), '0') AS INTEGER) END AS SalesPersonID,
           Freight,
           OrderDate AS OrderDate__raw,
           ShipDate AS ShipDate__raw,
           SalesPersonID AS SalesPersonID__raw
    FROM header_parts
),
store_sales_detail AS (
    SELECT SalesOrderID, SalesOrderDetailID, OrderQty, ProductID, UnitPrice, UnitPriceDiscount
    FROM sales_order_detail
)"""

# Weekdays from a fixed Monday (1970-01-05) to a date, as a column expression template.
_WEEKDAYS = (
    "(5 * CAST(floor(date_diff('day', DATE '1970-01-05', {d}) / 7) AS BIGINT)"
    " + least(((date_diff('day', DATE '1970-01-05', {d}) % 7) + 7) % 7, 5))"
)


def _exact(start: str, end: str) -> str:
    return f"CAST({_WEEKDAYS.format(d=end)} - {_WEEKDAYS.format(d=start)} AS BIGINT)"


def _compat(start: str, end: str) -> str:
    d = f"date_diff('day', {start}, {end})"
    return (
        f"CAST({d} - 2 * CAST(floor({d} / 7) AS BIGINT)"
        f" - CASE WHEN dayofweek({start}) = 0 THEN 1 ELSE 0 END"
        f" - CASE WHEN dayofweek({end}) = 6 THEN 1 ELSE 0 END AS BIGINT)"
    )


def _rounded_mean(total: str, n: str) -> str:
    return f"(sign({total}) * ((abs({total}) * 200 + {n}) // (2 * {n})) / 100.0)"


_CATEGORY = """CASE WHEN ProductCategoryName IS NULL OR trim(ProductCategoryName, ' ') = '' THEN
        CASE WHEN ProductSubCategoryName IN ('Gloves', 'Shorts', 'Socks', 'Tights', 'Vests') THEN 'Clothing'
             WHEN ProductSubCategoryName IN ('Locks', 'Lights', 'Headsets', 'Helmets', 'Pedals', 'Pumps') THEN 'Accessories'
             WHEN contains(ProductSubCategoryName, 'Frames') OR ProductSubCategoryName IN ('Wheels', 'Saddles') THEN 'Components'
             ELSE ProductCategoryName END
        ELSE ProductCategoryName END"""

_PUBLISH = f"""
publish_product AS (
    SELECT ProductID, ProductDesc, ProductNumber, MakeFlag, coalesce(Color, 'N/A') AS Color,
           SafetyStockLevel, ReorderPoint, StandardCost, ListPrice, Size, SizeUnitMeasureCode,
           Weight, WeightUnitMeasureCode, {_CATEGORY} AS ProductCategoryName, ProductSubCategoryName
    FROM store_products
),
publish_orders AS (
    SELECT d.SalesOrderID, d.SalesOrderDetailID, d.OrderQty, d.ProductID, d.UnitPrice, d.UnitPriceDiscount,
           h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.AccountNumber, h.CustomerID, h.SalesPersonID,
           h.Freight AS TotalOrderFreight,
           {_exact('h.OrderDate', 'h.ShipDate')} AS LeadTimeInBusinessDays,
           {_compat('h.OrderDate', 'h.ShipDate')} AS LeadTimeCompat,
           CAST(d.OrderQty * (d.UnitPrice - d.UnitPriceDiscount) AS DECIMAL(31, 4)) AS TotalLineExtendedPrice
    FROM store_sales_detail d JOIN store_sales_header h ON d.SalesOrderID = h.SalesOrderID
),
lines AS (
    SELECT o.*, p.Color, p.ProductCategoryName, p.ProductSubCategoryName
    FROM publish_orders o JOIN publish_product p ON o.ProductID = p.ProductID
),
revenue_by_color_year AS (
    SELECT CAST(year(OrderDate) AS INTEGER) AS Year, Color,
           CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue
    FROM lines WHERE Color <> 'N/A'
    GROUP BY 1, 2
)"""

_WITH = f"WITH {_STORE},{_PUBLISH}\n"


def _q(body: str) -> str:
    return _WITH + body


STORE_PRODUCTS = _q("SELECT * FROM store_products")

STORE_SALES_HEADER = _q(
    "SELECT SalesOrderID, OrderDate, ShipDate, OnlineOrderFlag, AccountNumber, CustomerID, SalesPersonID, Freight"
    " FROM store_sales_header"
)

STORE_SALES_DETAIL = _q("SELECT * FROM store_sales_detail")

PUBLISH_PRODUCT = _q("SELECT * FROM publish_product")

PUBLISH_ORDERS = _q("SELECT * EXCLUDE (LeadTimeCompat) FROM publish_orders")

PUBLISH_ORDERS_COMPAT = _q(
    "SELECT * EXCLUDE (SalesOrderID, LeadTimeInBusinessDays, TotalLineExtendedPrice, LeadTimeCompat),"
    " LeadTimeCompat AS LeadTimeInBusinessDays, TotalLineExtendedPrice FROM publish_orders"
)

TRIM_TEXT = _q("SELECT ProductID, trim(ProductDesc, ' ') AS ProductDesc, trim(Color, ' ') AS Color FROM products")

CAST_INTEGER = _q("SELECT SalesOrderID, SalesPersonID__raw AS SalesPersonID, SalesPersonID AS SalesPersonIDValue FROM store_sales_header")

CAST_DATE = _q(
    "SELECT SalesOrderID, OrderDate__raw AS OrderDate, ShipDate__raw AS ShipDate,"
    " OrderDate AS OrderDateValue, ShipDate AS ShipDateValue FROM store_sales_header"
)

PARSE_FLAG = _q(
    "SELECT SalesOrderID, OnlineOrderFlag, coalesce(OnlineOrderFlag = 'True', false) AS OnlineOrderFlagValue"
    " FROM sales_order_header"
)

FILL_MISSING_COLOR = _q("SELECT ProductID, coalesce(Color, 'N/A') AS Color FROM store_products")

BACKFILL_CATEGORY = _q(
    f"SELECT ProductID, ProductCategoryName, ProductSubCategoryName, {_CATEGORY} AS CategoryValue FROM store_products"
)

LINE_EXTENDED_PRICE = _q(
    "SELECT SalesOrderDetailID, CAST(OrderQty * (UnitPrice - UnitPriceDiscount) AS DECIMAL(31, 4))"
    " AS TotalLineExtendedPrice FROM store_sales_detail"
)

BUSINESS_DAYS_EXACT = _q(
    f"SELECT SalesOrderID, OrderDate, ShipDate, {_exact('OrderDate', 'ShipDate')} AS LeadTimeInBusinessDays"
    " FROM store_sales_header"
)

BUSINESS_DAYS_COMPAT = _q(
    f"SELECT SalesOrderID, OrderDate, ShipDate, {_compat('OrderDate', 'ShipDate')} AS LeadTimeInBusinessDays"
    " FROM store_sales_header"
)

BUSINESS_DAYS_EXACT_LINEITEM = f"""
SELECT l.l_orderkey, l.l_linenumber, CAST(o.o_orderdate AS DATE) AS OrderDate, CAST(l.l_shipdate AS DATE) AS ShipDate,
       {_exact('CAST(o.o_orderdate AS DATE)', 'CAST(l.l_shipdate AS DATE)')} AS business_days
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
"""

ORDER_YEAR = _q("SELECT SalesOrderID, OrderDate, CAST(year(OrderDate) AS INTEGER) AS Year FROM store_sales_header")

JOIN_DETAIL_HEADER = _q(
    "SELECT d.*, h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.AccountNumber, h.CustomerID, h.SalesPersonID, h.Freight"
    " FROM store_sales_detail d JOIN store_sales_header h ON d.SalesOrderID = h.SalesOrderID"
)

JOIN_ORDERS_PRODUCT = _q(
    "SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderDate, LeadTimeInBusinessDays, TotalLineExtendedPrice,"
    " Color, ProductCategoryName, ProductSubCategoryName FROM lines"
)

FILTER_KNOWN_COLOR = _q("SELECT * FROM publish_product WHERE Color <> 'N/A'")

FILTER_COMPLETE_ROWS = _q(
    "SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderDate, LeadTimeInBusinessDays, TotalLineExtendedPrice,"
    " Color, ProductCategoryName, ProductSubCategoryName FROM lines"
    " WHERE ProductCategoryName IS NOT NULL AND LeadTimeInBusinessDays IS NOT NULL"
)

REVENUE_BY_COLOR_YEAR = _q("SELECT * FROM revenue_by_color_year")

RANK_COLORS_IN_YEAR = _q(
    "SELECT Year, Color, TotalRevenue, CAST(row_number() OVER (PARTITION BY Year"
    " ORDER BY TotalRevenue DESC NULLS LAST, Color ASC) AS INTEGER) AS rank FROM revenue_by_color_year"
)

TOP_COLOR_PER_YEAR = _q(
    "SELECT Year, Color, CAST(round(TotalRevenue, 2) AS DECIMAL(37, 2)) AS TotalRevenue FROM ("
    " SELECT *, row_number() OVER (PARTITION BY Year ORDER BY TotalRevenue DESC NULLS LAST, Color ASC) AS rn"
    " FROM revenue_by_color_year) WHERE rn = 1 ORDER BY Year ASC NULLS FIRST"
)


def _lead_by(by: str, lead: str, source: str, count: str = "OrderCount") -> str:
    return _q(
        f"SELECT {by}, {_rounded_mean('sum(' + lead + ')', 'count(*)')} AS AvgLeadTimeInBusinessDays,"
        f" count(*) AS {count} FROM {source}"
        f" WHERE {by} IS NOT NULL AND {lead} IS NOT NULL GROUP BY {by}"
        " ORDER BY AvgLeadTimeInBusinessDays DESC, " + by + " ASC"
    )


AVG_LEAD_TIME_BY_CATEGORY = _lead_by("ProductCategoryName", "LeadTimeInBusinessDays", "lines")
AVG_LEAD_TIME_BY_CATEGORY_COMPAT = _lead_by("ProductCategoryName", "LeadTimeCompat", "lines")
LEAD_TIME_BY_SUBCATEGORY = _lead_by("ProductSubCategoryName", "LeadTimeInBusinessDays", "lines")

LEAD_TIME_BY_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year,"
    f" {_rounded_mean('sum(LeadTimeInBusinessDays)', 'count(*)')} AS AvgLeadTimeInBusinessDays,"
    " count(*) AS OrderCount FROM publish_orders WHERE LeadTimeInBusinessDays IS NOT NULL GROUP BY 1"
)

LEAD_TIME_BY_ONLINE_FLAG = _q(
    "SELECT OnlineOrderFlag, "
    f"{_rounded_mean('sum(lead)', 'count(*)')} AS AvgLeadTimeInBusinessDays, count(*) AS order_count FROM ("
    " SELECT DISTINCT SalesOrderID, OnlineOrderFlag, LeadTimeInBusinessDays AS lead FROM publish_orders"
    " WHERE LeadTimeInBusinessDays IS NOT NULL) GROUP BY 1"
)

REVENUE_BY_CATEGORY_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, ProductCategoryName,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue, count(*) AS line_count"
    " FROM lines GROUP BY 1, 2"
)

REVENUE_BY_YEAR_MONTH = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue, count(*) AS line_count,"
    " count(DISTINCT SalesOrderID) AS order_count FROM publish_orders GROUP BY 1, 2"
)

CUMULATIVE_REVENUE_BY_MONTH = _q(
    "SELECT Year, Month, MonthRevenue, CAST(sum(MonthRevenue) OVER (PARTITION BY Year ORDER BY Month"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 4)) AS YearToDateRevenue FROM ("
    " SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS MonthRevenue FROM publish_orders"
    " WHERE OrderDate IS NOT NULL GROUP BY 1, 2)"
)

REVENUE_BY_SALES_PERSON_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, SalesPersonID,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue,"
    " count(DISTINCT SalesOrderID) AS OrderCount FROM publish_orders GROUP BY 1, 2"
)

REVENUE_BY_COLOR = _q(
    "SELECT Color, TotalRevenue, CAST(row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, Color ASC) AS INTEGER)"
    " AS rank FROM (SELECT Color, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue"
    " FROM lines WHERE Color <> 'N/A' GROUP BY 1)"
)

COLOR_REVENUE_SHARE_BY_YEAR = _q(
    "SELECT Year, Color, TotalRevenue, CASE WHEN sum(TotalRevenue) OVER (PARTITION BY Year) <> 0"
    " THEN CAST(TotalRevenue AS DOUBLE) / CAST(sum(TotalRevenue) OVER (PARTITION BY Year) AS DOUBLE) END AS share"
    " FROM revenue_by_color_year"
)

COLOR_REVENUE_YOY = _q(
    "SELECT c.Year, c.Color, c.TotalRevenue, p.TotalRevenue AS PrevYearRevenue,"
    " CAST(c.TotalRevenue - p.TotalRevenue AS DECIMAL(38, 4)) AS change"
    " FROM revenue_by_color_year c LEFT JOIN revenue_by_color_year p"
    " ON p.Color = c.Color AND p.Year = c.Year - 1 WHERE c.Year IS NOT NULL"
)

TOP_CUSTOMERS_BY_REVENUE = _q(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, CustomerID ASC) AS INTEGER)"
    " AS rank, CustomerID, TotalRevenue, OrderCount FROM (SELECT CustomerID,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue, count(DISTINCT SalesOrderID) AS OrderCount"
    " FROM publish_orders WHERE CustomerID IS NOT NULL GROUP BY 1)) WHERE rank <= 100"
)

TOP_PRODUCTS_PER_YEAR = _q(
    "SELECT Year, rank, ProductID, TotalRevenue, line_count FROM (SELECT *, CAST(row_number() OVER (PARTITION BY Year"
    " ORDER BY TotalRevenue DESC NULLS LAST, ProductID ASC) AS INTEGER) AS rank FROM ("
    " SELECT CAST(year(OrderDate) AS INTEGER) AS Year, ProductID,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue, count(*) AS line_count"
    " FROM publish_orders WHERE ProductID IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"
)

ORDER_TOTALS = _q(
    "SELECT SalesOrderID, count(*) AS line_count, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS SubTotal,"
    " max(TotalOrderFreight) AS Freight,"
    " CAST(sum(TotalLineExtendedPrice) + max(TotalOrderFreight) AS DECIMAL(38, 4)) AS TotalDue"
    " FROM publish_orders GROUP BY 1"
)

FREIGHT_BY_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, count(*) AS order_count,"
    " CAST(sum(Freight) AS DECIMAL(29, 4)) AS TotalFreight FROM ("
    " SELECT DISTINCT SalesOrderID, OrderDate, Freight FROM store_sales_header) GROUP BY 1"
)

UNSHIPPED_ORDERS = _q(
    "SELECT h.SalesOrderID, h.OrderDate, count(d.SalesOrderDetailID) AS line_count,"
    " CAST(sum(d.OrderQty * (d.UnitPrice - d.UnitPriceDiscount)) AS DECIMAL(38, 4)) AS OpenAmount"
    " FROM (SELECT DISTINCT SalesOrderID, OrderDate FROM store_sales_header WHERE ShipDate__raw IS NULL) h"
    " LEFT JOIN store_sales_detail d ON d.SalesOrderID = h.SalesOrderID GROUP BY 1, 2"
)

PRODUCT_SALES_SUMMARY = _q(
    "SELECT ProductID, count(*) AS line_count, CAST(sum(OrderQty) AS BIGINT) AS units,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue,"
    " ProductID IN (SELECT ProductID FROM products) AS in_master"
    " FROM publish_orders WHERE ProductID IS NOT NULL GROUP BY 1"
)


def _pk(table: str, key: str) -> str:
    return (
        f"SELECT {key}, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions FROM ("
        f" SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key}"
        f" HAVING {key} IS NULL OR sum(n) >= 2"
    )


PRIMARY_KEY_AUDIT_PRODUCTS = _pk("products", "ProductID")
PRIMARY_KEY_AUDIT_HEADER = _pk("sales_order_header", "SalesOrderID")
PRIMARY_KEY_AUDIT_DETAIL = _pk("sales_order_detail", "SalesOrderDetailID")

FOREIGN_KEY_AUDIT_ORDER = (
    "SELECT SalesOrderID, count(*) AS line_count FROM sales_order_detail WHERE SalesOrderID IS NOT NULL"
    " AND SalesOrderID NOT IN (SELECT SalesOrderID FROM sales_order_header WHERE SalesOrderID IS NOT NULL)"
    " GROUP BY 1"
)

FOREIGN_KEY_AUDIT_PRODUCT = (
    "SELECT ProductID, count(*) AS line_count FROM sales_order_detail WHERE ProductID IS NOT NULL"
    " AND ProductID NOT IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL) GROUP BY 1"
)

ORDERS_WITHOUT_LINES = _q(
    "SELECT DISTINCT SalesOrderID, OrderDate, ShipDate, Freight FROM store_sales_header"
    " WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM sales_order_detail)"
)

CAST_FAILURE_REPORT = _q(
    "SELECT 'sales_order_header' AS table_name, column_name, raw_nulls, failed, converted FROM ("
    " SELECT 'OrderDate' AS column_name, count(*) FILTER (WHERE OrderDate__raw IS NULL) AS raw_nulls,"
    " count(*) FILTER (WHERE OrderDate__raw IS NOT NULL AND OrderDate IS NULL) AS failed,"
    " count(*) FILTER (WHERE OrderDate IS NOT NULL) AS converted FROM store_sales_header"
    " UNION ALL SELECT 'ShipDate', count(*) FILTER (WHERE ShipDate__raw IS NULL),"
    " count(*) FILTER (WHERE ShipDate__raw IS NOT NULL AND ShipDate IS NULL),"
    " count(*) FILTER (WHERE ShipDate IS NOT NULL) FROM store_sales_header"
    " UNION ALL SELECT 'SalesPersonID', count(*) FILTER (WHERE SalesPersonID__raw IS NULL),"
    " count(*) FILTER (WHERE SalesPersonID__raw IS NOT NULL AND SalesPersonID IS NULL),"
    " count(*) FILTER (WHERE SalesPersonID IS NOT NULL) FROM store_sales_header)"
)

HEADER_VALIDATION_QUARANTINE = _q(
    "SELECT SalesOrderID, OrderDate__raw AS OrderDate, ShipDate__raw AS ShipDate,"
    " CASE WHEN OrderDate IS NULL THEN 'bad_order_date' ELSE 'bad_ship_date' END AS reason"
    " FROM store_sales_header WHERE OrderDate IS NULL OR (ShipDate__raw IS NOT NULL AND ShipDate IS NULL)"
)

CATEGORY_BACKFILL_SUMMARY = _q(
    f"SELECT ProductCategoryName AS stored_category, ProductSubCategoryName, {_CATEGORY} AS ProductCategoryName,"
    " count(*) AS product_rows FROM store_products"
    " WHERE ProductCategoryName IS NULL OR ProductCategoryName = '' GROUP BY 1, 2, 3"
)

NEGATIVE_LEAD_TIME_ORDERS = _q(
    "SELECT DISTINCT SalesOrderID, OrderDate, ShipDate, CAST(date_diff('day', ShipDate, OrderDate) AS INTEGER)"
    f" AS days_early, {_exact('OrderDate', 'ShipDate')} AS LeadTimeInBusinessDays FROM store_sales_header"
    " WHERE OrderDate IS NOT NULL AND ShipDate IS NOT NULL AND ShipDate < OrderDate"
)

PREVIEW_PUBLISH_ORDERS = _q(
    "SELECT * EXCLUDE (LeadTimeCompat) FROM publish_orders ORDER BY SalesOrderDetailID LIMIT 5"
)

RAW_LAYER_LOAD = (
    "SELECT 'raw_products' AS table_name, count(*) AS row_count, 15 AS column_count FROM products"
    " UNION ALL SELECT 'raw_sales_header', count(*), 8 FROM sales_order_header"
    " UNION ALL SELECT 'raw_sales_detail', count(*), 6 FROM sales_order_detail"
)

LAYER_TABLES = _q(
    "SELECT 'store_products' AS table_name, count(*) AS row_count FROM store_products"
    " UNION ALL SELECT 'store_sales_header', count(*) FROM store_sales_header"
    " UNION ALL SELECT 'store_sales_detail', count(*) FROM store_sales_detail"
    " UNION ALL SELECT 'publish_product', count(*) FROM publish_product"
    " UNION ALL SELECT 'publish_orders', count(*) FROM publish_orders"
)


def _key_stats(table: str, key: str, orphans: str = "0") -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, CAST(sum(n) AS BIGINT) AS row_count,"
        f" count(*) FILTER (WHERE {key} IS NOT NULL AND n > 1) AS duplicate_keys,"
        f" CAST(coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_keys,"
        f" CAST({orphans} AS BIGINT) AS orphan_rows"
        f" FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"
    )


STORE_LAYER_BUILD = _q(
    _key_stats("store_products", "ProductID")
    + " UNION ALL "
    + _key_stats("store_sales_header", "SalesOrderID")
    + " UNION ALL "
    + _key_stats(
        "store_sales_detail",
        "SalesOrderDetailID",
        "(SELECT count(*) FROM store_sales_detail d WHERE"
        " (d.SalesOrderID IS NOT NULL AND d.SalesOrderID NOT IN (SELECT SalesOrderID FROM store_sales_header"
        " WHERE SalesOrderID IS NOT NULL))"
        " OR (d.ProductID IS NOT NULL AND d.ProductID NOT IN (SELECT ProductID FROM store_products"
        " WHERE ProductID IS NOT NULL)))",
    )
)

# Exact inputs of the approximate reports, for checking their error bounds.
EXACT_DISTINCT_CUSTOMERS_BY_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, count(DISTINCT CustomerID) AS Customers, count(*) AS line_count"
    " FROM publish_orders WHERE CustomerID IS NOT NULL GROUP BY 1"
)

EXACT_LEAD_TIMES_BY_CATEGORY = _q(
    "SELECT ProductCategoryName, LeadTimeInBusinessDays FROM lines"
    " WHERE ProductCategoryName IS NOT NULL AND LeadTimeInBusinessDays IS NOT NULL"
)

PRODUCT_VERSION_CONFLICTS = (
    "SELECT ProductID, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions,"
    " count(DISTINCT ListPrice) AS distinct_list_prices, count(DISTINCT trim(Color, ' ')) + max(CAST(Color IS NULL AS INTEGER)) AS distinct_colors,"
    " min(ListPrice) AS min_list_price, max(ListPrice) AS max_list_price"
    " FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL) GROUP BY ProductID HAVING count(*) > 1"
)

DISCOUNT_ABOVE_PRICE_LINES = (
    "SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderQty, UnitPrice, UnitPriceDiscount,"
    " CAST(OrderQty * (UnitPrice - UnitPriceDiscount) AS DECIMAL(31, 4)) AS TotalLineExtendedPrice"
    " FROM sales_order_detail WHERE UnitPriceDiscount > UnitPrice"
)

RETURNS_BY_YEAR = _q(
    "SELECT CAST(year(OrderDate) AS INTEGER) AS Year, ProductID, count(*) AS return_lines,"
    " CAST(-sum(OrderQty) AS BIGINT) AS returned_units,"
    " CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS ReturnedValue"
    " FROM publish_orders WHERE OrderQty < 0 GROUP BY 1, 2"
)

ACCOUNT_CONCENTRATION = _q(
    "SELECT a.AccountNumber, a.order_count, r.TotalRevenue,"
    " CAST(a.order_count AS DOUBLE) / (SELECT count(DISTINCT SalesOrderID) FROM store_sales_header) AS order_share"
    " FROM (SELECT AccountNumber, count(*) AS order_count FROM"
    " (SELECT DISTINCT SalesOrderID, AccountNumber FROM store_sales_header) GROUP BY 1) a"
    " LEFT JOIN (SELECT AccountNumber, CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue"
    " FROM publish_orders GROUP BY 1) r ON a.AccountNumber IS NOT DISTINCT FROM r.AccountNumber"
)

LAYER_VIEWS = _q(
    "SELECT 'raw_products' AS view_name, count(*) AS row_count FROM products"
    " UNION ALL SELECT 'raw_sales_header', count(*) FROM sales_order_header"
    " UNION ALL SELECT 'raw_sales_detail', count(*) FROM sales_order_detail"
    " UNION ALL SELECT 'store_products', count(*) FROM store_products"
    " UNION ALL SELECT 'store_sales_header', count(*) FROM store_sales_header"
    " UNION ALL SELECT 'store_sales_detail', count(*) FROM store_sales_detail"
    " UNION ALL SELECT 'publish_product', count(*) FROM publish_product"
    " UNION ALL SELECT 'publish_orders', count(*) FROM publish_orders"
)

REVENUE_RECONCILIATION = _q("""
SELECT stage, stage_name, row_count, amount, row_count - lag(row_count) OVER (ORDER BY stage) AS row_change,
       CAST(amount - lag(amount) OVER (ORDER BY stage) AS DECIMAL(38, 4)) AS amount_change
FROM (
    SELECT stage, stage_name, count(line) AS row_count, CAST(coalesce(sum(price), 0) AS DECIMAL(38, 4)) AS amount
    FROM (VALUES (1, 'distinct_lines'), (2, 'delivered_lines'), (3, 'with_header'), (4, 'published'),
                 (5, 'with_product'), (6, 'joined_product'), (7, 'known_color')) s(stage, stage_name)
    LEFT JOIN (
        SELECT 1 AS nth, SalesOrderDetailID AS line, any_value(OrderQty * (UnitPrice - UnitPriceDiscount)) AS price
        FROM store_sales_detail GROUP BY SalesOrderDetailID
        UNION ALL SELECT 2, SalesOrderDetailID, OrderQty * (UnitPrice - UnitPriceDiscount) FROM store_sales_detail
        UNION ALL SELECT 3, SalesOrderDetailID, OrderQty * (UnitPrice - UnitPriceDiscount) FROM store_sales_detail
                  WHERE SalesOrderID IN (SELECT SalesOrderID FROM store_sales_header)
        UNION ALL SELECT 4, SalesOrderDetailID, TotalLineExtendedPrice FROM publish_orders
        UNION ALL SELECT 5, SalesOrderDetailID, TotalLineExtendedPrice FROM publish_orders
                  WHERE ProductID IN (SELECT ProductID FROM store_products)
        UNION ALL SELECT 6, SalesOrderDetailID, TotalLineExtendedPrice FROM lines
        UNION ALL SELECT 7, SalesOrderDetailID, TotalLineExtendedPrice FROM lines WHERE Color <> 'N/A'
    ) ON nth = stage
    GROUP BY 1, 2
)""")

FREQUENTLY_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT DISTINCT SalesOrderID, ProductID FROM sales_order_detail
    WHERE OrderQty > 0 AND ProductID IN (SELECT ProductID FROM products)
),
orders AS (SELECT ProductID, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.ProductID, b.ProductID AS CompanionProductID, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID <> b.ProductID GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY shared_orders DESC, CompanionProductID) AS INTEGER) AS rank FROM pairs
)
SELECT r.ProductID, rank, CompanionProductID, shared_orders,
       shared_orders * (SELECT count(DISTINCT SalesOrderID) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM ranked r JOIN orders a ON a.ProductID = r.ProductID JOIN orders b ON b.ProductID = CompanionProductID
WHERE rank <= 10"""

CUSTOMER_COHORT_RETENTION = _q("""
, bought AS (
    SELECT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
           CAST(date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID)) AS DATE) AS cohort_month
    FROM publish_orders WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM bought GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT CustomerID) AS customers, cohort_size, count(DISTINCT CustomerID) / cohort_size AS retention
FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size""")

DAILY_ORDER_BACKLOG = _q("""
, dated AS (
    SELECT DISTINCT SalesOrderID, OrderDate, ShipDate FROM store_sales_header
    WHERE OrderDate IS NOT NULL AND (ShipDate IS NOT NULL OR ShipDate__raw IS NULL)
),
days AS (SELECT CAST(unnest(generate_series(min(OrderDate), max(OrderDate), INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT day, count(*) FILTER (OrderDate = day) AS placed, count(*) FILTER (ShipDate = day) AS shipped,
       count(*) FILTER (OrderDate <= day AND (ShipDate > day OR ShipDate IS NULL)) AS waiting
FROM days, dated GROUP BY day""")

FREIGHT_ALLOCATION = _q("""
, weighed AS (
    SELECT DISTINCT SalesOrderID, SalesOrderDetailID, TotalOrderFreight, CAST(abs(TotalOrderFreight) * 10000 AS HUGEINT) AS steps,
           CAST(greatest(coalesce(TotalLineExtendedPrice, 0), 0) * 10000 AS HUGEINT) AS price
    FROM publish_orders
),
shares AS (
    SELECT *, CASE WHEN sum(price) OVER o > 0 THEN price ELSE 1 END AS weight FROM weighed WINDOW o AS (PARTITION BY SalesOrderID)
),
cut AS (
    SELECT *, steps * weight // CAST(sum(weight) OVER o AS HUGEINT) AS share, steps * weight % CAST(sum(weight) OVER o AS HUGEINT) AS lost
    FROM shares WINDOW o AS (PARTITION BY SalesOrderID)
)
SELECT SalesOrderID, SalesOrderDetailID, TotalOrderFreight,
       CAST(CASE WHEN TotalOrderFreight < 0 THEN -1 ELSE 1 END * CAST(share + CAST(row_number() OVER (PARTITION BY SalesOrderID ORDER BY lost DESC, SalesOrderDetailID)
            <= steps - sum(share) OVER (PARTITION BY SalesOrderID) AS INTEGER) AS DECIMAL(19, 0)) * 0.0001 AS DECIMAL(19, 4)) AS AllocatedFreight
FROM cut""")

PRICE_OUTLIERS = """
WITH lines AS (
    SELECT DISTINCT SalesOrderDetailID, ProductID, CAST(UnitPrice - UnitPriceDiscount AS DECIMAL(20, 4)) AS net_price FROM sales_order_detail
    WHERE UnitPrice IS NOT NULL AND UnitPriceDiscount IS NOT NULL AND ProductID IN (SELECT ProductID FROM products)
),
usual AS (SELECT ProductID, quantile_disc(net_price, 0.5) AS usual_price FROM lines GROUP BY 1)
SELECT SalesOrderDetailID, ProductID, net_price, usual_price FROM lines JOIN usual USING (ProductID)
WHERE CASE WHEN usual_price > 0 THEN net_price * 2 < usual_price OR net_price > usual_price * 2 ELSE net_price <> usual_price END"""

AUDIT_SAMPLE_BY_VALUE = """
WITH lines AS (
    SELECT DISTINCT SalesOrderDetailID, CAST(OrderQty * (UnitPrice - UnitPriceDiscount) * 10000 AS HUGEINT) AS steps FROM sales_order_detail
    WHERE OrderQty * (UnitPrice - UnitPriceDiscount) > 0
),
laid AS (SELECT *, CAST(sum(steps) OVER (ORDER BY SalesOrderDetailID) - steps AS HUGEINT) AS before FROM lines),
plan AS (SELECT (CAST(sum(steps) AS HUGEINT) + 999) // 1000 AS interval_steps FROM lines),
draws AS (SELECT interval_steps, interval_steps * 618 // 1000 + k * interval_steps AS place FROM plan, range(1001) t(k))
SELECT SalesOrderDetailID, CAST(steps * 0.0001 AS DECIMAL(31, 4)) AS amount, CAST(before * 0.0001 AS DECIMAL(38, 4)) AS amount_before,
       CAST(interval_steps * 0.0001 AS DECIMAL(38, 4)) AS sampling_interval, count(*) AS hits
FROM laid JOIN draws ON place >= before AND place < before + steps GROUP BY ALL"""

REVENUE_ROLLUP = _q("""
, dated AS (SELECT *, CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month FROM lines)
SELECT CASE WHEN grouping(Year) = 1 THEN 'all' WHEN grouping(Month) = 1 THEN 'year' ELSE 'month' END AS time_level,
       CASE WHEN grouping(ProductCategoryName) = 1 THEN 'all' WHEN grouping(ProductSubCategoryName) = 1 THEN 'category' ELSE 'subcategory' END AS product_level,
       Year, Month, ProductCategoryName, ProductSubCategoryName,
       CAST(sum(TotalLineExtendedPrice) AS DECIMAL(38, 4)) AS TotalRevenue, count(*) AS line_count, count(DISTINCT SalesOrderID) AS order_count
FROM dated GROUP BY ROLLUP (Year, Month), ROLLUP (ProductCategoryName, ProductSubCategoryName)""")

"""CSV reading with declared and inferred schemas, and a CSV delivery against the Parquet one.

The CSV text below is made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators import conform
from salesmart.plans import queries as q
from salesmart.plans.mart import SalesMart
from salesmart.schemas import RAW_SALES_HEADER, STORE_PRODUCTS, STORE_SALES_DETAIL, STORE_SALES_HEADER
from salesmart.sources.extracts import has_line_breaks, read_csv, write_csv
from salesmart.operators.reports import revenue_by_year, top_color_per_year
from tests.conftest import delivery

HEADER_CSV = (
    "OrderKey,Ordered,Shipped,Online,Account,Customer,Person,FreightCharge\n"
    "1,2024-01-02,2024-01-05,True, AC-1 ,10,279.0,1.5\n"
    "2,,  ,true,AC-2,x,,2.25\n"
    '3,"",2024-02-30,FALSE,AC-3,12,7,abc\n'
)


def test_declared_schema_binds_by_position_and_nulls_bad_fields(spark, tmp_path):
    path = tmp_path / "header.csv"
    path.write_text(HEADER_CSV)
    df = read_csv(spark, str(path), RAW_SALES_HEADER)
    assert df.columns == RAW_SALES_HEADER.fieldNames()
    rows = {r.SalesOrderID: r for r in df.collect()}
    assert len(rows) == 3
    assert rows[1].AccountNumber == " AC-1 " and rows[1].SalesPersonID == "279.0"
    assert rows[2].OrderDate is None and rows[2].ShipDate == "  " and rows[2].CustomerID is None
    assert rows[3].OrderDate is None and rows[3].Freight is None and rows[3].CustomerID == 12


def test_inferred_schema_types_and_store_typing_of_it(spark, tmp_path):
    path = tmp_path / "header.csv"
    path.write_text("SalesOrderID,OrderDate,ShipDate,OnlineOrderFlag,AccountNumber,CustomerID,SalesPersonID,Freight\n"
                    "1,2024-01-02,2024-01-05,True,AC-1,10,279,1.5\n"
                    "2,2024-01-03,,false,AC-2,11,,2.25\n")
    inferred = read_csv(spark, str(path))
    assert inferred.schema["OnlineOrderFlag"].dataType.typeName() == "boolean"
    typed = conform.store_sales_header(inferred)
    rows = {r.SalesOrderID: r for r in typed.collect()}
    assert typed.schema["SalesOrderID"].dataType.typeName() == "long"
    assert rows[1].OnlineOrderFlag is True and rows[2].OnlineOrderFlag is False
    assert str(rows[1].OrderDate) == "2024-01-02" and rows[2].ShipDate is None
    assert rows[1].SalesPersonID == 279


def test_csv_delivery_answers_like_parquet(spark, tmp_path):
    source = delivery("sf0.001")
    for name in ("products", "sales_order_header", "sales_order_detail"):
        write_csv(spark.read.parquet(f"{source}/{name}.parquet"), str(tmp_path / f"{name}.csv"))
    mart = SalesMart(spark, str(tmp_path), fmt="csv")
    from_csv = top_color_per_year(revenue_by_year(mart.lines_with_product(), "Color")).collect()
    assert from_csv == q.top_color_per_year(spark, source).collect()
    assert mart.store_sales_header.where(F.col("OrderDate").isNotNull()).count() == (
        q.store_sales_header(spark, source).where(F.col("OrderDate").isNotNull()).count()
    )


def test_inferred_csv_delivery_reaches_the_store_schema(spark, tmp_path):
    source = delivery("sf0.001")
    for name in ("products", "sales_order_header", "sales_order_detail"):
        write_csv(spark.read.parquet(f"{source}/{name}.parquet"), str(tmp_path / f"{name}.csv"))
    mart = SalesMart(spark, str(tmp_path), fmt="csv", infer=True)
    assert mart.store_products.schema.simpleString() == STORE_PRODUCTS.simpleString()
    assert mart.store_sales_header.schema.simpleString() == STORE_SALES_HEADER.simpleString()
    assert mart.store_sales_detail.schema.simpleString() == STORE_SALES_DETAIL.simpleString()
    answer = top_color_per_year(revenue_by_year(mart.lines_with_product(), "Color")).collect()
    assert answer == q.top_color_per_year(spark, source).collect()


def test_csv_keeps_rows_with_line_breaks_quotes_and_commas(spark, tmp_path):
    rows = [(1, 'a\nb, "c"'), (2, 'x\\"y"'), (3, " , "), (4, None)]
    write_csv(spark.createDataFrame(rows, "n long, t string"), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), spark.createDataFrame(rows, "n long, t string").schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_line_breaks_in_text_are_noticed(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    plain.write_text('a,b\n1,"say ""x"" twice"\n2,y\n')
    broken.write_text('a,b\n1,"first\nsecond"\n2,y\n')
    assert not has_line_breaks(spark, str(plain)) and has_line_breaks(spark, str(broken))
    assert [r.b for r in read_csv(spark, str(plain)).collect()] == ['say "x" twice', "y"]
    assert [r.b for r in read_csv(spark, str(broken)).collect()] == ["first\nsecond", "y"]

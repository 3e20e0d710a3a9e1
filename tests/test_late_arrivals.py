"""Late deliveries against a row-by-row running maximum in delivery order."""

from __future__ import annotations

import duckdb
import pytest

from salesmart.operators.audit import late_arrivals
from salesmart.plans import queries as q
from tests.conftest import delivery


def _row_by_row(path: str, key: str) -> list[tuple]:
    sql = f"""
        SELECT file_row_number, {key} FROM (
            SELECT file_row_number, {key},
                   max({key}) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
            FROM read_parquet('{path}', file_row_number = true))
        WHERE {key} < before
    """
    return sorted(duckdb.sql(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_lines_and_orders_match_a_row_by_row_scan(spark, folder):
    data_dir = delivery(folder)
    lines = sorted((r.delivery_row, r.SalesOrderDetailID) for r in q.late_arriving_lines(spark, data_dir).collect())
    assert lines == _row_by_row(f"{data_dir}/sales_order_detail.parquet", "SalesOrderDetailID")
    orders = sorted((r.delivery_row, r.SalesOrderID) for r in q.late_arriving_orders(spark, data_dir).collect())
    assert orders == _row_by_row(f"{data_dir}/sales_order_header.parquet", "SalesOrderID")


def test_chunks_carry_the_maximum_across_chunk_and_file_borders(spark):
    # Made-up delivery positions: two files, chunks of three rows.
    rows = [("a", 0, 5), ("a", 1, 7), ("a", 2, 6), ("a", 3, 8), ("a", 4, 1), ("a", 5, 9), ("a", 6, 9),
            ("b", 0, 2), ("b", 1, 10), ("b", 2, 3)]
    df = spark.createDataFrame(rows, "delivery_file string, delivery_row long, k long")
    got = sorted((r.delivery_file, r.delivery_row, r.k, r.newest_k_before) for r in late_arrivals(df, "k", 3).collect())
    assert got == [("a", 2, 6, 7), ("a", 4, 1, 8), ("b", 0, 2, 9), ("b", 2, 3, 10)]

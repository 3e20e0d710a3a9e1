"""Row comparison between Spark results and DuckDB results."""

from __future__ import annotations

from collections import Counter
import duckdb

TABLES = ("products", "sales_order_header", "sales_order_detail", "orders", "lineitem")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def canon(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def canon_rows(rows) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = canon_rows(actual), canon_rows(expected)
    if ordered:
        assert a == e
        return
    missing = Counter(e) - Counter(a)
    extra = Counter(a) - Counter(e)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), places)
    return value


def rows_of(df: DataFrame, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def duck_rows(root: str, sql: str, places: int = 6) -> Counter:
    con = duck_connection(root)
    try:
        return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df: DataFrame, root: str, sql: str, places: int = 6) -> None:
    got = rows_of(df, places)
    want = duck_rows(root, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )

"""Keyed tables: integer re-keying, overlay (upsert), lookup and primes.

These are table forms of map operations: filter a map by key, ``putAll`` one map
onto another, keep the entries of wanted keys, and sum distinct primes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_prime, parse_int64


def integer_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Re-key by the 64-bit integer value of a text key; unreadable keys are dropped."""
    return df.withColumn(key, parse_int64(F.col(key).cast("string"))).filter(F.col(key).isNotNull())


def filter_keys(df: DataFrame, key: str = "key", below: int = 3) -> DataFrame:
    """Integer keys under ``below``; several texts reading as one integer all stay."""
    return integer_keys(df, key).filter(F.col(key) < below)


def overlay(base: DataFrame, updates: DataFrame, key: str = "key") -> DataFrame:
    """Every update row plus every base row whose key has no update (the update wins).

    Written as an anti-join and a union, so no full outer join or per-key
    arbitration is needed; Spark broadcasts the update keys when their size
    estimate is under the broadcast threshold.
    """
    kept = base.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*base.columns))


def lookup(table: DataFrame, wanted: DataFrame, key: str = "key") -> DataFrame:
    """Rows of ``table`` whose key is wanted, each once however often it is wanted."""
    keys = wanted.select(key).filter(F.col(key).isNotNull())
    return table.join(keys, key, "left_semi")


def prime_rows(df: DataFrame, col: str = "n", value_col: str = "n_value") -> DataFrame:
    """Rows whose text is an integer that is prime: ``col, value_col``.

    Primality is tested once per distinct value, then the prime values are
    semi-joined back, so heavily repeated numbers cost one test each.
    """
    rows = df.select(col, parse_int64(F.col(col)).alias(value_col)).filter(F.col(value_col).isNotNull())
    primes = rows.select(value_col).distinct().filter(is_prime(F.col(value_col)))
    return rows.join(primes, value_col, "left_semi").select(col, value_col)


def distinct_sum(df: DataFrame, col: str, alias: str = "total") -> DataFrame:
    """Sum of the distinct values of ``col``; 0 for empty input."""
    return df.agg(F.coalesce(F.sum_distinct(F.col(col)), F.lit(0)).cast("bigint").alias(alias))


def distinct_prime_sum(df: DataFrame, col: str = "n") -> DataFrame:
    values = df.select(parse_int64(F.col(col)).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    return distinct_sum(values.filter(is_prime(F.col("_v"))), "_v")

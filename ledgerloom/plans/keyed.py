"""Keyed-table jobs over ``kv_base``, ``kv_updates``, ``kv_wanted`` and ``number_lines``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import keyed as kd
from ledgerloom.plans import common
from ledgerloom.sources import read_table, write_table
from ledgerloom.sources.store import rename

BOUND = 3


def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_base").select("key", "value")


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_updates").select("key", "value")


def _wanted(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_wanted").select("key")


def keyed_filter_below(spark: SparkSession, root: str, below: int = BOUND) -> DataFrame:
    return kd.filter_keys(_base(spark, root), "key", below)


def keyed_overlay(spark: SparkSession, root: str) -> DataFrame:
    """The base table overlaid with the updates, stored beside the input tables rather than over them."""
    return common.kept(kd.overlay(kd.integer_keys(_base(spark, root)), _updates(spark, root)), "overlay", root)


def write_overlay(spark: SparkSession, base_path: str, updates: DataFrame) -> str:
    """Overlay ``updates`` on the table at ``base_path`` and put the result in its place.

    The new table is written beside the old one and then swapped in, so the base can be read until
    the end. The old table stays under the returned path.
    """
    base = spark.read.parquet(base_path).select("key", "value")
    mark = uuid.uuid4().hex
    new, old = f"{base_path.rstrip('/')}.new-{mark}", f"{base_path.rstrip('/')}.old-{mark}"
    write_table(kd.overlay(kd.integer_keys(base), updates), new)
    rename(spark, base_path, old)
    rename(spark, new, base_path)
    spark.catalog.refreshByPath(base_path)
    return old


def keyed_lookup(spark: SparkSession, root: str) -> DataFrame:
    return kd.lookup(_updates(spark, root), _wanted(spark, root))


def keyed_overlay_lookup(spark: SparkSession, root: str, below: int = BOUND) -> DataFrame:
    filtered = kd.filter_keys(_base(spark, root), "key", below)
    return kd.lookup(kd.overlay(filtered, _updates(spark, root)), _wanted(spark, root))


def prime_numbers(spark: SparkSession, root: str) -> DataFrame:
    return kd.prime_rows(read_table(spark, root, "number_lines"), "n")


def distinct_prime_sum(spark: SparkSession, root: str) -> DataFrame:
    return kd.distinct_prime_sum(read_table(spark, root, "number_lines"), "n")

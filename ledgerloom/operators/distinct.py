"""Distinct counts per group through 64-bit fingerprints.

Each value is reduced to a 64-bit hash, duplicates are removed per (group,
fingerprint) with map-side de-duplication, and the fingerprints left are counted
per group. Only 8-byte fingerprints cross the shuffle, never the values, and a
hot group is de-duplicated within each task before it is shuffled. The count is
low only when two distinct values of one group share a fingerprint, which for n
values has probability about n² / 2⁶⁵. Unlike a HyperLogLog sketch it does not
lose small groups' values to register collisions, so it stays within a relative
bound for groups of every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, groups: Sequence[str], values: Sequence[str], alias: str) -> DataFrame:
    """Per group, the number of distinct fingerprints of ``values``."""
    fingerprint = F.xxhash64(*[F.col(v) for v in values]).alias("_fp")
    pairs = df.select(*groups, fingerprint).distinct()
    return pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias(alias))

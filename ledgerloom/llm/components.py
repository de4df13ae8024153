"""Connected components of a link table, found by star contraction.

Each round hangs the larger neighbours of every node onto its smallest neighbour and
then the node itself onto that, until every node hangs on the smallest of its component. Rounds grow with the logarithm of the
component size, and each is two joins that Spark may split when a node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node that has a link to another one.

    ``links`` has the long columns ``a`` and ``b``. Direction, repeats and links of a node to itself do not
    matter; links with a null end are ignored. ``root`` is the smallest node of the component.
    """
    links = staged(_tidy(links), "component-links")
    before = None
    while True:
        links = staged(_small_star(_large_star(links)), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        before = now


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end in ``a``."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    hung = links.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _tidy(hung.unionByName(least.select(F.col("least").alias("a"), "b")))

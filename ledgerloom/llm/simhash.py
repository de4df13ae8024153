"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

Distinct fingerprints are sharded by the bits that two close ones must share. In each
shard a BK-tree, whose children are keyed by their Hamming distance to the parent, finds
the neighbours by following only edges within the radius. Where very many fingerprints share those
bits, they are sharded again by more of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import smallest_reachable
from ledgerloom.llm.staging import staged

BITS = 64
SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of whole texts as a long: a bit is set if over half the shingles' hashes set it.

    A-Z are lower-cased; words lie between white space; shingles are runs of words joined by
    one blank, repeats included. A shorter text is one shingle. A null text or one without words gives 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())
        values = np.fromiter((_simhash(t.as_py(), shingle_words) for t in lowered), np.uint64, len(lowered))
        return pa.array(values.view(np.int64))

    return fingerprint(text)


def _simhash(text: bytes, width: int) -> int:
    words = text.split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.dtype("<u8"), n).view(np.uint8).reshape(n, 8)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


class BKTree:
    """A metric tree over integers under Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value, {}
            return
        at = self.root
        while distance := (at[0] ^ value).bit_count():
            child = at[1].get(distance)
            if child is None:
                at[1][distance] = value, {}
                return
            at = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All stored integers at most ``radius`` bits away."""
        waiting = [self.root] if self.root else []
        while waiting:
            stored, children = waiting.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield stored
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all close values of a shard, at most one fewer than there are values."""
    tree, parent = BKTree(), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                parent[a] = b
                yield value, near
        tree.add(value)


def _sharded(values: DataFrame, blocks: int, agreed: int) -> DataFrame:
    """``fingerprint``, its shards (``table``, ``bits``) that have other values too, and the ``count`` of each.

    The bits are cut into ``blocks``, and a shard holds the values that agree in ``agreed`` of them.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    shards = []
    for n, chosen in enumerate(combinations(range(blocks), agreed)):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        kept = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))
        shards.append(F.struct(F.lit(n).alias("table"), kept.alias("bits")))
    spread = values.select("fingerprint", F.explode(F.array(*shards)).alias("shard")).select("fingerprint", "shard.*")
    return spread.join(spread.groupBy("table", "bits").count().where("count > 1"), ["table", "bits"])


def close_fingerprints(fingerprints: DataFrame, radius: int = 2, tree_size: int = 2_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits.

    Every two such values are connected through links, though not each by one of its own. The 64
    bits are cut into ``radius + 2`` blocks; close values agree in at least two of them, which name
    their shards. Values in shards over ``tree_size`` are sharded again by eight blocks, of which close ones share all
    but ``radius``; with a radius of 2, 16 bits are left in which the values of such a shard can differ. Nulls are ignored.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the radius must be 0, 1 or 2")
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    shared = staged(_sharded(distinct, radius + 2, 2), "simhash-shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = ([v % (1 << BITS) for v in values] for values in batch.column(0).to_pylist())
            links = [link for values in shards for link in _shard_links(values, radius)]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    crowded = shared.where(F.col("count") > tree_size).select("fingerprint").distinct()
    shards = shared.where(F.col("count") <= tree_size).unionByName(_sharded(crowded, 8, 8 - radius).withColumn("table", F.col("table") + 100))
    values = shards.groupBy("table", "bits").agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
    return values.select("values").mapInArrow(search, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    ``component_id`` is the smallest id among the documents reachable over links between
    fingerprints at most ``radius`` bits apart. Texts without words share the fingerprint 0 and are
    linked like any other. Rows with a null id are kept; a group without any id has a null one.
    Repeated rows come back repeated, other columns are ignored, and an empty table gives no rows.
    """
    prints = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text", shingle_words).alias("fingerprint")), "simhash")
    roots = smallest_reachable(close_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = staged(rooted, "simhash-roots")
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, columns unchanged.

    Rows that repeat that id stay with it. Rows with a null id are near duplicates of none and stay.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__other")).distinct()
    return docs.join(others, docs["doc_id"] == others["__other"], "left_anti")


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    groups = group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

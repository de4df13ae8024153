"""Remove passages that an earlier document already has, word for word.

The first pass cuts every document into neighbouring blocks of seven words and probes them with the
seven words at every place of all other documents; a passage of 13 words always covers a whole
block. Around each block that another document has, the second pass extends to all windows of 13 words
and gives each to the document with the smallest id, which joins them into maximal repeats.

Hashes travel packed by range, many in a row of a table. Each part of a batch first settles what it can on
its own, so a passage that very many documents share sends a few windows from each part, not one from each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.words import WORD, slices, split_words

PASSAGE_WORDS = 13
#: Windows in one range of hashes, on average; it bounds what a task holds at once.
RANGE_WINDOWS = 3_000_000
#: Texts are taken in parts of about so many bytes.
SLICE_BYTES = 4_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PACKED = (pa.int32(), pa.binary(), pa.binary(), pa.binary())


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    each = np.fromiter(map(digest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    return each[coded.indices.to_numpy()], bounds


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for the ``width`` words from each place on; places too close to the end are left out."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * FACTOR + words[i : i + n]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _pack(values: np.ndarray) -> bytes:
    """Compressed byte planes of 64-bit numbers: equal high bytes lie together and take almost nothing."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def _starts(hashes: np.ndarray) -> np.ndarray:
    """Where each distinct one of the sorted ``hashes`` begins."""
    return np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)


def _least_and_greatest(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest and the largest document among those with the same hash."""
    if not len(ids):
        return ids, ids
    size = np.diff(np.append(first, len(ids)))
    return np.repeat(np.minimum.reduceat(ids, first), size), np.repeat(np.maximum.reduceat(ids, first), size)


def _decide(
    docs: DataFrame,
    width: int,
    n_ranges: int,
    choose: Callable[[np.ndarray, pa.RecordBatch, int], np.ndarray],
    judge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    hash_bits: int = 64,
    every: int = 1,
) -> DataFrame:
    """``doc_id`` and ``at`` of the windows that ``judge`` picks among all equal ones; some may come twice.

    ``choose`` tells which places of a text take part. ``judge`` gets the documents and places of windows ordered
    by hash, and where each hash begins. It returns which of them are picked whatever other windows there are, and
    which must still meet those of other parts. Only the first ``hash_bits`` are compared, and places that
    ``every`` does not divide are given as -1.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = count(TaskContext.get().partitionId())
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                texts = batch.slice(done, len(part))
                done += len(part)
                words, bounds = _word_hashes(part)
                hashes = _window_hashes(words, width) >> np.uint64(64 - hash_bits)
                sizes = np.diff(bounds)
                doc = np.repeat(np.arange(len(part)), sizes)[: len(hashes)]
                at = np.arange(len(hashes)) - bounds[doc]
                real = at <= sizes[doc] - width
                real &= choose(at, texts, bounds)[: len(hashes)]
                hashes, at = hashes[real], at[real]
                ids = texts.column(0).to_numpy(zero_copy_only=False)[doc[real]]
                order = np.argsort(hashes)
                hashes, at, ids = hashes[order], np.where(at % every == 0, at, -1)[order], ids[order]
                picked, unsettled = judge(ids, at, _starts(hashes))
                settled = [_pack(ids[picked]), _pack(at[picked])]
                hashes, at, ids = hashes[unsettled], at[unsettled], ids[unsettled]
                edges = np.searchsorted(hashes, np.array([(i << hash_bits) // n_ranges for i in range(1, n_ranges)], dtype=np.uint64))
                edges = [0, *edges.tolist(), len(hashes)]
                rows = [
                    (i, _pack(np.diff(hashes[a:b], prepend=np.uint64(0))), _pack(ids[a:b]), _pack(at[a:b]))
                    for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b
                ]
                if picked.any():  # negative ranges only pass on what is settled
                    rows.append((-1 - next(turn) % n_ranges, None, *settled))
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PACKED)], ["range", "hashes", "ids", "places"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([_unpack(x) for x in rows["ids"]])
        at = np.concatenate([_unpack(x) for x in rows["places"]])
        if rows["range"].iat[0] >= 0:
            hashes = np.concatenate([np.cumsum(_unpack(x).view(np.uint64)) for x in rows["hashes"]])
            order = np.argsort(hashes)
            ids, at = ids[order], at[order]
            picked, _ = judge(ids, at, _starts(hashes[order]))
            ids, at = ids[picked], at[picked]
        return pd.DataFrame({"doc_id": ids, "at": at.astype(np.int32)})

    packed = docs.mapInArrow(spread, "range int, hashes binary, ids binary, places binary")
    return packed.groupBy("range").applyInPandas(gather, "doc_id long, at int")


def find_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id`` and ``starts``: places of windows that also stand in a document with a smaller id."""
    block = (passage_words + 1) // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    windows = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    n_ranges = 1 + windows // RANGE_WINDOWS

    def everywhere(at: np.ndarray, rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        return np.ones(len(at), dtype=bool)

    def shared_blocks(ids: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least, greatest = _least_and_greatest(ids, first)
        return (least < greatest) & (at >= 0), (ids == least) | (ids == greatest)

    # A false hit costs only a look in the second pass. The bits grow with the corpus, which keeps them rare.
    hits = _decide(docs, block, n_ranges, everywhere, shared_blocks, min(64, 20 + int(windows).bit_length()), block)
    hits = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("hits"))
    near = staged(docs.join(hits, "doc_id").select("doc_id", "text", "hits"), "passage-candidates")

    def around_hits(at: np.ndarray, rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        found = rows.column(2)
        counts = np.diff(found.offsets.to_numpy())
        places = found.flatten().to_numpy() + np.repeat(bounds[:-1], counts)
        covers = np.zeros(bounds[-1] + 1, dtype=np.int32)
        lowest = np.maximum(places - (passage_words - block), np.repeat(bounds[:-1], counts))
        np.add.at(covers, lowest, 1)
        np.add.at(covers, places + 1, -1)
        return np.cumsum(covers)[:-1] > 0

    def later_documents(ids: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least, _ = _least_and_greatest(ids, first)
        return ids > least, ids == least

    repeats = _decide(near, passage_words, n_ranges, around_hits, later_documents)
    return repeats.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("starts"))


def _without(texts: pa.Array, starts: pa.Array, passage_words: int) -> Iterator[tuple[int, bytes]]:
    for text, own in zip(texts, starts):
        words = (text.as_py() or "").encode().split()
        gone = np.zeros(len(words) + 1, dtype=np.int32)
        if own.is_valid:
            at = own.values.to_numpy()
            gone[at] += 1
            gone[np.minimum(at + passage_words, len(words))] -= 1
        kept = np.cumsum(gone)[:-1] == 0
        yield len(words), b" ".join(words if kept.all() else [w for w, k in zip(words, kept) if k])


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the words of passages that also stand in a document with a smaller id.

    ``text`` becomes the kept words joined by one blank, empty if none is left or the text was null; ``n_words`` and
    ``n_removed`` are added, in place of any such columns. Passages are judged on the input. Rows that share an id should share their text. A row
    with a null id is kept whole and takes nothing from others.
    """
    found = find_repeated_passages(docs, passage_words).select(F.col("doc_id").alias("__id"), F.col("starts").alias("__starts"))

    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = list(_without(texts, starts, passage_words))
        kept = pa.array([k.decode() for _, k in rows], pa.string())
        n_kept = pa.array([k.count(b" ") + 1 if k else 0 for _, k in rows], pa.int64())
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), n_kept, kept], ["n_words", "n_kept", "text"])

    made = F.arrow_udf(cut, "n_words long, n_kept long, text string")
    joined = docs.join(found, docs["doc_id"] == found["__id"], "left").withColumn("__cut", made(docs["text"], F.col("__starts")))
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return joined.select(
        *[F.col("__cut.text").alias(c) if c == "text" else docs[c] for c in others],
        F.col("__cut.n_words").alias("n_words"),
        (F.col("__cut.n_words") - F.col("__cut.n_kept")).alias("n_removed"),
    )


def documents_without_repeats(spark, root: str) -> DataFrame:
    """Words and removed words of every document, and a digest of what is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

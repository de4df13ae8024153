"""Rank documents for word queries, best first, over posting lists with range-maximum tables.

Each task packs the documents it reads into shards: for every term that some query has, the
documents that hold it, in order, and how often. Over a term's postings lies a table of maxima that
gives the greatest impact in any run of documents at once. A search starts from one interval, the whole
shard. The sum of its terms' maxima is a bound for every document in an interval; the interval with
the highest bound is split at the document where its strongest term peaks, which is scored exactly,
and intervals whose bound stays below the best scores found are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.words import slices, split_words

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are lower-cased.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SLICE_BYTES = 4_000_000
#: A shard is closed once it has so many postings or documents, which bounds what a search holds.
SHARD_POSTINGS, SHARD_DOCUMENTS = 4_000_000, 1_000_000
#: Queries are answered in blocks with at most so many bytes of text, each block sent to every task.
BLOCK_BYTES = 16_000_000
#: Intervals with so few documents are read through instead of being split further.
SMALL = 64


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a batch in one array, and where each text's begin and end in it."""
    texts = pc.fill_null(texts, "")
    plain = pa.concat_arrays([texts]) if texts.offset else texts
    _, offsets, data = plain.buffers()
    blanked = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TO_TERMS))
    return split_words(pa.Array.from_buffers(pa.string(), len(plain), [None, offsets, blanked]))


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, compressed."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=np.int64(0)).astype("<i8").tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), "<i8"))


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, all distinct terms, and each query's terms as places in them."""

    ids: pa.Array
    terms: pa.Array
    chosen: list[np.ndarray]


def gather_queries(rows: pa.Table) -> Queries:
    """Queries by the distinct values of the first column; the texts of rows that share one are pooled."""
    coded = rows.column(0).combine_chunks().dictionary_encode()
    words, bounds = split_terms(rows.column(1).combine_chunks())
    terms = words.dictionary_encode()
    owner = np.repeat(coded.indices.to_numpy(), np.diff(bounds))
    pairs = np.unique(owner.astype(np.int64) << 32 | terms.indices.to_numpy())
    ends = np.searchsorted(pairs >> 32, np.arange(len(coded.dictionary) + 1))
    return Queries(coded.dictionary, terms.dictionary, [pairs[a:b] & 0xFFFFFFFF for a, b in zip(ends[:-1], ends[1:])])


class Shard:
    """The impacts of some documents for the terms of a block of queries, with a maximum table for each term.

    ``keys`` are term and document of each posting in one ascending number, so that a place is one search away.
    """

    def __init__(self, n_docs: int, keys: np.ndarray, impacts: np.ndarray):
        self.n_docs, self.keys = n_docs, keys
        #: tables[h][i] is the posting with the greatest impact among the 2**h from i on, of equal ones the first.
        self.impacts = np.append(impacts, -1)
        self.tables = [np.arange(len(keys))]
        while 2 << (len(self.tables) - 1) <= n_docs and len(self.tables[-1]) > 1 << (len(self.tables) - 1):
            last, half = self.tables[-1], 1 << (len(self.tables) - 1)
            a, b = last[:-half], last[half:]
            self.tables.append(np.where(self.impacts[a] >= self.impacts[b], a, b))

    def peaks(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of greatest impact in each range of postings, or -1 where the range is empty."""
        out = np.full(first.shape, -1)
        sizes = end - first
        heights = np.frexp(np.maximum(sizes, 1))[1] - 1
        for h in np.unique(heights[sizes > 0]):
            at = (heights == h) & (sizes > 0)
            a, b = self.tables[h][first[at]], self.tables[h][end[at] - (1 << h)]
            out[at] = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return out

    def search(self, terms: np.ndarray, order: np.ndarray, top: int, batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents with a positive score and their scores; equal scores go by ``order``."""
        base = terms * self.n_docs
        spans = np.searchsorted(self.keys, np.stack((base, base + self.n_docs)))
        terms = spans[1] > spans[0]
        base, spans = base[terms], spans[:, terms]
        if not len(base):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores, least = [], [], 1
        # An interval: its bound, then its documents and each term's postings from and to.
        waiting: list[tuple] = []
        count = 0

        def put(low: np.ndarray, high: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
            nonlocal count
            peaks = self.peaks(first, end)
            impacts = np.where(peaks >= 0, self.impacts[peaks], 0)
            bounds = impacts.sum(axis=1)
            strongest = peaks[np.arange(len(peaks)), impacts.argmax(axis=1)]
            for i in np.flatnonzero(bounds >= least).tolist():
                heapq.heappush(waiting, (-int(bounds[i]), count, int(low[i]), int(high[i]), first[i], end[i], int(strongest[i])))
                count += 1

        put(np.array([0]), np.array([self.n_docs]), spans[:1], spans[1:])
        while waiting and -waiting[0][0] >= least:
            taken = [heapq.heappop(waiting) for _ in range(min(batch, len(waiting))) if -waiting[0][0] >= least]
            small = [x for x in taken if x[3] - x[2] <= SMALL]
            if small:
                found, own = self._read(small)
                docs.append(found)
                scores.append(own)
            wide = [x for x in taken if x[3] - x[2] > SMALL]
            if wide:
                first, end = np.array([x[4] for x in wide]), np.array([x[5] for x in wide])
                middle = self.keys[[x[6] for x in wide]] % self.n_docs
                cut = np.searchsorted(self.keys, base + middle[:, None])
                hit = (cut < end) & (self.keys[np.minimum(cut, len(self.keys) - 1)] == base + middle[:, None])
                docs.append(middle)
                scores.append(np.where(hit, self.impacts[cut], 0).sum(axis=1))
                low, high = np.array([x[2] for x in wide]), np.array([x[3] for x in wide])
                put(np.append(low, middle + 1), np.append(middle, high), np.concatenate((first, cut + hit)), np.concatenate((cut, end)))
            if sum(map(len, scores)) >= top:
                docs, scores = [np.concatenate(docs)], [np.concatenate(scores)]
                kept = np.lexsort((order[docs[0]], -scores[0]))[:top]
                docs, scores = [docs[0][kept]], [scores[0][kept]]
                least = max(1, int(scores[0][-1])) if len(kept) == top else 1
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        kept = np.lexsort((order[docs], -scores))[:top]
        kept = kept[scores[kept] > 0]
        return docs[kept], scores[kept]

    def _read(self, intervals: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate([x[4] for x in intervals])
        counts = np.concatenate([x[5] for x in intervals]) - first
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        found, which = np.unique(self.keys[at] % self.n_docs, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, which, self.impacts[at])
        return found, total


_SHARD = "documents long, terms long, ids binary, sizes binary, postings binary, counts binary, df array<struct<term:int,n:long>>"


def _shards(docs: DataFrame, queries: Queries) -> DataFrame:
    """The documents with at least one term, packed with their postings for the queries' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def close(ids: list, sizes: list, keys: list, counts: list) -> pa.RecordBatch:
        n = sum(map(len, ids))
        docs, sizes = np.concatenate(ids), np.concatenate(sizes)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        terms, df = np.unique(keys >> 32, return_counts=True)
        row = [n, int(sizes.sum()), _pack(docs), _pack(sizes), _pack(keys[order]), _pack(counts[order])]
        df = [{"term": t, "n": k} for t, k in zip(terms.tolist(), df.tolist())]
        columns = [pa.array([x], t) for x, t in zip(row, [pa.int64()] * 2 + [pa.binary()] * 4)]
        columns.append(pa.array([df], pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int64())]))))
        return pa.RecordBatch.from_arrays(columns, ["documents", "terms", "ids", "sizes", "postings", "counts", "df"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = [], [], [], []
        n_docs = n_postings = 0
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                ids = batch.column(0).slice(done, len(part)).to_numpy(zero_copy_only=False)
                done += len(part)
                words, bounds = split_terms(part)
                coded = words.dictionary_encode()
                wanted = pc.fill_null(pc.index_in(coded.dictionary, shared.value), -1).to_numpy()
                term = wanted[coded.indices.to_numpy()].astype(np.int64)
                sizes = np.diff(bounds)
                real = sizes > 0
                place = np.cumsum(real) - 1 + n_docs
                keys = (term << 32 | np.repeat(place, sizes))[term >= 0]
                keys, counts = np.unique(keys, return_counts=True)
                for into, own in zip(held, (ids[real], sizes[real], keys, counts)):
                    into.append(own)
                n_docs, n_postings = n_docs + int(real.sum()), n_postings + len(keys)
                if n_docs >= SHARD_DOCUMENTS or n_postings >= SHARD_POSTINGS:
                    yield close(*held)
                    held, n_docs, n_postings = ([], [], [], []), 0, 0
        if n_docs:
            yield close(*held)

    return staged(docs.mapInArrow(index, _SHARD), "search-shards")


def _impacts(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """The integer share of each posting in its document's score; frequent terms saturate, long documents count less."""
    length = 50 + 50 * sizes * documents // terms
    return weights * (1_000_000_000 * counts // (1_000 * counts + 20 * length))


def search_documents(docs: DataFrame, queries: DataFrame, id_column: str, top: int = 50) -> DataFrame:
    """The ``top`` best documents for each query: ``id_column``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``id_column`` and ``text``; rows that share an id are one query, and each distinct term counts once.
    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` over the N documents that have a term at all. Only positive
    scores are returned, equal ones by ``doc_id``. Null and empty texts match nothing, rows with a null id
    are left out on both sides, and repeated document rows are ranked each. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    queries = queries.select(id_column, "text").where(F.col(id_column).isNotNull() & F.col("text").isNotNull())
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for k in range(blocks):
        own = queries.where(F.pmod(F.xxhash64(id_column), F.lit(blocks)) == k) if blocks > 1 else queries
        ranked = _search_block(spark, docs, gather_queries(own.toArrow()), own.schema[0], top)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy(id_column).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(id_column, "rank", "doc_id", "score")


def _search_block(spark, docs: DataFrame, queries: Queries, id_field, top: int) -> DataFrame:
    shards = _shards(docs, queries)
    total = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(queries.terms))
    counted = shards.select(F.inline("df")).groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    df[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.floor(1000 * np.log((2 * total["n"] + 2) / (2 * df + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast((queries, weights, total["n"], total["terms"]))
    name = id_field.name

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, n_all, terms_all = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes, keys, counts = (_unpack(row[c]) for c in ("ids", "sizes", "postings", "counts"))
                term, doc = keys >> 32, keys & 0xFFFFFFFF
                shard = Shard(len(ids), term * len(ids) + doc, _impacts(weight[term], counts, sizes[doc], n_all, terms_all))
                hits = [shard.search(chosen, ids, top) for chosen in known.chosen]
                which = np.repeat(np.arange(len(hits)), [len(d) for d, _ in hits])
                if len(which):
                    yield pa.RecordBatch.from_arrays(
                        [known.ids.take(pa.array(which)), pa.array(ids[np.concatenate([d for d, _ in hits])]),
                         pa.array(np.concatenate([s for _, s in hits]))],
                        [name, "doc_id", "score"],
                    )

    columns = shards.select("ids", "sizes", "postings", "counts")
    return columns.mapInArrow(search, f"`{name}` {id_field.dataType.simpleString()}, doc_id long, score long")


def benchmark_matches(spark, root: str) -> DataFrame:
    """The 50 documents that match each item of the ``benchmark`` table best."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(docs, items, "item_id")

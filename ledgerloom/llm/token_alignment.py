"""Align the tokens that two tokenizers give the same text, and count how often each pair of tokens meets.

Places where tokens of both end cut a text into groups. Any byte range of a text yields a fragment: the tokens
that end in it, and how many of them lie in each group, where the first and the last group may go on beyond the
range. Joining two neighbouring fragments only adds up the two groups that meet, and it does not matter in
which sequence neighbours are joined. So a very long text is cut into ranges that many tasks
encode, and a tree of joins puts its fragments together; a short text is a single fragment.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.words import slices

SLICE_BYTES = 3_000_000
#: Longer texts are cut into ranges of so many bytes.
RANGE_BYTES = 64_000
#: A range is encoded together with what lies up to the next blank between two letters, at most so many bytes away.
CONTEXT_BYTES = 8_000
#: Fragments that one task joins in a round.
JOINED = 16
#: Pairs whose counts are sent to every task, the most frequent first; rarer ones are joined.
SHARED_PAIRS = 1_000_000
BLANK = "▁"
#: How byte-level vocabularies split a text before they encode it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer in JSON (A) and a SentencePiece model (B), with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.definition, self.pieces = byte_level, pieces
        described = json.loads(byte_level)
        model, splitter = described["model"], described["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or not splitter["use_regex"] or described["normalizer"]:
            raise ValueError("the first tokenizer must be a plain byte-level one")
        letters = _byte_letters()
        self.a_bytes = [b""] * (1 + max(model["vocab"].values()))
        special = {t["content"] for t in described.get("added_tokens") or []}
        for token, i in model["vocab"].items():
            if token not in special:
                self.a_bytes[i] = bytes(letters[c] for c in token)
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [model["vocab"][t] for t in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("ids of the first tokenizer must follow its merges")
        ranks = {t: i for i, t in enumerate(self.a_bytes) if t}
        self.a = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(BLANK in name.lstrip(BLANK) for name in names):
            raise ValueError("pieces of the second tokenizer may hold blanks only at their start")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(BLANK, " ").encode() for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        #: Each id as text with what may follow it: another token of its group, or what comes after those.
        self.shown = pa.array([f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for i in range(n)])

    def __reduce__(self):
        return TokenizerPair, (self.definition, self.pieces)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both encodings of each text with a blank before it; empty where tokens do not give the text back."""
        a, b = [], self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if text:
                own, raw = self.a.encode_to_numpy(" " + text, disallowed_special=()), b" " + text.encode()
                if b"".join(map(self.b_bytes.__getitem__, b[i])) == raw == b"".join(map(self.a_bytes.__getitem__, own.tolist())):
                    a.append(own.astype(np.int64))
                    b[i] = np.array(b[i], np.int64)
                    continue
            a.append(np.zeros(0, np.int64))
            b[i] = np.zeros(0, np.int64)
        return a, b


@dataclass
class Fragments:
    """Token ids of neighbouring byte ranges or texts, and how many of each tokenizer lie in each group."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray

    def join(self, after: Fragments) -> Fragments:
        """Both as one: the last group of the first goes on in the first group of the second."""

        def joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.concatenate((x[:-1], [x[-1] + y[0]], y[1:]))

        return Fragments(
            np.concatenate((self.a, after.a)), np.concatenate((self.b, after.b)),
            joined(self.a_groups, after.a_groups), joined(self.b_groups, after.b_groups),
        )


def cut_groups(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, begin: int = 0, end: int | None = None) -> Fragments:
    """The fragment of the bytes after ``begin`` up to ``end``: a token belongs to the range in which it ends."""
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    if end is not None:
        a, a_ends, b, b_ends = (x[(e > begin) & (e <= end)] for x, e in ((a, a_ends), (a_ends, a_ends), (b, b_ends), (b_ends, b_ends)))
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Fragments(a, b, *(np.bincount(np.searchsorted(common, e), minlength=len(common) + 1) for e in (a_ends, b_ends)))


def measure(pair: TokenizerPair, whole: Fragments, a_bounds: np.ndarray, b_bounds: np.ndarray) -> pa.RecordBatch:
    """Counts, group digest and linked pairs of whole texts that lie one after another in ``whole``."""
    a, b, n = whole.a, whole.b, len(a_bounds) - 1
    a_after, b_after = np.cumsum(whole.a_groups), np.cumsum(whole.b_groups)
    a_group = np.repeat(np.arange(len(whole.a_groups)), whole.a_groups)
    b_group = np.repeat(np.arange(len(whole.b_groups)), whole.b_groups)
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[a_after[whole.a_groups > 0] - 1] = True
    b_last[b_after[whole.b_groups > 0] - 1] = True
    shown = np.empty(len(a) + len(b), np.int64)
    shown[np.arange(len(a)) + (b_after - whole.b_groups)[a_group]] = a + a_last * len(pair.a_bytes)
    shown[np.arange(len(b)) + a_after[b_group]] = b + 2 * len(pair.a_bytes) + b_last * len(pair.b_bytes)
    text = pair.shown.take(pa.array(shown)).cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(shown) + 1) if len(shown) else np.zeros(1, np.int64)
    data, places = memoryview(text.buffers()[2] or b""), offsets[a_bounds + b_bounds].tolist()
    digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(places[:-1], places[1:])]

    # Between two neighbouring ends, whichever tokens they are of, exactly one token of each tokenizer lies.
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    linked = a[np.searchsorted(a_ends, ends)] * len(pair.b_bytes) + b[np.searchsorted(b_ends, ends)]
    text_ends = np.concatenate(([0], a_ends))[a_bounds[1:]]
    owner, span = np.searchsorted(text_ends, ends), len(pair.a_bytes) * len(pair.b_bytes)
    keys, times = np.unique(owner * span + linked, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(n + 1) * span)
    keys %= span
    n_links = np.bincount(owner, minlength=n)
    in_group = np.searchsorted(a_after, a_bounds)
    groups = np.diff(np.where(a_bounds > 0, in_group + 1, 0))
    columns = [
        np.diff(a_bounds), np.diff(b_bounds), groups, n_links, pa.array(digests, pa.string()),
        pa.array([_pack(keys[i:j], times[i:j]) for i, j in zip(bounds[:-1], bounds[1:])], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], _MEASURED)


_MEASURED = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]
_TYPES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"


def _pack(keys: np.ndarray, times: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(keys, prepend=0).astype("<u4").tobytes() + times.astype("<u4").tobytes(), 1) if len(keys) else b""


def _unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of some rows, how often each occurs, and the number of pairs in each row."""
    own = [np.frombuffer(zstandard.decompress(r), "<u4").reshape(2, -1) if r else np.zeros((2, 0), "<u4") for r in rows.to_pylist()]
    keys = [np.cumsum(x[0], dtype=np.int64) for x in own]
    return np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*(x[1] for x in own), np.zeros(0, "<u4")]).astype(np.int64), np.array([x.shape[1] for x in own], np.int64)


def _ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of a text that begins with a blank, as (begin, end, first, last) with the bytes to encode for each.

    A place is a border only if a blank between two letters lies near it on both sides: there, every token ends.
    """
    safe = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
    begin = first = 0
    for border in range(size, len(text), size):
        low, high = max(begin, border - CONTEXT_BYTES), min(len(text), border + CONTEXT_BYTES)
        before = [m.start() for m in safe.finditer(text, low, border + 1)]
        after = safe.search(text, border, high)
        if before and after:
            yield begin, border, first, after.start()
            begin, first = border, before[-1]
    yield begin, len(text), first, len(text)


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, range_bytes: int = RANGE_BYTES, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Groups and links of every whole text of ``docs``, and how common its links are in the corpus.

    Returns a row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that overlap), ``n_best`` (links whose pair is in as many documents as any of its A token's),
    ``count_sum`` (documents that have the pair, added up over links) and ``groups_sha256``. Texts that are null or empty, or that
    either tokenizer does not give back byte for byte, have no tokens. Repeated rows count each.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        pair = TokenizerPair(a.read(), b.read())
    shared, n_b = spark.sparkContext.broadcast(pair), len(pair.b_bytes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") >= range_bytes

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                a, b = own.encode(part.to_pylist())
                a_bounds, b_bounds = (np.cumsum([0, *map(len, x)]) for x in (a, b))
                found = measure(own, cut_groups(own, np.concatenate(a), np.concatenate(b)), a_bounds, b_bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), *found.columns], ["doc_id", *_MEASURED])
                done += len(part)

    short = docs.where(~is_long).mapInArrow(whole, f"doc_id long, {_TYPES}")
    long = _align_long(docs.where(is_long), shared, range_bytes)
    rows = staged(short.unionByName(long).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    pairs = staged(_count_pairs(rows, n_b), "token-pairs")
    by_size = pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).agg(F.count("*").alias("n")).collect()
    sizes = np.bincount([r["size"] for r in by_size], [r["n"] for r in by_size], 64)
    least = 1 << int((np.cumsum(sizes[::-1])[::-1] > shared_pairs).sum())
    common = pairs.where(F.col("n") >= least).select("pair", "n", "best").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair is a shared one, and then its count and whether it is its A token's best."""
        pairs, n, best = known.value
        if not len(pairs):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        hit = pairs[at] == keys
        return hit, np.where(hit, n[at], 0), hit & best[at]

    def score(packed: pa.Array) -> pa.Array:
        keys, times, sizes = _unpack(packed)
        _, n, best = look_up(keys)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        totals = [np.diff(np.concatenate(([0], np.cumsum(times * x)))[bounds]) for x in (best, n)]
        return pa.StructArray.from_arrays([pa.array(t, pa.int64()) for t in totals], ["n_best", "count_sum"])

    scored = rows.withColumn("s", F.arrow_udf(score, "n_best long, count_sum long")("pairs"))
    n_best, count_sum = F.col("s.n_best"), F.col("s.count_sum")
    if least > 1:
        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, times, sizes = _unpack(batch.column(1))
                rare = ~look_up(keys)[0]
                owner = np.repeat(batch.column(0).to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (owner, keys, times)], ["row", "pair", "times"])

        rare = rows.select("row", "pairs").mapInArrow(others, "row long, pair long, times long").join(pairs, "pair")
        rare = rare.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")
        )
        scored = scored.join(rare, "row", "left")
        n_best, count_sum = n_best + F.coalesce("rare_best", F.lit(0)), count_sum + F.coalesce("rare_sum", F.lit(0))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", n_best.alias("n_best"), count_sum.alias("count_sum"), "groups_sha256"
    )


def _count_pairs(rows: DataFrame, n_b: int) -> DataFrame:
    """``pair``, in how many rows it is linked (``n``), and whether no pair of the same A token is in more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(_unpack(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])

    counts = rows.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = staged(counts.withColumn("a", F.floor(F.col("pair") / n_b)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


_TOKENS = ("a", "b", "a_groups", "b_groups")
_FRAGMENT = "row long, doc_id long, place int, exact boolean, " + ", ".join(f"{c} array<int>" for c in _TOKENS)


def _to_row(row: int, doc_id: int | None, place: int, exact: bool, found: Fragments) -> pa.Table:
    plain = [pa.array([row], pa.int64()), pa.array([doc_id], pa.int64()), pa.array([place], pa.int32()), pa.array([exact])]
    tokens = [pa.array([getattr(found, c).astype(np.int32)], pa.list_(pa.int32())) for c in _TOKENS]
    return pa.table(plain + tokens, ["row", "doc_id", "place", "exact", *_TOKENS])


def _from_row(table: pa.Table | pa.RecordBatch, i: int) -> Fragments:
    return Fragments(*(table[c][i].values.to_numpy().astype(np.int64) for c in _TOKENS))


def _join(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    whole = _from_row(table, 0)
    for i in range(1, table.num_rows):
        whole = whole.join(_from_row(table, i))
    exact = pc.all(table["exact"]).as_py()
    return _to_row(table["row"][0].as_py(), table["doc_id"][0].as_py(), table["place"][0].as_py() // JOINED, exact, whole)


def _align_long(docs: DataFrame, shared, range_bytes: int) -> DataFrame:
    """The same for long texts: ranges are dealt out to all tasks, and their fragments joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = b" " + text.encode()
                for place, (begin, end, first, last) in enumerate(_ranges(text, range_bytes)):
                    values = row, doc_id, place, begin - first, end - first, text[first + 1 : last].decode()
                    types = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["row", "doc_id", "place", "begin", "end", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for r in batch.to_pylist():
                (a,), (b,) = own.encode([r["text"]])
                yield from _to_row(r["row"], r["doc_id"], r["place"], len(a) > 0, cut_groups(own, a, b, r["begin"], r["end"])).to_batches()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                none = Fragments(*(np.zeros(k, np.int64) for k in (0, 0, 1, 1)))
                whole = _from_row(batch, i) if batch["exact"][i].as_py() else none
                found = measure(own, whole, np.array([0, len(whole.a)]), np.array([0, len(whole.b)]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), *found.columns], ["doc_id", *_MEASURED])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cuts = staged(numbered.mapInArrow(cut, "row long, doc_id long, place int, begin long, end long, text string"), "text-ranges")
    last = cuts.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    fragments = cuts.repartition("row", "place").mapInArrow(encode, _FRAGMENT)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("place") / JOINED).alias("next")).applyInArrow(_join, _FRAGMENT)
        last //= JOINED
    return fragments.mapInArrow(finish, f"doc_id long, {_TYPES}")


def document_alignments(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens that a byte-level and a SentencePiece tokenizer give every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

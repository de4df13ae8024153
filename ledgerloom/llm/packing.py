"""Pack documents into training sequences of several permitted lengths.

Lengths are packed where the documents are read, block by block, so nothing is
shuffled and a task holds only numbers. Each sequence is chosen jointly over all
permitted lengths: the longest waiting piece leads, every length that holds it is
filled by best fit from the pieces still waiting, and the length with the least
cost per packed token is opened. At the end each sequence shrinks to the shortest
permitted length that holds what was put in it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.token_counts import TokenCounter
from ledgerloom.llm.words import WORD, slices

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PACKED = "doc_id long, piece int, first_token long, n_tokens int, sequence_id long, position int, sequence_length int"


def sequence_cost(length: int, attention_tokens: int = 32_768) -> float:
    """Relative cost of training on one sequence: linear work, and attention that grows with the square."""
    return length * (1 + length / attention_tokens)


def pack_lengths(lengths: Sequence[int], permitted: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Sequences as (permitted length, indexes into ``lengths``); every index is in exactly one.

    Each length is at least 1 and at most the longest permitted one. Equal lengths are taken
    in the order given.
    """
    permitted = sorted(permitted)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    present = sum(1 << n for n in waiting)  # bit n: a piece of n tokens waits

    def fill(room: int) -> tuple[list[tuple[int, int]], int]:
        """(length, pieces) that best fit puts into ``room``, and the tokens they hold."""
        open_lengths, free, chosen = present, room, []
        while best := (open_lengths & ((2 << free) - 1)).bit_length() - 1:
            if best < 0:
                break
            n = min(len(waiting[best]), free // best)
            chosen.append((best, n))
            free -= n * best
            open_lengths &= (1 << best) - 1
        return chosen, room - free

    packed = []
    while present:
        longest = present.bit_length() - 1
        options = []
        for size in permitted:
            if size >= longest:
                chosen, tokens = fill(size)
                shrunk = next(x for x in permitted if x >= tokens)
                options.append((sequence_cost(shrunk) / tokens, shrunk, chosen))
        _, size, chosen = min(options, key=lambda x: x[:2])
        inside = []
        for length, n in chosen:
            inside += [waiting[length].pop() for _ in range(n)]
            if not waiting[length]:
                present ^= 1 << length
        packed.append((size, inside))
    return packed


def pack_documents(
    docs: DataFrame,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    length_column: str | None = None,
    block_rows: int = 100_000,
) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and that sequence's length.

    Tokens are counted in ``length_column``, or else are the text's words and one end-of-text
    token. A document longer than the longest sequence is cut into pieces of that length and a
    rest; no token is lost or repeated. ``sequence_id`` is unique within the result, and
    ``position`` is a piece's offset in its sequence.

    Null and empty texts are one end token; null or smaller lengths count as 1. Repeated rows are
    packed as often as they come, null ids stay null, other columns are ignored, and an empty
    table gives no rows. Blocks of ``block_rows`` documents are packed on their own, which bounds
    a task's memory; only the last sequences of a block can be left partly empty.
    """
    permitted = sorted(set(sequence_lengths))
    if not permitted or permitted[0] < 1:
        raise ValueError("sequence lengths must be positive")
    most = permitted[-1]
    length = F.col(length_column) if length_column else F.regexp_count("text", F.lit(WORD)) + 1
    lengths = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.greatest(F.coalesce(length.cast("long"), F.lit(1)), F.lit(1)).alias("n"),
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 33
        for block in _blocks(batches, block_rows):
            pieces = [
                (doc, k, first, min(most, n - first))
                for doc, n in zip(block["doc_id"].array, block["n"].tolist())
                for k, first in enumerate(range(0, n, most))
            ]
            rows = []
            for size, inside in pack_lengths([p[3] for p in pieces], permitted):
                position = 0
                for i in inside:
                    rows.append((*pieces[i], next_id, position, size))
                    position += pieces[i][3]
                next_id += 1
            out = pd.DataFrame(rows, columns=[x.split()[0] for x in PACKED.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return lengths.mapInPandas(pack, PACKED)


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch.astype({"doc_id": "Int64"}))
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held and sum(map(len, held)):
        yield pd.concat(held)


#: A word with the blanks before it, or blanks that end a text.
_WORD_AND_BLANKS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+\Z")


def cut_text(text: str, counter: TokenCounter, most: int) -> list[tuple[str, int]]:
    """``text`` in as few parts of at most ``most`` tokens as its blanks allow, with their numbers of tokens.

    Words of more tokens are halved until they fit. The parts put together are the text.
    """
    words = _WORD_AND_BLANKS.findall(text)
    counts = counter.distinct([w.strip(" \t\n\v\f\r") for w in words]).tolist() if words else []
    parts, held, tokens = [], [], 0
    waiting = list(zip(reversed(words), reversed(counts)))
    while waiting:
        word, n = waiting.pop()
        if n > most and len(word) > 1:
            halves = [word[: len(word) // 2], word[len(word) // 2 :]]
            sizes = counter.distinct([h.strip(" \t\n\v\f\r") for h in halves]).tolist()
            waiting += [(halves[1], sizes[1]), (halves[0], sizes[0])]
            continue
        if tokens + n > most:
            parts.append(("".join(held), tokens))
            held, tokens = [], 0
        held.append(word)
        tokens += n
    return [*parts, ("".join(held), tokens)]


def pack_texts(docs: DataFrame, tokenizer_file: str, sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Training sequences with their text: a row per piece of a document, packed by its tokens in a byte-pair tokenizer.

    Adds ``piece``, its number in the document, ``n_tokens``, ``sequence_id``, ``position`` and ``sequence_length`` to
    ``doc_id`` and the piece's ``text``. Only documents longer than a sequence have several pieces, which give the text
    back when joined. An end-of-text token follows each document and is counted with its last piece. A null text is empty,
    repeated rows are packed each, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    most = max(sequence_lengths) - 1
    counters: list[TokenCounter] = []  # built once in each worker

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not counters:
            counters.append(TokenCounter(shared.value))
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), 4_000_000):
                counts = counters[0].texts(part)
                cuts = [[(t, int(n))] if n <= most else cut_text(t, counters[0], most) for t, n in zip(part.to_pylist(), counts)]
                sizes = np.array([len(c) for c in cuts])
                tokens = np.array([n for c in cuts for _, n in c], np.int64)
                tokens[np.cumsum(sizes) - 1] += 1
                ids = batch.column(0).slice(done, len(part)).take(pa.array(np.repeat(np.arange(len(part)), sizes)))
                places = pa.array([k for n in sizes for k in range(n)], pa.int32())
                yield pa.RecordBatch.from_arrays([ids, places, pa.array([t for c in cuts for t, _ in c], pa.string()), pa.array(tokens)], ["doc_id", "piece", "text", "n"])
                done += len(part)

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = whole.mapInArrow(cut, "doc_id long, piece int, text string, n long")
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "text-pieces")
    places = pack_documents(pieces.select(F.col("row").alias("doc_id"), "n"), sequence_lengths, "n")
    places = places.select(F.col("doc_id").alias("row"), "n_tokens", "sequence_id", "position", "sequence_length")
    return pieces.drop("n").join(places, "row").drop("row")


def packed_documents(spark, root: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 512 to 8,192 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))

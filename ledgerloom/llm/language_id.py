"""Identify the language of texts with a sparse linear model on character n-grams.

Features are runs of one to three characters, hashed to a fixed table and weighted by
TF-IDF. A multinomial logistic regression is trained on them with follow-the-regularised-
leader steps, whose L1 part leaves most weights at zero and whose L2 part keeps the rest
small, and a temperature fitted on rows kept apart turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import is_held_out, slices

BUCKETS = 1 << 16
UNKNOWN = "und"
#: N-grams take about 50 times the bytes of their text while it is read.
SLICE_BYTES = 3_000_000
#: The mean IDF of a text of n n-grams may exceed its language's limit by this over the root of n.
SHORT_TEXT = 10.0
#: Odd 32-bit constants that mix one, two and three neighbouring characters into a bucket.
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds a row per bucket, IDF included, and a column per language.

    ``rarest`` is the greatest mean IDF that the n-grams of a long text in each language may have.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    idf: np.ndarray
    rarest: np.ndarray


def _letter_table() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _LETTERS


_LETTERS: np.ndarray | None = None


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a batch, where each text's begin and end, and its letters' number.

    Texts are lower-cased, and a run of anything but letters counts as one blank. Each text starts
    and ends with a blank. Its n-grams of one, two and three characters lie one after another.
    """
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 2 for t in lowered])
    letter = _letter_table()[codes]
    first = np.zeros(len(codes), dtype=bool)
    first[np.concatenate(([0], ends[:-1]))] = True
    keep = letter | first
    keep[1:] |= letter[:-1]
    kept = np.concatenate(([0], np.cumsum(keep)))
    bounds = kept[np.concatenate(([0], ends))]
    letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[np.concatenate(([0], ends))])
    chars = np.where(letter, codes, 32)[keep].astype(np.uint32)
    one = chars * np.uint32(MIX[0])
    two, three = one.copy(), one.copy()
    two[:-1] += (chars[1:] + np.uint32(1)) * np.uint32(MIX[1])
    three[:-2] += (chars[1:-1] + np.uint32(1)) * np.uint32(MIX[1]) + (chars[2:] + np.uint32(1)) * np.uint32(MIX[2])
    grams = np.stack([x ^ (x >> np.uint32(15)) for x in (one, two, three)], axis=1)
    grams = (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    # An n-gram that would run into the next text counts as the text's first one again.
    last = bounds[1:] - 1
    grams[last, 1:] = grams[bounds[:-1], :1]
    grams[last - 1, 2] = grams[bounds[:-1], 0]
    return grams.reshape(-1), bounds * 3, letters


def predict_language(text: Column | str, model: LanguageModel, spark) -> Column:
    """A struct of ``lang_pred``, ``score``, the calibrated probability, and ``familiar`` for a text column.

    The probability only weighs the learned languages against each other. A text is ``familiar`` if its n-grams
    are about as common as those of the predicted language's own texts, which other languages' are not.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model has learned no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, familiar boolean")
    def predict(texts: pa.Array) -> pa.Array:
        own = shared.value
        names, scores, familiar = [], [], []
        for part in slices(texts, SLICE_BYTES):
            buckets, bounds, letters = ngram_buckets(part)
            if own.languages:
                logits = np.stack([np.add.reduceat(w[buckets], bounds[:-1]) for w in own.weights.T], axis=1)
                p = _softmax((logits / np.diff(bounds)[:, None] + own.bias) / own.temperature)
                best = p.argmax(axis=1)
                names += [own.languages[k] if n else UNKNOWN for k, n in zip(best, letters)]
                scores.append(np.where(letters > 0, p[np.arange(len(p)), best], 0.0))
                n = np.diff(bounds)
                rarity = np.add.reduceat(own.idf[buckets], bounds[:-1]) / n
                familiar.append((letters > 0) & (rarity <= own.rarest[best] + SHORT_TEXT / np.sqrt(n)))
            else:
                names += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                familiar.append(np.zeros(len(part), dtype=bool))
        score = np.concatenate(scores) if scores else np.zeros(0)
        known = np.concatenate(familiar) if familiar else np.zeros(0, dtype=bool)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(known)], ["lang_pred", "score", "familiar"]
        )

    return predict(text)


def fit_language_model(labelled: DataFrame, rows_per_language: int = 1500, epochs: int = 4) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are passed over.

    Document frequencies are counted over all rows. The regression is fitted on about
    ``rows_per_language`` rows of each language, chosen by a hash of the text and each text once, so the
    driver holds a bounded number of n-gram vectors however often a text is repeated. One in five of them is kept apart for the temperature.
    An empty table gives a model without languages.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    counts, texts = ({r["lang"]: r[c] for r in totals} for c in ("n", "texts"))
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros(BUCKETS), np.zeros(0))
    frequency = np.zeros(BUCKETS)
    found = labelled.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        frequency[r["bucket"]] = r["n"]
    idf = np.log((1 + sum(counts.values())) / (1 + frequency)) + 1

    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in texts.items() for x in (k, min(1.0, rows_per_language / n))])
    sample = labelled.where(spread < share[F.col("lang")]).distinct()
    vector = F.arrow_udf(_ngram_vectors, "bucket array<int>, tf array<float>, digest long")
    vectors = sample.select("lang", vector("text").alias("v")).select("lang", "v.*").toArrow().combine_chunks()
    truth = pc.index_in(vectors["lang"], pa.array(languages)).to_numpy()
    bounds, buckets, shares = _flat_lists(vectors)
    values = (shares * idf[buckets]).astype(np.float32)
    rows = [(int(truth[i]), buckets[bounds[i] : bounds[i + 1]], values[bounds[i] : bounds[i + 1]]) for i in np.argsort(vectors["digest"].to_numpy())]
    apart, learning = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    weights, bias = _follow_the_leader(learning, len(languages), epochs)
    logits = np.array([x @ weights[b] + bias for _, b, x in apart])
    temperature = _temperature(logits, np.array([k for k, _, _ in apart]))
    rarest = _rarity_limits(np.array([x.sum() for _, _, x in rows]), np.array([k for k, _, _ in rows]), len(languages))
    return LanguageModel(languages, weights * idf[:, None], bias, temperature, idf, rarest)


def _flat_lists(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's list begins and ends, all its buckets and all their shares, without an object for each."""
    if not vectors.num_rows:
        return np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, shares = (vectors[c].chunk(0) for c in ("bucket", "tf"))
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(buckets).to_numpy())))
    return bounds, buckets.flatten().to_numpy(), shares.flatten().to_numpy()


def _rarity_limits(rarity: np.ndarray, truth: np.ndarray, n_languages: int) -> np.ndarray:
    """For each language, twice as far above the median as all but one in a hundred of its texts are."""
    limits = np.full(n_languages, np.inf)
    for k in np.unique(truth):
        middle, high = np.quantile(rarity[truth == k], [0.5, 0.99])
        limits[k] = 2 * high - middle
    return limits


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in slices(batch.column(0), SLICE_BYTES):
            buckets, bounds, _ = ngram_buckets(part)
            for start, end in zip(bounds[:-1], bounds[1:]):
                seen = np.zeros(BUCKETS, dtype=bool)
                seen[buckets[start:end]] = True
                total += seen
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["bucket", "n"])


def _ngram_vectors(texts: pa.Array) -> pa.Array:
    """Each text's distinct buckets with their share of its n-grams, and a number to order texts by."""
    found, shares, digests = [], [], []
    for part in slices(texts, SLICE_BYTES):
        buckets, bounds, _ = ngram_buckets(part)
        for start, end in zip(bounds[:-1], bounds[1:]):
            own, n = np.unique(buckets[start:end], return_counts=True)
            found.append(own.astype(np.int32))
            shares.append((n / (end - start)).astype(np.float32))
            digests.append(int((own.astype(np.uint64) * n.astype(np.uint64) * np.uint64(MIX[2])).sum() >> np.uint64(2)))
    return pa.StructArray.from_arrays(
        [pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), pa.array(digests, pa.int64())],
        ["bucket", "tf", "digest"],
    )


def _follow_the_leader(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    n_languages: int,
    epochs: int,
    rate: float = 2.0,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Per-coordinate FTRL-proximal with elastic-net penalties; the bias is a feature of value 0.1."""
    z = np.zeros((BUCKETS + 1, n_languages))
    squares = np.zeros((BUCKETS + 1, n_languages))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(
            np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((1e-3 + np.sqrt(squares[at])) / rate + l2)
        )

    for _ in range(epochs):
        for language, buckets, values in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 0.1)
            w = leader(at)
            p = _softmax((x @ w)[None])[0]
            p[language] -= 1
            g = x[:, None] * p
            old = squares[at]
            squares[at] = old + g * g
            z[at] += g - (np.sqrt(squares[at]) - np.sqrt(old)) / rate * w
    w = leader(slice(None))
    return w[:-1], w[-1] * 0.1


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss, from a fixed geometric grid."""
    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(truth) else 1.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.25) -> DataFrame:
    """The documents whose language is recognised with a probability of at least ``least_score``.

    Texts whose n-grams are unfamiliar go as well, such as those in a language that was not learned. All columns are returned as they came; null texts and texts without letters go.
    """
    found = predict_language("text", model, docs.sparkSession)
    return docs.where((found["lang_pred"] != UNKNOWN) & found["familiar"] & (found["score"] >= least_score))


def document_languages(spark, root: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out("doc_id", 5)))
    found = docs.select("doc_id", is_held_out("doc_id", 5).alias("held_out"), predict_language("text", model, spark).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")

"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts each next word from the words before it. Its vocabulary holds every word that occurs
often enough to learn from, so it grows with the training corpus. To keep normalisation affordable, a word's
probability is that of its class times its own within the class, both from the context: the most frequent words
are classes of their own, all others are classed by their ending and then by frequency, so that common words
are found in small classes. Words of one ending too rare to learn from are predicted together and have their
smoothed share of each other's counts, so the probabilities of all words add up to one.

Tasks train replicas of the model on the documents they hold and their parameters are
averaged, so all training documents take part and nothing but parameters is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zlib import crc32

from ledgerloom.llm.staging import staged
from ledgerloom.llm.words import is_held_out, slices, split_words

#: Classes: 0 is the end of a text, then come frequent words, then the classes of each group of endings.
FREQUENT, GROUPS = 127, 64
CLASSES = 1 + FREQUENT + 2 * GROUPS
#: The most frequent words in a group of endings are a class of so many, the next ones one of twice as many, and so on.
CLASS_WORDS = 128
ENDING_LETTERS = 3
CONTEXT = 5
DIMENSIONS = 24
SMOOTHING = 0.1
#: Texts are taken in parts of about so many bytes.
SLICE_BYTES = 4_000_000
#: A word is learned from so many occurrences on, and from more in a large corpus.
LEAST_COUNT = 5


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals and the learned words, most frequent first.

    The model knows units: 0 is the end of a text, then come the learned ``words``, then for each ending all
    rarer words that have it. ``unit_tokens`` and ``unit_classes`` are by unit, ``rare_words`` by ending.
    """

    tokens: int
    distinct: int
    ends: int
    words: pa.Array
    unit_tokens: np.ndarray
    unit_classes: np.ndarray
    rare_words: np.ndarray

    @property
    def classes(self) -> int:
        return 1 + max(FREQUENT, int(self.unit_classes.max()))

    def word_units(self, words: pa.Array) -> np.ndarray:
        endings = pc.utf8_slice_codeunits(words, -ENDING_LETTERS).dictionary_encode()
        by_ending = np.array([crc32(e.encode()) % len(self.rare_words) for e in endings.dictionary.to_pylist()], dtype=np.int32)
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        return np.where(place >= 0, place, by_ending[endings.indices.to_numpy()] + len(self.words)) + 1 if len(words) else place


class WordVectors:
    """What the model knows of each unit beyond its class: vectors as context and as target.

    Those of contexts start at random, so that units of one class can part; those of targets start at zero.
    """

    def __init__(self, vocabulary: Vocabulary, context: np.ndarray | None = None, target: np.ndarray | None = None):
        shape = (len(vocabulary.unit_classes), DIMENSIONS)
        self.context = np.random.default_rng(5).normal(0, 0.1, shape).astype(np.float32) if context is None else context
        self.target = np.zeros(shape, np.float32) if target is None else target
        self.classes = vocabulary.unit_classes
        self.bias = np.log(vocabulary.unit_tokens + 1).astype(np.float32)
        by_class = np.argsort(self.classes, kind="stable")
        self.members = np.split(by_class, np.cumsum(np.bincount(self.classes, minlength=vocabulary.classes))[:-1])
        #: Noise units are drawn by their frequency from those that share a class.
        self.drawable = np.cumsum(np.where(self.classes > FREQUENT, vocabulary.unit_tokens + 1.0, 0.0))
        self.squares = np.ones((2, len(self.classes)), np.float32)

    def draw(self, n: int, rng: np.random.Generator) -> np.ndarray:
        return np.searchsorted(self.drawable, rng.random(n) * self.drawable[-1], side="right")

    def step(self, side: int, units: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """An AdaGrad step of the named units alone, with one step size for each vector."""
        found, place = np.unique(units, return_inverse=True)
        total = _sums_by_place(place, gradient, len(found))
        squares = self.squares[side].take(found) + np.einsum("ij,ij->i", total, total)
        self.squares[side][found] = squares
        total *= (rate / np.sqrt(squares))[:, None]
        table = (self.context, self.target)[side]
        table[found] = table.take(found, axis=0) - total


class LogBilinear:
    """Word vectors of contexts and targets, joined by one diagonal matrix for each distance.

    Classes have vectors of their own; with ``words``, those of each unit are added to its class's as context and
    tell it from the others of its class as target.
    """

    def __init__(self, flat: np.ndarray | None = None, seed: int = 7, classes: int = CLASSES, words: WordVectors | None = None):
        shapes = {"context": (classes, DIMENSIONS), "target": (classes, DIMENSIONS), "distance": (CONTEXT, DIMENSIONS), "bias": (classes,)}
        if flat is None:
            rng = np.random.default_rng(seed)
            flat = np.concatenate([
                rng.normal(0, 0.3, classes * DIMENSIONS * 2), np.full(CONTEXT * DIMENSIONS, 0.5), np.zeros(classes)
            ])
        self.flat = np.array(flat, dtype=np.float32)
        self.classes, self.words = classes, words
        at = 0
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    def class_stream(self, stream: np.ndarray) -> np.ndarray:
        return stream if self.words is None else self.words.classes.take(stream)

    def vectors(self, stream: np.ndarray) -> np.ndarray:
        own = self.context.take(self.class_stream(stream), axis=0)
        if self.words is not None:
            own += self.words.context.take(stream, axis=0)
        return own

    def expected(self, own: np.ndarray) -> np.ndarray:
        """The predicted target vector for each place after the first ``CONTEXT``, from the context vectors of all."""
        n = len(own) - CONTEXT
        total = own[CONTEXT - 1 : CONTEXT - 1 + n] * self.distance[0]
        for i in range(1, CONTEXT):
            total += own[CONTEXT - i - 1 : CONTEXT - i - 1 + n] * self.distance[i]
        return total

    def log_probabilities(self, stream: np.ndarray, part_size: int = 262_144) -> np.ndarray:
        """Natural log of each unit's normalised probability after its context, or each class's without ``words``."""
        out = np.empty(len(stream) - CONTEXT)
        for begin in range(0, len(out), part_size):
            part = stream[begin : begin + part_size + CONTEXT]
            expected, classes = self.expected(self.vectors(part)), self.class_stream(part[CONTEXT:])
            # A last column of ones takes the biases into the matrix product.
            x = np.ones((len(expected), DIMENSIONS + 1), np.float32)
            x[:, :-1] = expected
            out[begin : begin + len(x)] = _log_shares(x, self.target, self.bias, classes)
            if self.words is not None:
                self._add_within_classes(out[begin : begin + len(x)], x, part[CONTEXT:], classes)
        return out

    def _add_within_classes(self, logs: np.ndarray, x: np.ndarray, units: np.ndarray, classes: np.ndarray) -> None:
        order = np.argsort(classes, kind="stable")
        found, first = np.unique(classes[order], return_index=True)
        for k, start, end in zip(found, first, np.append(first[1:], len(order))):
            members = self.words.members[k]
            if len(members) > 1:
                own = order[start:end]
                logs[own] += _log_shares(x.take(own, axis=0), self.words.target.take(members, axis=0), self.words.bias[members], np.searchsorted(members, units[own]))

    def train(self, stream: np.ndarray, real: np.ndarray, noise: np.ndarray, rng: np.random.Generator, state: np.ndarray,
              batch: int = 2_048, samples: int = 64, rate: float = 0.1) -> None:
        """One pass of noise-contrastive estimation with AdaGrad steps; ``real`` marks true targets.

        The noise classes and words of a batch are shared by its targets, which makes its gradients matrix products.
        A word's frequency is its bias, so only what the context adds to it is left to learn.
        """
        shift = np.log(samples * noise).astype(np.float32)
        squares, words = LogBilinear(state, classes=self.classes), self.words
        for start in range(0, len(stream) - CONTEXT, batch):
            units = stream[start : start + batch + CONTEXT]
            part = self.class_stream(units)
            weight = real[start + CONTEXT : start + batch + CONTEXT].astype(np.float32)
            target, drawn = part[CONTEXT:], rng.choice(self.classes, samples, p=noise)
            own = self.vectors(units)
            x = self.expected(own)
            t_target, t_drawn, offset = self.target.take(target, axis=0), self.target[drawn], self.bias - shift
            g_data = (_sigmoid(np.einsum("ij,ij->i", x, t_target) + offset[target]) - 1) * weight
            g_false = x @ t_drawn.T
            g_false += offset[drawn]
            g_false = _sigmoid(g_false)
            g_false *= weight[:, None]
            g_x = g_false @ t_drawn
            t_target *= g_data[:, None]
            g_x += t_target

            shared = np.flatnonzero((target > FREQUENT) & (weight > 0))
            word, near, others = units[CONTEXT:][shared], x.take(shared, axis=0), words.draw(samples, rng)
            t_word, t_others = words.target.take(word, axis=0), words.target[others]
            g_word = _sigmoid(np.einsum("ij,ij->i", near, t_word) - np.log(samples, dtype=np.float32)) - 1
            g_others = near @ t_others.T
            g_others -= np.log(samples, dtype=np.float32)
            g_others = _sigmoid(g_others)
            t_word *= g_word[:, None]
            t_word += g_others @ t_others
            g_x[shared] += t_word

            gradient = LogBilinear(np.zeros_like(self.flat), classes=self.classes)
            g_own = np.zeros_like(own)
            for i in range(CONTEXT):
                at = slice(CONTEXT - i - 1, CONTEXT - i - 1 + len(x))
                g_own[at] += g_x * self.distance[i]
                gradient.distance[i] = np.einsum("ij,ij->j", g_x, own[at])
            gradient.context += _sums_by_place(part, g_own, self.classes)
            gradient.target += _sums_by_place(target, g_data[:, None] * x, self.classes)
            np.add.at(gradient.target, drawn, g_false.T @ x)
            gradient.bias += np.bincount(target, g_data, self.classes) + np.bincount(drawn, g_false.sum(axis=0), self.classes)
            gradient.flat /= max(1.0, weight.sum())
            squares.flat += gradient.flat**2
            self.flat -= rate * gradient.flat / np.sqrt(squares.flat)
            words.step(0, units, g_own, 4 * rate)
            words.step(1, np.append(word, others), np.concatenate((g_word[:, None] * near, g_others.T @ near)), 4 * rate)
        state[:] = squares.flat


def _log_shares(x: np.ndarray, targets: np.ndarray, bias: np.ndarray, chosen: np.ndarray, block_size: int = 131_072) -> np.ndarray:
    """The log of the chosen target's share in the exponentials of all ``targets``, for each row of ``x``.

    The last column of ``x`` is one. Blocks are small enough to stay in a core's cache.
    """
    weights = np.ascontiguousarray(np.column_stack((targets, bias)).T)
    ones, rows = np.ones(len(targets), np.float32), max(1, block_size // len(targets))
    own, total = np.empty(len(x), np.float32), np.empty(len(x), np.float32)
    room, row = np.empty((min(rows, len(x)), len(targets)), np.float32), np.arange(rows)
    with np.errstate(over="ignore"):
        for start in range(0, len(x), rows):
            at = slice(start, min(start + rows, len(x)))
            logits = np.matmul(x[at], weights, out=room[: at.stop - start])
            own[at] = logits[row[: len(logits)], chosen[at]]
            np.matmul(np.exp(logits, out=logits), ones, out=total[at])
    logs = own - np.log(np.maximum(total, 1e-30))
    # Exponentials of single precision overflow or vanish far from zero; such rows are taken relative to their largest.
    far = np.flatnonzero(~((total > 1e-25) & (total < 1e35)))
    for start in range(0, len(far), rows):
        at = far[start : start + rows]
        logits = x[at] @ weights
        logits -= logits.max(axis=1, keepdims=True)
        logs[at] = logits[row[: len(at)], chosen[at]] - np.log(np.exp(logits) @ ones)
    return logs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.negative(x)
    np.exp(np.minimum(out, 30, out=out), out=out)
    out += 1
    return np.reciprocal(out, out=out)


def _sums_by_place(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the ``rows`` of each of ``n`` places."""
    width = rows.shape[1]
    cells = (places[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), n * width).reshape(n, width).astype(np.float32)


def _streams(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]]:
    """For parts of a batch: units with ends before and after each text, each text's places, coded words."""
    for part in slices(texts, SLICE_BYTES):
        words, bounds = split_words(part, lower=True)
        coded = words.dictionary_encode()
        units = vocabulary.word_units(coded.dictionary)
        text = np.repeat(np.arange(len(part)), np.diff(bounds))
        stream = np.zeros(len(words) + len(part) * (CONTEXT + 1), dtype=np.int32)
        places = np.arange(len(words)) + (text + 1) * CONTEXT + text
        stream[places] = units[coded.indices.to_numpy()] if len(words) else 0
        ends = bounds[1:] + np.arange(1, len(part) + 1) * (CONTEXT + 1) - 1
        yield stream, places, ends, coded


def count_words(training: DataFrame) -> DataFrame:
    """Columns ``word`` and ``n``: how often each lower-cased word occurs in the whole ``text`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                found = split_words(part, lower=True)[0].value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return training.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Corpus totals over all ``counts``, and all words frequent enough to learn from.

    The least number of occurrences grows with the square root of the corpus, and the vocabulary about so too.
    Rarer words are looked up in ``counts`` when texts are scored.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    least = max(LEAST_COUNT, int(total["n"] ** 0.5 / 500))
    top = counts.where(F.col("n") >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = top["word"].combine_chunks(), top["n"].to_numpy()
    endings = GROUPS * max(2, int(len(words) ** 0.5) // GROUPS)
    tokens, distinct = np.zeros(endings), np.zeros(endings)
    ending = F.crc32(F.right("word", F.lit(ENDING_LETTERS)).cast("binary")) % endings
    rare = counts.where(F.col("n") < least).groupBy(ending.alias("ending"))
    for r in rare.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r["ending"]], distinct[r["ending"]] = r["n"], r["words"]
    unit_tokens = np.concatenate(([ends], n, tokens)).astype(np.float64)
    own = [crc32(e.encode()) % endings for e in pc.utf8_slice_codeunits(words[FREQUENT:], -ENDING_LETTERS).to_pylist()]
    common = np.arange(1 + min(FREQUENT, len(words)))
    classes = np.concatenate((common, _classes_by_frequency(np.append(own, np.arange(endings)).astype(np.int64) % GROUPS, unit_tokens[len(common) :])))
    return Vocabulary(total["n"] + ends, total["words"] + (ends > 0), ends, words, unit_tokens, classes.astype(np.int32), distinct)


def _classes_by_frequency(groups: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Class numbers after the frequent words': each group's units by frequency, in classes of doubling size."""
    order = np.lexsort((-tokens, groups))
    place = np.empty(len(groups), np.int64)
    place[order] = np.arange(len(groups)) - np.searchsorted(groups[order], groups[order])
    layer = np.log2(place // CLASS_WORDS + 1).astype(np.int64)
    return 1 + FREQUENT + np.unique(groups * 64 + layer, return_inverse=True)[1]


def _replica_texts(training: DataFrame) -> DataFrame:
    """The texts in no more parts than keep all cores busy.

    Each part yields the parameters of all words in it, so their size hangs on the cores and not on the number of input files.
    """
    return training.select("text").coalesce(2 * training.sparkSession.sparkContext.defaultParallelism)


def train_model(training: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """The average of the replicas that tasks train on all of the ``text`` column, weighted by tokens.

    A unit's own vectors are averaged over the tasks that met it, weighted by how often they did.
    """
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)
    noise = (np.bincount(vocabulary.unit_classes, vocabulary.unit_tokens, vocabulary.classes) + 1) ** 0.75
    noise /= noise.sum()
    columns = [f"v{i}" for i in range(2 * DIMENSIONS)]

    def replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        words = WordVectors(known)
        model, rng = LogBilinear(classes=known.classes, words=words), np.random.default_rng(11)
        model.bias[:] = np.log(noise)
        state = np.full(len(model.flat), 1e-6, dtype=np.float32)
        seen = np.zeros(len(known.unit_classes), dtype=np.int64)
        for batch in batches:
            for stream, places, ends, _ in _streams(batch.column(0), known):
                real = np.zeros(len(stream), dtype=bool)
                real[places] = real[ends] = True
                model.train(stream, real, noise, rng, state)
                seen += np.bincount(stream[real], minlength=len(seen))
        if seen.any():
            # The classes' parameters follow the units' as rows of the same width.
            width = 2 * DIMENSIONS
            flat = np.append(model.flat, np.zeros(-len(model.flat) % width, np.float32)).reshape(-1, width)
            met = np.flatnonzero(seen)
            places = np.concatenate((met, len(seen) + np.arange(len(flat))))
            weights = np.concatenate((seen[met], np.full(len(flat), seen.sum())))
            for start in range(0, len(places), 50_000):
                at = places[start : start + 50_000]
                own = at[at < len(seen)]
                rows = np.concatenate((np.hstack((words.context[own], words.target[own])), flat[at[len(own) :] - len(seen)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array(weights[start : start + 50_000]), *(pa.array(c) for c in np.ascontiguousarray(rows.T))],
                    ["place", "seen", *columns],
                )

    replicas = _replica_texts(training).mapInArrow(replica, f"place long, seen long, {', '.join(f'{c} float' for c in columns)}")
    mean = replicas.groupBy("place").agg(*[(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in columns]).toArrow()
    words = WordVectors(vocabulary)
    model = LogBilinear(classes=vocabulary.classes, words=words)
    if mean.num_rows:
        places, n = mean["place"].to_numpy(), len(vocabulary.unit_classes)
        flat = np.zeros((-(-len(model.flat) // len(columns)), len(columns)), np.float32)
        for i, c in enumerate(columns):
            values, table = mean[c].to_numpy(), (words.context, words.target)[i // DIMENSIONS]
            table[places[places < n], i % DIMENSIONS] = values[places < n]
            flat[places[places >= n] - n, i] = values[places >= n]
        model.flat[:] = flat.reshape(-1)[: len(model.flat)]
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each whole text of ``docs`` by a model learned from the whole texts of ``training``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies) and ``score`` (log10 probability under the model). A null text is empty. Without
    training texts all words are unknown and the model is untrained. Repeated rows are scored each,
    other columns are ignored.
    """
    counts = staged(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts, training.count())
    model = train_model(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.flat, model.words.context, model.words.target))

    ready: list[tuple[Vocabulary, LogBilinear]] = []  # built once in each worker

    def score(texts: pa.Array) -> pa.Array:
        if not ready:
            known, flat, context, target = shared.value
            ready.append((known, LogBilinear(flat, classes=known.classes, words=WordVectors(known, context, target))))
        known, own = ready[0]
        learned = len(known.words)
        counts_of = np.where(np.arange(len(known.unit_tokens)) <= learned, known.unit_tokens, 0)
        room = np.log10(known.unit_tokens[learned + 1 :] + SMOOTHING * (known.rare_words + 1))
        out = []
        for stream, places, ends, coded in _streams(texts, known):
            codes = coded.indices.to_numpy()
            logs = own.log_probabilities(np.concatenate((np.zeros(CONTEXT, np.int32), stream))) / np.log(10)
            starts = np.concatenate(([0], ends[:-1] + 1)) + CONTEXT
            by_text = np.searchsorted(places, np.append(starts, len(stream)))
            units = stream[places]
            is_rare = units > learned
            count_logs = np.where(is_rare, 0.0, np.log10(counts_of[units] + SMOOTHING))
            inside = np.zeros(len(units))
            inside[is_rare] = -room[units[is_rare] - learned - 1]
            rare = codes[is_rare]
            rare_bounds = np.concatenate(([0], np.cumsum(is_rare)))[by_text]
            out.append(pa.StructArray.from_arrays(
                [
                    pa.array(np.diff(by_text)),
                    pa.array(_between(count_logs, by_text)),
                    pa.array(_between(logs[places] + inside, by_text) + logs[ends]),
                    pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pc.take(coded.dictionary, pa.array(rare))),
                ],
                ["n_words", "count_logs", "score", "rare"],
            ))
        return pa.concat_arrays(out) if out else pa.array([], _SCORED)

    scored = F.arrow_udf(score, "n_words long, count_logs double, score double, rare array<string>")
    rows = docs.select(F.col("doc_id"), scored("text").alias("s")).select("doc_id", "s.*")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "word-scores")
    found = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    found = found.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"), F.count("n").alias("rare_known")
    )
    total = F.lit(float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))))
    end = float(np.log10(vocabulary.ends + SMOOTHING))
    n_tokens, rare_logs = F.col("n_words") + 1, F.coalesce("rare_logs", F.lit(0.0))
    return rows.join(found, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_words") - F.size("rare") + F.coalesce("rare_known", F.lit(0)) + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + rare_logs + end - n_tokens * total).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"),
    )


_SCORED = pa.struct([("n_words", pa.int64()), ("count_logs", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.string()))])


def _between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def document_scores(spark, root: str) -> DataFrame:
    """Score every document by a model learned from nine tenths of them, chosen by id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = score_texts(docs, docs.where(~is_held_out("doc_id", 10)))
    return scores.select("doc_id", is_held_out("doc_id", 10).alias("held_out"), *scores.columns[1:])

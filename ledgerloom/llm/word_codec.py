"""Encode whole texts with a byte-pair tokenizer and decode them again, by guessing and verifying.

Merging symbols in order of rank is slow, so each word first gets a guess: always the longest token that fits. Two
neighbouring tokens are compatible if encoding their joined text leaves them apart, and a word whose
neighbours are all compatible is encoded right. Guesses and checks run over all distinct words of a
batch at once; only the words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import slices, split_words

#: Symbols are characters below this; the last one of a word that marks its end has it added.
END = 1 << 10
NEVER = 1 << 30
#: Merges that all words of a batch make side by side.
ROUNDS = 64
#: Distinct words taken at once.
GROUP = 50_000
#: White space that may stand inside a string without plain blanks.
OTHER_BLANK = re.compile(r"[^\S ]")
#: Texts are taken in parts of about so many bytes.
SLICE_BYTES = 4_000_000


class Merges:
    """The merges of a vocabulary, with each token known by its id.

    ``merges`` are (left, right, joined) ids in order of rank, ``symbols`` the ids of single symbols by code.
    """

    def __init__(self, merges: np.ndarray, symbols: dict[int, int], size: int):
        self.symbols = np.full(2 * END, -1, np.int32)
        self.symbols[list(symbols)] = list(symbols.values())
        self.size = size
        self.joined = merges[:, 2].astype(np.int32)
        keys = merges[:, 0].astype(np.int64) * size + merges[:, 1]
        self.by_pair = {k: rank for rank, k in enumerate(keys.tolist())}
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)

    def merge(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact encoding of words: the pair of least rank is joined first, of equal ones the leftmost.

        Every word joins one pair a round. Words that need very many rounds are finished one by one.
        """
        ids, word = self.symbols[codes], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        done_ids, done_words = [], []
        for _ in range(ROUNDS):
            rank = np.full(len(ids), NEVER, np.int64)
            rank[:-1] = np.where(word[1:] == word[:-1], self.rank(ids[:-1], ids[1:]), NEVER)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(first, len(ids)))
            # The place in its low bits makes the leftmost of equal ranks the least.
            least = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            ended = np.repeat(least >> 32 == NEVER, sizes)
            at = least[least >> 32 < NEVER] & 0xFFFFFFFF
            ids[at] = self.joined[rank[at]]
            left = ~ended
            left[at + 1] = False
            done_ids.append(ids[ended])
            done_words.append(word[ended])
            ids, word = ids[left], word[left]
            if not len(ids):
                break
        else:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            for own, k in zip(np.split(ids, first[1:]), word[first]):
                done_ids.append(np.array(self._merge_one(own.tolist()), np.int32))
                done_words.append(np.full(len(done_ids[-1]), k))
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(bounds) - 1)

    def _merge_one(self, ids: list[int]) -> list[int]:
        n, size, found = len(ids), self.size, self.by_pair
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []

        def wait(i: int, j: int) -> None:
            rank = found.get(ids[i] * size + ids[j])
            if rank is not None:
                heapq.heappush(waiting, (rank, i, ids[i], ids[j]))

        for i in range(n - 1):
            wait(i, i + 1)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.joined[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                wait(i, k)
            if before[i] >= 0:
                wait(before[i], i)
        return [t for t in ids if t >= 0]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens are joined, ``NEVER`` if they are not."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER) if len(self.keys) else np.full(len(keys), NEVER)


@dataclass
class Codec:
    """A compiled tokenizer: what each worker needs to encode and decode.

    ``edges`` holds, for each token, the tokens at its right and its left edge while it is built, and ``until`` the
    rank of the merge that ends each; both are padded with -1.
    """

    merges: Merges
    steps: np.ndarray
    targets: np.ndarray
    accepts: np.ndarray
    edges: np.ndarray
    until: np.ndarray
    texts: pa.Array

    def propose(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match tokens of all words, and where each word's begin and end."""
        ends = np.repeat(bounds[1:], np.diff(bounds))
        token, length = np.full(len(codes), -1, np.int32), np.ones(len(codes), np.int32)
        here, state, depth = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        while len(here):
            key = state * (2 * END) + codes[here + depth]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            going = self.steps[at] == key
            here, state, depth = here[going], self.targets[at[going]], depth + 1
            accepted = self.accepts[state]
            good = accepted >= 0
            token[here[good]], length[here[good]] = accepted[good], depth
            more = here + depth < ends[here]
            here, state = here[more], state[more]
        chosen, now = np.zeros(len(codes), bool), bounds[:-1]
        while len(now):
            chosen[now] = True
            following = now + length[now]
            now = following[following < ends[now]]
        return token[chosen], np.concatenate(([0], np.cumsum(chosen)))[bounds]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours stays apart when their joined text is encoded.

        It does not if two tokens that meet at the border at some moment are joined before either is used up. A merge
        of the same rank on the left comes first, one on the right comes later.
        """
        apart = (left >= 0) & (right >= 0)
        for i in range(self.edges.shape[2]):
            a, a_until = self.edges[0][left, i], self.until[0][left, i]
            for j in range(self.edges.shape[2]):
                open_ = np.flatnonzero(apart & (a >= 0) & (self.edges[1][right, j] >= 0))
                if not len(open_):
                    break
                b = right[open_]
                rank = self.merges.rank(a[open_], self.edges[1][b, j])
                apart[open_[(rank < a_until[open_]) & (rank <= self.until[1][b, j])]] = False
        return apart

    def encode(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given by their symbols, and where each word's begin and end."""
        ids, places = self.propose(codes, bounds)
        counts = np.diff(places)
        word = np.repeat(np.arange(len(counts)), counts)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner].astype(np.int64) << 32 | ids[inner + 1].astype(np.int64) & 0xFFFFFFFF, return_inverse=True)
        fits = self.compatible(pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.uint32).astype(np.int32))
        wrong = np.zeros(len(counts), bool)
        wrong[word[inner[~fits[which]]]] = True
        wrong[word[ids < 0]] = True
        failing = np.flatnonzero(wrong)
        if not len(failing):
            return ids, places
        own, sizes = expand(codes, bounds, failing)
        merged, counts[failing] = self.merges.merge(own, np.concatenate(([0], np.cumsum(sizes))))
        right = np.repeat(wrong, counts)
        out = np.empty(len(right), np.int32)
        out[~right] = ids[~wrong[word]]
        out[right] = merged
        return out, np.concatenate(([0], np.cumsum(counts)))


def compile_codec(vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = "") -> Codec:
    """Compile a byte-pair vocabulary whose merged tokens end with ``word_end`` where they end a word."""

    def symbols(token: str) -> list[int]:
        if word_end and token.endswith(word_end):
            codes = list(map(ord, token[: -len(word_end)]))
            return codes[:-1] + [codes[-1] + END] if codes else []
        return list(map(ord, token))

    size = max(vocabulary.values()) + 1
    codes = {i: c for t, i in vocabulary.items() if (c := symbols(t)) and max(c) < 2 * END}
    rows = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
    known = Merges(np.array(rows, np.int64).reshape(-1, 3), {c[0]: i for i, c in codes.items() if len(c) == 1}, size)

    # A token takes part in guesses only if its own text is encoded as that one token.
    edges: tuple[dict, dict] = {}, {}
    made = {joined: (a, b, rank) for rank, (a, b, joined) in reversed(list(enumerate(rows)))}
    ways = np.bincount([r[2] for r in rows], minlength=size)
    merged = [i for i in made if ways[i] == 1 and i in codes]
    flat = np.array([c for i in merged for c in codes[i]], np.int64)
    whole = known.merge(flat, np.cumsum([0] + [len(codes[i]) for i in merged]))[1] == 1 if merged else []
    usable = [i for i, c in codes.items() if len(c) == 1] + [i for i, alone in zip(merged, whole) if alone]
    for i in usable:
        for side in (0, 1):
            found, now, until = [], i, NEVER
            while now >= 0:
                found.append((now, until))
                now, until = (made[now][1 - side], made[now][2]) if now in made else (-1, 0)
            edges[side][i] = found
    depth = max((len(f) for side in edges for f in side.values()), default=1)
    edge, until = np.full((2, size, depth), -1, np.int32), np.zeros((2, size, depth), np.int32)
    for side in (0, 1):
        for i, found in edges[side].items():
            edge[side, i, : len(found)], until[side, i, : len(found)] = zip(*found)

    trie: dict[int, int] = {}
    accepts = [-1]
    for i in usable:
        state = 0
        for c in codes[i]:
            state = trie.setdefault(state * 2 * END + c, len(accepts))
            if state == len(accepts):
                accepts.append(-1)
        accepts[state] = i
    steps = np.array(sorted(trie), np.int64)
    texts = [""] * size
    for t, i in vocabulary.items():
        texts[i] = t
    return Codec(known, steps, np.array([trie[k] for k in steps.tolist()], np.int64), np.array(accepts, np.int32), edge, until, pa.array(texts))


class TextCodec:
    """Encodes as the ``tokenizers`` library does without added markers, for tokenizers that drop white space.

    A special token's own text inside a document is that one token, which is the library's default. The
    decoded text is the library's too: all tokens, specials included, joined by blanks.
    """

    def __init__(self, definition: str):
        described = json.loads(definition)
        model, added = described["model"], described.get("added_tokens") or []
        refused = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(k) for k in refused) or described.get("decoder"):
            raise ValueError("only byte-pair tokenizers over bytes, whose tokens are joined by blanks, can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or t["content"].split() != [t["content"]] for t in added):
            raise ValueError("added tokens must be plain strings without blanks")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.word_end = bool(model.get("end_of_word_suffix"))
        self.special = {t["content"]: t["id"] for t in added}
        vocabulary = {**model["vocab"], **self.special}
        self.codec = compile_codec(vocabulary, merges, model.get("end_of_word_suffix") or "")
        self.definition = definition
        self.__setstate__(self.__dict__)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("normalizer", "pre_tokenizer", "splits")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        tokenizer = Tokenizer.from_str(self.definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.splits = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _normalized(self, parts: list[str]) -> list[str]:
        if not self.normalizer:
            return parts
        joined = " ".join(parts)
        if "" not in parts and not OTHER_BLANK.search(joined):
            plain = self.normalizer.normalize_str(joined).split(" ")
            if len(plain) == len(parts):
                return plain
        return list(map(self.normalizer.normalize_str, parts))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of strings without blanks, and where each string's begin and end."""
        parts, owners, marks = chunks, np.arange(len(chunks)), []
        if self.splits and any(map(self.splits.search, chunks)):
            parts, owners = [], []
            for i, chunk in enumerate(chunks):
                for part in self.splits.split(chunk):
                    if part in self.special:
                        marks.append((len(parts), self.special[part]))
                        part = ""
                    parts.append(part)
                    owners.append(i)
            owners = np.array(owners)
        plain = self._normalized(parts)
        found = self.pre_tokenizer.pre_tokenize_str(" ".join(plain))
        ends = np.cumsum([len(x) + 1 for x in plain])
        part_of = np.searchsorted(ends, np.array([at for _, (at, _) in found], np.int64), side="right")
        words = pa.array([w for w, _ in found], pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        codes = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum([len(w) for w in distinct]))).astype(np.int64)
        if self.word_end and len(distinct):
            codes[bounds[1:] - 1] += END
        ids, places = self.codec.encode(codes, bounds)
        ids, counts = expand(ids, places, words.indices.to_numpy())
        part_of = np.repeat(part_of, counts)
        if marks:
            at, special = np.array(marks).T
            order = np.argsort(np.append(part_of, at), kind="stable")
            ids, part_of = np.append(ids, special)[order].astype(np.int32), np.append(part_of, at)[order]
        return ids, np.searchsorted(owners[part_of], np.arange(len(chunks) + 1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts, and where each text's begin and end; a null text has none."""
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        groups = [self.encode_chunks(coded.dictionary[i : i + GROUP].to_pylist()) for i in range(0, len(coded.dictionary), GROUP)]
        ids = np.concatenate([g[0] for g in groups] or [np.zeros(0, np.int32)])
        places = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(g[1]) for g in groups] or [np.zeros(0, np.int64)]))))
        ids, counts = expand(ids, places, coded.indices.to_numpy())
        return ids, np.concatenate(([0], np.cumsum(counts)))[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """The UTF-8 text of each run of tokens."""
        spaced = pc.binary_join_element_wise(self.codec.texts, "", " ").take(pa.array(ids)).cast(pa.large_string())
        offsets = np.frombuffer(spaced.buffers()[1], np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        data = memoryview(spaced.buffers()[2] or b"")
        return [data[offsets[a] : max(offsets[a], offsets[b] - 1)] for a, b in zip(bounds[:-1], bounds[1:])]


def expand(values: np.ndarray, places: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that ``chosen`` names, one after another, and the length of each."""
    counts = np.diff(places)[chosen]
    shift = places[:-1][chosen] - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def encode_texts(text: Column | str, tokenizer_file: str, spark) -> Column:
    """A struct of ``ids``, the tokens of each whole text, and ``decoded``, the text they give back.

    ``tokenizer_file`` is compiled on the driver and sent to the executors. Null and empty texts have no tokens.
    """
    return _with_codec(text, tokenizer_file, spark, _whole, "ids array<int>, decoded string")


def _whole(codec: TextCodec, texts: pa.Array) -> pa.Array:
    ids, bounds = codec.encode(texts)
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
    decoded = pa.array([str(t, "utf-8") for t in codec.decode(ids, bounds)], pa.string())
    return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])


def _digests(codec: TextCodec, texts: pa.Array) -> pa.Array:
    ids, bounds = codec.encode(texts)
    raw = memoryview(ids.astype("<u4").tobytes())
    of_ids = [hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    of_text = [hashlib.sha256(t).hexdigest() for t in codec.decode(ids, bounds)]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )


def _with_codec(text: Column | str, tokenizer_file: str, spark, make, schema: str) -> Column:
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(TextCodec(f.read()))

    def run(texts: pa.Array) -> pa.Array:
        parts = [make(shared.value, part) for part in slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else make(shared.value, pa.array([], pa.string()))

    return F.arrow_udf(run, schema)(text)


def document_encodings(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to.

    Ids are digested as little-endian 32-bit numbers. Repeated rows are encoded each; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = _with_codec("text", tokenizer_file, spark, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", found.alias("e")).select("doc_id", "e.*")

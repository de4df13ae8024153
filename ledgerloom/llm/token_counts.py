"""Count the tokens that a byte-pair tokenizer gives whole texts, without building the tokens.

The merges of a tokenizer file are compiled into a deterministic transducer that reads
a piece of text symbol by symbol and whose transitions carry the number of tokens gained
or lost. It rests on a property of such vocabularies: the encoding of a text ends in
the one token that may follow the encoding of what lies before it. A state therefore
needs only the places at which a longer token could still have begun. States are
determined when a text first reaches them.

White space always returns the transducer to its start, so the state map of the
chunk between two blanks is a plain number. The maps of all chunks of a batch are
computed once per distinct chunk, and a running sum composes them into documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import slices, split_words, sums_between

#: (symbols since this place, token that ends there, tokens up to there less tokens up to now)
Place = tuple[str, str, int]
never = 1 << 60


class CountingTransducer:
    """Token counts of a byte-pair vocabulary; ``merges`` are pairs in order of rank."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str = "", most_states: int = 400_000):
        self.word_end = word_end
        self.most_states = most_states
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts: dict[str, tuple[str, str]] = {}
        for left, right in merges:
            self.parts.setdefault(left + right, (left, right))
        self.begun = {t[:i] for t in self.parts for i in range(1, len(t))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.borders: tuple[dict, dict] = {}, {}
        self._forget()

    def _forget(self) -> None:
        self.places: list[tuple[Place, ...]] = [(("", "", 0),)]
        self.number = {self.places[0]: 0}
        self.next: list[dict[str, tuple[int, int]]] = [{}]
        self.last: list[dict[str, int]] = [{}]

    def count(self, piece: str) -> int:
        """Tokens of one pre-tokenized piece."""
        if not piece:
            return 0
        if len(self.places) > self.most_states:
            self._forget()
        state = total = 0
        for symbol in piece[:-1] if self.word_end else piece:
            found = self.next[state].get(symbol)
            if found is None:
                found = self._determine(state, symbol)
            state, gain = found
            total += gain
        if self.word_end:
            symbol = piece[-1]
            gain = self.last[state].get(symbol)
            if gain is None:
                gain = self.last[state][symbol] = self._ending(self.places[state], symbol + self.word_end)[1]
            total += gain
        return total

    def _determine(self, state: int, symbol: str) -> tuple[int, int]:
        token, gain = self._ending(self.places[state], symbol)
        still_open = [(s + symbol, t, n - gain) for s, t, n in self.places[state] if s + symbol in self.begun]
        places = (*still_open, ("", token, 0))
        to = self.number.get(places)
        if to is None:
            to = self.number[places] = len(self.places)
            self.places.append(places)
            self.next.append({})
            self.last.append({})
        self.next[state][symbol] = to, gain
        return to, gain

    def _ending(self, places: tuple[Place, ...], symbol: str) -> tuple[str, int]:
        """The token that ends the text once ``symbol`` is read, and the tokens gained by it."""
        for since, before, n in places:
            token = since + symbol
            if (not since or token in self.parts) and (not before or self._may_follow(before, token)):
                return token, n + 1
        raise ValueError(f"these merges give no encoding that ends in {symbol!r}")

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        They do unless some pair across the border is merged while both of its sides still stand
        alone; of equal merges, the leftmost comes first.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 4 * self.most_states:
                self.fits.clear()
            known = self.fits[left, right] = all(
                not (a + b in self.parts and (r := self.rank.get((a, b), never)) < until_a and r <= until_b)
                for a, until_a in self._border(left, 1)
                for b, until_b in self._border(right, 0)
            )
        return known

    def _border(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one side of a token while it is built, and the merge that ends it."""
        found = self.borders[side].get(token)
        if found is None:
            found, now, until = [], token, never
            while now:
                found.append((now, until))
                pair = self.parts.get(now)
                now, until = (pair[side], self.rank[pair]) if pair else ("", never)
            self.borders[side][token] = found
        return found


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-pair tokenizer in JSON.

    Markers that the library would add around a text are left out; a special token's own text
    inside a document counts as that one token, which is the library's default.
    """

    def __init__(self, definition: str, most_pieces: int = 1_000_000):
        described = json.loads(definition)
        model = described["model"]
        added = described.get("added_tokens") or []
        refused = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(k) for k in refused):
            raise ValueError("only byte-pair tokenizers over bytes can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or t["content"].split() != [t["content"]] for t in added):
            raise ValueError("added tokens must be plain strings without blanks")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = CountingTransducer(merges, model.get("end_of_word_suffix") or "")
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        self.pieces: dict[str, int] = {}
        self.most_pieces = most_pieces

    def distinct(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk; a chunk has no blank inside."""
        extra = np.zeros(len(chunks), np.int64)
        if self.special:
            for i, chunk in enumerate(chunks):
                if (n := len(self.special.findall(chunk))):
                    chunks[i], extra[i] = self.special.sub(" ", chunk), n
        plain = list(map(self.normalizer.normalize_str, chunks)) if self.normalizer else chunks
        found = self.pre_tokenizer.pre_tokenize_str(" ".join(plain))
        if len(self.pieces) > self.most_pieces:
            self.pieces.clear()
        known, count = self.pieces, self.transducer.count
        counts = []
        for piece, _ in found:
            n = known.get(piece)
            if n is None:
                n = known[piece] = count(piece)
            counts.append(n)
        ends = np.cumsum([len(x) + 1 for x in plain])
        owner = np.searchsorted(ends, np.array([at for _, (at, _) in found], np.int64), side="right")
        return extra + np.bincount(owner, weights=counts, minlength=len(chunks)).astype(np.int64)

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a batch."""
        counts = []
        for part in slices(texts):
            words, bounds = split_words(part)
            coded = words.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            each = [self.distinct(distinct[i : i + 20_000]) for i in range(0, len(distinct), 20_000)]
            each = np.concatenate(each) if each else np.zeros(0, np.int64)
            counts.append(sums_between(each[coded.indices.to_numpy()], bounds))
        return np.concatenate(counts) if counts else np.zeros(0, np.int64)


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(text: Column | str, tokenizer_file: str, spark) -> Column:
    """A column with the number of tokens of each whole text; a null text has none.

    ``tokenizer_file`` is read on the driver and sent to the executors. White space must separate
    tokens in that tokenizer, that is, its pre-tokenizer must drop it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    TokenCounter(definition)
    shared, name = spark.sparkContext.broadcast(definition), hashlib.sha256(definition.encode()).hexdigest()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = _COUNTERS.get(name)
        if own is None:
            _COUNTERS.clear()
            own = _COUNTERS[name] = TokenCounter(shared.value)
        return pa.array(own.texts(texts))

    return count(text)


def document_token_counts(spark, root: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", tokenizer_file, spark).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)

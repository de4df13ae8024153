"""Corpus operators against plain Python that follows their definitions, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from ledgerloom.llm import chat_template, decontamination, language_model, packing, simhash


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts of few different words in many spellings, so that windows, words and shingles meet by chance."""
    rng = random.Random(12)
    words = ["a", "B", "b", "É", "é", "don't", "x-y", "漢字", "7", " ", "\x1f", "İ", "..."]
    rows = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "\n", "  "]) for _ in range(rng.choice([1, 2, 5, 12, 40, 90]))) for _ in range(150)]
    return [*rows, None, "", " \n", rows[0], rows[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()


def test_fingerprints_of_shingles(docs, texts):
    def fingerprint(text: str | None) -> int:
        words = _words(_lower(text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    got = {r.doc_id: f"{r.fingerprint % 2**64:016x}" for r in simhash.group_near_duplicates(docs).collect()}
    assert got == {i: f"{fingerprint(t):016x}" for i, t in enumerate(texts)}


def test_benchmark_windows_in_documents(spark, docs, texts):
    rng = random.Random(13)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [word.findall(_lower(t or "")) for t in texts]
    long = [w for w in split if len(w) > 14]
    items = {str(i): " ".join(w[k : k + rng.choice([2, 9, 10, 11, 14])]) for i, w in enumerate(rng.choices(long, k=25)) for k in [rng.randrange(4)]}
    items |= {"98": "", "99": "É? DON t!"}
    table = spark.createDataFrame([(int(k), v) for k, v in items.items()], "item_id int, text string")
    for most_broadcast_bytes in (100_000_000, 0):
        hits = decontamination.find_benchmark_hits(docs, table, most_broadcast_bytes=most_broadcast_bytes)
        found = {r.doc_id: (set(r.hit), r["items"]) for r in hits.collect()}
        want = {}
        for i, words in enumerate(split):
            covered, by = set(), set()
            for item, text in items.items():
                own = word.findall(_lower(text))
                n = min(10, len(own))
                windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) in windows:
                        covered |= set(range(k, k + n))
                        by.add(item)
            if by:
                want[i] = covered, sorted(by)
        assert found == want and len(want) > 20
    measured = {r.doc_id: r for r in decontamination.measure_contamination(docs, table).collect()}
    for i, words in enumerate(split):
        covered, by = want.get(i, (set(), []))
        r = measured[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(covered), len(by), bool(covered))
        assert r.items_sha256 == hashlib.sha256(",".join(by).encode()).hexdigest()


def test_scores_by_word_frequency(spark, docs, texts):
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    training = spark.createDataFrame([(i, t) for i, t in enumerate(learned)], "doc_id long, text string")
    end = object()
    counts = Counter(w for t in learned for w in [*_words(_lower(t or "")), end])
    total = sum(counts.values())
    for r in language_model.score_texts(docs, training).collect():
        tokens = [*_words(_lower(texts[r.doc_id] or "")), end]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0


def test_what_formatted_conversations_say(spark):
    # Made-up turns, some of which write control strings.
    rng = random.Random(14)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "\\", "<", "|", "é", "🎉", " "]
    turns = [(c, t, rng.choice(["user", "assistant"]), "".join(rng.choices(parts, k=rng.randrange(9)))) for c in range(60) for t in range(rng.randint(1, 5))]
    frame = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_template.formatted_conversations(frame).collect()}
    for conv, own in itertools.groupby(turns, lambda t: t[0]):
        own = list(own)
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        r = got.pop(conv)
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss)) and r.formatted_chars > len(whole)
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss))
    assert not got


def _least_cost(lengths: tuple[int, ...], permitted: tuple[int, ...]) -> float:
    """The cost of the best of all ways to put the pieces into sequences."""
    if not lengths:
        return 0.0
    first, rest = lengths[0], lengths[1:]
    best = math.inf
    for n in range(len(rest) + 1):
        for others in itertools.combinations(range(len(rest)), n):
            tokens = first + sum(rest[i] for i in others)
            if tokens <= permitted[-1]:
                size = next(x for x in permitted if x >= tokens)
                left = tuple(x for i, x in enumerate(rest) if i not in others)
                best = min(best, packing.sequence_cost(size) + _least_cost(left, permitted))
    return best


def test_packing_costs_little_more_than_the_best():
    rng, permitted = random.Random(15), (8, 16, 32)
    spent = least = 0.0
    for _ in range(150):
        lengths = tuple(rng.randint(1, 32) for _ in range(rng.randint(1, 7)))
        packed = packing.pack_lengths(lengths, permitted)
        assert sorted(i for _, inside in packed for i in inside) == list(range(len(lengths)))
        for size, inside in packed:
            assert size == next(x for x in permitted if x >= sum(lengths[i] for i in inside))
        spent += sum(packing.sequence_cost(size) for size, _ in packed)
        least += _least_cost(lengths, permitted)
    assert least <= spent + 1e-9 and spent < 1.05 * least

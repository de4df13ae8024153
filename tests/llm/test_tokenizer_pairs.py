"""Encoding, token alignment and ranked search against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import lexical_search, token_alignment, word_codec

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.isdir(TOKENIZERS), reason="set TOKENIZER_DIR to the folder of tokenizer files")

#: Made-up texts: odd signs, markers of special tokens, very long words and runs of blanks.
ODD = [
    "", None, " ", "a", "x  y", "a▁b c", "<s> </s> <|endoftext|>x<|startoftext|> y", "日本語 テスト", "a\x00b", "İstanbul STRAßE ΑΣ ﬁ",
    "x" * 3000, "é é 😀 👨‍👩‍👧", " " * 5000 + "a", "ab cd " * 100 + "漢字" * 300 + " ef gh" * 300, "don't we'll 'tis 12345",
    "\n\n a b\x1cc\n\n\nd\r\n", "! ?" * 500, "word " * 500,
]


def _prose(n: int) -> list[str]:
    rng = random.Random(3)
    parts = "th er on an in re es ti en at Sch ung qu zz ' . , é".split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 300))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + _prose(30)
    rows = [*enumerate(texts), (3, "a"), (None, "again word")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, score string, rank int")


def _key(row: tuple) -> tuple:
    return tuple((x is not None, x) for x in row)


@needs_tokenizers
def test_encoded_and_decoded_as_by_the_library(spark, docs):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = docs.select("text", word_codec.encode_texts("text", file, spark).alias("e")).select("text", "e.*").collect()
    assert len(found) == docs.count()
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_a_vocabulary_whose_longest_match_is_often_wrong():
    merges = [("b", "c"), ("a", "b"), ("bc", "d"), ("ab", "bc"), ("a", "a"), ("aa", "aa")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "d", *(x + y for x, y in merges)])}
    codec = word_codec.compile_codec(vocabulary, merges)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(500)] + ["a" * 301, "abc" * 200]
    bounds = [0]
    for w in words:
        bounds.append(bounds[-1] + len(w))
    ids, places = codec.encode(np.array([ord(c) for w in words for c in w]), np.array(bounds))
    names = {i: t for t, i in vocabulary.items()}
    for k, word in enumerate(words):
        parts = list(word)
        while (ranked := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]):
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert [names[i] for i in ids[places[k] : places[k + 1]].tolist()] == parts


def _alignment(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Groups and links found byte by byte."""
    a_library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    rows, in_documents = [], Counter()
    for doc_id, text in texts:
        raw = (" " + text).encode() if text else b""
        a = a_library.encode(" " + text, add_special_tokens=False) if text else None
        starts = [len((" " + text)[:s].encode()) for s, _ in a.offsets] if text else []
        b = [(i, b_library.id_to_piece(i)) for i in b_library.encode(text or "")]
        pieces = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or b"".join(p for _, p in pieces) != raw or not text.isascii():
            continue
        ends = [*starts[1:], len(raw)]
        a_no = [k for k, (start, end) in enumerate(zip(starts, ends)) for _ in range(end - start)]
        b_no = [k for k, (_, p) in enumerate(pieces) for _ in p]
        links = sorted({(x, y) for x, y in zip(a_no, b_no)})
        cuts = [i for i in range(1, len(raw) + 1) if i == len(raw) or (a_no[i] != a_no[i - 1] and b_no[i] != b_no[i - 1])]
        shown, start = [], 0
        for end in cuts:
            shown.append("|".join(",".join(str(ids[k]) for k in sorted(set(no[start:end]))) for ids, no in ((a.ids, a_no), ([i for i, _ in pieces], b_no))))
            start = end
        ids = [(a.ids[x], pieces[y][0]) for x, y in links]
        rows.append((doc_id, len(a.ids), len(pieces), len(cuts), ids, hashlib.sha256(";".join(shown).encode()).hexdigest()))
        in_documents.update(set(ids))
    most = defaultdict(int)
    for (a, _), n in in_documents.items():
        most[a] = max(most[a], n)
    return [
        (d, n_a, n_b, n, len(ids), sum(in_documents[i] == most[i[0]] for i in ids), sum(in_documents[i] for i in ids), digest)
        for d, n_a, n_b, n, ids, digest in rows
    ]


@needs_tokenizers
@pytest.mark.parametrize("limits", [{}, {"range_bytes": 200, "shared_pairs": 40}])
def test_alignment_is_the_same_for_whole_and_cut_texts(spark, docs, limits):
    plain = docs.where("text IS NULL OR text RLIKE '^[\\\\x00-\\\\x7F]*$'")
    files = [os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = sorted(map(tuple, token_alignment.align_tokens(plain, *files, **limits).collect()), key=_key)
    expected = _alignment([(r.doc_id, r.text) for r in plain.collect()])
    known = {r[0] for r in expected}
    assert [r for r in found if r[0] in known] == sorted(expected, key=_key)
    assert all(r[1:] == (0, 0, 0, 0, 0, 0, "") for r in found if r[0] not in known)
    assert len(found) == plain.count()


@needs_tokenizers
def test_texts_that_a_tokenizer_changes_have_no_tokens(spark):
    files = [os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = spark.createDataFrame([(1, "a▁b"), (2, "ab cd " * 90 + "▁" + " ef" * 90), (3, "漢字")], "doc_id long, text string")
    found = {r.doc_id: (r.n_a, r.groups_sha256) for r in token_alignment.align_tokens(rows, *files, range_bytes=200).collect()}
    assert found[1] == found[2] == (0, "") and found[3][0] > 0
    assert token_alignment.align_tokens(rows.limit(0), *files).count() == 0


def _ranking(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    counted = [(d, c, sum(c.values())) for d, t in docs if d is not None and (c := Counter(terms(t)))]
    n_docs, length = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    pooled = defaultdict(set)
    for i, t in queries:
        pooled[i].update(terms(t))
    rows = []
    for i, wanted in pooled.items():
        scored = []
        for d, c, n in counted:
            m = 50 + (50 * n * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in wanted if t in c
            )
            if score > 0:
                scored.append((-score, d))
        rows += [(i, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:top]) if i is not None]
    return sorted(rows)


def test_search_finds_the_best_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SMALL", 2)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 9 : i * 9 + rng.randint(1, 60)])) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(60)] + [(5000 + r.doc_id, r.text) for r in docs.where("doc_id > 3").collect()]
    queries = [(1, rows[0][1]), (2, "w1 W2, w3!"), (3, "absent-word"), (4, None), (5, "w7"), (5, "w9 漢字漢字"), (None, "w1"), (6, rows[2][1])]
    table = spark.createDataFrame([(*r, 7) for r in rows] + [(None, "w1 w2", 7)], "doc_id long, text string, item_id int").repartition(3)
    items = spark.createDataFrame([(*q, "s") for q in queries], "item_id int, text string, score string")
    for top in (1, 10, 50):
        found = sorted(map(tuple, lexical_search.search_documents(table, items, "item_id", top).collect()))
        assert found == _ranking(rows, queries, top)
    assert lexical_search.search_documents(table.limit(0), items, "item_id").count() == 0
    assert lexical_search.search_documents(table, items.limit(0), "item_id").count() == 0

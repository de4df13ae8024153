"""The whole corpus pipeline on made-up documents, and what each stage may and may not drop."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import packing
from ledgerloom.llm.token_counts import TokenCounter

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="set TOKENIZER_DIR to the folder of tokenizer files")
SOUNDS = {"aa": ["tion", "the", "er", "and", "ing", "s"], "bb": ["eau", "é", "oux", "que", "les", "d"], "xx": ["wyk", "prz", "jmo", "vy", "szc"]}


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_sequences_hold_the_cleaned_documents(spark, scratch):
    rng = random.Random(4)
    leak = _text(rng, "aa", 30)
    rows = [(i, _text(rng, lang, rng.randint(60, 400)), lang) for i, lang in enumerate(["aa", "bb"] * 80)]
    clean = {i: t for i, t, _ in rows}
    rows += [(500, rows[0][1], "aa"), (501, rows[0][1], "aa"), (502, _text(rng, "aa", 50) + " " + leak, "aa"), (503, None, "aa"), (504, _text(rng, "xx", 200), None)]
    # Made-up personal data in documents that must stay.
    secrets = ["ann.lee@corp.example.com", "4111 1111 1111 1111", "Winter2024"]
    private = f"{_text(rng, 'aa', 200)} {secrets[0]} {_text(rng, 'aa', 9)} {secrets[1]} password={secrets[2]} {_text(rng, 'aa', 99)}"
    long = _text(rng, "bb", 9_000)
    rows += [(505, private, "aa"), (506, long, "bb")]
    table = spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, scratch).collect()
    documents, sequences, tokenizer = defaultdict(dict), defaultdict(int), Tokenizer.from_file(TOKENIZER)
    for r in pieces:
        documents[r.doc_id][r.piece] = r.text
        assert len(tokenizer.encode(r.text, add_special_tokens=False).ids) in (r.n_tokens, r.n_tokens - 1)
        sequences[r.sequence_id, r.sequence_length] += r.n_tokens
    assert all(used <= length for (_, length), used in sequences.items())
    joined = {i: "".join(parts[k] for k in range(len(parts))) for i, parts in documents.items()}
    assert len({0, 500, 501} & joined.keys()) == 1 and not {502, 503, 504} & joined.keys()
    assert {i: joined[i] for i in clean if i and i in joined} == {i: t for i, t in clean.items() if i}
    assert joined[506] == long and len(documents[506]) > 1
    assert len(joined[505]) == len(private) and not [s for s in secrets if s in joined[505]]


def test_long_texts_are_cut_at_blanks():
    with open(TOKENIZER, encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    for text in ("", "  ", " a  b\n" * 100 + " ", "x" * 5_000, "ab " * 50 + "漢字" * 200 + " cd"):
        parts = packing.cut_text(text, counter, 20)
        assert "".join(t for t, _ in parts) == text and all(n <= 20 for _, n in parts)
        assert [n for _, n in parts] == counter.texts(packing.pa.array([t for t, _ in parts])).tolist()

"""What the corpus operators store and send stays small."""

from __future__ import annotations

import numpy as np
import pytest

order_minhash = pytest.importorskip("ledgerloom.llm.order_minhash")
language_model = pytest.importorskip("ledgerloom.llm.language_model")


def test_fingerprints_are_stored_as_bytes_and_returned_as_digits(spark, monkeypatch):
    texts = [(1, "one two three four five", "one two three", 2), (2, " ", None, 3), (3, None, "six", 9)]
    pairs = spark.createDataFrame(texts, "doc_id long, text string, edited_text string, next_id long")
    tables = []
    monkeypatch.setattr(order_minhash, "staged", lambda df, name: tables.append(df) or df)
    got = {r.doc_id: r for r in order_minhash.compare_fingerprints(pairs).collect()}
    want = {r.doc_id: r.fingerprint for r in order_minhash.add_order_minhash(pairs).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == want
    assert want[2] == want[3] == "-" * 512
    assert (got[1].near_next, got[2].near_next, got[3].near_next) == (0.0, 1.0, None)
    sizes = {len(r.fingerprint) for r in tables[0].collect()}
    assert sizes == {0, 256}


def test_replicas_do_not_grow_with_the_number_of_files(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = spark.createDataFrame([(str(i),) for i in range(100)], "text string").repartition(10 * cores)
    assert language_model._replica_texts(texts).rdd.getNumPartitions() == 2 * cores
    assert language_model._replica_texts(spark.range(0, 9, 1, 1).selectExpr("string(id) AS text")).rdd.getNumPartitions() == 1


def test_shares_are_right_far_from_zero_and_across_blocks():
    rng = np.random.default_rng(1)
    x = np.ones((50, 4), np.float32)
    x[:, :-1] = rng.normal(0, 1, (50, 3)) * np.repeat([1, 300], 25)[:, None]
    targets, bias = rng.normal(0, 1, (9, 3)).astype(np.float32), rng.normal(0, 1, 9).astype(np.float32)
    chosen = rng.integers(0, 9, 50)
    logits = x[:, :-1].astype(float) @ targets.T + bias
    want = logits[np.arange(50), chosen] - np.logaddexp.reduce(logits, axis=1)
    for block_size in (1, 64, 100_000):
        found = language_model._log_shares(x, targets, bias, chosen, block_size)
        assert np.allclose(found, want, rtol=1e-4, atol=1e-4)


def test_rows_are_summed_by_place():
    rows = np.arange(8, dtype=np.float32).reshape(4, 2)
    assert language_model._sums_by_place(np.array([2, 0, 2, 2]), rows, 4).tolist() == [[2, 3], [0, 0], [10, 13], [0, 0]]

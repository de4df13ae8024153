"""Streaming jobs: the result after all input equals the batch job, across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from ledgerloom.plans import common, payments
from ledgerloom.plans.logs import access_log_rollup
from ledgerloom.plans.words import word_count
from ledgerloom.streaming import feeds as sf
from ledgerloom.streaming import rollups as sr
from ledgerloom.streaming.changelog import read_line_stream
from tests.oracle import rows_of


def split_table(src: str, dest_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files; returns their paths in order (not yet visible)."""
    table = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f".part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def reveal(paths: list[str]) -> None:
    """Make staged files visible to the stream (hidden names are ignored by the source)."""
    for p in paths:
        os.rename(p, os.path.join(os.path.dirname(p), os.path.basename(p)[1:]))


def test_payments_ingest_and_orders_survive_restart(spark, small_root, scratch):
    inputs, staged = {}, {}
    for source, table in common.FEED_TABLES.items():
        folder = os.path.join(scratch, "in", table)
        staged[source] = split_table(os.path.join(small_root, f"{table}.parquet"), folder, 3)
        inputs[source] = folder
    for paths in staged.values():
        reveal(paths[:1])
    ingest_out = os.path.join(scratch, "ingest")
    orders_out = os.path.join(scratch, "orders")
    for q in sf.start_payments_ingest(sf.payment_stream(spark, inputs), ingest_out):
        q.awaitTermination()
    sf.start_order_reconciliation(sf.payment_stream(spark, inputs), orders_out).awaitTermination()
    first = sf.read_ingested(spark, ingest_out).count()
    assert first > 0
    for paths in staged.values():
        reveal(paths[1:])
    # Restart: new queries on the same checkpoints pick up only the new files.
    for q in sf.start_payments_ingest(sf.payment_stream(spark, inputs, max_files=1), ingest_out):
        q.awaitTermination()
    sf.start_order_reconciliation(sf.payment_stream(spark, inputs, max_files=1), orders_out).awaitTermination()
    # A third run with nothing new changes nothing.
    for q in sf.start_payments_ingest(sf.payment_stream(spark, inputs), ingest_out):
        q.awaitTermination()

    assert rows_of(sf.read_ingested(spark, ingest_out)) == rows_of(common.payments(spark, small_root))
    want = rows_of(payments.order_reconciliation_query(spark, small_root))
    assert rows_of(sf.current_order_reconciliation(spark, orders_out)) == want


def test_word_count_and_log_rollup_survive_restart(spark, small_root, scratch):
    text_dir = os.path.join(scratch, "text")
    log_dir = os.path.join(scratch, "logs")
    text_parts = split_table(os.path.join(small_root, "text_lines.parquet"), text_dir, 2)
    log_parts = split_table(os.path.join(small_root, "access_log.parquet"), log_dir, 2)
    reveal(text_parts[:1])
    reveal(log_parts[:1])
    words_out = os.path.join(scratch, "words")
    logs_out = os.path.join(scratch, "rollup")
    sr.start_word_count(read_line_stream(spark, text_dir), words_out).awaitTermination()
    sr.start_access_log_rollup(read_line_stream(spark, log_dir), logs_out).awaitTermination()
    # Fold the first batches into a snapshot; later reads start from it.
    from ledgerloom.streaming.changelog import snapshot

    assert snapshot(spark, os.path.join(words_out, "changes"), ["word"], ["n"]) is not None
    reveal(text_parts[1:])
    reveal(log_parts[1:])
    sr.start_word_count(read_line_stream(spark, text_dir), words_out).awaitTermination()
    sr.start_access_log_rollup(read_line_stream(spark, log_dir), logs_out).awaitTermination()
    assert rows_of(sr.current_word_count(spark, words_out)) == rows_of(word_count(spark, small_root))
    assert rows_of(sr.current_access_log_rollup(spark, logs_out)) == rows_of(access_log_rollup(spark, small_root))

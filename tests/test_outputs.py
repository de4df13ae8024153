"""What jobs leave behind: stored tables, reports, resumed runs, safe replacement."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerloom.functions import parse_money
from ledgerloom.operators.text import tokenize
from ledgerloom.plans import checks, common, keyed, logs, payments
from ledgerloom.sources.lines import LINE_SCHEMA
from ledgerloom.streaming import feeds as sf
from pyspark.sql import functions as F
from tests.oracle import rows_of


def _ledger_line(day, ticket, amount):
    return f"S1;{day} 10:00:00;1;c;{ticket};1;01;手机支付宝支付;CNY;{amount};{amount};0;0;PAID;A{ticket};;r"


def _write_feeds(spark, root, ledger, part="0"):
    """Made-up feeds; the two statements have only a header."""
    for source, table in common.FEED_TABLES.items():
        lines = ledger if source == "BOH" else ["header"]
        rows = [(f"{source}/2024-03-02/{part}.txt", i, v) for i, v in enumerate(lines)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_stream_keeps_orders_after_odd_dates(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    odd = [_ledger_line(d, f"x{i}", "1.00") for i, d in enumerate(["2024-13-05", "2024-01-32", "2094-01-01"])]
    _write_feeds(spark, root, ["header", *odd, _ledger_line("2024-03-01", "1", "2.00")])
    sf.start_order_reconciliation(sf.payment_stream(spark, sf.feed_paths(root)), out).awaitTermination()
    _write_feeds(spark, root, ["header", _ledger_line("2024-03-01", "1", "3.00"), _ledger_line("2024-02-28", "2", "4.00")], "1")
    sf.start_order_reconciliation(sf.payment_stream(spark, sf.feed_paths(root)), out).awaitTermination()
    want = rows_of(payments.order_reconciliation_query(spark, root))
    assert len(want) == 5
    assert rows_of(sf.current_order_reconciliation(spark, out)) == want


def test_task_without_valid_rows(spark, scratch):
    root = os.path.join(scratch, "in")
    _write_feeds(spark, root, ["header", "cut;line"])
    assert payments.payment_order_reconciliation(spark, root).count() == 0
    assert [r.line for r in payments.reconciliation_verdict(spark, root).collect()] == ["SUCCESS:0.00"]


def test_text_files_give_the_same_orders(spark, small_root, scratch):
    folders = {}
    for source, table in common.FEED_TABLES.items():
        folders[source] = os.path.join(scratch, source)
        spark.read.parquet(f"{small_root}/{table}.parquet").select("value").write.text(folders[source])
    lines = payments.reconcile_feed_files(spark, folders, os.path.join(scratch, "out")).collect()
    again = payments.reconcile_feed_files(spark, folders, os.path.join(scratch, "out"))
    stored = spark.read.parquet(os.path.join(scratch, "out", "task", "order_reconciliation"))
    assert rows_of(stored) == rows_of(payments.order_reconciliation_query(spark, small_root))
    assert Counter(lines) == Counter(again.collect())
    assert again.where("report = 'discrepancies'").count() == payments.order_discrepancies(spark, small_root).count()


def test_jobs_store_what_they_return(spark, small_root):
    def stored(job, part=""):
        return f"{common.latest_output(spark, job, small_root)}{part}"

    for query, job in (
        (payments.payment_daily_reconciliation, "store-days"),
        (logs.access_log_unmatched_lines, "log-quarantine"),
        (keyed.keyed_overlay, "overlay"),
    ):
        assert rows_of(query(spark, small_root)) == rows_of(spark.read.parquet(stored(job, "/rows")))
    for query, job in ((payments.reconciliation_report_lines, "order-report"), (checks.check_report_lines, "check-report")):
        lines = Counter(r.line for r in query(spark, small_root).collect())
        assert Counter(r.value for r in spark.read.text(stored(job, "/report")).collect()) == lines
    valid = payments.union_payment_feeds(spark, small_root).count()
    lines = spark.read.parquet(stored("payments", "/lines"))
    assert lines.where("reject_reason IS NULL").count() == lines.where("rejected = 'false'").count() == valid


def test_earlier_results_stay_readable(spark, small_root):
    for query in (payments.payment_daily_reconciliation, payments.payment_order_reconciliation, checks.check_report_lines):
        first = query(spark, small_root)
        second = query(spark, small_root)
        assert rows_of(first) == rows_of(second)


def test_a_run_that_stops_half_way_leaves_the_last_results(spark, small_root):
    rows = spark.range(3)
    common.kept(rows, "stop-test", small_root)
    before = common.latest_output(spark, "stop-test", small_root)
    with pytest.raises(KeyboardInterrupt), common.new_output(spark, "stop-test", small_root) as path:
        common.stored(rows.limit(1), f"{path}/rows")
        raise KeyboardInterrupt
    assert common.latest_output(spark, "stop-test", small_root) == before
    assert spark.read.parquet(f"{before}/rows").count() == 3
    common.kept(rows.limit(2), "stop-test", small_root)
    assert spark.read.parquet(f"{common.latest_output(spark, 'stop-test', small_root)}/rows").count() == 2


def test_only_an_unfinished_run_is_resumed(spark, small_root):
    first = common.open_run(spark, "resume-test", small_root)
    os.makedirs(first.removeprefix("file:"))
    assert common.open_run(spark, "resume-test", small_root) == first
    common.close_run(spark, first)
    assert common.open_run(spark, "resume-test", small_root) != first


def test_overlay_replaces_its_own_base(spark, scratch):
    path = os.path.join(scratch, "base")
    spark.createDataFrame([("1", "a"), ("2", "b")], "key string, value string").write.parquet(path)
    updates = spark.createDataFrame([(2, "c"), (3, "d")], "key long, value string")
    for _ in range(2):
        keyed.write_overlay(spark, path, updates)
        assert {(r.key, r.value) for r in spark.read.parquet(path).collect()} == {(1, "a"), (2, "c"), (3, "d")}


def test_a_final_carriage_return_is_part_of_the_text(spark):
    line = spark.createDataFrame([("f", 1, "a \r")], LINE_SCHEMA)
    assert [r.word for r in tokenize(line).collect()] == ["a", "\r"]
    amounts = spark.createDataFrame([("10.00\r",), ("10.00",)], "a string").select(parse_money(F.col("a")).alias("m"))
    assert [r.m is None for r in amounts.collect()] == [True, False]

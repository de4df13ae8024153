"""Alerts for overdue orders: the final table, when alerts are raised, and stops in between."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from ledgerloom.plans import common
from ledgerloom.plans.deliveries_sql import OVERDUE_ORDER_ALERTS_SQL
from ledgerloom.sources.lines import LINE_SCHEMA
from ledgerloom.streaming import alerts
from ledgerloom.streaming.feeds import feed_paths, payment_stream
from tests import fixtures as fx
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(alerts.overdue_order_alerts(spark, root), root, OVERDUE_ORDER_ALERTS_SQL)


START = datetime(2024, 3, 1, 12)


def _deliver(spark, root: str, table: str, name: str, hours: float | None, *lines: str) -> None:
    """A made-up delivery that arrives some hours after the start."""
    rows = [(name, i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    arrived = None if hours is None else START + timedelta(hours=hours)
    spark.createDataFrame([(name, arrived)], "file_name string, arrived_at timestamp_ntz").write.mode("append").parquet(f"{root}/file_arrivals.parquet")


def _watch(spark, root: str, out: str) -> list[tuple]:
    """Read what is new, and return all alerts raised so far."""
    alerts.start_overdue_alerts(payment_stream(spark, feed_paths(root)), f"{root}/file_arrivals.parquet", out).awaitTermination()
    raised = spark.read.parquet(f"{out}/alerts").select("order_no", "missing_side", "batch_id").collect()
    return sorted(map(tuple, raised))


def test_alerts_are_raised_when_due_and_only_once(spark, scratch, monkeypatch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def order(no: str) -> str:
        return fx.ledger("2024-03-01", "t", fx.ALIPAY_TENDER, "1.00", no, "")

    _deliver(spark, root, "ledger_lines", "l/1", 0, order("A"), order("B"), order("C"), order("D"))
    _deliver(spark, root, "alipay_lines", "a/1", 2, fx.alipay("p", "1.00", "B", "2").replace("2018-03-07", "2024-03-01"))
    _deliver(spark, root, "wechat_lines", "w/1", 1, "header")
    assert _watch(spark, root, out) == []
    # Nothing new about A, C and D, but the clock has passed their hour; D's other side has no known arrival.
    _deliver(spark, root, "alipay_lines", "a/2", None, fx.alipay("p", "1.00", "D", "2").replace("2018-03-07", "2024-03-01"))
    _deliver(spark, root, "ledger_lines", "l/2", 25, order("E"))
    write = alerts.write_text_file
    monkeypatch.setattr(alerts, "write_text_file", lambda *a: 1 / 0)
    with pytest.raises(Exception):
        _watch(spark, root, out)
    monkeypatch.setattr(alerts, "write_text_file", write)
    second = _watch(spark, root, out)
    assert second == [("A", "provider", 1), ("C", "provider", 1)]
    # C's other side comes late, and A's line once more; neither is a new alert.
    _deliver(spark, root, "alipay_lines", "a/3", 30, fx.alipay("p", "1.00", "C", "2").replace("2018-03-07", "2024-03-01"))
    _deliver(spark, root, "ledger_lines", "l/3", 31, order("A"))
    assert _watch(spark, root, out) == second
    _deliver(spark, root, "ledger_lines", "l/4", 60, order("F"))
    assert _watch(spark, root, out) == [*second, ("E", "provider", 3)]
    final = {r.order_no: r.arrived_at for r in alerts.overdue_orders(spark, out, START + timedelta(hours=60)).collect()}
    assert final == {"A": None, "C": START + timedelta(hours=30), "E": None}


def test_files_read_in_any_sequence_give_the_same_orders(spark, small_root, scratch):
    whole = rows_of(alerts.overdue_order_alerts(spark, small_root))
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for part in (2, 0, 1):
        for table in common.FEED_TABLES.values():
            lines = spark.read.parquet(f"{small_root}/{table}.parquet")
            lines.where(f"pmod(hash(file_name), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        _ = alerts.start_overdue_alerts(payment_stream(spark, feed_paths(root)), f"{small_root}/file_arrivals.parquet", out).awaitTermination()
    last = spark.read.parquet(f"{small_root}/file_arrivals.parquet").selectExpr("max(arrived_at)").first()[0]
    assert rows_of(alerts.overdue_orders(spark, out, last)) == whole

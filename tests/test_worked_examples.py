"""Whole jobs on a few made-up lines, with results worked out by hand."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from ledgerloom.plans import checks, common, logs, payments
from ledgerloom.sources.lines import LINE_SCHEMA
from tests import fixtures as fx


def _ledger(store: str, ticket: str, amount: str, order: str, tender: str = fx.ALIPAY_TENDER) -> str:
    return fx.ledger("2018-03-07", ticket, tender, amount, order, "").replace("s01", store)


def _alipay(store: str, serial: str, amount: str, order: str) -> str:
    return fx.alipay(serial, amount, order, "2").replace("s01", store)


TWICE = _ledger("s02", "t3", "5.00", "k3")
FIRST, SECOND = "ledger/2018-03-08/a.txt", "ledger/2018-03-09/b.txt"
TABLES = {
    "ledger_lines": [
        (FIRST, 0, "store;date;ticket"),
        (SECOND, 0, "store;date;ticket"),  # a header is no repeated line
        (FIRST, 1, _ledger("s01", "t1", "10.00", "k1")),
        (FIRST, 2, _ledger("s01", "t2", "12.00", "k2")),
        (FIRST, 3, TWICE),
        (FIRST, 3, TWICE),  # the same line delivered again
        (SECOND, 7, TWICE),  # exported a second time
        (FIRST, 4, _ledger("s02", "t4", "4.00", "NULL")),
        (FIRST, 5, _ledger("s01", "t5", "9.00", "", "cash")),
        (FIRST, 6, ""),
        (FIRST, 7, ""),
    ],
    "alipay_lines": [
        ("alipay/2018-03-07/a.txt", 1, _alipay("s01", "p1", "12.00", "k1")),
        ("alipay/2018-03-07/a.txt", 2, _alipay("s01", "p2", "10.00", "k2")),
        ("alipay/2018-03-07/a.txt", 3, _alipay("s02", "p3", "5.00", "k3")),
    ],
    "wechat_lines": [("wechat/2018-03-06/a.txt", 1, fx.wechat("w1", "q1", "3.00"))],
    "check_lines": [
        ("ledger/a.txt", 1, "i1,1.00"), ("ledger/a.txt", 2, "i2,2.00"), ("ledger/a.txt", 3, "i2,0.50"), ("ledger/a.txt", 4, "i5,x"),
        ("provider/b.txt", 1, "i1,7.00"), ("provider/b.txt", 2, "i3,4.00,B"), ("provider/b.txt", 3, "I2,1.00,a"),
    ],
    "access_log": [
        ("log", i, f'{ip} - {user} [07/Mar/2018:10:00:00 +0000] "GET {path} HTTP/1.1" 200 {size} "-" "agent"')
        for i, (ip, user, path, size) in enumerate([
            ("192.0.2.1", "kim", "/a", 60), ("192.0.2.1", "kim", "/a", 40), ("192.0.2.2", "lee", "/b", 100),
            ("192.0.2.1", "kim", "/b", 100), ("192.0.2.9", "ann", "/c", 300), ("192.0.2.9", "ann", "/d", 5),
        ])
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_repeated_lines_of_a_feed(spark, root):
    assert _rows(payments.duplicate_feed_lines(spark, root)) == {("BOH", TWICE, 3, 2)}


def test_days_between_sale_and_delivery(spark, root):
    assert _rows(payments.late_delivered_lines(spark, root)) == {("BOH", 1, 6), ("BOH", 2, 1), ("WX", -1, 1)}


def test_orders_known_by_a_local_id_only(spark, root):
    assert _rows(payments.fallback_order_counts(spark, root)) == {
        ("BOH", "S01", 2, 0), ("BOH", "S02", 4, 1), ("ALI", "S01", 2, 0), ("ALI", "S02", 1, 0), ("WX", "S01", 1, 0),
    }


def test_days_whose_errors_cancel_out(spark, root):
    assert _rows(payments.cancelled_store_days(spark, root)) == {("S01", 20180307, "A", 2, 2, D("4.00"))}


def test_stores_by_their_differences(spark, root):
    ranked = [tuple(r) for r in payments.store_discrepancy_ranking(spark, root).orderBy("rank").collect()]
    assert ranked == [(1, "S02", D("14.00"), 2), (2, "S01", D("7.00"), 3)]


def test_a_line_delivered_again_counts_once(spark, root):
    for job, n, ledger in ((payments.order_reconciliation_query, 3, "15.00"), (payments.order_reconciliation_redelivery_once, 2, "10.00")):
        rows = {r.order_no: r for r in job(spark, root).collect()}
        assert set(rows) == {"K1", "K2", "K3", "BOHAt4", "20180307W1"}
        assert (rows["K3"].ledger_count, rows["K3"].ledger_amount, rows["K3"].provider_amount) == (n, D(ledger), D("5.00"))
        assert (rows["K1"].difference, rows["K1"].status) == (D("-2.00"), "amount_mismatch")


def test_tenders_of_a_store_day(spark, root):
    assert _rows(payments.store_day_tender_mix(spark, root)) == {
        ("S01", 20180307, fx.ALIPAY_TENDER, "A", 2, D("22.00")), ("S01", 20180307, "cash", "N", 1, D("9.00")),
        ("S02", 20180307, fx.ALIPAY_TENDER, "A", 4, D("19.00")),
    }


def test_ids_of_one_check_file_only(spark, root):
    assert _rows(checks.check_one_sided_ids(spark, root)) == {
        ("i2", "A", "ledger", 2, D("2.50")), ("i3", "B", "provider", 1, D("4.00")), ("I2", "a", "provider", 1, D("1.00")),
    }
    assert _rows(checks.two_file_amount_check(spark, root)) == {("i1", "A", 2, D("-6.00")), ("i2", "A", 2, D("2.50"))}
    lines = spark.read.parquet(f"{common.latest_output(spark, 'amount-check', root)}/lines")
    assert lines.count() == len(TABLES["check_lines"])
    assert [(r.file_name, r.line_no, r.reject_reason) for r in lines.where("rejected = 'true'").collect()] == [("ledger/a.txt", 4, "bad_amount")]


def test_heaviest_requests_and_their_ties(spark, root):
    ranked = [tuple(r) for r in logs.top_requests_by_bytes(spark, root, top=4).orderBy("rank").collect()]
    assert [(r[0], r[1], r[3], *r[4:]) for r in ranked] == [
        (1, "192.0.2.9", "GET /c HTTP/1.1", 1, 300), (2, "192.0.2.1", "GET /a HTTP/1.1", 2, 100),
        (3, "192.0.2.1", "GET /b HTTP/1.1", 1, 100), (4, "192.0.2.2", "GET /b HTTP/1.1", 1, 100),
    ]

"""Hand-checked cases for every operator family, on small rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import checks as ck
from ledgerloom.operators import feeds as fd
from ledgerloom.operators import keyed as kd
from ledgerloom.operators import logs as lg
from ledgerloom.operators import reconcile as rc
from ledgerloom.operators import text as tx
from ledgerloom.sources import lines_from, union_feeds
from tests import fixtures as fx


def D(x: str) -> Decimal:
    return Decimal(x)


@pytest.fixture(scope="module")
def payments(spark):
    return union_feeds(
        fd.normalize_ledger(lines_from(spark, fx.LEDGER_LINES, "ledger/2018-03-07/a.txt")),
        fd.normalize_alipay(lines_from(spark, fx.ALIPAY_LINES, "alipay/2018-03-07/a.txt")),
        fd.normalize_wechat(lines_from(spark, fx.WECHAT_LINES, "wechat/2018-03-07/a.txt")),
    )


def test_ledger_lines(spark, payments):
    rows = payments.filter(F.col("source") == "BOH").orderBy("line_no").collect()
    got = [(r.channel, r.order_no, r.amount, r.reject_reason) for r in rows]
    assert got == [
        ("A", "K1", D("22.50"), None),
        ("A", "K2", D("10.00"), None),
        ("A", "K2", D("20.00"), None),
        ("A", "BOHAt4", D("7.00"), None),
        ("W", "20180307W1", D("22.50"), None),
        ("W", "BOHWt6", D("8.00"), None),
        ("N", "", D("0.00"), None),
        (None, None, D("0.00"), "short_line"),
        (None, None, D("0.00"), "bad_amount"),
        (None, None, D("0.00"), "bad_date"),
        (None, None, D("0.00"), "short_line"),
    ]
    valid = [r for r in rows if r.reject_reason is None]
    assert {(r.store_code, r.biz_date) for r in valid} == {("S01", 20180307)}
    assert all(r.raw_line == fx.LEDGER_LINES[r.line_no] for r in rows)


def test_alipay_and_wechat_lines(spark, payments):
    ali = payments.filter(F.col("source") == "ALI").orderBy("line_no").collect()
    assert [(r.channel, r.order_no, r.amount, r.reject_reason) for r in ali] == [
        ("A", "K1", D("22.50"), None),
        ("A", "K2", D("25.00"), None),
        ("A", "K3", D("-5.00"), None),
        ("A", "ALIp4", D("3.00"), None),
        ("N", "", D("9.00"), None),
        (None, None, D("0.00"), "short_line"),
    ]
    wx = payments.filter(F.col("source") == "WX").orderBy("line_no").collect()
    assert [(r.channel, r.order_no, r.amount, r.reject_reason) for r in wx] == [
        ("W", "20180307W1", D("23.50"), None),
        ("W", "20180307W2", D("8.00"), None),
        ("W", "20180307NULL", D("1.20"), None),
        (None, None, D("0.00"), "short_line"),
    ]


def test_order_reconciliation(payments):
    rows = rc.reconcile_orders(payments).collect()
    got = {
        (r.channel, r.order_no): (
            r.row_count,
            r.ledger_amount,
            r.provider_amount,
            r.difference,
            r.reported_difference,
            r.status,
        )
        for r in rows
    }
    assert got == {
        ("A", "K1"): (2, D("22.50"), D("22.50"), D("0.00"), D("0.00"), "matched"),
        ("A", "K2"): (3, D("30.00"), D("25.00"), D("5.00"), D("5.00"), "amount_mismatch"),
        ("A", "K3"): (1, D("0.00"), D("-5.00"), D("5.00"), D("-5.00"), "provider_only"),
        ("A", "ALIp4"): (1, D("0.00"), D("3.00"), D("-3.00"), D("-3.00"), "provider_only"),
        ("A", "BOHAt4"): (1, D("7.00"), D("0.00"), D("7.00"), D("7.00"), "ledger_only"),
        ("W", "20180307W1"): (2, D("22.50"), D("23.50"), D("-1.00"), D("-1.00"), "amount_mismatch"),
        ("W", "20180307W2"): (1, D("0.00"), D("8.00"), D("-8.00"), D("-8.00"), "provider_only"),
        ("W", "20180307NULL"): (1, D("0.00"), D("1.20"), D("-1.20"), D("-1.20"), "provider_only"),
        ("W", "BOHWt6"): (1, D("8.00"), D("0.00"), D("8.00"), D("8.00"), "ledger_only"),
    }


def test_own_field_rule(spark):
    payments = union_feeds(
        fd.normalize_ledger(lines_from(spark, fx.LEDGER_LINES), null_check="own_field"),
        fd.normalize_alipay(lines_from(spark, fx.ALIPAY_LINES), null_check="own_field"),
        fd.normalize_wechat(lines_from(spark, fx.WECHAT_LINES), null_check="own_field"),
    )
    got = {(r.order_no, r.status) for r in rc.reconcile_orders(payments).filter("channel = 'W'").collect()}
    assert got == {("20180307W1", "amount_mismatch"), ("20180307W2", "matched"), ("WXq3", "provider_only")}


def test_daily_reconciliation_and_verdict(payments):
    daily = {r.channel: r for r in rc.reconcile_daily(payments).collect()}
    assert (daily["A"].row_count, daily["A"].ledger_amount, daily["A"].provider_amount, daily["A"].difference) == (
        8,
        D("59.50"),
        D("45.50"),
        D("14.00"),
    )
    assert (daily["W"].row_count, daily["W"].difference) == (5, D("-2.20"))
    lines = sorted(r.line for r in rc.verdict(rc.reconcile_daily(payments)).collect())
    assert lines == ["FAIL:ALI_DIFFERENCE:14.00", "FAIL:WX_DIFFERENCE:-2.20"]


def test_verdict_success(spark):
    payments = union_feeds(
        fd.normalize_ledger(lines_from(spark, fx.LEDGER_LINES[:1])),
        fd.normalize_alipay(lines_from(spark, fx.ALIPAY_LINES[:1])),
    )
    rows = rc.verdict(rc.reconcile_daily(payments)).collect()
    assert [(r.status, r.provider, r.difference, r.line) for r in rows] == [
        ("SUCCESS", None, D("0.00"), "SUCCESS:0.00")
    ]


def test_report_lines_and_trail(payments):
    recon = rc.reconcile_orders(payments)
    lines = {r.order_no: r.line for r in rc.report_lines(rc.discrepancies(recon)).collect()}
    assert lines["K2"] == "difference=5.00\treason=3\tsource=BOH:30.00,ALI:25.00"
    assert lines["K3"] == "difference=-5.00\treason=1\tsource=ALI:-5.00"
    assert lines["BOHWt6"] == "difference=8.00\treason=1\tsource=BOH:8.00"
    trails = {r.order_no: r.source_trail for r in rc.source_trail(recon).collect()}
    assert trails["K2"] == "BOH:BOH:30.0,ALI:25.0"
    assert trails["K1"] == "BOH:22.5,ALI:22.5"
    assert trails["BOHWt6"] == "BOH"
    assert trails["K3"] == "ALI"


def test_two_file_check(spark):
    # Made-up check lines for the test, including malformed ones.
    ledger = ["c1,10.00", "c2,20.00,", "c3,5.00,W", "c5,0.10", "c5,0.20", "c6,3.00", "c6,3.00", "c7", "c8,,A"]
    provider = ["c1,10.00,A", "c2,18.50", "c4,4.00", "c5,0.30", ",,"]
    lines = lines_from(spark, ledger, "ledger/check_detail_000.txt").unionByName(
        lines_from(spark, provider, "provider/check_detail_000.txt")
    )
    records = fd.check_records(lines)
    reasons = {(r.side, r.line_no): r.reject_reason for r in records.filter("reject_reason is not null").collect()}
    assert reasons == {("ledger", 7): "short_line", ("ledger", 8): "bad_amount", ("provider", 4): "short_line"}
    recon = {(r.check_id, r.check_type): (r.row_count, r.difference) for r in ck.reconcile_checks(records).collect()}
    assert recon[("c3", "W")] == (1, D("5.00"))
    assert recon[("c5", "A")] == (3, D("0.00"))
    report = {r.check_id: (r.row_count, r.difference) for r in ck.unbalanced(ck.reconcile_checks(records)).collect()}
    assert report == {"c2": (2, D("1.50")), "c4": (1, D("-4.00")), "c6": (2, D("6.00"))}
    legacy = {r.check_id: r.difference for r in ck.legacy_fold(records).collect()}
    # The legacy fold subtracts in arrival order: c4 alone keeps its sign, c6
    # cancels, and c5 gives 0.10 - 0.20 - 0.30.
    assert legacy == {"c2": D("1.50"), "c4": D("4.00"), "c5": D("-0.40")}
    line = {r.check_id: r.line for r in ck.check_report_lines(ck.unbalanced(ck.reconcile_checks(records))).collect()}
    assert line["c4"] == "(c4,A)\tcheckResult=-4.00\tcount=1"


# Made-up access log lines for the test, one per parsing rule.
LOG_LINES = [
    '192.0.2.1 - "kim" [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "probe" tail',
    '192.0.2.1 - "kim" [01/Jan/2024:10:00:05 +0000] "GET /a HTTP/1.1" 200 50 "-" "probe"',
    '192.0.2.2 - lee [01/Jan/2024:10:01:00 -0500] "GET /b HTTP/1.1" 304 - "-" "probe"',
    '192.0.2.3 - - [01/Jan/2024:10:02:00 +0000] "GET /c HTTP/1.1" 200 7 "-" "probe"',
    '192.0.2.4 - max [01/Jan/2024:10:03:00 +0000] "GET /d HTTP/1.1" 200 9 "" "probe"',
    "not a log line",
]


def test_access_log(spark):
    rollup = lg.log_rollup(lg.parse_access_log(lines_from(spark, LOG_LINES)))
    got = {(r.ip, r.user_name, r.request): (r.n_requests, r.total_bytes) for r in rollup.collect()}
    assert got == {
        ("192.0.2.1", '"kim"', "GET /a HTTP/1.1"): (2, 150),
        ("192.0.2.2", "lee", "GET /b HTTP/1.1"): (1, 0),
        (None, None, None): (3, 7),
    }
    lines = {r.line for r in lg.rollup_report_lines(rollup).collect()}
    assert "(null,null,null)\tbytes=7\tn=3" in lines
    unmatched = lg.unmatched_lines(lines_from(spark, LOG_LINES)).collect()
    assert [r.line_no for r in unmatched] == [4, 5]


def test_word_count(spark):
    first = lines_from(spark, ["a b a", " a  B "], "corpus/a/1.txt")
    second = lines_from(spark, ["", "   ", "b\tc"], "corpus/b/1.txt")
    counts = {r.word: r.n for r in tx.word_count(tx.tokenize(first.unionByName(second))).collect()}
    assert counts == {"a": 3, "b": 1, "B": 1, "b\tc": 1, "": 3}


def test_keyed_tables(spark):
    base = spark.createDataFrame([("1", "abc"), ("2", "def"), ("3", "xyz")], "key string, value string")
    updates = spark.createDataFrame([(2, "uuu"), (4, "xxx"), (6, "yyy")], "key bigint, value string")
    wanted = spark.createDataFrame([(1,), (2,), (6,), (2,), (9,), (None,)], "key bigint")
    filtered = kd.filter_keys(base, "key", 3)
    assert sorted(filtered.collect()) == [(1, "abc"), (2, "def")]
    overlaid = kd.overlay(filtered, updates)
    assert sorted(overlaid.collect()) == [(1, "abc"), (2, "uuu"), (4, "xxx"), (6, "yyy")]
    assert sorted(kd.overlay(overlaid, updates).collect()) == sorted(overlaid.collect())
    assert sorted(kd.lookup(overlaid, wanted).collect()) == [(1, "abc"), (2, "uuu"), (6, "yyy")]


def test_integer_keys_and_primes(spark):
    keys = spark.createDataFrame(
        [(" 007 ", "a"), ("-5", "b"), ("k-1", "c"), ("99999999999999999999", "d"), ("+2", "e"), ("2", None)],
        "key string, value string",
    )
    got = sorted((r.key, r.value or "") for r in kd.filter_keys(keys, "key", 3).collect())
    assert got == [(-5, "b"), (2, ""), (2, "e")]
    numbers = spark.createDataFrame([(str(i),) for i in range(1, 10)] + [("11",), ("7",), (" 7 ",), ("007",), ("-3",), ("x",), ("7.0",), ("",)], "n string")
    assert kd.distinct_prime_sum(numbers, "n").first().total == 28
    primes = sorted(r.n for r in kd.prime_rows(numbers, "n").collect())
    assert primes == [" 7 ", "007", "11", "2", "3", "5", "7", "7"]
    empty = spark.createDataFrame([], "n string")
    assert kd.distinct_prime_sum(empty, "n").first().total == 0


def test_primality_matches_trial_division(spark):
    values = list(range(-3, 2000)) + [7919, 104729, 1299709, 1299710, 2147483647, 4294967297]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    from ledgerloom.functions import is_prime

    got = {r.v: r.p for r in df.select("v", is_prime(F.col("v")).alias("p")).collect()}

    def prime(n: int) -> bool:
        if n < 2:
            return False
        d = 2
        while d * d <= n:
            if n % d == 0:
                return False
            d += 1
        return True

    assert got == {v: prime(v) for v in values}


def _python_miller_rabin(n: int) -> bool:
    if n < 2:
        return False
    for p in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37):
        if n % p == 0:
            return n == p
    d, s = n - 1, 0
    while d % 2 == 0:
        d //= 2
        s += 1
    for a in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37):
        x = pow(a, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def test_primality_of_large_values(spark):
    from ledgerloom.functions import is_prime

    values = [
        10_000_000_019,
        10_000_000_021,
        2**61 - 1,
        2**61 + 1,
        3_825_123_056_546_413_051,
        318_665_857_834_031_151_167_461 % (2**63),
        9_223_372_036_854_775_783,
        9_223_372_036_854_775_807,
        999_999_999_989 * 3,
        1_000_000_007 * 1_000_000_009,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.p for r in df.select("v", is_prime(F.col("v")).alias("p")).collect()}
    assert got == {v: _python_miller_rabin(v) for v in values}
    assert got[2**61 - 1] and got[9_223_372_036_854_775_783]

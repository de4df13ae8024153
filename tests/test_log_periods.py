"""Visits and response sizes over time."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import logs as lg
from ledgerloom.plans import common
from ledgerloom.plans import logs as P
from ledgerloom.plans import logs_sql as S
from ledgerloom.sources import lines_from
from tests.oracle import assert_same


def _line(stamp: str, ip: str = "1.2.3.4", user: str = "-", status: int = 200, size: str = "10") -> str:
    """A made-up log line."""
    return f'{ip} - {user} [{stamp}] "GET /a b HTTP/1.1" {status} {size} "-" "agent"'


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_visits_match_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.access_log_sessions(spark, root), root, S.ACCESS_LOG_SESSIONS_SQL)


def test_a_pause_of_half_an_hour_stays_in_the_visit(spark):
    lines = [
        _line("01/Jan/2024:00:00:00 +0000"), _line("01/Jan/2024:00:30:00 +0000", status=404), _line("01/Jan/2024:02:00:00 +0100", size="-"),
        _line("01/Jan/2024:01:30:01 +0000", status=500), _line("01/Jan/2024:01:30:01 +0000"), _line("01/Jan/2024:00:10:00 +0000", user="ann"),
        _line("31/Feb/2024:00:00:00 +0000"), _line("01/Xxx/2024:00:00:00 +0000"), _line("01/Jan/2024:24:10:00 +0000"), "junk",
    ]
    found = lg.client_visits(lg.log_fields(lines_from(spark, lines))).select("user_name", F.unix_timestamp("started_at") % 86400, F.unix_timestamp("ended_at") % 86400, "n_requests", "total_bytes", "n_errors")
    assert sorted(map(tuple, found.collect())) == [("-", 0, 3600, 3, 20, 1), ("-", 5401, 5401, 2, 20, 1), ("ann", 600, 600, 1, 10, 0)]


def test_a_client_that_never_pauses_is_added_up_first(spark):
    lines = spark.range(0, 200_000, 7).select(
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
        F.concat(F.lit('9.9.9.9 - - ['), F.date_format(F.timestamp_seconds(F.col("id") + 1_700_000_000), "dd/MMM/yyyy:HH:mm:ss"), F.lit(' +0000] "GET / H" 200 1 "-" "a"')).alias("value"),
    )
    (visit,) = lg.client_visits(lg.log_fields(lines)).collect()
    assert (visit.n_requests, (visit.ended_at - visit.started_at).total_seconds()) == (28_572, 199_997)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_quantiles_are_close_in_rank(spark, request, which):
    root = request.getfixturevalue(which)
    found = P.response_size_quantiles(spark, root).collect()
    log = lg.log_fields(P._lines(spark, root)).where("parsed").select(lg.log_day(F.col("stamp")).alias("day"), lg.size_bytes(F.col("size")).alias("n")).where("day IS NOT NULL")
    sizes = defaultdict(list)
    for r in log.collect():
        sizes["day", r.day].append(r.n)
        sizes["month", r.day.replace(day=1)].append(r.n)
    assert {(r.period, r.starts_on): r.n_requests for r in found} == {k: len(v) for k, v in sizes.items()}
    for r in found:
        own = sizes[r.period, r.starts_on]
        assert r.p50 <= r.p95 <= r.p99
        for x, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert sum(n < x for n in own) / len(own) <= q + 0.002 and sum(n <= x for n in own) / len(own) >= q - 0.002
    stored = spark.read.parquet(f"{common.latest_output(spark, 'response-sizes', root)}/rows")
    assert stored.count() == sum(r.period == "day" for r in found)


def test_summaries_of_many_days_merge(spark):
    days = spark.range(300_000).selectExpr("date_add(DATE '2024-01-30', CAST(id % 4 AS INT)) day", "id * id n_bytes")
    kept = days.groupBy("day").agg(F.count("*").alias("n_requests"), F.kll_sketch_agg_bigint("n_bytes", F.lit(lg.SKETCH_SIZE)).alias("sizes"))
    found = {str(r.starts_on): r for r in lg.size_quantiles(kept, "month").collect()}
    assert {k: r.n_requests for k, r in found.items()} == {"2024-01-01": 150_000, "2024-02-01": 150_000}
    for r in found.values():
        assert all(abs(x**0.5 / 300_000 - q) < 0.002 for x, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)))

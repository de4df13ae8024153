"""Delivery audits: replayed in DuckDB, worked by hand, and their laws."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import deliveries as dl
from ledgerloom.plans import deliveries as P
from ledgerloom.plans import deliveries_sql as S
from ledgerloom.plans import payments as pay
from tests.oracle import assert_same, rows_of

CASES = [
    (P.reconciliation_by_delivery, S.RECONCILIATION_BY_DELIVERY_SQL),
    (P.discrepancy_clearing_times, S.DISCREPANCY_CLEARING_TIMES_SQL),
    (P.delivery_control_sheet, S.DELIVERY_CONTROL_SHEET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_a_replay(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


PAYMENTS = (
    "source string, file_name string, line_no long, store_code string, biz_date int, channel string, order_no string, "
    "amount decimal(18,2), reject_reason string"
)


def _rows(spark, *rows):
    """Made-up payment rows: (source, delivery folder, order number, amount), or a rejected line without an order."""
    full = [
        (s, f"x/{d}/f", i, *(("S", 20240101, "A", o) if o else (None,) * 4), Decimal(a), None if o else "short_line")
        for i, (s, d, o, a) in enumerate(rows)
    ]
    return spark.createDataFrame(full, PAYMENTS)


def test_an_order_that_reopens(spark):
    rows = _rows(
        spark,
        ("BOH", "2024-01-01", "o1", "5.00"), ("ALI", "2024-01-03", "o1", "5.00"), ("ALI", "2024-01-04", "o1", "2.00"),
        ("BOH", "2024-01-06", "o1", "1.00"), ("BOH", "2024-01-09", "o1", "1.00"),
        ("BOH", "undated", "o2", "3.00"), ("ALI", "2024-01-04", "o2", "3.00"),
        ("BOH", "2024-01-02", "o3", "4.00"), ("ALI", "2024-01-02", "o3", "4.00"),
        ("ALI", "2024-01-05", None, "0.00"),
    )
    spells = {(r.order_no, r.opened_on, r.cleared_on, r.days_open, str(r.difference)) for r in dl.open_spells(dl.order_changes(rows)).collect()}
    day = lambda n: date(2024, 1, n)
    assert spells == {
        ("o1", day(1), day(3), 2, "5.00"), ("o1", day(4), day(9), 5, "-1.00"), ("o2", None, day(4), None, "3.00"),
    }
    effects = {r.delivery_date: tuple(r)[1:] for r in dl.delivery_effects(dl.order_changes(rows)).collect()}
    assert effects[None] == (1, 0, 0, Decimal("3.00"), Decimal("3.00"))
    assert effects[day(4)] == (0, 2, 2, Decimal("-5.00"), Decimal("5.00"))
    assert effects[day(2)] == (1, 0, 1, Decimal("0.00"), Decimal("0.00"))
    assert effects[day(5)] == (0, 0, 0, Decimal("0.00"), Decimal("0.00"))


def test_open_orders_are_the_discrepancies(spark, small_root):
    still_open = P.discrepancy_clearing_times(spark, small_root).where("cleared_on IS NULL")
    key = ["store_code", "biz_date", "channel", "order_no", "difference"]
    assert rows_of(still_open.select(key)) == rows_of(pay.order_discrepancies(spark, small_root).select(key))
    orders = pay.order_reconciliation_query(spark, small_root).agg(F.count("*"), F.sum("difference")).first()
    assert tuple(P.reconciliation_by_delivery(spark, small_root).agg(F.sum("n_new"), F.sum("net_change")).first()) == tuple(orders)


def test_lost_and_repeated_lines_of_long_files(spark):
    numbers = spark.range(100_000).where("id NOT IN (0, 7, 32768, 32769, 99998)").union(spark.range(5, 8))
    rows = numbers.selectExpr("'BOH' source", "'ledger/2024-02-28/a' file_name", "id line_no", "1.00 amount", "CAST(NULL AS STRING) reject_reason")
    rows = rows.union(spark.sql("SELECT 'WX', 'wechat/2024-03-01/b', 2L, 0.00, 'short_line'"))
    sheet = {(r.source, str(r.delivery_date)): tuple(r)[2:] for r in dl.control_sheet(dl.file_controls(rows), ("BOH", "WX")).collect()}
    assert len(sheet) == 6
    assert sheet["BOH", "2024-02-28"] == (1, 99_998, 2, 4, 0, Decimal("99998.00"))
    assert sheet["WX", "2024-03-01"] == (1, 1, 0, 2, 1, Decimal("0.00"))
    assert sheet["BOH", "2024-02-29"] == (0, 0, 0, 0, 0, Decimal("0.00"))
    nothing = dl.control_sheet(dl.file_controls(rows.limit(0)), ("BOH", "WX"))
    assert nothing.count() == 0

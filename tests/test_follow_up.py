"""Leads for orders and store-days that do not balance."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.operators import follow_up as fu
from ledgerloom.plans import follow_up as P
from ledgerloom.plans import follow_up_sql as S
from tests.oracle import assert_same

CASES = [(P.provider_only_nearby_dates, S.PROVIDER_ONLY_NEARBY_DATES_SQL), (P.unusual_store_days, S.UNUSUAL_STORE_DAYS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_duckdb(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


ORDERS = (
    "store_code string, biz_date int, channel string, order_no string, ledger_amount decimal(28,2), "
    "provider_amount decimal(28,2), difference decimal(28,2), status string"
)


def _order(day: int, no: str, ledger: str | None, provider: str | None, store: str = "S", channel: str = "A"):
    """A made-up reconciled order."""
    a, b = (Decimal(x or "0.00") for x in (ledger, provider))
    status = "provider_only" if ledger is None else "ledger_only" if provider is None else "matched" if a == b else "amount_mismatch"
    return store, day, channel, no, a, b, a - b, status


def test_sales_booked_a_day_off(spark):
    rows = [
        _order(20240229, "p1", None, "5.00"), _order(20240301, "l1", "5.00", None), _order(20240301, "l2", "5.00", None),
        _order(20240229, "p2", None, "6.00"), _order(20240229, "l3", "6.00", None), _order(20240228, "l4", "6.00", None),
        _order(20240229, "p3", None, "-5.00"), _order(20240229, "p4", None, "5.00", store="T"), _order(20240229, "p5", None, "5.00", channel="W"),
        _order(20241340, "p6", None, "7.00"), _order(20241340, "l5", "7.00", None), _order(20241341, "p7", None, "7.00"),
        _order(20240301, "m", "6.00", "6.00"),
    ]
    found = {r.order_no: tuple(r)[5:] for r in fu.nearby_ledger_orders(spark.createDataFrame(rows, ORDERS)).collect()}
    missing = (0, 0, "missing_sale")
    assert found == {
        "p1": (0, 2, "date_boundary"), "p2": (1, 1, "same_day"), "p3": missing, "p4": missing, "p5": missing, "p6": (1, 0, "same_day"), "p7": missing,
    }


def test_usual_differences_are_a_median_of_days_with_orders(spark):
    rows = [
        _order(20240101, "a", "1.00", "0.00"), _order(20240102, "b", "5.00", "9.00"), _order(20240102, "c", "4.00", "0.00"),
        _order(20240129, "d", "3.01", "0.00"), _order(20240130, "e", "2.00", "2.00"), _order(20240231, "f", "2.00", "1.00"),
    ]
    found = {r.biz_date: tuple(r)[2:] for r in fu.unusual_days(spark.createDataFrame(rows, ORDERS)).collect()}
    d = Decimal
    assert found == {
        20240101: (d("1.00"), 0, None, None),
        20240102: (d("8.00"), 1, d("1.000"), d("7.000")),
        20240129: (d("3.01"), 2, d("4.500"), d("-1.490")),
        20240130: (d("0.00"), 2, d("5.505"), d("-5.505")),
    }

"""Payment queries against independent DuckDB statements, on the small and odd tables."""

from __future__ import annotations

import pytest

from ledgerloom.plans import payments as P
from ledgerloom.plans import payments_sql as S
from tests.oracle import assert_same

CASES = [
    (P.ingest_ledger_lines, S.INGEST_LEDGER_LINES_SQL),
    (P.ingest_alipay_lines, S.INGEST_ALIPAY_LINES_SQL),
    (P.ingest_wechat_lines, S.INGEST_WECHAT_LINES_SQL),
    (P.union_payment_feeds, S.UNION_PAYMENT_FEEDS_SQL),
    (P.payment_reject_counts, S.PAYMENT_REJECT_COUNTS_SQL),
    (P.order_reconciliation_query, S.PAYMENT_ORDER_RECONCILIATION_SQL),
    (P.payment_order_reconciliation, S.PAYMENT_ORDER_RECONCILIATION_SQL),
    (P.payment_daily_reconciliation, S.PAYMENT_DAILY_RECONCILIATION_SQL),
    (P.order_discrepancies, S.ORDER_DISCREPANCIES_SQL),
    (P.daily_discrepancies, S.DAILY_DISCREPANCIES_SQL),
    (P.reconciliation_verdict, S.RECONCILIATION_VERDICT_SQL),
    (P.order_totals_by_feed, S.ORDER_TOTALS_BY_FEED_SQL),
    (P.daily_totals_by_feed, S.DAILY_TOTALS_BY_FEED_SQL),
    (P.split_tender_orders, S.SPLIT_TENDER_ORDERS_SQL),
    (P.cancelled_store_days, S.CANCELLED_STORE_DAYS_SQL),
    (P.store_reconciliation_summary, S.STORE_RECONCILIATION_SUMMARY_SQL),
    (P.daily_status_counts, S.DAILY_STATUS_COUNTS_SQL),
    (P.store_discrepancy_ranking, S.STORE_DISCREPANCY_RANKING_SQL),
    (P.reconciliation_report_lines, S.RECONCILIATION_REPORT_LINES_SQL),
    (P.fallback_order_counts, S.FALLBACK_ORDER_COUNTS_SQL),
    (P.late_delivered_lines, S.LATE_DELIVERED_LINES_SQL),
    (P.duplicate_feed_lines, S.DUPLICATE_FEED_LINES_SQL),
    (P.order_reconciliation_own_field_rule, S.ORDER_RECONCILIATION_OWN_FIELD_RULE_SQL),
    (P.order_reconciliation_all_channels, S.ORDER_RECONCILIATION_ALL_CHANNELS_SQL),
    (P.order_reconciliation_redelivery_once, S.ORDER_RECONCILIATION_REDELIVERY_ONCE_SQL),
    (P.store_day_tender_mix, S.STORE_DAY_TENDER_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_duckdb(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)

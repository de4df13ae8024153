"""DuckDB statements that state what the follow-up jobs return, by comparing orders and days one by one."""

from __future__ import annotations

from ledgerloom.plans.payments_sql import PAYMENT_ORDER_RECONCILIATION_SQL

_ORDERS = f"""orders_now AS ({PAYMENT_ORDER_RECONCILIATION_SQL}),
dated AS (SELECT *, CAST(try_strptime(lpad(CAST(biz_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day FROM orders_now)"""

PROVIDER_ONLY_NEARBY_DATES_SQL = f"""WITH {_ORDERS},
compared AS (
  SELECT p.store_code, p.biz_date, p.channel, p.order_no, p.provider_amount,
    count(*) FILTER (WHERE l.biz_date = p.biz_date) AS n_same_day,
    count(*) FILTER (WHERE abs(l.day - p.day) = 1) AS n_adjacent_day
  FROM dated p LEFT JOIN dated l ON l.status = 'ledger_only' AND l.store_code = p.store_code AND l.channel = p.channel
    AND l.ledger_amount = p.provider_amount
  WHERE p.status = 'provider_only' GROUP BY ALL
)
SELECT *, CASE WHEN n_same_day > 0 THEN 'same_day' WHEN n_adjacent_day > 0 THEN 'date_boundary' ELSE 'missing_sale' END AS finding
FROM compared"""

UNUSUAL_STORE_DAYS_SQL = f"""WITH {_ORDERS},
days AS (
  SELECT store_code, biz_date, day, CAST(sum(abs(difference)) AS DECIMAL(28,2)) AS abs_difference
  FROM dated WHERE day IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT d.store_code, d.biz_date, d.abs_difference, count(b.day) AS n_days_before,
    list_sort(list(b.abs_difference) FILTER (WHERE b.day IS NOT NULL)) AS before
  FROM days d LEFT JOIN days b ON b.store_code = d.store_code AND d.day - b.day BETWEEN 1 AND 28
  GROUP BY ALL
),
usual AS (
  SELECT *, CAST(before[(n_days_before + 1) // 2] + before[n_days_before // 2 + 1] AS DECIMAL(28,3)) * 0.5 AS middle FROM compared
)
SELECT store_code, biz_date, abs_difference, n_days_before, CAST(middle AS DECIMAL(28,3)) AS usual_difference,
  CAST(abs_difference - middle AS DECIMAL(28,3)) AS excess FROM usual"""

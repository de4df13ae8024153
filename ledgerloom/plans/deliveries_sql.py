"""DuckDB statements that state what the delivery audits return, by replaying every delivery."""

from __future__ import annotations

from ledgerloom.plans.payments_sql import PAYMENTS_CTE

_KEY = "store_code, biz_date, channel, order_no"
_SAME_ORDER = " AND ".join(f"o.{c} = s.{c}" for c in _KEY.split(", "))

_DELIVERED = f"""{PAYMENTS_CTE},
delivered AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(file_name, '/', 2), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(split_part(file_name, '/', 2) AS DATE) END AS delivery_date
  FROM payments_all
),
lines AS (
  SELECT {_KEY}, delivery_date, coalesce(delivery_date, DATE '0001-01-01') AS d,
    CASE WHEN source = 'BOH' THEN amount ELSE -amount END AS signed
  FROM delivered WHERE reject_reason IS NULL AND channel IN ('A', 'W')
),
states AS (
  SELECT {", ".join(f"o.{c}" for c in _KEY.split(", "))}, o.delivery_date, o.d,
    CAST(sum(s.signed) AS DECIMAL(28,2)) AS after,
    CAST(coalesce(sum(s.signed) FILTER (WHERE s.d < o.d), 0) AS DECIMAL(28,2)) AS before,
    count(*) FILTER (WHERE s.d < o.d) AS earlier
  FROM (SELECT DISTINCT {_KEY}, delivery_date, d FROM lines) o JOIN lines s ON {_SAME_ORDER} AND s.d <= o.d
  GROUP BY ALL
)"""

RECONCILIATION_BY_DELIVERY_SQL = f"""WITH {_DELIVERED}
SELECT a.delivery_date,
  count(*) FILTER (WHERE earlier = 0) AS n_new,
  count(*) FILTER (WHERE earlier > 0) AS n_changed,
  count(*) FILTER (WHERE biz_date < coalesce(CAST(strftime(a.delivery_date, '%Y%m%d') AS INTEGER), 0)) AS n_late,
  CAST(coalesce(sum(after - before), 0) AS DECIMAL(28,2)) AS net_change,
  CAST(coalesce(sum(abs(after - before)), 0) AS DECIMAL(28,2)) AS abs_change
FROM (SELECT DISTINCT delivery_date FROM delivered) a
LEFT JOIN states s ON s.delivery_date IS NOT DISTINCT FROM a.delivery_date
GROUP BY a.delivery_date"""

DISCREPANCY_CLEARING_TIMES_SQL = f"""WITH {_DELIVERED},
opened AS (
  SELECT {", ".join(f"o.{c}" for c in _KEY.split(", "))}, o.delivery_date AS opened_on, o.d,
    min(s.delivery_date) FILTER (WHERE s.d > o.d AND s.after = 0) AS cleared_on
  FROM states o JOIN states s ON {_SAME_ORDER}
  WHERE o.after <> 0 AND o.before = 0
  GROUP BY ALL
)
SELECT {", ".join(f"o.{c}" for c in _KEY.split(", "))}, opened_on, cleared_on,
  CAST(cleared_on - opened_on AS INTEGER) AS days_open, arg_max(s.after, s.d) AS difference
FROM opened o JOIN states s ON {_SAME_ORDER} AND s.d >= o.d AND (cleared_on IS NULL OR s.d < cleared_on)
GROUP BY ALL"""

DELIVERY_CONTROL_SHEET_SQL = f"""WITH {_DELIVERED},
numbers AS (
  SELECT source, file_name, delivery_date, count(DISTINCT line_no) AS n_lines, max(line_no) + 1 AS n_all
  FROM delivered GROUP BY ALL
),
missing AS (SELECT source, delivery_date, sum(n_all - n_lines) AS n FROM numbers GROUP BY ALL),
counted AS (
  SELECT source, delivery_date, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
    count(*) - count(DISTINCT file_name || chr(10) || line_no) AS n_repeated,
    count(reject_reason) AS n_rejected, sum(amount) AS amount
  FROM delivered GROUP BY ALL
),
days AS (
  SELECT source, CAST(day AS DATE) AS delivery_date
  FROM (SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY)) AS day FROM delivered),
       (VALUES ('BOH'), ('ALI'), ('WX')) s(source)
  UNION SELECT source, delivery_date FROM counted
)
SELECT d.source, d.delivery_date, coalesce(n_files, 0) AS n_files, coalesce(n_rows, 0) AS n_rows,
  coalesce(n_repeated, 0) AS n_repeated, CAST(coalesce(n, 0) AS BIGINT) AS n_missing_lines,
  coalesce(n_rejected, 0) AS n_rejected, CAST(coalesce(amount, 0) AS DECIMAL(28,2)) AS amount
FROM days d
LEFT JOIN counted c ON c.source = d.source AND c.delivery_date IS NOT DISTINCT FROM d.delivery_date
LEFT JOIN missing m ON m.source = d.source AND m.delivery_date IS NOT DISTINCT FROM d.delivery_date"""

OVERDUE_ORDER_ALERTS_SQL = f"""WITH {PAYMENTS_CTE},
came AS (
  SELECT {_KEY}, source = 'BOH' AS is_ledger, arrived_at
  FROM payments_all p LEFT JOIN file_arrivals a USING (file_name)
  WHERE reject_reason IS NULL AND channel IN ('A', 'W')
),
sides AS (
  SELECT {_KEY}, is_ledger, min(arrived_at) AS first, count(*) > count(arrived_at) AS undated FROM came GROUP BY ALL
),
waits AS (
  SELECT {_KEY}, arg_min(is_ledger, first) AS by_ledger, min(first) AS waiting_since FROM sides
  GROUP BY ALL HAVING min(first) IS NOT NULL
)
SELECT {", ".join(f"s.{c}" for c in _KEY.split(", "))}, CASE WHEN by_ledger THEN 'provider' ELSE 'ledger' END AS missing_side,
  waiting_since, waiting_since + INTERVAL 24 HOUR AS due_at, o.first AS arrived_at
FROM waits s LEFT JOIN sides o ON {_SAME_ORDER} AND o.is_ledger <> s.by_ledger
WHERE NOT coalesce(o.undated, false)
  AND coalesce(o.first, (SELECT max(arrived_at) FROM file_arrivals)) > waiting_since + INTERVAL 24 HOUR"""

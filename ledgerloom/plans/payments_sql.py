"""DuckDB statements that state what the payment queries return.

They work from the same line tables, registered as views under their table
names, and are written directly from the parsing rules, sharing no code with the
Spark plans; tests compare both. Sums are cast to ``DECIMAL(28,2)`` because
DuckDB widens decimal sums further than Spark does.
"""

from __future__ import annotations


def _feed(name: str, table: str, min_fields: int, store: int, date: int, amount: int, rules: str) -> str:
    # DuckDB lists are 1-based: field fN is f[N+1].
    d, a, s = f"f[{date + 1}]", f"f[{amount + 1}]", f"f[{store + 1}]"
    return f"""
{name}_split AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, ';+$', ''), ';') AS f
  FROM {table}
),
{name}_typed AS (
  SELECT *,
    substr({d}, 1, 4) || substr({d}, 6, 2) || substr({d}, 9, 2) AS d8,
    CASE WHEN len(f) < {min_fields} THEN 'short_line'
         WHEN length({d}) < 10
           OR NOT regexp_full_match(substr({d}, 1, 4) || substr({d}, 6, 2) || substr({d}, 9, 2), '[0-9]{{8}}')
           THEN 'bad_date'
         WHEN {a} <> '' AND NOT regexp_full_match({a}, '[+-]?[0-9]+([.][0-9]+)?') THEN 'bad_amount'
         WHEN {a} <> '' AND TRY_CAST({a} AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
    END AS reason
  FROM {name}_split
),
{name}_rules AS (
  SELECT *, upper({s}) AS store, {rules}
  FROM {name}_typed
),
{name} AS (
  SELECT '{name.upper() if name != 'ledger' else 'BOH'}' AS source, file_name, line_no,
    CASE WHEN reason IS NULL THEN store END AS store_code,
    CASE WHEN reason IS NULL THEN CAST(d8 AS INTEGER) END AS biz_date,
    CASE WHEN reason IS NULL THEN ch END AS channel,
    CASE WHEN reason IS NULL THEN ono END AS order_no,
    CASE WHEN reason IS NULL AND {a} <> '' THEN CAST({a} AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS amount,
    reason AS reject_reason,
    value AS raw_line,
    CASE WHEN reason IS NULL THEN fb END AS is_fallback
  FROM {name}_rules
)"""


def _rules(own_field: bool) -> dict[str, str]:
    ledger_w = "(f[16] = '' OR f[16] = 'NULL')" if own_field else "(f[16] = '' OR f[15] = 'NULL')"
    ali_a = "(f[38] = '' OR f[38] = 'NULL')" if own_field else "(f[38] = '' OR f[15] = 'NULL')"
    wx = "(f[8] = '' OR f[8] = 'NULL')" if own_field else "(f[8] = '' OR f[15] = 'NULL')"
    ledger = f"""
    CASE WHEN f[8] = '手机支付宝支付' THEN 'A' WHEN f[8] = '微信顾客支付' THEN 'W' ELSE 'N' END AS ch,
    CASE WHEN f[8] = '手机支付宝支付' THEN
              CASE WHEN f[15] = '' OR f[15] = 'NULL' THEN 'BOHA' || f[5] ELSE upper(f[15]) END
         WHEN f[8] = '微信顾客支付' THEN
              CASE WHEN {ledger_w} THEN 'BOHW' || f[5] ELSE d8 || upper(f[16]) END
         ELSE '' END AS ono,
    CASE WHEN f[8] = '手机支付宝支付' THEN (f[15] = '' OR f[15] = 'NULL')
         WHEN f[8] = '微信顾客支付' THEN {ledger_w}
         ELSE false END AS fb"""
    alipay = f"""
    CASE WHEN f[40] = '2' THEN 'A' ELSE 'N' END AS ch,
    CASE WHEN f[40] = '2' THEN CASE WHEN {ali_a} THEN 'ALI' || f[9] ELSE upper(f[38]) END ELSE '' END AS ono,
    CASE WHEN f[40] = '2' THEN {ali_a} ELSE false END AS fb"""
    wechat = f"""
    'W' AS ch,
    CASE WHEN {wx} THEN 'WX' || f[9] ELSE d8 || upper(f[8]) END AS ono,
    {wx} AS fb"""
    return {"ledger": ledger, "alipay": alipay, "wechat": wechat}


def _payments_cte(own_field: bool) -> str:
    r = _rules(own_field)
    parts = [
        _feed("ledger", "ledger_lines", 17, 0, 1, 10, r["ledger"]),
        _feed("ali", "alipay_lines", 42, 1, 36, 22, r["alipay"]),
        _feed("wx", "wechat_lines", 38, 1, 37, 21, r["wechat"]),
        """
payments_all AS (
  SELECT * FROM ledger UNION ALL SELECT * FROM ali UNION ALL SELECT * FROM wx
)""",
    ]
    return ",".join(parts)


PAYMENTS_CTE = _payments_cte(own_field=False)
PAYMENTS_OWN_FIELD_CTE = _payments_cte(own_field=True)

_PAYMENT_COLS = (
    "source, file_name, line_no, store_code, biz_date, channel, order_no, amount, reject_reason, raw_line"
)

INGEST_LEDGER_LINES_SQL = f"WITH {PAYMENTS_CTE} SELECT {_PAYMENT_COLS} FROM ledger"
INGEST_ALIPAY_LINES_SQL = f"WITH {PAYMENTS_CTE} SELECT {_PAYMENT_COLS} FROM ali"
INGEST_WECHAT_LINES_SQL = f"WITH {PAYMENTS_CTE} SELECT {_PAYMENT_COLS} FROM wx"
UNION_PAYMENT_FEEDS_SQL = f"WITH {PAYMENTS_CTE} SELECT {_PAYMENT_COLS} FROM payments_all WHERE reject_reason IS NULL"
PAYMENT_REJECT_COUNTS_SQL = f"""WITH {PAYMENTS_CTE}
SELECT source, reject_reason, count(*) AS n_lines
FROM payments_all WHERE reject_reason IS NOT NULL GROUP BY source, reject_reason"""


def _recon(keys: str, source_filter: str, extra: str) -> str:
    return f"""
recon_in AS (
  SELECT * FROM payments_src WHERE reject_reason IS NULL {source_filter}
),
recon_sums AS (
  SELECT {keys},
    count(*) FILTER (WHERE source = 'BOH') AS ledger_count,
    count(*) FILTER (WHERE source <> 'BOH') AS provider_count,
    count(*) AS row_count,
    CAST(coalesce(sum(amount) FILTER (WHERE source = 'BOH'), 0) AS DECIMAL(28,2)) AS ledger_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE source <> 'BOH'), 0) AS DECIMAL(28,2)) AS provider_amount
  FROM recon_in GROUP BY {keys}
),
recon AS (
  SELECT *, CAST(ledger_amount - provider_amount AS DECIMAL(28,2)) AS difference{extra}
  FROM recon_sums
)"""


_ORDER_KEYS = "store_code, biz_date, channel, order_no"
_DAY_KEYS = "store_code, biz_date, channel"
_AW = "AND channel IN ('A', 'W')"
_STATUS = """,
    CASE WHEN provider_count = 0 THEN 'ledger_only' WHEN ledger_count = 0 THEN 'provider_only'
         WHEN ledger_amount = provider_amount THEN 'matched' ELSE 'amount_mismatch' END AS status"""
_REPORTED = """,
    CAST(CASE WHEN ledger_count = 0 THEN
           CASE WHEN provider_count = 1 THEN -abs(provider_amount) ELSE -provider_amount END
         ELSE ledger_amount - provider_amount END AS DECIMAL(28,2)) AS reported_difference"""

_ORDER_COLS = (
    "store_code, biz_date, channel, order_no, ledger_count, provider_count, row_count, "
    "ledger_amount, provider_amount, difference, reported_difference, status"
)
_DAY_COLS = (
    "store_code, biz_date, channel, ledger_count, provider_count, row_count, "
    "ledger_amount, provider_amount, difference, status"
)


def _order_sql(cte: str, source: str, channel_filter: str) -> str:
    return (
        f"WITH {cte}, payments_src AS ({source}),"
        f"{_recon(_ORDER_KEYS, channel_filter, _REPORTED + _STATUS)}"
    )


ORDER_RECON_CTE = _order_sql(PAYMENTS_CTE, "SELECT * FROM payments_all", _AW)
DAY_RECON_CTE = f"WITH {PAYMENTS_CTE}, payments_src AS (SELECT * FROM payments_all),{_recon(_DAY_KEYS, _AW, _STATUS)}"

PAYMENT_ORDER_RECONCILIATION_SQL = f"{ORDER_RECON_CTE} SELECT {_ORDER_COLS} FROM recon"
PAYMENT_DAILY_RECONCILIATION_SQL = f"{DAY_RECON_CTE} SELECT {_DAY_COLS} FROM recon"
ORDER_DISCREPANCIES_SQL = f"{ORDER_RECON_CTE} SELECT {_ORDER_COLS} FROM recon WHERE difference <> 0"
DAILY_DISCREPANCIES_SQL = f"{DAY_RECON_CTE} SELECT {_DAY_COLS} FROM recon WHERE difference <> 0"
ORDER_RECONCILIATION_OWN_FIELD_RULE_SQL = (
    _order_sql(PAYMENTS_OWN_FIELD_CTE, "SELECT * FROM payments_all", _AW) + f" SELECT {_ORDER_COLS} FROM recon"
)
ORDER_RECONCILIATION_ALL_CHANNELS_SQL = (
    _order_sql(PAYMENTS_CTE, "SELECT * FROM payments_all", "") + f" SELECT {_ORDER_COLS} FROM recon"
)
ORDER_RECONCILIATION_REDELIVERY_ONCE_SQL = (
    _order_sql(
        PAYMENTS_CTE,
        "SELECT DISTINCT ON (source, file_name, line_no) * FROM payments_all",
        _AW,
    )
    + f" SELECT {_ORDER_COLS} FROM recon"
)

RECONCILIATION_VERDICT_SQL = f"""{DAY_RECON_CTE},
nets AS (
  SELECT CASE channel WHEN 'A' THEN 'ALI' ELSE 'WX' END AS provider,
         CAST(sum(difference) AS DECIMAL(28,2)) AS net
  FROM recon GROUP BY 1
),
fails AS (SELECT * FROM nets WHERE net <> 0)
SELECT 'FAIL' AS status, provider, net AS difference,
       'FAIL:' || provider || '_DIFFERENCE:' || CAST(net AS VARCHAR) AS line
FROM fails
UNION ALL
SELECT 'SUCCESS', NULL, CAST(0 AS DECIMAL(28,2)), 'SUCCESS:0.00'
WHERE NOT EXISTS (SELECT 1 FROM fails)"""

_FEED_KEYS_ORDER = "source, store_code, biz_date, channel, order_no"
_FEED_KEYS_DAY = "source, store_code, biz_date, channel"

ORDER_TOTALS_BY_FEED_SQL = f"""WITH {PAYMENTS_CTE}
SELECT {_FEED_KEYS_ORDER}, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM payments_all WHERE reject_reason IS NULL GROUP BY {_FEED_KEYS_ORDER}"""

DAILY_TOTALS_BY_FEED_SQL = f"""WITH {PAYMENTS_CTE}
SELECT {_FEED_KEYS_DAY}, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM payments_all WHERE reject_reason IS NULL GROUP BY {_FEED_KEYS_DAY}"""

SPLIT_TENDER_ORDERS_SQL = f"""WITH {PAYMENTS_CTE}
SELECT store_code, biz_date, channel, order_no, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM ledger WHERE reject_reason IS NULL AND channel IN ('A', 'W')
GROUP BY store_code, biz_date, channel, order_no HAVING count(*) >= 2"""

CANCELLED_STORE_DAYS_SQL = f"""{ORDER_RECON_CTE}
SELECT store_code, biz_date, channel, count(*) AS n_orders,
       count(*) FILTER (WHERE difference <> 0) AS n_discrepant,
       CAST(sum(abs(difference)) AS DECIMAL(28,2)) AS abs_difference
FROM recon GROUP BY store_code, biz_date, channel
HAVING sum(difference) = 0 AND count(*) FILTER (WHERE difference <> 0) > 0"""

_STATUS_COUNTS = """
       count(*) FILTER (WHERE status = 'matched') AS n_matched,
       count(*) FILTER (WHERE status = 'amount_mismatch') AS n_amount_mismatch,
       count(*) FILTER (WHERE status = 'ledger_only') AS n_ledger_only,
       count(*) FILTER (WHERE status = 'provider_only') AS n_provider_only"""

STORE_RECONCILIATION_SUMMARY_SQL = f"""{ORDER_RECON_CTE}
SELECT store_code, channel, count(*) AS n_orders,{_STATUS_COUNTS},
       CAST(sum(difference) AS DECIMAL(28,2)) AS net_difference,
       CAST(sum(abs(difference)) AS DECIMAL(28,2)) AS abs_difference
FROM recon GROUP BY store_code, channel"""

DAILY_STATUS_COUNTS_SQL = f"""{ORDER_RECON_CTE}
SELECT biz_date, channel,{_STATUS_COUNTS},
       CAST(sum(difference) AS DECIMAL(28,2)) AS net_difference
FROM recon GROUP BY biz_date, channel"""

STORE_DISCREPANCY_RANKING_SQL = f"""{ORDER_RECON_CTE},
per_store AS (
  SELECT store_code, CAST(sum(abs(difference)) AS DECIMAL(28,2)) AS abs_difference,
         count(*) FILTER (WHERE difference <> 0) AS n_discrepancies
  FROM recon GROUP BY store_code
)
SELECT CAST(row_number() OVER (ORDER BY abs_difference DESC, store_code COLLATE "binary" ASC) AS INTEGER) AS rank,
       store_code, abs_difference, n_discrepancies
FROM per_store WHERE abs_difference > 0
ORDER BY rank LIMIT 100"""

RECONCILIATION_REPORT_LINES_SQL = f"""{ORDER_RECON_CTE}
SELECT store_code, biz_date, channel, order_no,
  'difference=' || CAST(reported_difference AS VARCHAR) || chr(9) || 'reason=' || CAST(row_count AS VARCHAR)
  || chr(9) || 'source=' ||
  CASE WHEN provider_count = 0 THEN 'BOH:' || CAST(ledger_amount AS VARCHAR)
       WHEN ledger_count = 0 THEN (CASE channel WHEN 'A' THEN 'ALI' ELSE 'WX' END) || ':' || CAST(provider_amount AS VARCHAR)
       ELSE 'BOH:' || CAST(ledger_amount AS VARCHAR) || ',' || (CASE channel WHEN 'A' THEN 'ALI' ELSE 'WX' END)
            || ':' || CAST(provider_amount AS VARCHAR) END AS line
FROM recon WHERE difference <> 0"""

FALLBACK_ORDER_COUNTS_SQL = f"""WITH {PAYMENTS_CTE}
SELECT source, store_code, count(*) AS n_rows, count(*) FILTER (WHERE is_fallback) AS n_fallback
FROM payments_all WHERE reject_reason IS NULL AND channel IN ('A', 'W')
GROUP BY source, store_code"""

LATE_DELIVERED_LINES_SQL = f"""WITH {PAYMENTS_CTE},
dated AS (
  SELECT source,
    try_strptime(CAST(biz_date AS VARCHAR), '%Y%m%d') AS biz,
    try_strptime(split_part(file_name, '/', 2), '%Y-%m-%d') AS delivered
  FROM payments_all WHERE reject_reason IS NULL
)
SELECT source, CAST(date_diff('day', CAST(biz AS DATE), CAST(delivered AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS n_lines
FROM dated WHERE biz IS NOT NULL AND delivered IS NOT NULL
  AND date_diff('day', CAST(biz AS DATE), CAST(delivered AS DATE)) <> 0
GROUP BY 1, 2"""

DUPLICATE_FEED_LINES_SQL = """
WITH lines AS (
  SELECT 'BOH' AS source, file_name, line_no, value FROM ledger_lines
  UNION ALL SELECT 'ALI', file_name, line_no, value FROM alipay_lines
  UNION ALL SELECT 'WX', file_name, line_no, value FROM wechat_lines
)
SELECT source, value, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM lines WHERE line_no <> 0 AND value <> ''
GROUP BY source, value HAVING count(*) >= 2"""

PAYMENTS_ALL_SQL = f"WITH {PAYMENTS_CTE} SELECT {_PAYMENT_COLS} FROM payments_all"

STORE_DAY_TENDER_MIX_SQL = f"""WITH {PAYMENTS_CTE}
SELECT store AS store_code, CAST(d8 AS INTEGER) AS biz_date, f[8] AS tender, ch AS channel,
       count(*) AS n_lines,
       CAST(sum(CASE WHEN f[11] = '' THEN 0 ELSE TRY_CAST(f[11] AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS amount
FROM ledger_rules WHERE reason IS NULL GROUP BY 1, 2, 3, 4"""

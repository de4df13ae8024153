"""DuckDB statements that state what the two-file check queries return."""

from __future__ import annotations

CHECK_RECORDS_CTE = """
check_split AS (
  SELECT split_part(file_name, '/', 1) AS side, file_name, line_no,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM check_lines
),
check_typed AS (
  SELECT *,
    CASE WHEN len(f) < 2 THEN 'short_line'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+([.][0-9]+)?') THEN 'bad_amount'
         WHEN TRY_CAST(f[2] AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
    END AS reason
  FROM check_split
),
records AS (
  SELECT side, file_name, line_no,
    CASE WHEN reason IS NULL THEN f[1] END AS check_id,
    CASE WHEN reason IS NULL THEN coalesce(f[3], 'A') END AS check_type,
    CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS DECIMAL(18,2)) END AS amount,
    reason AS reject_reason
  FROM check_typed
)"""

CHECK_RECON_CTE = f"""WITH {CHECK_RECORDS_CTE},
sums AS (
  SELECT check_id, check_type,
    count(*) FILTER (WHERE side = 'ledger') AS ledger_count,
    count(*) FILTER (WHERE side = 'provider') AS provider_count,
    count(*) AS row_count,
    CAST(coalesce(sum(amount) FILTER (WHERE side = 'ledger'), 0) AS DECIMAL(28,2)) AS ledger_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE side = 'provider'), 0) AS DECIMAL(28,2)) AS provider_amount
  FROM records WHERE reject_reason IS NULL AND side IN ('ledger', 'provider')
  GROUP BY check_id, check_type
),
recon AS (SELECT *, CAST(ledger_amount - provider_amount AS DECIMAL(28,2)) AS difference FROM sums)"""

CHECK_RECORD_PARSE_SQL = f"""WITH {CHECK_RECORDS_CTE}
SELECT side, file_name, line_no, check_id, check_type, amount, reject_reason FROM records"""

CHECK_RECONCILE_ALL_SQL = f"""{CHECK_RECON_CTE}
SELECT check_id, check_type, ledger_count, provider_count, row_count, ledger_amount, provider_amount, difference
FROM recon"""

TWO_FILE_AMOUNT_CHECK_SQL = f"""{CHECK_RECON_CTE}
SELECT check_id, check_type, row_count, difference FROM recon WHERE check_type = 'A' AND difference <> 0"""

CHECK_REPORT_LINES_SQL = f"""{CHECK_RECON_CTE}
SELECT check_id, check_type,
  '(' || check_id || ',' || check_type || ')' || chr(9) || 'checkResult=' || CAST(difference AS VARCHAR)
  || chr(9) || 'count=' || CAST(row_count AS VARCHAR) AS line
FROM recon WHERE check_type = 'A' AND difference <> 0"""

CHECK_REJECT_COUNTS_SQL = f"""WITH {CHECK_RECORDS_CTE}
SELECT side, reject_reason, count(*) AS n_lines FROM records WHERE reject_reason IS NOT NULL
GROUP BY side, reject_reason"""

TWO_FILE_CHECK_LEGACY_SIGN_SQL = f"""WITH {CHECK_RECORDS_CTE},
folded AS (
  SELECT check_id, check_type, count(*) AS row_count,
    CAST(2 * first(amount ORDER BY file_name, line_no) - sum(amount) AS DECIMAL(28,2)) AS difference
  FROM records WHERE reject_reason IS NULL GROUP BY check_id, check_type
)
SELECT check_id, check_type, row_count, difference FROM folded WHERE check_type = 'A' AND difference <> 0"""

CHECK_ONE_SIDED_IDS_SQL = f"""{CHECK_RECON_CTE}
SELECT check_id, check_type,
       CASE WHEN provider_count = 0 THEN 'ledger' ELSE 'provider' END AS side,
       row_count,
       CASE WHEN provider_count = 0 THEN ledger_amount ELSE provider_amount END AS amount
FROM recon WHERE ledger_count = 0 OR provider_count = 0"""

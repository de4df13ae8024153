"""DuckDB statements that state what the access-log queries return.

DuckDB's regular expressions differ from Java's in what ``\\s`` and ``.`` cover,
so the combined-format pattern is spelled out with explicit classes: Java's
whitespace is space, tab, LF, VT, FF and CR, and its ``.`` excludes the line
terminators LF, CR, NEL, LS and PS.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
LOG_PATTERN = (
    rf'^([0-9.]+) ({_NWS}+) ({_NWS}+) \[([A-Za-z0-9_:/]+{_WS}[+\-][0-9]{{4}})\] "({_ANY}+?)" '
    rf'([0-9]{{3}}) ([0-9\-]+) "([^"]+)" "([^"]+)"'
)

PARSED_CTE = f"""
log_matched AS (
  SELECT file_name, line_no, value, regexp_matches(value, '{LOG_PATTERN}') AS parsed FROM access_log
),
parsed_log AS (
  SELECT file_name, line_no, parsed,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 1) END AS ip,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 3) END AS user_name,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 5) END AS request,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 6) END AS status,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 7) END AS size,
    CASE WHEN parsed THEN regexp_extract(value, '{LOG_PATTERN}', 4) END AS stamp
  FROM log_matched
),
log_rows AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END, 0) AS n_bytes
  FROM parsed_log
),
rollup AS (
  SELECT CASE WHEN parsed AND user_name <> '-' THEN ip END AS ip,
         CASE WHEN parsed AND user_name <> '-' THEN user_name END AS user_name,
         CASE WHEN parsed AND user_name <> '-' THEN request END AS request,
         count(*) AS n_requests, CAST(sum(n_bytes) AS BIGINT) AS total_bytes
  FROM log_rows GROUP BY 1, 2, 3
)"""

ACCESS_LOG_PARSE_SQL = f"""WITH {PARSED_CTE}
SELECT file_name, line_no, ip, user_name, request, status, n_bytes, parsed FROM log_rows"""

ACCESS_LOG_ROLLUP_SQL = f"WITH {PARSED_CTE} SELECT ip, user_name, request, n_requests, total_bytes FROM rollup"

ACCESS_LOG_REPORT_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT ip, user_name, request,
  '(' || coalesce(ip, 'null') || ',' || coalesce(user_name, 'null') || ',' || coalesce(request, 'null') || ')'
  || chr(9) || 'bytes=' || CAST(total_bytes AS VARCHAR) || chr(9) || 'n=' || CAST(n_requests AS VARCHAR) AS line
FROM rollup"""

ACCESS_LOG_UNMATCHED_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT file_name, line_no, value FROM log_matched WHERE NOT parsed"""

TOP_REQUESTS_BY_BYTES_SQL = f"""WITH {PARSED_CTE}
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, ip, user_name, request, n_requests, total_bytes
FROM rollup
WINDOW w AS (ORDER BY total_bytes DESC, n_requests DESC, ip ASC NULLS FIRST,
             user_name ASC NULLS FIRST, request ASC NULLS FIRST)
ORDER BY rank LIMIT 20"""

ACCESS_LOG_SESSIONS_SQL = f"""WITH {PARSED_CTE},
timed AS (
  SELECT ip, user_name, status, n_bytes, epoch(try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z')) AS sec
  FROM log_rows WHERE parsed
),
gaps AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER client <= 1800 THEN 0 ELSE 1 END AS begins
  FROM timed WHERE sec IS NOT NULL WINDOW client AS (PARTITION BY ip, user_name ORDER BY sec)
),
visits AS (
  SELECT *, sum(begins) OVER (PARTITION BY ip, user_name ORDER BY sec ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT ip, user_name, make_timestamp(CAST(min(sec) * 1000000 AS BIGINT)) AS started_at,
  make_timestamp(CAST(max(sec) * 1000000 AS BIGINT)) AS ended_at, count(*) AS n_requests,
  CAST(sum(n_bytes) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE CAST(status AS INTEGER) >= 400) AS n_errors
FROM visits GROUP BY ip, user_name, visit"""

"""DuckDB statements that state what the keyed-table and prime queries return."""

from __future__ import annotations

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

BASE_CTE = f"""
base AS (
  SELECT {_INT.format(c="CAST(key AS VARCHAR)")} AS key, value FROM kv_base
),
base_int AS (SELECT key, value FROM base WHERE key IS NOT NULL)"""

KEYED_FILTER_BELOW_SQL = f"WITH {BASE_CTE} SELECT key, value FROM base_int WHERE key < 3"

KEYED_OVERLAY_SQL = f"""WITH {BASE_CTE}
SELECT key, value FROM base_int WHERE key NOT IN (SELECT key FROM kv_updates)
UNION ALL SELECT key, value FROM kv_updates"""

KEYED_LOOKUP_SQL = """
SELECT key, value FROM kv_updates WHERE key IN (SELECT key FROM kv_wanted WHERE key IS NOT NULL)"""

KEYED_OVERLAY_LOOKUP_SQL = f"""WITH {BASE_CTE},
overlaid AS (
  SELECT key, value FROM base_int WHERE key < 3 AND key NOT IN (SELECT key FROM kv_updates)
  UNION ALL SELECT key, value FROM kv_updates
)
SELECT key, value FROM overlaid WHERE key IN (SELECT key FROM kv_wanted WHERE key IS NOT NULL)"""

NUMBERS_CTE = f"""
numbers AS (SELECT n, {_INT.format(c="n")} AS n_value FROM number_lines),
distinct_values AS (SELECT DISTINCT n_value FROM numbers WHERE n_value IS NOT NULL),
primes AS (
  SELECT n_value FROM distinct_values
  WHERE n_value >= 2
    AND len(list_filter(range(2, CAST(floor(sqrt(n_value)) AS BIGINT) + 1), lambda d: n_value % d = 0)) = 0
)"""

PRIME_NUMBERS_SQL = f"""WITH {NUMBERS_CTE}
SELECT n, n_value FROM numbers WHERE n_value IN (SELECT n_value FROM primes)"""

DISTINCT_PRIME_SUM_SQL = f"WITH {NUMBERS_CTE} SELECT CAST(coalesce(sum(n_value), 0) AS BIGINT) AS total FROM primes"

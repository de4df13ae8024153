"""DuckDB statements that state what the link-graph queries return.

Java's whitespace class (space, tab, LF, VT, FF, CR) is spelled out, because
DuckDB's ``\\s`` leaves out the vertical tab. The ten ranking rounds are unrolled
into one statement.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"

EDGES_CTE = f"""
link_tokens AS (
  SELECT file_name, line_no, regexp_split_to_array(regexp_replace(value, '{_WS}+$', ''), '{_WS}+') AS t
  FROM link_lines
),
parsed_links AS (
  SELECT file_name, line_no,
    CASE WHEN len(t) >= 2 THEN t[1] END AS src,
    CASE WHEN len(t) >= 2 THEN t[2] END AS dst,
    CASE WHEN len(t) < 2 THEN 'short_line' END AS reject_reason
  FROM link_tokens
),
edges AS (SELECT DISTINCT src, dst FROM parsed_links WHERE reject_reason IS NULL),
degrees AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src),
weighted AS (
  SELECT e.src, e.dst, CAST(1 AS DOUBLE) / d.out_degree AS weight FROM edges e JOIN degrees d ON e.src = d.src
)"""


def _rounds(n: int) -> str:
    parts = ["r0 AS (SELECT DISTINCT src AS node, CAST(1 AS DOUBLE) AS rank FROM edges)"]
    for i in range(1, n + 1):
        parts.append(
            f"r{i} AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.weight) AS rank "
            f"FROM weighted w JOIN r{i - 1} r ON w.src = r.node GROUP BY w.dst)"
        )
    return ",\n".join(parts)


RANKS_CTE = f"{EDGES_CTE},\n{_rounds(10)}"

EDGE_LIST_PARSE_SQL = f"WITH {EDGES_CTE} SELECT file_name, line_no, src, dst, reject_reason FROM parsed_links"
DISTINCT_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"
OUT_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT src, out_degree FROM degrees"
ADJACENCY_LISTS_SQL = f"""WITH {EDGES_CTE}
SELECT src, count(*) AS out_degree, list_sort(list(dst)) AS neighbors FROM edges GROUP BY src"""
RANK_CONTRIBUTIONS_SQL = f"WITH {EDGES_CTE} SELECT src, dst, weight AS contribution FROM weighted"
DEAD_END_NODES_SQL = f"""WITH {EDGES_CTE}
SELECT dst AS node, count(*) AS in_degree FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst"""
PAGERANK_SQL = f"WITH {RANKS_CTE} SELECT node, rank FROM r10"
PAGERANK_TOP_NODES_SQL = f"""WITH {RANKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node ASC) AS INTEGER) AS position, node, rank
FROM r10 ORDER BY position LIMIT 100"""
PAGERANK_REPORT_LINES_SQL = f"""WITH {RANKS_CTE}
SELECT node, node || ' has rank: ' || printf('%.6f', rank) || '.' AS line FROM r10"""

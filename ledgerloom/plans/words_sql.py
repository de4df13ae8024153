"""DuckDB statements that state what the word-count queries return."""

from __future__ import annotations

TOKENS_CTE = """
tokens AS (
  SELECT file_name, line_no, unnest(string_split(regexp_replace(value, ' +$', ''), ' ')) AS word
  FROM text_lines WHERE NOT regexp_full_match(value, ' +')
)"""

TOKENIZE_LINES_SQL = f"WITH {TOKENS_CTE} SELECT file_name, line_no, word FROM tokens"
WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM tokens GROUP BY word"
WORD_COUNT_REPORT_LINES_SQL = f"""WITH {TOKENS_CTE}
SELECT word, word || ': ' || CAST(count(*) AS VARCHAR) AS line FROM tokens GROUP BY word"""

"""Inputs and outputs: line tables, text files, reports, verdicts and tables."""

from ledgerloom.sources.lines import (
    LINE_SCHEMA,
    lines_from,
    read_line_table,
    read_table,
    read_text_lines,
    union_feeds,
)
from ledgerloom.sources.store import committed, committed_parts, exists, glob_names
from ledgerloom.sources.sinks import (
    write_partitioned,
    write_report,
    write_table,
    write_verdict,
)

__all__ = [
    "committed",
    "committed_parts",
    "exists",
    "glob_names",
    "LINE_SCHEMA",
    "lines_from",
    "read_line_table",
    "read_table",
    "read_text_lines",
    "union_feeds",
    "write_partitioned",
    "write_report",
    "write_table",
    "write_verdict",
]

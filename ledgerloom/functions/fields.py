"""Positional field access for delimited text lines.

Feed files are split on a single delimiter with no quoting or escaping. Trailing
empty fields are dropped before the field count is checked, so a line that ends in
delimiters counts only up to its last non-empty field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing(col: Column, delimiter: str) -> Column:
    """Remove every trailing occurrence of ``delimiter`` from ``col``."""
    return F.regexp_replace(col, f"(?:{re.escape(delimiter)})+\\z", "")


def split_fields(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter after dropping trailing empty fields.

    An empty line gives one empty field, as does a line of delimiters only.
    """
    return F.split(strip_trailing(col, delimiter), re.escape(delimiter))


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split array; null when the line is too short."""
    return F.get(fields, index)

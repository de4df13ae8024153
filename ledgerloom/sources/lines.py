"""Bags of text lines.

Every job starts from lines: ``file_name string, line_no bigint, value string``.
Delivered files are usually staged as such a line table (Parquet), which keeps
the file and line of each row; plain text files can be read directly too.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a staged line table and keep only the line columns."""
    return read_table(spark, root, name).select("file_name", "line_no", "value")


def read_text_lines(spark: SparkSession, *paths: str, base: str | None = None) -> DataFrame:
    """Scan one or more text files or folders into a line table.

    ``file_name`` is the file's path, made relative to ``base`` when given. The text
    source does not number lines, so ``line_no`` is null; stage files as a line
    table when line numbers matter (re-delivery checks).
    """
    if not paths:
        raise ValueError("read_text_lines needs at least one path")
    df = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    file_path = F.col("_metadata.file_path")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        file_path = F.regexp_replace(file_path, "^(file:)?" + _escape(prefix), "")
    return df.select(
        file_path.alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def lines_from(spark: SparkSession, lines: Iterable[str], file_name: str = "") -> DataFrame:
    """Distribute an in-memory list of lines as a line table (for small inputs)."""
    rows = [(file_name, i, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_feeds needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _escape(text: str) -> str:
    import re

    return re.escape(text)

"""Writers for reports, verdicts and tables.

All writers are distributed: nothing is collected to the driver. Report lines are
written as text files, one line per row; tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(report: DataFrame, path: str, line_col: str = "line") -> None:
    """Write the ``line`` column of a report as text files under ``path``, replacing them."""
    report.select(line_col).write.mode("overwrite").text(path)


def write_verdict(verdict: DataFrame, root: str, task: str, line_col: str = "line") -> str:
    """Store a task verdict as one text file ``<root>/<task>/checkresult``, replacing it.

    A verdict has at most one row per provider, so a single output file is cheap.
    Returns the folder written.
    """
    path = f"{root.rstrip('/')}/{task}/checkresult"
    verdict.select(line_col).coalesce(1).write.mode("overwrite").text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    mode: str = "overwrite",
    files_per_partition: int | None = None,
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    By default there is no shuffle: each task sorts its rows by the partition
    columns and writes one file per value it holds, which suits inputs whose
    splits each cover few values (delivery files cover a few business dates).
    With ``files_per_partition`` the rows are first clustered by the partition
    columns plus a hash of the row, so each value gets at most that many files
    and a hot value is still written by that many tasks in parallel; the hash is
    of the row itself, so a retried task writes the same rows.
    """
    if files_per_partition is not None:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_cols], salt)
    df.write.mode(mode).partitionBy(*partition_cols).parquet(path)

"""Two-file amount check jobs over ``check_lines`` (ledger and provider files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import checks as ck
from ledgerloom.operators.feeds import check_records, rejected_rows
from ledgerloom.plans import common
from ledgerloom.sources import read_line_table, write_partitioned, write_report, write_table

CHECK_TABLE = "check_lines"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return check_records(read_line_table(spark, root, CHECK_TABLE))


def check_record_parse(spark: SparkSession, root: str) -> DataFrame:
    """Check lines as typed rows with their side and reject reason."""
    return _records(spark, root)


def check_reconcile_all(spark: SparkSession, root: str) -> DataFrame:
    """Every (id, type) on either side, with side counts, sums and difference."""
    return ck.reconcile_checks(_records(spark, root))


def two_file_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Type A keys whose ledger and provider amounts do not balance.

    The lines are parsed once and stored as ``lines``, those that were rejected apart with their reason;
    the check then reads the valid ones.
    """
    records = _records(spark, root)
    rows = records.withColumn("rejected", F.col("reject_reason").isNotNull())
    with common.new_output(spark, "amount-check", root) as path:
        write_partitioned(rows, f"{path}/lines", "rejected")
        lines = spark.read.schema(rows.schema).parquet(f"{path}/lines")
    return ck.unbalanced(ck.reconcile_checks(lines.where(~F.col("rejected"))))


def check_report_lines(spark: SparkSession, root: str) -> DataFrame:
    unbalanced = ck.unbalanced(ck.reconcile_checks(_records(spark, root)))
    return common.reported(ck.check_report_lines(unbalanced), "check-report", root)


def check_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return ck.check_reject_counts(_records(spark, root))


def two_file_check_legacy_sign(spark: SparkSession, root: str) -> DataFrame:
    """The legacy subtraction fold per key, in arrival order, type A and non-zero."""
    return ck.legacy_fold(_records(spark, root))


def run_check_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Whole check job: parse both files once, set rejects aside, write the report."""
    records = _records(spark, root).persist()
    try:
        paths = {"rejects": f"{out_dir}/rejects", "report": f"{out_dir}/report"}
        write_table(rejected_rows(records), paths["rejects"])
        write_report(ck.check_report_lines(ck.unbalanced(ck.reconcile_checks(records))), paths["report"])
        return paths
    finally:
        records.unpersist()


def check_one_sided_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids present in only one of the two check files, with that side's total."""
    return ck.one_sided(ck.reconcile_checks(_records(spark, root)))

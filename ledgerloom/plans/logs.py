"""Access-log jobs over the ``access_log`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import logs as lg
from ledgerloom.plans import common
from ledgerloom.plans.payments import top_n
from ledgerloom.sources import read_line_table, write_report, write_table

LOG_TABLE = "access_log"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_line_table(spark, root, LOG_TABLE)


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return lg.parse_access_log(_lines(spark, root))


def access_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per (address, user, request) over every log line."""
    return lg.log_rollup(lg.parse_access_log(_lines(spark, root)))


def access_log_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return common.reported(lg.rollup_report_lines(access_log_rollup(spark, root)), "log-report", root)


def access_log_unmatched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not fit the log format, stored in a quarantine table."""
    return common.kept(lg.unmatched_lines(_lines(spark, root)), "log-quarantine", root)


def top_requests_by_bytes(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    order = [
        F.col("total_bytes").desc(),
        F.col("n_requests").desc(),
        F.col("ip").asc_nulls_first(),
        F.col("user_name").asc_nulls_first(),
        F.col("request").asc_nulls_first(),
    ]
    ranked = top_n(access_log_rollup(spark, root), order, top, "rank")
    return ranked.select("rank", "ip", "user_name", "request", "n_requests", "total_bytes")


def approx_distinct_clients_per_request(spark: SparkSession, root: str) -> DataFrame:
    return lg.approx_clients_per_request(lg.parse_access_log(_lines(spark, root)))


def run_log_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Whole log job: quarantine unmatched lines and write the roll-up report."""
    lines = _lines(spark, root)
    paths = {"unmatched": f"{out_dir}/unmatched", "report": f"{out_dir}/report"}
    write_table(lg.unmatched_lines(lines), paths["unmatched"])
    write_report(lg.rollup_report_lines(lg.log_rollup(lg.parse_access_log(lines))), paths["report"])
    return paths


def access_log_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address and user, with their length, load and errors."""
    return lg.client_visits(lg.log_fields(_lines(spark, root)))


def response_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and extreme response sizes per day and month.

    One small summary per day is stored; months, or any longer period later, are read from those alone.
    """
    days = common.kept(lg.daily_sizes(lg.log_fields(_lines(spark, root))), "response-sizes", root)
    return lg.size_quantiles(days, "day").unionByName(lg.size_quantiles(days, "month"))

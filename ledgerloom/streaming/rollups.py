"""Streaming word counts and access-log roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.logs import log_rollup, parse_access_log
from ledgerloom.operators.text import tokenize, word_count
from ledgerloom.plans import common
from ledgerloom.streaming.changelog import latest, read_line_stream, start_changelog

ROLLUP_KEYS = ["ip", "user_name", "request"]


def start_word_count(lines: DataFrame, out_dir: str, available_now: bool = True):
    return start_changelog(word_count(tokenize(lines)), f"{out_dir}/changes", f"{out_dir}/_checkpoint", available_now)


def current_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(spark, f"{out_dir}/changes", ["word"], ["n"])


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts kept current while text files stream in."""
    out_dir = common.open_run(spark, "words-stream", root)
    lines = read_line_stream(spark, f"{root.rstrip('/')}/text_lines.parquet")
    start_word_count(lines, out_dir).awaitTermination()
    common.close_run(spark, out_dir)
    return current_word_count(spark, out_dir)


def start_access_log_rollup(lines: DataFrame, out_dir: str, available_now: bool = True):
    rollup = log_rollup(parse_access_log(lines))
    return start_changelog(rollup, f"{out_dir}/changes", f"{out_dir}/_checkpoint", available_now)


def current_access_log_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(spark, f"{out_dir}/changes", ROLLUP_KEYS, ["n_requests", "total_bytes"])


def streaming_access_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The access-log roll-up kept current while log files stream in."""
    out_dir = common.open_run(spark, "log-stream", root)
    lines = read_line_stream(spark, f"{root.rstrip('/')}/access_log.parquet")
    start_access_log_rollup(lines, out_dir).awaitTermination()
    common.close_run(spark, out_dir)
    return current_access_log_rollup(spark, out_dir)

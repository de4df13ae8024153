"""Word-count jobs over the ``text_lines`` table (both corpus folders together)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import text as tx
from ledgerloom.plans import common
from ledgerloom.sources import read_line_table, write_report

TEXT_TABLE = "text_lines"


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.tokenize(read_line_table(spark, root, TEXT_TABLE))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return tx.word_count(tokenize_lines(spark, root))


def word_count_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return common.reported(tx.word_report_lines(word_count(spark, root)), "word-report", root)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return tx.approx_distinct_words(tokenize_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return tx.approx_top_words(tokenize_lines(spark, root))


def run_word_count_job(spark: SparkSession, root: str, out_dir: str) -> str:
    path = f"{out_dir}/report"
    write_report(tx.word_report_lines(word_count(spark, root)), path)
    return path

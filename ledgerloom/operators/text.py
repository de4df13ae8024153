"""Word tokens and counts, split on single spaces as the word-count job always has."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token: ``*keep, word``.

    A line of spaces only gives no token. Otherwise trailing spaces are removed
    and every single space splits, so leading or doubled spaces give empty tokens
    and an empty line gives one. Only U+0020 splits; tabs stay inside tokens.
    """
    text = F.col(col)
    return lines.filter(~text.rlike(r"^ +\z")).select(
        *keep, F.explode(F.split(F.regexp_replace(text, r" +\z", ""), " ")).alias("word")
    )


def word_count(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Occurrences per distinct token: ``word, n``."""
    return tokens.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_report_lines(counts: DataFrame) -> DataFrame:
    return counts.select("word", F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string")).alias("line"))


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    return tokens.agg(F.approx_count_distinct("word", rsd).alias("approx_words"))


def _misra_gries(capacity: int):
    """Per-partition frequent-items summary with at most ``capacity`` counters.

    Each Arrow batch is counted with pandas, merged into the running summary, and
    the summary is pruned by subtracting its (capacity+1)-th largest count. The
    summary underestimates each count by at most (tokens seen) / (capacity + 1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "approx_n": summary.values.astype("int64")})

    return summarize


def approx_top_words(tokens: DataFrame, top: int = 50, capacity: int = 2000) -> DataFrame:
    """The ``top`` most frequent words, approximately, with bounded memory per task.

    Each partition keeps a mergeable frequent-items summary of ``capacity``
    counters; summaries add up across partitions, so every estimate is low by at
    most N / (capacity + 1) over N tokens. The merged summaries hold at most
    ``capacity`` rows per partition.
    """
    summaries = tokens.select("word").mapInPandas(_misra_gries(capacity), "word string, approx_n bigint")
    merged = summaries.groupBy("word").agg(F.sum("approx_n").cast("bigint").alias("approx_n"))
    return merged.orderBy(F.col("approx_n").desc(), F.col("word").asc()).limit(top)

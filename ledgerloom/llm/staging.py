"""Intermediate tables that cut lineage and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.plans.common import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

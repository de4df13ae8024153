"""Jobs that audit deliveries: what came, what it changed, and how long orders stayed open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import deliveries as dl
from ledgerloom.plans import common


def reconciliation_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """How many orders each delivery added or changed, and by how much it moved their differences."""
    return dl.delivery_effects(dl.order_changes(common.payments(spark, root)))


def discrepancy_clearing_times(spark: SparkSession, root: str) -> DataFrame:
    """When each order's discrepancy appeared, which delivery cleared it, and what is still open."""
    return dl.open_spells(dl.order_changes(common.payments(spark, root)))


def delivery_control_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: files, lost, repeated and rejected lines, and the amount delivered.

    The counts of single files are stored beside it, to find the file behind a figure.
    """
    files = common.kept(dl.file_controls(common.payments(spark, root)), "delivered-files", root)
    return dl.control_sheet(files, tuple(common.FEED_TABLES))

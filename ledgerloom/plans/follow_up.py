"""Jobs that tell people where to look first when orders do not balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import follow_up as fu
from ledgerloom.plans.payments import order_reconciliation_query


def provider_only_nearby_dates(spark: SparkSession, root: str) -> DataFrame:
    """Provider-only orders, told apart by whether the ledger booked such a sale the same day or a day off."""
    return fu.nearby_ledger_orders(order_reconciliation_query(spark, root))


def unusual_store_days(spark: SparkSession, root: str) -> DataFrame:
    """Each store-day's differences against what the store had in the four weeks before."""
    return fu.unusual_days(order_reconciliation_query(spark, root))

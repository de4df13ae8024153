"""Leads for people who chase differences: orders booked on another day, and days unlike a store's others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM
from ledgerloom.operators.reconcile import ORDER_KEY

#: Days before a store-day that show what is usual for the store.
DAYS_BEFORE = 28


def calendar_date(biz_date: Column) -> Column:
    """A business date like 20240131 as a date; null if it is not in the calendar."""
    digits = F.lpad(biz_date.cast("string"), 8, "0")
    return F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)).try_cast("date")


def nearby_ledger_orders(orders: DataFrame) -> DataFrame:
    """Provider-only orders with the number of ledger-only orders that could be the same sale.

    A candidate has the same store, channel and amount, on the same business date (``n_same_day``) or the
    calendar day before or after (``n_adjacent_day``). Candidates are counted per amount and day before they meet the
    provider's orders, so that equal amounts never multiply into pairs.
    """
    key = ["store_code", "channel", "amount", "biz_date"]
    day = calendar_date(F.col("biz_date"))

    def shifted(days: int) -> Column:
        return F.struct(F.date_format(F.date_add(day, days), "yyyyMMdd").cast("int").alias("biz_date"), F.lit(0).alias("same"), F.col("n").alias("near"))

    booked = orders.where("status = 'ledger_only'").withColumn("amount", F.col("ledger_amount")).groupBy(*key).agg(F.count("*").alias("n"))
    own_day = F.struct("biz_date", F.col("n").alias("same"), F.lit(0).alias("near"))
    candidates = (
        booked.select("store_code", "channel", "amount", F.inline(F.array(own_day, shifted(-1), shifted(1))))
        .where("biz_date IS NOT NULL")
        .groupBy(*key)
        .agg(F.sum("same").alias("same"), F.sum("near").alias("near"))
    )
    lone = orders.where("status = 'provider_only'").select(*ORDER_KEY, "provider_amount", F.col("provider_amount").alias("amount"))
    same, near = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("same", "near"))
    finding = F.when(same > 0, "same_day").when(near > 0, "date_boundary").otherwise("missing_sale")
    return lone.join(candidates, key, "left").select(
        *ORDER_KEY, "provider_amount", same.alias("n_same_day"), near.alias("n_adjacent_day"), finding.alias("finding")
    )


def unusual_days(orders: DataFrame) -> DataFrame:
    """Per store-day, by how much its absolute differences exceed the median of the store's four weeks before.

    Only days with orders count. Business dates that are not in the calendar are left out.
    """
    days = (
        orders.where(calendar_date(F.col("biz_date")).isNotNull())
        .groupBy("store_code", "biz_date")
        .agg(F.sum(F.abs("difference")).cast(MONEY_SUM).alias("abs_difference"))
        .withColumn("_day", F.unix_date(calendar_date(F.col("biz_date"))))
    )
    before = Window.partitionBy("store_code").orderBy("_day").rangeBetween(-DAYS_BEFORE, -1)
    earlier = days.withColumn("_before", F.sort_array(F.collect_list("abs_difference").over(before)))
    n = F.size("_before")
    # With an odd number both are the middle one. Doubling keeps the mean of two amounts exact.
    middle = F.get("_before", F.floor((n - 1) / 2).cast("int")) + F.get("_before", F.floor(n / 2).cast("int"))
    usual = F.when(n > 0, (middle * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(28,3)"))
    return earlier.select(
        "store_code",
        "biz_date",
        "abs_difference",
        n.cast("bigint").alias("n_days_before"),
        usual.alias("usual_difference"),
        (F.col("abs_difference") - usual).cast("decimal(28,3)").alias("excess"),
    )

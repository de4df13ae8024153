"""What each delivery of feed files brought, and how it moved the reconciliation.

Files lie in dated folders, and lines of one order may come in several deliveries. Every order's rows are
first added up per delivery; a running total over those few rows then gives its difference after each, so
no earlier state is ever replayed. Deliveries follow each other by date, and files without one come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, delivery_date
from ledgerloom.operators.feeds import LEDGER
from ledgerloom.operators.reconcile import ORDER_KEY, PROVIDER_CHANNELS


def dated(file_name: Column) -> Column:
    """The delivery date in a file's path, null unless it is written in full and in the calendar."""
    written = F.split_part(file_name, F.lit("/"), F.lit(2)).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(written, delivery_date(file_name))


def order_changes(payments: DataFrame) -> DataFrame:
    """A row per order and delivery that brought lines for it, with the order's difference after it.

    Adds ``delivery_date``, ``change`` (what the delivery added to ledger minus provider), ``difference`` and
    ``is_new`` to the order key. Deliveries that touch no order leave one row with a null key and zeros.
    """
    touches = F.col("reject_reason").isNull() & F.col("channel").isin(*PROVIDER_CHANNELS)
    signed = F.when(touches, F.when(F.col("source") == LEDGER, F.col("amount")).otherwise(-F.col("amount")))
    changes = (
        payments.select(
            dated(F.col("file_name")).alias("delivery_date"),
            *[F.when(touches, F.col(c)).alias(c) for c in ORDER_KEY],
            signed.alias("_amount"),
        )
        .groupBy("delivery_date", *ORDER_KEY)
        .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY_SUM).alias("change"))
    )
    so_far = Window.partitionBy(*ORDER_KEY).orderBy(F.col("delivery_date").asc_nulls_first())
    return changes.select(
        *ORDER_KEY,
        "delivery_date",
        "change",
        F.sum("change").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM).alias("difference"),
        (F.row_number().over(so_far) == 1).alias("is_new"),
    )


def delivery_effects(changes: DataFrame) -> DataFrame:
    """Per delivery date: orders added, changed and late, and the net and absolute change of their differences."""
    touched, is_new = F.col("channel").isNotNull(), F.col("is_new")
    day = F.coalesce(F.date_format("delivery_date", "yyyyMMdd").cast("int"), F.lit(0))
    return changes.groupBy("delivery_date").agg(
        F.count_if(touched & is_new).alias("n_new"),
        F.count_if(touched & ~is_new).alias("n_changed"),
        F.count_if(touched & (F.col("biz_date") < day)).alias("n_late"),
        F.sum("change").cast(MONEY_SUM).alias("net_change"),
        F.sum(F.abs("change")).cast(MONEY_SUM).alias("abs_change"),
    )


def open_spells(changes: DataFrame) -> DataFrame:
    """Per order and unbroken spell with a difference: when it opened, cleared, and what was open last.

    ``cleared_on`` is null while the order is still open. Orders that always balanced are left out.
    """
    is_open = F.col("difference") != 0
    by_order = Window.partitionBy(*ORDER_KEY).orderBy(F.col("delivery_date").asc_nulls_first())
    begins = is_open & ~F.coalesce(F.lag(is_open).over(by_order), F.lit(False))
    marked = changes.where(F.col("channel").isNotNull()).select(
        *ORDER_KEY,
        "difference",
        is_open.alias("_open"),
        # The struct tells a spell that began with undated files from none.
        F.last(F.when(begins, F.struct("delivery_date")), ignorenulls=True).over(by_order).alias("_begin"),
        F.lead(~is_open).over(by_order).alias("_clears"),
        F.lead("delivery_date").over(by_order).alias("_next"),
    )
    # A spell's last row is the one before it clears, or the order's last.
    last = marked.where(F.col("_open") & F.coalesce("_clears", F.lit(True)))
    opened = F.col("_begin.delivery_date")
    return last.select(
        *ORDER_KEY,
        opened.alias("opened_on"),
        F.col("_next").alias("cleared_on"),
        F.datediff("_next", opened).alias("days_open"),
        "difference",
    )


FILE_COUNTS = ("n_rows", "n_repeated", "n_missing_lines", "n_rejected")


def file_controls(payments: DataFrame) -> DataFrame:
    """Per delivered file: rows, repeated, missing and rejected lines, and the valid amount.

    Line numbers are kept as bits, 32,768 in a bitmap, which tasks combine before the shuffle; so a file of
    any length costs a few bytes per thousand lines, and gaps in it are counted exactly.
    """
    line = F.col("line_no")
    bitmaps = payments.groupBy("source", "file_name", F.bitmap_bucket_number(line).alias("_bucket")).agg(
        F.count("*").alias("n_rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(line))).alias("_lines"),
        F.max(line).alias("_last"),
        F.count("reject_reason").alias("n_rejected"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )
    return bitmaps.groupBy("source", "file_name").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("_lines")).alias("n_repeated"),
        (F.max("_last") + 1 - F.sum("_lines")).alias("n_missing_lines"),
        F.sum("n_rejected").alias("n_rejected"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )


def control_sheet(files: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Per source and calendar day, from the first delivery of any source to the last: sums over its files.

    Days on which a source brought nothing have zeros. Files without a delivery date add a row with a null date.
    """
    days = files.select(dated(F.col("file_name")).alias("delivery_date"), "*")
    first_last = days.agg(F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last"))
    calendar = first_last.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("delivery_date"))
    empty = calendar.select(
        F.explode(F.array(*map(F.lit, sources))).alias("source"),
        "delivery_date",
        F.lit(None).cast("string").alias("file_name"),
        *[F.lit(0).cast("long").alias(c) for c in FILE_COUNTS],
        F.lit(0).cast(MONEY_SUM).alias("amount"),
    )
    return (
        days.unionByName(empty)
        .groupBy("source", "delivery_date")
        .agg(
            F.count("file_name").alias("n_files"),
            *[F.sum(c).alias(c) for c in FILE_COUNTS],
            F.sum("amount").cast(MONEY_SUM).alias("amount"),
        )
    )

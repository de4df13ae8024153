"""Reconciliation of a ledger side against a provider side.

Both sides are aggregated per key in one pass: the rows are tagged with their
side, unioned and grouped, so the plan has a single shuffle and partial
aggregation absorbs hot keys before it. A union-and-group also keeps keys found
on only one side, which an equi-join would need a full outer join for.

The *recon* schema is the keys plus ``ledger_count, provider_count, row_count,
ledger_amount, provider_amount, difference``; ``difference`` is always ledger
minus provider with a missing side counting 0.00.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, format_money, zero_money
from ledgerloom.operators.feeds import ALIPAY, LEDGER, WECHAT, valid_rows

ORDER_KEY = ("store_code", "biz_date", "channel", "order_no")
DAY_KEY = ("store_code", "biz_date", "channel")
PROVIDER_CHANNELS = ("A", "W")

RECON_COLUMNS = (
    "ledger_count",
    "provider_count",
    "row_count",
    "ledger_amount",
    "provider_amount",
    "difference",
)
STATUSES = ("matched", "amount_mismatch", "ledger_only", "provider_only")

_SIDE = "_is_ledger"


def _money_sum(col: Column) -> Column:
    return F.coalesce(F.sum(col), zero_money()).cast(MONEY_SUM)


def reconcile(
    ledger: DataFrame,
    provider: DataFrame,
    keys: Sequence[str],
    amount: str = "amount",
) -> DataFrame:
    """Per key: row counts per side, side sums and their difference.

    One row per key found on either side. Null keys group together (a plain
    equi-join would drop them).
    """
    keys = list(keys)
    tagged = ledger.select(*keys, F.col(amount).alias("_amount"), F.lit(True).alias(_SIDE)).unionByName(
        provider.select(*keys, F.col(amount).alias("_amount"), F.lit(False).alias(_SIDE))
    )
    side = F.col(_SIDE)
    value = F.col("_amount")
    return (
        tagged.groupBy(*keys)
        .agg(
            F.count_if(side).alias("ledger_count"),
            F.count_if(~side).alias("provider_count"),
            F.count(F.lit(1)).alias("row_count"),
            _money_sum(F.when(side, value)).alias("ledger_amount"),
            _money_sum(F.when(~side, value)).alias("provider_amount"),
        )
        .withColumn("difference", (F.col("ledger_amount") - F.col("provider_amount")).cast(MONEY_SUM))
    )


def _sides(payments: DataFrame, channels: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
    rows = valid_rows(payments)
    if channels is not None:
        rows = rows.filter(F.col("channel").isin(list(channels)))
    ledger = rows.filter(F.col("source") == LEDGER)
    provider = rows.filter(F.col("source") != LEDGER)
    return ledger, provider


def reconcile_orders(
    payments: DataFrame, channels: Sequence[str] | None = PROVIDER_CHANNELS
) -> DataFrame:
    """Ledger against providers per order key, on valid rows of ``channels``.

    ``payments`` holds all three parsed feeds. ``channels=None`` keeps channel N,
    where every store-day shares the empty order number.
    """
    ledger, provider = _sides(payments, channels)
    return classify(reconcile(ledger, provider, ORDER_KEY))


def reconcile_channels(
    payments: DataFrame, channels: Sequence[str] | None = PROVIDER_CHANNELS
) -> DataFrame:
    """Ledger against providers per channel: the whole-task totals behind the verdict.

    Summing store-day (or order) differences per channel gives the same nets;
    grouping by channel alone lets partial aggregation reduce every task to a row
    per channel before the shuffle.
    """
    ledger, provider = _sides(payments, channels)
    return reconcile(ledger, provider, ("channel",))


def reconcile_daily(
    payments: DataFrame, channels: Sequence[str] | None = PROVIDER_CHANNELS
) -> DataFrame:
    """Ledger against providers per store, business date and channel."""
    ledger, provider = _sides(payments, channels)
    return classify(reconcile(ledger, provider, DAY_KEY), with_reported=False)


def status_of(ledger_count: Column, provider_count: Column, difference: Column) -> Column:
    return (
        F.when(provider_count == 0, F.lit("ledger_only"))
        .when(ledger_count == 0, F.lit("provider_only"))
        .when(difference == 0, F.lit("matched"))
        .otherwise(F.lit("amount_mismatch"))
    )


def classify(recon: DataFrame, with_reported: bool = True) -> DataFrame:
    """Add ``status`` and, with ``with_reported``, the legacy ``reported_difference``.

    The legacy report signs a provider-only order as ``-abs(P)`` when it has one
    provider row and ``-P`` when it has several; otherwise it shows ``difference``.
    """
    lc, pc, diff = F.col("ledger_count"), F.col("provider_count"), F.col("difference")
    out = recon
    if with_reported:
        p = F.col("provider_amount")
        reported = F.when(lc == 0, F.when(pc == 1, -F.abs(p)).otherwise(-p)).otherwise(diff)
        out = out.withColumn("reported_difference", reported.cast(MONEY_SUM))
    return out.withColumn("status", status_of(lc, pc, diff))


def discrepancies(recon: DataFrame, kind_col: str | None = None, kinds: Sequence[str] | None = None) -> DataFrame:
    """Rows whose difference is not zero, optionally of the wanted kinds only."""
    cond = F.col("difference") != 0
    if kind_col is not None and kinds is not None:
        cond = cond & F.col(kind_col).isin(list(kinds))
    return recon.filter(cond)


def feed_totals(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per feed and key: ``row_count`` and ``amount`` over valid rows, all channels."""
    return (
        valid_rows(payments)
        .groupBy("source", *keys)
        .agg(F.count(F.lit(1)).alias("row_count"), _money_sum(F.col("amount")).alias("amount"))
    )


def order_totals(payments: DataFrame) -> DataFrame:
    return feed_totals(payments, ORDER_KEY)


def daily_totals(payments: DataFrame) -> DataFrame:
    return feed_totals(payments, DAY_KEY)


def provider_of(channel: Column) -> Column:
    return F.when(channel == "A", F.lit(ALIPAY)).when(channel == "W", F.lit(WECHAT))


def verdict(daily: DataFrame) -> DataFrame:
    """Task verdict from a store-day (or order) reconciliation.

    One ``FAIL:<provider>_DIFFERENCE:<net>`` row per provider whose net difference
    is not zero, or one ``SUCCESS:0.00`` row when none fails. Columns: ``status,
    provider, difference, line``. The per-provider nets are at most one row per
    channel, so the final global step works on a handful of rows.
    """
    nets = (
        daily.groupBy(provider_of(F.col("channel")).alias("provider"))
        .agg(_money_sum(F.col("difference")).alias("net"))
        .filter(F.col("provider").isNotNull())
    )
    fail = F.struct(
        F.lit("FAIL").alias("status"),
        F.col("provider").alias("provider"),
        F.col("net").alias("difference"),
        F.concat(F.lit("FAIL:"), F.col("provider"), F.lit("_DIFFERENCE:"), format_money(F.col("net"))).alias("line"),
    )
    success = F.struct(
        F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("provider"),
        zero_money().alias("difference"),
        F.lit("SUCCESS:0.00").alias("line"),
    )
    failures = nets.agg(
        F.filter(F.collect_list(fail), lambda r: r["difference"] != 0).alias("_rows")
    )
    rows = F.when(F.size("_rows") == 0, F.array(success)).otherwise(F.col("_rows"))
    return failures.select(F.explode(rows).alias("_r")).select("_r.*")


def provider_tag(channel: Column) -> Column:
    return provider_of(channel)


def report_lines(recon: DataFrame) -> DataFrame:
    """Legacy report text per reconciled order, ledger amount first.

    ``difference=<reported>\\treason=<row_count>\\tsource=<trail>`` where the trail
    is ``BOH:<L>,<P>:<P amount>``, ``BOH:<L>`` or ``<P>:<P amount>``.
    """
    tag = provider_tag(F.col("channel"))
    ledger_part = F.concat(F.lit(LEDGER + ":"), format_money(F.col("ledger_amount")))
    provider_part = F.concat(tag, F.lit(":"), format_money(F.col("provider_amount")))
    trail = (
        F.when(F.col("provider_count") == 0, ledger_part)
        .when(F.col("ledger_count") == 0, provider_part)
        .otherwise(F.concat(ledger_part, F.lit(","), provider_part))
    )
    line = F.concat(
        F.lit("difference="),
        format_money(F.col("reported_difference")),
        F.lit("\treason="),
        F.col("row_count").cast("string"),
        F.lit("\tsource="),
        trail,
    )
    return recon.select(*ORDER_KEY, line.alias("line"))


def _legacy_number(amount: Column) -> Column:
    """Amount printed the way the legacy trail printed its floating-point sums."""
    return amount.cast("double").cast("string")


def source_trail(recon: DataFrame) -> DataFrame:
    """The legacy per-order source trail, e.g. ``BOH:BOH:22.5,ALI:33.2``.

    Each side's tag repeats once per row, joined by ':'; when both sides exist the
    side sums follow their tags and the ledger side comes first. One-sided orders
    show only the repeated tag, as the legacy trail did. Sums are exact decimals
    printed in the legacy floating-point style (``30.0``, ``22.5``).
    """
    tag = provider_tag(F.col("channel"))

    def repeated(t: Column, n: Column) -> Column:
        return F.regexp_replace(F.repeat(F.concat(t, F.lit(":")), n.cast("int")), ":$", "")

    ledger_tags = repeated(F.lit(LEDGER), F.col("ledger_count"))
    provider_tags = repeated(tag, F.col("provider_count"))
    trail = (
        F.when(F.col("provider_count") == 0, ledger_tags)
        .when(F.col("ledger_count") == 0, provider_tags)
        .otherwise(
            F.concat(
                ledger_tags,
                F.lit(":"),
                _legacy_number(F.col("ledger_amount")),
                F.lit(","),
                provider_tags,
                F.lit(":"),
                _legacy_number(F.col("provider_amount")),
            )
        )
    )
    return recon.withColumn("source_trail", trail)


def status_counts(recon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: order rows by status and the net and absolute differences."""
    st = F.col("status")
    diff = F.col("difference")
    return recon.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(st == "matched").alias("n_matched"),
        F.count_if(st == "amount_mismatch").alias("n_amount_mismatch"),
        F.count_if(st == "ledger_only").alias("n_ledger_only"),
        F.count_if(st == "provider_only").alias("n_provider_only"),
        _money_sum(diff).alias("net_difference"),
        _money_sum(F.abs(diff)).alias("abs_difference"),
        F.count_if(diff != 0).alias("n_discrepant"),
    )


def cancelled_days(orders: DataFrame) -> DataFrame:
    """Store-days that net to zero although some of their orders differ.

    A store-day's difference is the sum of its order differences, so this needs
    only the order reconciliation, grouped once more by the store-day key.
    """
    diff = F.col("difference")
    return (
        orders.groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(diff != 0).alias("n_discrepant"),
            _money_sum(F.abs(diff)).alias("abs_difference"),
            _money_sum(diff).alias("_net"),
        )
        .filter((F.col("_net") == 0) & (F.col("n_discrepant") > 0))
        .drop("_net")
    )


def days_from_orders(orders: DataFrame) -> DataFrame:
    """Store-day reconciliation re-aggregated from an order reconciliation.

    A store-day's counts and sums are those of its orders, so this reads the
    (much smaller) order table instead of the payments again.
    """
    recon = (
        orders.groupBy(*DAY_KEY)
        .agg(
            F.sum("ledger_count").cast("bigint").alias("ledger_count"),
            F.sum("provider_count").cast("bigint").alias("provider_count"),
            F.sum("row_count").cast("bigint").alias("row_count"),
            _money_sum(F.col("ledger_amount")).alias("ledger_amount"),
            _money_sum(F.col("provider_amount")).alias("provider_amount"),
        )
        .withColumn("difference", (F.col("ledger_amount") - F.col("provider_amount")).cast(MONEY_SUM))
    )
    return classify(recon, with_reported=False)

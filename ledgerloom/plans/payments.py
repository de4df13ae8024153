"""Payment reconciliation jobs: three feeds in, per-order and per-store-day results out.

Every query function takes ``(spark, root)`` where ``root`` holds the line tables
``ledger_lines``, ``alipay_lines`` and ``wechat_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import delivery_date, field, split_fields
from ledgerloom.operators import reconcile as rc
from ledgerloom.operators.distinct import distinct_per_group
from ledgerloom.operators.feeds import (
    LEDGER,
    normalize_alipay,
    normalize_ledger,
    normalize_wechat,
    PAYMENT_COLUMNS,
    reject_counts,
    valid_rows,
)
from ledgerloom.plans import common
from ledgerloom.sources import read_line_table, read_text_lines, union_feeds, write_partitioned, write_report, write_verdict

RECON_ORDER_COLUMNS = [*rc.ORDER_KEY, *rc.RECON_COLUMNS, "reported_difference", "status"]
RECON_DAY_COLUMNS = [*rc.DAY_KEY, *rc.RECON_COLUMNS, "status"]


# Ingestion -----------------------------------------------------------------


def ingest_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store ledger lines parsed into payment rows, one per input line."""
    return common.ledger(spark, root)


def ingest_alipay_lines(spark: SparkSession, root: str) -> DataFrame:
    """Alipay statement lines parsed into payment rows, one per input line."""
    return common.alipay(spark, root)


def ingest_wechat_lines(spark: SparkSession, root: str) -> DataFrame:
    """WeChat Pay statement lines parsed into payment rows, one per input line."""
    return common.wechat(spark, root)


def union_payment_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The valid rows of all three feeds, duplicates kept; writes them and the quarantined rest."""
    with common.new_output(spark, "payments", root) as path:
        return valid_rows(write_payment_lines(common.payments(spark, root), f"{path}/lines")).select(*PAYMENT_COLUMNS)


def payment_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unusable lines per feed and reason."""
    return reject_counts(common.payments(spark, root), by="source")


def write_payment_lines(payments: DataFrame, path: str) -> DataFrame:
    """Store parsed lines in one pass and read them back.

    Folders ``rejected=false`` hold the payments by ``biz_date``, folders ``rejected=true`` the quarantined lines with
    their reason and raw text. Reading with the known schema also works when either has no row.
    """
    rows = payments.withColumn("rejected", F.col("reject_reason").isNotNull())
    write_partitioned(rows, path, "rejected", "biz_date")
    return payments.sparkSession.read.schema(rows.schema).parquet(path)


# Reconciliation ------------------------------------------------------------


def order_reconciliation(payments: DataFrame, channels=rc.PROVIDER_CHANNELS) -> DataFrame:
    return rc.reconcile_orders(payments, channels).select(*RECON_ORDER_COLUMNS)


def daily_reconciliation(payments: DataFrame, channels=rc.PROVIDER_CHANNELS) -> DataFrame:
    return rc.reconcile_daily(payments, channels).select(*RECON_DAY_COLUMNS)


def run_reconciliation_task(spark: SparkSession, root: str, out_root: str, task: str) -> dict[str, str]:
    """The whole reconciliation task, writing every output under ``<out_root>/<task>``.

    1. parse the three feeds and store valid rows partitioned by business date,
       rejected rows in a quarantine table;
    2. reconcile per order from the stored payments (the parse runs once, and
       later readers can prune business dates), then per store-day from the
       stored order table;
    3. write the verdict file, replacing earlier output of the same task.

    Returns the paths written.
    """
    return reconcile_payments(common.payments(spark, root), out_root, task)


def reconcile_payments(payments: DataFrame, out_root: str, task: str) -> dict[str, str]:
    """``run_reconciliation_task`` for payments that are parsed already."""
    base = f"{out_root.rstrip('/')}/{task}"
    paths = {
        "lines": f"{base}/lines",
        "payments": f"{base}/lines/rejected=false",
        "quarantine": f"{base}/lines/rejected=true",
        "orders": f"{base}/order_reconciliation",
        "daily": f"{base}/daily_reconciliation",
    }
    lines = write_payment_lines(payments, paths["lines"])
    valid = lines.where(~F.col("rejected")).select(*PAYMENT_COLUMNS)
    orders = common.stored(order_reconciliation(valid), paths["orders"])
    daily = common.stored(rc.days_from_orders(orders).select(*RECON_DAY_COLUMNS), paths["daily"])
    paths["verdict"] = write_verdict(rc.verdict(daily), out_root, task)
    return paths


def reconcile_feed_files(spark: SparkSession, folders: dict[str, str], out_root: str, task: str = "task") -> DataFrame:
    """The whole task from delivered text files; returns the lines of its two text reports.

    ``folders`` maps BOH, ALI and WX to the folders of their files. Besides the tables and the verdict,
    ``<out_root>/<task>/discrepancies`` gets a line per order that does not balance: its key, a tab and its report text.
    """
    lines = {source: read_text_lines(spark, path) for source, path in folders.items()}
    payments = union_feeds(normalize_ledger(lines["BOH"]), normalize_alipay(lines["ALI"]), normalize_wechat(lines["WX"]))
    paths = reconcile_payments(payments, out_root, task)
    orders = spark.read.parquet(paths["orders"])
    shown = rc.report_lines(rc.discrepancies(orders))
    key = F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in rc.ORDER_KEY]), F.lit(")"))
    paths["discrepancies"] = f"{out_root.rstrip('/')}/{task}/discrepancies"
    write_report(shown.select(F.concat(key, F.lit("\t"), "line").alias("line")), paths["discrepancies"])
    reports = [
        spark.read.option("lineSep", "\n").text(paths[name]).select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in ("discrepancies", "verdict")
    ]
    return reports[0].unionByName(reports[1])


def payment_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The flagship job: run the whole task and return the stored order reconciliation."""
    with common.new_output(spark, "reconciliation", root) as path:
        paths = run_reconciliation_task(spark, root, path, "task")
    return spark.read.parquet(paths["orders"]).select(*RECON_ORDER_COLUMNS)


def order_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-order reconciliation straight from the line tables, without writing."""
    return order_reconciliation(common.payments(spark, root))


def payment_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger against providers per store, business date and channel, stored as the store-day table."""
    return common.kept(daily_reconciliation_query(spark, root), "store-days", root)


def daily_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Per store-day reconciliation straight from the line tables, without writing."""
    return daily_reconciliation(common.payments(spark, root))


def reconciliation_verdict(spark: SparkSession, root: str) -> DataFrame:
    """One FAIL line per provider whose net difference is not zero, else SUCCESS.

    A provider's net is the sum of its store-day differences, which equals its
    channel's ledger total minus its provider total; that is computed directly.
    """
    with common.new_output(spark, "verdict", root) as path:
        lines = common.stored(rc.verdict(rc.reconcile_channels(common.payments(spark, root))), f"{path}/rows")
        write_verdict(lines, path, "task")
        return lines


def order_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose difference is not zero: the day-to-day exception report."""
    return rc.discrepancies(order_reconciliation_query(spark, root))


def daily_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Store-days whose difference is not zero."""
    return rc.discrepancies(daily_reconciliation_query(spark, root))


def order_totals_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per feed and order key, all channels."""
    return rc.order_totals(common.payments(spark, root))


def daily_totals_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per feed and store-day key, all channels."""
    return rc.daily_totals(common.payments(spark, root))


def cancelled_store_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-days that balance although some of their orders do not."""
    return rc.cancelled_days(order_reconciliation_query(spark, root))


def store_reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store and channel: orders by status, net and absolute differences."""
    return rc.status_counts(order_reconciliation_query(spark, root), ["store_code", "channel"]).select(
        "store_code",
        "channel",
        "n_orders",
        "n_matched",
        "n_amount_mismatch",
        "n_ledger_only",
        "n_provider_only",
        "net_difference",
        "abs_difference",
    )


def store_discrepancy_ranking(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` stores by total absolute order difference, to direct audits."""
    per_store = (
        rc.status_counts(order_reconciliation_query(spark, root), ["store_code"])
        .filter(F.col("abs_difference") > 0)
        .select("store_code", "abs_difference", F.col("n_discrepant").alias("n_discrepancies"))
    )
    order = [F.col("abs_difference").desc(), F.col("store_code").asc()]
    return top_n(per_store, order, top, "rank").select("rank", "store_code", "abs_difference", "n_discrepancies")


def top_n(df: DataFrame, order, n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    The limit is planned as a per-partition top-k followed by a merge of at most
    ``n`` rows per partition, so only ``n`` rows reach the single ranking task.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per business date and channel: orders by status and the net difference."""
    return rc.status_counts(order_reconciliation_query(spark, root), ["biz_date", "channel"]).select(
        "biz_date",
        "channel",
        "n_matched",
        "n_amount_mismatch",
        "n_ledger_only",
        "n_provider_only",
        "net_difference",
    )


def split_tender_orders(spark: SparkSession, root: str) -> DataFrame:
    """Ledger orders with two or more tender lines in channels A and W."""
    totals = rc.order_totals(common.ledger(spark, root))
    return totals.filter(
        (F.col("source") == LEDGER) & F.col("channel").isin("A", "W") & (F.col("row_count") >= 2)
    ).select(*rc.ORDER_KEY, "row_count", "amount")


def approx_distinct_orders_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Alipay and WeChat orders per store, counted by 64-bit fingerprint."""
    rows = valid_rows(common.ledger(spark, root)).filter(F.col("channel").isin("A", "W"))
    return distinct_per_group(rows, ["store_code"], ["biz_date", "channel", "order_no"], "approx_orders")


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines whose text occurs on two or more rows of the same feed.

    Most lines are unique, so candidates are found first by a 64-bit fingerprint
    of the text (only fingerprints are shuffled, combined map-side); only the
    lines whose fingerprint repeats are then grouped by their full text, which
    settles any fingerprint collision exactly.
    """
    feeds = [
        read_line_table(spark, root, table).withColumn("source", F.lit(source))
        for source, table in common.FEED_TABLES.items()
    ]
    lines = (
        feeds[0]
        .unionByName(feeds[1])
        .unionByName(feeds[2])
        .filter((F.col("line_no") != 0) & (F.col("value") != ""))
        .withColumn("_fp", F.xxhash64("value"))
    )
    repeated = lines.groupBy("source", "_fp").count().filter(F.col("count") >= 2).select("source", "_fp")
    return (
        lines.join(repeated, ["source", "_fp"], "left_semi")
        .groupBy("source", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_files"))
        .filter(F.col("n_rows") >= 2)
    )


def late_delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per feed by days between business date and delivery date."""
    rows = valid_rows(common.payments(spark, root))
    biz = F.try_to_date(F.col("biz_date").cast("string"), "yyyyMMdd")
    lag = F.datediff(delivery_date(F.col("file_name")), biz)
    return (
        rows.select("source", biz.alias("_biz"), lag.alias("lag_days"))
        .filter(F.col("_biz").isNotNull() & F.col("lag_days").isNotNull() & (F.col("lag_days") != 0))
        .groupBy("source", F.col("lag_days").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def fallback_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and store: valid A/W rows and those whose order number fell back."""
    rows = valid_rows(common.payments(spark, root, with_fallback=True)).filter(F.col("channel").isin("A", "W"))
    return rows.groupBy("source", "store_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_fallback")).alias("n_fallback")
    )


def order_reconciliation_redelivery_once(spark: SparkSession, root: str) -> DataFrame:
    """Order reconciliation counting a re-delivered (file, line) only once.

    Duplicates are dropped after parsing, on the narrow parsed columns, so the
    extra shuffle carries keys and amounts rather than raw lines.
    """
    parsed = valid_rows(common.payments(spark, root)).filter(F.col("channel").isin(*rc.PROVIDER_CHANNELS))
    narrow = parsed.select("source", "file_name", "line_no", *rc.ORDER_KEY, "amount", "reject_reason")
    once = narrow.dropDuplicates(["source", "file_name", "line_no"])
    return order_reconciliation(once)


def order_source_trail(spark: SparkSession, root: str) -> DataFrame:
    """Order reconciliation with the legacy source trail text alongside."""
    return rc.source_trail(order_reconciliation_query(spark, root))


def order_reconciliation_own_field_rule(spark: SparkSession, root: str) -> DataFrame:
    """Order reconciliation where each order number falls back on its own field only."""
    return order_reconciliation(common.payments(spark, root, null_check="own_field"))


def order_reconciliation_all_channels(spark: SparkSession, root: str) -> DataFrame:
    """Order reconciliation that keeps channel N (one empty order number per store-day)."""
    return order_reconciliation(common.payments(spark, root), channels=None)


def reconciliation_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Report text of every discrepant order, ledger amount first."""
    return common.reported(rc.report_lines(order_discrepancies(spark, root)), "order-report", root)


def write_reconciliation_report(spark: SparkSession, root: str, out_root: str, task: str) -> str:
    """Write the order report lines as text files under the task folder."""
    path = f"{out_root.rstrip('/')}/{task}/report"
    write_report(rc.report_lines(order_discrepancies(spark, root)), path)
    return path



def store_day_tender_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per store-day, valid ledger lines and amounts per tender name and channel.

    Shows what channel N gathers (cash, cards, vouchers, look-alike names) next
    to the reconciled Alipay and WeChat tenders. Tender names compare exactly.
    """
    lines = read_line_table(spark, root, common.FEED_TABLES[LEDGER])
    with_tender = lines.withColumn("tender", field(split_fields(F.col("value"), ";"), 7))
    rows = valid_rows(normalize_ledger(with_tender, extra=("tender",)))
    return rows.groupBy("store_code", "biz_date", "tender", "channel").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").cast("decimal(28,2)").alias("amount")
    )

"""Streaming ingestion and reconciliation of the three payment feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions import MONEY_SUM, zero_money
from ledgerloom.operators.feeds import (
    LEDGER,
    PAYMENT_COLUMNS,
    normalize_alipay,
    normalize_ledger,
    normalize_wechat,
)
from ledgerloom.operators.reconcile import ORDER_KEY, PROVIDER_CHANNELS, classify
from ledgerloom.plans import common
from ledgerloom.sources.lines import union_feeds
from ledgerloom.streaming.changelog import read_line_stream, write_changes

PAYMENT_SCHEMA = (
    "source string, file_name string, line_no bigint, store_code string, biz_date int, channel string, "
    "order_no string, amount decimal(18,2), reject_reason string, raw_line string"
)
TOTALS_SCHEMA = (
    "store_code string, biz_date int, channel string, order_no string, ledger_count bigint, provider_count bigint, "
    "row_count bigint, ledger_amount decimal(28,2), provider_amount decimal(28,2)"
)
_RECON_VALUES = ["ledger_count", "provider_count", "row_count", "ledger_amount", "provider_amount"]


def payment_stream(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", max_files=None) -> DataFrame:
    """The three feeds parsed as one stream; ``paths`` maps BOH, ALI and WX to folders."""
    return union_feeds(
        normalize_ledger(read_line_stream(spark, paths["BOH"], fmt, max_files)),
        normalize_alipay(read_line_stream(spark, paths["ALI"], fmt, max_files)),
        normalize_wechat(read_line_stream(spark, paths["WX"], fmt, max_files)),
    )


def start_payments_ingest(parsed: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append valid rows to ``payments`` (partitioned by business date) and rejects to ``quarantine``.

    Each sink is a file sink with its own checkpoint, which records the files
    committed per batch, so a restart neither repeats nor drops rows.
    """
    queries = []
    for name, cond in (
        ("payments", F.col("reject_reason").isNull()),
        ("quarantine", F.col("reject_reason").isNotNull()),
    ):
        writer = (
            parsed.filter(cond)
            .writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
        if name == "payments":
            writer = writer.partitionBy("biz_date")
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def feed_paths(root: str) -> dict[str, str]:
    return {source: f"{root.rstrip('/')}/{table}.parquet" for source, table in common.FEED_TABLES.items()}


def streaming_payments_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the three feeds as a stream into payments and quarantine tables."""
    out_dir = common.open_run(spark, "payments-stream", root)
    for query in start_payments_ingest(payment_stream(spark, feed_paths(root)), out_dir):
        query.awaitTermination()
    common.close_run(spark, out_dir)
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both ingest sinks read back as one payments table, valid and rejected rows."""
    valid = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{out_dir}/payments").select(*PAYMENT_COLUMNS)
    rejected = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{out_dir}/quarantine").select(*PAYMENT_COLUMNS)
    return valid.unionByName(rejected)


def _side_totals(rows: DataFrame) -> DataFrame:
    """Counts and sums of both sides per order key."""
    side = F.col("source") == LEDGER
    amount = F.col("amount")
    return rows.groupBy(*ORDER_KEY).agg(
        F.count_if(side).alias("ledger_count"),
        F.count_if(~side).alias("provider_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.when(side, amount)), zero_money()).cast(MONEY_SUM).alias("ledger_amount"),
        F.coalesce(F.sum(F.when(~side, amount)), zero_money()).cast(MONEY_SUM).alias("provider_amount"),
    )


def start_order_reconciliation(
    parsed: DataFrame, out_dir: str, available_now: bool = True, channels=PROVIDER_CHANNELS
) -> StreamingQuery:
    """Write each batch's totals per order key to that batch's folder under ``changes``.

    Totals of different batches add up, so no state is held that a late line, or a line with an
    impossible date, could miss; a batch that is run again replaces its own folder.
    """
    rows = parsed.filter(F.col("reject_reason").isNull() & F.col("channel").isin(list(channels)))
    write = write_changes(f"{out_dir}/changes")
    writer = rows.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(
        lambda batch, batch_id: write(_side_totals(batch), batch_id)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_order_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reconciliation table as of the last committed batch: the sum of all batches."""
    batches = spark.read.schema(TOTALS_SCHEMA).parquet(f"{out_dir}/changes")
    sums = [F.sum(c).cast(MONEY_SUM if c.endswith("amount") else "long").alias(c) for c in _RECON_VALUES]
    state = batches.groupBy(*ORDER_KEY).agg(*sums)
    recon = state.withColumn("difference", (F.col("ledger_amount") - F.col("provider_amount")).cast(MONEY_SUM))
    return classify(recon)


def streaming_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keep the order reconciliation current while feed files stream in."""
    out_dir = common.open_run(spark, "orders-stream", root)
    start_order_reconciliation(payment_stream(spark, feed_paths(root)), out_dir).awaitTermination()
    common.close_run(spark, out_dir)
    return current_order_reconciliation(spark, out_dir)

"""Alerts for orders whose other side is overdue, raised while the payment feeds stream in.

Every micro-batch adds what it saw of each order to a change log: when its ledger and provider rows first arrived.
Arrivals only ever combine by their minimum, so neither the sequence in which files are read nor repeated lines
matter. An order can fall due without any new line, so a batch looks at the orders it touched and at the few that
were still waiting after the batch before. All of a batch's output lies in folders of its own, and a
batch that is run again after a stop replaces them; no alert is lost or raised twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.feeds import LEDGER, valid_rows
from ledgerloom.operators.reconcile import ORDER_KEY, PROVIDER_CHANNELS
from ledgerloom.plans import common
from ledgerloom.sources import read_table, write_partitioned, write_table
from ledgerloom.sources.store import exists, read_text_file, write_text_file
from ledgerloom.streaming.feeds import feed_paths, payment_stream

#: How long an order may wait for its other side.
PATIENCE = "INTERVAL 24 HOURS"
_KEY = "store_code string, channel string, order_no string, biz_date int"
_SEEN = "ledger_at timestamp_ntz, provider_at timestamp_ntz, ledger_undated boolean, provider_undated boolean"
ALERT_COLUMNS = (*ORDER_KEY, "missing_side", "waiting_since", "due_at", "arrived_at")


def first_arrivals(payments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per order, when each side's first row arrived, and whether a side has rows whose arrival is unknown."""
    rows = valid_rows(payments).where(F.col("channel").isin(*PROVIDER_CHANNELS)).select("source", "file_name", *ORDER_KEY)
    found = rows.join(arrivals.select("file_name", "arrived_at"), "file_name", "left")
    ledger, at = F.col("source") == LEDGER, F.col("arrived_at")
    return found.groupBy(*ORDER_KEY).agg(
        F.min(F.when(ledger, at)).alias("ledger_at"),
        F.min(F.when(~ledger, at)).alias("provider_at"),
        F.bool_or(ledger & at.isNull()).alias("ledger_undated"),
        F.bool_or(~ledger & at.isNull()).alias("provider_undated"),
        F.max(at).alias("latest"),
    )


def _combined(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*ORDER_KEY).agg(
        *[F.min(c).alias(c) for c in ("ledger_at", "provider_at")], *[F.bool_or(c).alias(c) for c in ("ledger_undated", "provider_undated")]
    )


def judged(orders: DataFrame, now: datetime | None) -> DataFrame:
    """``orders`` with the columns of an alert, ``overdue`` and ``waiting``, as things stand at ``now``.

    A side with a row of unknown arrival is never missing, and such a row starts no wait.
    """
    ledger, provider = F.col("ledger_at"), F.col("provider_at")
    lacks_ledger = provider.isNotNull() & (ledger.isNull() | (ledger > provider))
    lacks_provider = ledger.isNotNull() & (provider.isNull() | (provider > ledger))
    side = F.when(lacks_ledger & ~F.col("ledger_undated"), "ledger").when(lacks_provider & ~F.col("provider_undated"), "provider")
    told = orders.select(
        "*",
        side.alias("missing_side"),
        F.least(ledger, provider).alias("waiting_since"),
        (F.least(ledger, provider) + F.expr(PATIENCE)).alias("due_at"),
        F.greatest(ledger, provider).alias("_later"),
    )
    both = ledger.isNotNull() & provider.isNotNull()
    arrived = F.when(both, F.col("_later"))
    late = F.coalesce(arrived, F.lit(now).cast("timestamp_ntz")) > F.col("due_at")
    missing = F.col("missing_side").isNotNull()
    return told.select(
        *orders.columns, "missing_side", "waiting_since", "due_at", arrived.alias("arrived_at"),
        F.coalesce(missing & late, F.lit(False)).alias("overdue"),
        (missing & arrived.isNull()).alias("waiting"),
    )


def _latest(spark: SparkSession, path: str) -> datetime | None:
    text = read_text_file(spark, path) if exists(spark, path) else ""
    return datetime.fromisoformat(text) if text else None


def raise_alerts(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Raise the alerts that fell due with a batch whose arrivals are in the change log."""
    changes, waiting, alerts = (f"{out_dir}/{x}" for x in ("changes", "waiting", "alerts"))
    log = spark.read.schema(f"{_KEY}, {_SEEN}, latest timestamp_ntz, batch_id int").option("basePath", changes)
    batch = log.parquet(f"{changes}/batch_id={batch_id}")
    before = _latest(spark, f"{out_dir}/clock/{batch_id - 1}")
    now = max((t for t in (before, batch.agg(F.max("latest")).first()[0]) if t), default=None)
    dates = [r[0] for r in batch.select("biz_date").distinct().collect()]
    touched = batch.select(*ORDER_KEY)
    orders = _combined(log.parquet(changes).where(F.col("biz_date").isin(dates) & (F.col("batch_id") <= batch_id)).join(touched, [*ORDER_KEY], "left_semi"))
    if batch_id:
        held = spark.read.schema(f"{_KEY}, {_SEEN}").parquet(f"{waiting}/batch_id={batch_id - 1}")
        orders = orders.unionByName(held.join(touched, [*ORDER_KEY], "left_anti"))
    found = judged(orders, now)
    due = found.where("overdue").select(*ALERT_COLUMNS)
    if batch_id:
        raised = spark.read.schema(f"{_KEY}, batch_id int").parquet(alerts).where(F.col("batch_id") < batch_id)
        due = due.join(raised, [*ORDER_KEY], "left_anti")
    write_table(due, f"{alerts}/batch_id={batch_id}")
    write_table(found.where("waiting AND NOT overdue").select(*orders.columns), f"{waiting}/batch_id={batch_id}")
    write_text_file(spark, f"{out_dir}/clock/{batch_id}", now.isoformat() if now else "")


def start_overdue_alerts(payments: DataFrame, arrivals_path: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Watch a stream of parsed payments; ``<out_dir>/alerts`` gets a folder of new alerts for each batch.

    ``arrivals_path`` is a table of ``file_name`` and ``arrived_at``, read anew with every batch.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = first_arrivals(batch, spark.read.parquet(arrivals_path))
        write_partitioned(seen, f"{out_dir}/changes/batch_id={batch_id}", "biz_date", files_per_partition=4)
        raise_alerts(spark, out_dir, batch_id)

    writer = payments.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(watch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_orders(spark: SparkSession, out_dir: str, now: datetime | None) -> DataFrame:
    """All orders that were or are overdue at ``now``, by everything read so far."""
    seen = spark.read.schema(f"{_KEY}, {_SEEN}").parquet(f"{out_dir}/changes")
    return judged(_combined(seen), now).where("overdue").select(*ALERT_COLUMNS)


def overdue_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose other side came more than a day after the first, or not at all; a stopped watch goes on where it was."""
    out_dir = common.open_run(spark, "overdue-orders", root)
    arrivals = f"{root.rstrip('/')}/file_arrivals.parquet"
    start_overdue_alerts(payment_stream(spark, feed_paths(root)), arrivals, out_dir).awaitTermination()
    common.close_run(spark, out_dir)
    return overdue_orders(spark, out_dir, read_table(spark, root, "file_arrivals").agg(F.max("arrived_at")).first()[0])

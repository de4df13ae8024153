"""Incremental order reconciliation, one delivery date at a time.

Files are delivered into dated folders (``<feed>/<YYYY-MM-DD>/...``), and a
delivery can carry lines of earlier business dates. The job keeps three things
under its state folder:

* ``staging``  the delivered lines, parsed as they land (valid rows of channels
  A and W with their file, line, order key and amount), in folders by
  ``load``, ``delivery_day`` and ``biz_date``;
* ``files``    the names of the delivered files, in a folder for each ``load``;
* ``orders``   the reconciliation table, partitioned by ``biz_date``;
* ``manifest`` one small JSON file per processed delivery date of a load.

A run lands the files it has not seen before as one load, whatever their dates. A load counts
once its file names are written, which is its last step; a load that stopped before is landed again in
its own folder. For each delivery date of a load, oldest first, the job recomputes the order rows of every business
date that delivery touched from all rows of that date landed so far, replaces just those ``orders``
partitions, and then records the delivery. The recomputation reads only landed rows, never the table it
replaces, so a restarted run repeats an unfinished delivery without counting a line twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, delivery_date, zero_money
from ledgerloom.operators.feeds import LEDGER, normalize_alipay, normalize_ledger, normalize_wechat
from ledgerloom.operators.reconcile import ORDER_KEY, PROVIDER_CHANNELS, classify
from ledgerloom.plans import common
from ledgerloom.sources import glob_names, read_line_table, union_feeds
from ledgerloom.sources.store import committed_parts, write_text_file

ORDER_COLUMNS = [
    *ORDER_KEY,
    "ledger_count",
    "provider_count",
    "row_count",
    "ledger_amount",
    "provider_amount",
    "difference",
    "reported_difference",
    "status",
]

# Landed rows; the two date columns come from the folder names.
STAGED_SCHEMA = (
    "source string, file_name string, line_no bigint, store_code string, channel string, "
    "order_no string, amount decimal(18,2), load int, delivery_day int, biz_date int"
)
FILE_SCHEMA = "source string, file_name string"
ORDER_SCHEMA = (
    "store_code string, biz_date int, channel string, order_no string, ledger_count bigint, provider_count bigint, "
    "row_count bigint, ledger_amount decimal(28,2), provider_amount decimal(28,2), difference decimal(28,2), "
    "reported_difference decimal(28,2), status string"
)

_NORMALIZE = {"BOH": normalize_ledger, "ALI": normalize_alipay, "WX": normalize_wechat}


def _day_number(date_col):
    return F.date_format(date_col, "yyyyMMdd").cast("int")


def delivered_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """``source`` and ``file_name`` of all files that complete loads have landed."""
    return spark.read.schema(FILE_SCHEMA).parquet(*_complete_loads(spark, state_dir)[1])


def _complete_loads(spark: SparkSession, state_dir: str) -> tuple[list[int], list[str]]:
    """Numbers of the loads whose file names are written, and the folders with those."""
    numbers = sorted(int(n) for n in committed_parts(spark, f"{state_dir}/files", "load="))
    return numbers, [f"{state_dir}/files/load={n}" for n in numbers]


def land_new_files(spark: SparkSession, lines: dict[str, DataFrame], state_dir: str) -> int | None:
    """Land the lines of all files not seen before as a new load; returns its number, or None without any.

    Raises ``ValueError`` if a new file's name has no delivery date, as its lines could not be placed.
    """
    numbers, _ = _complete_loads(spark, state_dir)
    names = union_feeds(*[df.select(F.lit(src).alias("source"), "file_name").distinct() for src, df in lines.items()])
    new = names.join(delivered_files(spark, state_dir), ["source", "file_name"], "left_anti") if numbers else names
    load = numbers[-1] + 1 if numbers else 1
    pending = common.stored(new, f"{state_dir}/pending/load={load}")
    undated = pending.where(delivery_date(F.col("file_name")).isNull()).first()
    if undated:
        raise ValueError(f"no delivery date in the name of file {undated['file_name']!r} of feed {undated['source']}")
    if pending.isEmpty():
        return None
    parsed = union_feeds(
        *[
            _NORMALIZE[src](
                df.join(pending.where(F.col("source") == src).select("file_name"), "file_name", "left_semi").withColumn(
                    "delivery_day", _day_number(delivery_date(F.col("file_name")))
                ),
                extra=("delivery_day",),
            )
            for src, df in lines.items()
        ]
    )
    rows = parsed.filter(F.col("reject_reason").isNull() & F.col("channel").isin(*PROVIDER_CHANNELS)).select(
        "source", "file_name", "line_no", *ORDER_KEY, "amount", "delivery_day"
    )
    # Rows of a folder are brought together first. Otherwise every task leaves a file of its own in each folder, and
    # each of the deliveries that read the folder again opens them all.
    rows.hint("rebalance", "delivery_day", "biz_date").write.mode("overwrite").partitionBy("delivery_day", "biz_date").parquet(
        f"{state_dir}/staging/load={load}"
    )
    pending.write.mode("overwrite").parquet(f"{state_dir}/files/load={load}")
    return load


def _partition_value(path: str, name: str) -> int:
    return int(path.split(f"{name}=", 1)[1].split("/", 1)[0])


def staged_days(spark: SparkSession, state_dir: str, load: int) -> list[int]:
    """Delivery dates of a load, oldest first (a folder listing)."""
    found = glob_names(spark, f"{state_dir}/staging/load={load}/delivery_day=*")
    return sorted({_partition_value(p, "delivery_day") for p in found})


def landed_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of landed rows, one for each load, delivery date and business date."""
    return glob_names(spark, f"{state_dir}/staging/load=*/delivery_day=*/biz_date=*")


def _recompute(spark: SparkSession, state_dir: str, load: int, day: int, biz_dates: list[int], folders: list[str]) -> DataFrame:
    """Order rows of ``biz_dates`` from every row of them in earlier loads, or in this one up to ``day``.

    The rows are picked by folder, so the plan has no per-run literal and its
    generated code is reused from one delivery to the next.
    """
    staging = f"{state_dir}/staging"
    paths = [
        p
        for p in folders
        if _partition_value(p, "biz_date") in biz_dates
        and (_partition_value(p, "load"), _partition_value(p, "delivery_day")) <= (load, day)
    ]
    rows = spark.read.schema(STAGED_SCHEMA).option("basePath", staging).parquet(*paths)
    side = F.col("source") == LEDGER
    totals = rows.groupBy(*ORDER_KEY).agg(
        F.count_if(side).alias("ledger_count"),
        F.count_if(~side).alias("provider_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.when(side, F.col("amount"))), zero_money()).cast(MONEY_SUM).alias("ledger_amount"),
        F.coalesce(F.sum(F.when(~side, F.col("amount"))), zero_money()).cast(MONEY_SUM).alias("provider_amount"),
    )
    recon = totals.withColumn("difference", (F.col("ledger_amount") - F.col("provider_amount")).cast(MONEY_SUM))
    return classify(recon).select(*ORDER_COLUMNS)


def merge_delivery(spark: SparkSession, state_dir: str, load: int, day: int, folders: list[str] | None = None) -> list[int]:
    """Replace the order partitions that a load's delivery ``day`` touched; returns those dates.

    ``folders`` are the ``landed_folders``, for callers that merge many deliveries after one listing.
    """
    folders = landed_folders(spark, state_dir) if folders is None else folders
    biz_dates = sorted({_partition_value(p, "biz_date") for p in folders if f"/load={load}/delivery_day={day}/" in p})
    if biz_dates:
        (
            _recompute(spark, state_dir, load, day, biz_dates, folders)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("biz_date")
            .parquet(f"{state_dir}/orders")
        )
    return biz_dates


def waiting_deliveries(spark: SparkSession, state_dir: str) -> list[tuple[int, int]]:
    """(load, delivery date) of all landed deliveries that the manifest lacks, in order."""
    done = {p.rsplit("/", 1)[1] for p in glob_names(spark, f"{state_dir}/manifest/*.json")}
    return [
        (load, day)
        for load in _complete_loads(spark, state_dir)[0]
        for day in staged_days(spark, state_dir, load)
        if f"load={load}-day={day}.json" not in done
    ]


def run_incremental(
    spark: SparkSession, lines: dict[str, DataFrame], state_dir: str, max_deliveries: int | None = None
) -> list[int]:
    """Land new files and fold in every delivery not yet in the manifest; returns their dates.

    ``lines`` may hold all files so far or only new ones. ``max_deliveries`` stops after that many
    deliveries (to run the job in slices); files delivered since wait for a run that has none left over.
    """
    state_dir = state_dir.rstrip("/")
    waiting = waiting_deliveries(spark, state_dir)
    processed: list[int] = []
    while True:
        folders = landed_folders(spark, state_dir) if waiting else []
        for load, day in waiting:
            if max_deliveries is not None and len(processed) >= max_deliveries:
                return processed
            record = {"load": load, "delivery_day": day, "biz_dates": merge_delivery(spark, state_dir, load, day, folders)}
            write_text_file(spark, f"{state_dir}/manifest/load={load}-day={day}.json", json.dumps(record))
            processed.append(day)
        if land_new_files(spark, lines, state_dir) is None:
            return processed
        waiting = waiting_deliveries(spark, state_dir)


def current_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{state_dir.rstrip('/')}/orders").select(*ORDER_COLUMNS)


def feed_lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {src: read_line_table(spark, root, table) for src, table in common.FEED_TABLES.items()}


def order_recon_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the order reconciliation delivery by delivery and return the final table.

    A stopped run goes on where it was.
    """
    state_dir = common.open_run(spark, "orders-by-delivery", root)
    run_incremental(spark, feed_lines(spark, root), state_dir)
    common.close_run(spark, state_dir)
    return current_orders(spark, state_dir)

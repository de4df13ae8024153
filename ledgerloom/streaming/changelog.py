"""Change-log sink for streaming aggregations, and the latest-row view over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.lines import LINE_SCHEMA
from ledgerloom.sources.store import glob_names, is_file

BATCH_COL = "batch_id"


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of line-table rows from files arriving under ``path``.

    ``fmt`` is ``parquet`` for staged line tables or ``text`` for raw files (the
    file becomes ``file_name`` and ``line_no`` is null).
    """
    if is_file(spark, path):
        # A stream source watches a folder or a pattern; a single staged file is
        # watched through a pattern that matches just that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(path)
    if fmt == "text":
        return reader.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            "value",
        )
    raise ValueError(f"unsupported stream format {fmt!r}")


def write_changes(changes_dir: str):
    """``foreachBatch`` function writing each batch to ``<changes_dir>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/{BATCH_COL}={batch_id}")

    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB unless the session chose a store itself.

    The default store holds every key's state on the executor heap; per-order
    and per-word state grows with the data, so RocksDB (on local disk, with
    changes checkpointed) is the store that scales. A query keeps the store it
    started with across restarts.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, _ROCKSDB_STORE)


def start_changelog(
    aggregated: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that appends changed rows to the change log."""
    prefer_rocksdb_state(aggregated.sparkSession)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes(changes_dir))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOT_PREFIX = "snapshot_upto="


def _batch_ids(spark: SparkSession, changes_dir: str) -> list[int]:
    found = glob_names(spark, f"{changes_dir}/{BATCH_COL}=*/_SUCCESS")
    return sorted(int(p.rsplit(f"{BATCH_COL}=", 1)[1].split("/", 1)[0]) for p in found)


def _newest_snapshot(spark: SparkSession, changes_dir: str) -> int | None:
    found = glob_names(spark, f"{changes_dir}/_snapshots/{SNAPSHOT_PREFIX}*/_SUCCESS")
    ids = [int(p.rsplit(SNAPSHOT_PREFIX, 1)[1].split("/", 1)[0]) for p in found]
    return max(ids) if ids else None


def latest(spark: SparkSession, changes_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table: per key, the values of the latest batch that changed it.

    Reads the newest committed snapshot (see ``snapshot``) plus only the batches
    written after it, so the read stays bounded however long the query runs.
    """
    upto = _newest_snapshot(spark, changes_dir)
    batches = [b for b in _batch_ids(spark, changes_dir) if upto is None or b > upto]
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{changes_dir}/_snapshots/{SNAPSHOT_PREFIX}{upto}"))
    if batches:
        paths = [f"{changes_dir}/{BATCH_COL}={b}" for b in batches]
        log = spark.read.option("basePath", changes_dir).parquet(*paths)
        parts.append(log.select(*keys, *values, F.col(BATCH_COL).cast("bigint").alias(BATCH_COL)))
    if not parts:
        raise FileNotFoundError(f"no committed batches under {changes_dir}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snapshot(spark: SparkSession, changes_dir: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Fold the change log into a snapshot of the current table; returns its last batch.

    Later reads start from the snapshot. The batches it covers are left in
    place (they belong to the query's history) and are simply no longer read.
    """
    batches = _batch_ids(spark, changes_dir)
    if not batches:
        return None
    upto = batches[-1]
    current = latest(spark, changes_dir, keys, values).withColumn(BATCH_COL, F.lit(upto).cast("bigint"))
    current.write.mode("overwrite").parquet(f"{changes_dir}/_snapshots/{SNAPSHOT_PREFIX}{upto}")
    return upto

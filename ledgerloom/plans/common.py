"""Shared plumbing for jobs: work folders and the three parsed feeds."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.feeds import normalize_alipay, normalize_ledger, normalize_wechat
from ledgerloom.sources import read_line_table, union_feeds, write_report, write_table
from ledgerloom.sources.store import exists, glob_names, read_text_file, write_text_file

FEED_TABLES = {"BOH": "ledger_lines", "ALI": "alipay_lines", "WX": "wechat_lines"}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that keep state or cut lineage write there, never to a machine-local
    folder. The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). A session in local mode without one gets a fresh
    folder of its own, since there every task runs on this machine; on a
    cluster the job fails clearly instead.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


OUTPUT_SETTING = "ledgerloom.output.dir"


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder that ``job`` writes its results for the input ``root`` to, the same in every run.

    It lies under the session setting ``ledgerloom.output.dir``, or else under the shared
    checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{job}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def _finished_runs(spark: SparkSession, base: str) -> dict[int, str]:
    """Folders of complete results under ``base``, by their number."""
    found = (p.removesuffix("/_finished") for p in glob_names(spark, f"{base}/run=*-*/_finished"))
    return {int(p.rsplit("run=", 1)[1].split("-")[0]): p for p in found}


@contextmanager
def new_output(spark: SparkSession, job: str, root: str) -> Iterator[str]:
    """A fresh folder for the results of one run, which count as the job's latest once all are written.

    Earlier runs keep their folders, so tables read from them stay readable, and a run that stops half
    way leaves the last complete results in force.
    """
    base = output_dir(spark, job, root)
    path = f"{base}/run={max(_finished_runs(spark, base), default=0) + 1}-{uuid.uuid4().hex[:8]}"
    yield path
    close_run(spark, path)


def latest_output(spark: SparkSession, job: str, root: str) -> str:
    """The folder that the job's last complete run on this input wrote its results to."""
    runs = _finished_runs(spark, output_dir(spark, job, root))
    if not runs:
        raise FileNotFoundError(f"{job} has no complete results for {root}")
    return runs[max(runs)]


def kept(df: DataFrame, job: str, root: str) -> DataFrame:
    """``df`` written to the table ``rows`` of a new output of the job, and read back from there."""
    with new_output(df.sparkSession, job, root) as path:
        return stored(df, f"{path}/rows")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table that replaces the one at ``path``, and read back from there."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reported(df: DataFrame, job: str, root: str) -> DataFrame:
    """Rows of a report, whose ``line`` column is also left as text files in ``report`` beside them."""
    with new_output(df.sparkSession, job, root) as path:
        rows = stored(df, f"{path}/rows")
        write_report(rows, f"{path}/report")
        return rows


def input_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file under ``paths`` is added, removed, resized or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    seen = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{seen['n']} files, {seen['hash']}"


def open_run(spark: SparkSession, job: str, root: str, *inputs: str) -> str:
    """The folder of the job's unfinished run on this input, or of a new one if the last has finished.

    With ``inputs``, files or folders that must not change while the job is under way, a run is only
    continued if they are as they were when it began. Jobs that take in files as they arrive name none.
    """
    base = output_dir(spark, job, root)
    last = max((int(p.rsplit("run=", 1)[1]) for p in glob_names(spark, f"{base}/run=*")), default=0)
    path, state = f"{base}/run={last}", input_state(spark, *inputs) if inputs else ""
    if last and not exists(spark, f"{path}/_finished"):
        if not inputs or (exists(spark, f"{path}/_input") and read_text_file(spark, f"{path}/_input") == state):
            return path
    path = f"{base}/run={last + 1}"
    if inputs:
        write_text_file(spark, f"{path}/_input", state)
    return path


def close_run(spark: SparkSession, path: str) -> None:
    """Mark a run as finished, so that the next one starts afresh."""
    write_text_file(spark, f"{path}/_finished", "")


def ledger(spark: SparkSession, root: str, **kw) -> DataFrame:
    return normalize_ledger(read_line_table(spark, root, FEED_TABLES["BOH"]), **kw)


def alipay(spark: SparkSession, root: str, **kw) -> DataFrame:
    return normalize_alipay(read_line_table(spark, root, FEED_TABLES["ALI"]), **kw)


def wechat(spark: SparkSession, root: str, **kw) -> DataFrame:
    return normalize_wechat(read_line_table(spark, root, FEED_TABLES["WX"]), **kw)


def payments(spark: SparkSession, root: str, **kw) -> DataFrame:
    """All three parsed feeds as one payments table, valid and rejected rows."""
    return union_feeds(ledger(spark, root, **kw), alipay(spark, root, **kw), wechat(spark, root, **kw))

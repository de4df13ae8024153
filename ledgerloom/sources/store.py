"""Small helpers over the shared file system (HDFS, object stores or local).

They go through Hadoop's FileSystem API of the running session, so they see the
same storage as the executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_parts(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the committed child folders ``<path>/<prefix><name>``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and committed(spark, f"{path}/{name}"):
            names.append(name[len(prefix):])
    return sorted(names)


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty when nothing matches)."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    p, fs = _fs(spark, source)
    to = _fs(spark, target)[0]
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden temporary name, then renamed."""
    jvm = spark._jvm
    target, fs = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(tmp, target):
        raise OSError(f"could not commit {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

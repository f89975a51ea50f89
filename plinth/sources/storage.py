"""Storage helpers over the Hadoop FileSystem API of the running session.

Paths are URIs (local, ``s3a://``, ``hdfs://``...); nothing here assumes a
local disk.  Scratch and state go under the session's shared checkpoint
directory (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared directory the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a directory that all executors share"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh directory under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{new_name()}"


def new_name() -> str:
    """A name that no other run uses."""
    return uuid.uuid4().hex[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """A directory holds a finished dataset only when its _SUCCESS marker exists."""
    return exists(spark, directory.rstrip("/") + "/" + SUCCESS)


def write_marker(spark: SparkSession, directory: str, name: str = SUCCESS) -> None:
    """Create an empty marker file; an existing marker is left as it is."""
    fs, p = _fs(spark, directory.rstrip("/") + "/" + name)
    if not fs.exists(p):
        out = fs.create(p, False)
        out.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path recursively; callers pass only paths this process created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names directly inside a directory (empty when it does not exist)."""
    fs, p = _fs(spark, directory)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def objects(spark: SparkSession, directory: str) -> Iterator[tuple[str, int, datetime]]:
    """Path, size and modification time of every file in a directory and below it."""
    fs, p = _fs(spark, directory)
    found = fs.listFiles(p, True) if fs.exists(p) else None
    while found is not None and found.hasNext():
        status = found.next()
        yield status.getPath().toString(), status.getLen(), datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of a file, or of each file in a directory."""
    fs, p = _fs(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def durable(df):
    """Checkpoint a DataFrame to the shared checkpoint folder, computing it once.

    Writing a reliable checkpoint recomputes an uncached plan after the job
    that materialises it, so the rows are kept in memory (spilling to disk)
    for the duration of the write and released afterwards.  The result
    reads from the checkpoint files and has no lineage behind them.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

"""Session factory and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for hour/weekday/month of epoch seconds,
# adaptive execution for partition coalescing and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.enableVectorizedReader": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "viralytics", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Rows with a text that one task should get from a shuffle at most.
TASK_ROWS = 250_000

_OWN_FOLDERS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach; without it
    a ``ValueError`` says so.  Only a local session (tests, a laptop) gets a fresh
    folder under the system temporary directory, one per application.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        context = spark.sparkContext
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        current = _OWN_FOLDERS.get(context.applicationId)
        if not current:
            current = _OWN_FOLDERS[context.applicationId] = tempfile.mkdtemp(prefix="viralytics-ckpt-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def output_dir(spark: SparkSession) -> str:
    """Folder for reports, tables and models written by the job entry points.

    ``viralytics.output.dir`` wins when set; otherwise a folder beside the
    checkpoints is used.
    """
    out = spark.conf.get("viralytics.output.dir", None)
    if not out:
        out = os.path.join(checkpoint_dir(spark), "viralytics-output")
        spark.conf.set("viralytics.output.dir", out)
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return
    the table.  Later steps read the files: they recompute nothing, and a lost
    executor costs at most the tasks it was running."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` as Spark's joins do.  Kept in memory with ``persist``,
    it is joined on ``keys`` again and again without being shuffled again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@contextmanager
def shuffled_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, shuffles have a partition for each ``TASK_ROWS`` of ``rows``, if the
    session's number is smaller; so no task gets more rows because a table has more."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // TASK_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``viralytics.input.partitions`` partitions.

    Without that setting, and for streams, ``df`` is returned as it is.  Set it where a
    table comes as one large file with a single row group, which one task reads: costly
    work on its texts would then run on one core.  Tables of many files need no such shuffle.
    """
    partitions = df.sparkSession.conf.get("viralytics.input.partitions", None)
    return df.repartition(int(partitions), *keys) if partitions and not df.isStreaming else df

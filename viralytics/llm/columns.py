"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names for temporary columns that no column of ``df`` already has."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"{name}_"
        taken.add(name.lower())
        names.append(name)
    return names


def id_fold(id_col: str, folds: int) -> Column:
    """Fold 0..folds-1 of a row by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % F.lit(folds)


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """While this is open, jobs hand texts to Python workers in batches of ``rows``.

    Spark's usual 10,000 long texts at once take several hundred MB in every worker.  The
    session's own setting returns afterwards.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)

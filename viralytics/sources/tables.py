"""Readers for the dump tables.

A table lives under a root folder either as ``<root>/<name>.parquet`` (one file
or a folder of files) or as ``<root>/<name>/`` laid out Hive-style by
``yyyy=/mm=``.  Every read uses the declared schema, so a malformed footer or a
type drift fails loudly instead of being inferred into something else, and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import is_file, path_exists
from .schemas import SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``, on any file system Spark reads."""
    direct = os.path.join(root, f"{name}.parquet")
    return direct if path_exists(spark, direct) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def read_comment_parents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comment_parents")


def read_sentiment_examples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_examples")


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def read_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one dump month, keeping ``yyyy`` and ``mm``.

    Expressed as a filter on the partition columns so that a Hive-partitioned
    table is pruned to one folder and a flat file gets a pushed-down predicate.
    """
    return df.where((F.col("yyyy") == F.lit(year)) & (F.col("mm") == F.lit(month)))


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream table ``name`` under ``root``: the
    table's own folder, or ``root`` filtered to ``<name>.parquet`` when the table
    is a single file."""
    direct = os.path.join(root, f"{name}.parquet")
    if is_file(spark, direct):
        return root, f"{name}.parquet"
    return table_path(spark, root, name), None

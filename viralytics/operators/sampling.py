"""Deterministic sampling, splitting and development subsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import md5_bucket
from ..session import written


def hash_sample(df: DataFrame, n: int = 200, key: str = "id", modulus: int = 10000) -> DataFrame:
    """Keep rows whose key hashes below ``n`` of ``modulus`` (2 % by default).

    The hash depends on the key alone: the sample is the same on any cluster
    layout, all rows of one key are kept or dropped together, and samples
    nest (smaller ``n`` gives a subset).  NULL keys are dropped.  A plain
    filter, so it runs inside the scan stage with no shuffle.
    """
    return df.where(md5_bucket(key, modulus) < F.lit(n))


def train_test_split(df: DataFrame, test_share: int = 20, key: str = "id") -> DataFrame:
    """Add ``split`` = 'test' for keys hashing into the first ``test_share`` of 100
    buckets, else 'train'; rows with a NULL key are dropped."""
    bucket = md5_bucket(key, 100)
    return df.where(F.col(key).isNotNull()).withColumn(
        "split", F.when(bucket < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
    )


def global_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``_position`` = 0-based rank of each row in ascending ``order`` (NULLs first).

    Rows are range-partitioned and sorted by ``order`` (Spark's distributed
    sort); a row's position is its place inside its range plus the row counts
    of all earlier ranges.  The ranged rows are written once to the shared
    checkpoint folder: range boundaries come from a sample, so computing them
    again for the counts could cut the ranges elsewhere.  Only the counts (one
    per range) are combined, so no task ever holds more than one range.  Rows tied on every ``order``
    column are interchangeable; their relative positions are arbitrary.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    nparts = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(
        df.repartitionByRange(nparts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)),
        "ranged",
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_position", F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def first_rows(df: DataFrame, n: int, order: Sequence[str] = ("id", "retrieved_on", "created_utc")) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending; rows with a NULL first key dropped),
    without gathering them in one task however large ``n`` is."""
    cols = list(order)
    ranked = global_positions(df.where(F.col(cols[0]).isNotNull()), cols)
    return ranked.where(F.col("_position") < F.lit(n)).drop("_position")

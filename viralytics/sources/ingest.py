"""Validated ingestion of raw dumps into month-partitioned tables with a quarantine.

One pass over the source: every row gets ``status`` ('good' or 'quarantine')
and, for bad rows, the ``reason`` of the first rule it breaks.  Rows are
written once, partitioned by (status, yyyy, mm) with dynamic partition
overwrite, so re-ingesting a month replaces only that month's folders.  The
good table is the ``status=good`` subtree (partition pruning reads nothing
else); the quarantine is the ``status=quarantine`` subtree.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .schemas import COMMENTS, SUBMISSIONS

BASE36 = r"^[0-9a-z]+\z"
POST_LINK = r"^t3_[0-9a-z]+\z"


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for bad, reason in rules:
        cond = F.coalesce(bad, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _common_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("id").isNull() | ~F.col("id").rlike(BASE36), "bad_id"),
        (F.col("created_utc").isNull(), "missing_created_utc"),
        (F.col("retrieved_on").isNull() | (F.col("retrieved_on") < F.col("created_utc")), "bad_retrieved_on"),
    ]


def _month_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("yyyy").isNull(), "missing_yyyy"),
        (F.col("mm").isNull() | ~F.col("mm").between(1, 12), "bad_mm"),
    ]


def submission_problems(df: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a good post row, else the first rule it breaks."""
    rules = _common_rules() + [(F.col("num_comments") < 0, "negative_num_comments")] + _month_rules()
    return df.withColumn("reason", _first_reason(rules))


def comment_problems(df: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a good comment row, else the first rule it breaks."""
    rules = (
        _common_rules()
        + [
            (F.col("link_id").isNull() | ~F.col("link_id").rlike(POST_LINK), "bad_link_id"),
            (F.col("controversiality").isNotNull() & ~F.col("controversiality").isin(0, 1), "bad_controversiality"),
        ]
        + _month_rules()
    )
    return df.withColumn("reason", _first_reason(rules))


def _stored_schema(schema: StructType) -> StructType:
    return StructType(
        schema.fields + [StructField(name, StringType()) for name in ("reason", "status", "run")]
    )


def ingest(spark: SparkSession, source: str, target: str, kind: str) -> DataFrame:
    """Read ``source`` with the declared schema, validate, write to ``target``;
    return one row of counts (good_rows, quarantined_rows) for this source."""
    schema = SUBMISSIONS if kind == "submissions" else COMMENTS
    return ingest_rows(spark, spark.read.schema(schema).parquet(source), target, kind)


def ingest_rows(spark: SparkSession, raw: DataFrame, target: str, kind: str) -> DataFrame:
    """Validate the dump rows ``raw``, write them to ``target`` and return their counts.

    Every run has a folder of its own, and readers take each month from the latest run
    that held it.  So a month that is ingested again is replaced whole, good and
    quarantined rows alike."""
    checked = submission_problems(raw) if kind == "submissions" else comment_problems(raw)
    checked = checked.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    run = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime()) + f"-{time.time_ns():020d}"
    checked.write.partitionBy("status", "yyyy", "mm").parquet(os.path.join(target, f"run={run}"))
    mine = _all_runs(spark, target, kind).where(F.col("run") == run)
    return mine.agg(
        F.count(F.when(F.col("status") == "good", 1)).alias("good_rows"),
        F.count(F.when(F.col("status") == "quarantine", 1)).alias("quarantined_rows"),
    )


def _all_runs(spark: SparkSession, target: str, kind: str) -> DataFrame:
    schema = SUBMISSIONS if kind == "submissions" else COMMENTS
    return spark.read.schema(_stored_schema(schema)).parquet(target)


def read_stored(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """The stored table (good and quarantined rows) with ``status`` and ``reason``, each
    month as its latest run left it."""
    stored = _all_runs(spark, target, kind)
    latest = stored.groupBy(F.col("yyyy").alias("_y"), F.col("mm").alias("_m")).agg(F.max("run").alias("_run"))
    same = (F.col("run") == F.col("_run")) & F.col("yyyy").eqNullSafe(F.col("_y")) & F.col("mm").eqNullSafe(F.col("_m"))
    # One row per month.  Shuffled, all rows of a month would meet in one task.
    return stored.join(F.broadcast(latest), same, "left_semi").drop("run")


def read_good(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """Good rows with the declared columns only."""
    schema = SUBMISSIONS if kind == "submissions" else COMMENTS
    return read_stored(spark, target, kind).where(F.col("status") == "good").select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """Quarantined rows with their reason."""
    schema = SUBMISSIONS if kind == "submissions" else COMMENTS
    return read_stored(spark, target, kind).where(F.col("status") == "quarantine").select(
        *schema.fieldNames(), "reason"
    )

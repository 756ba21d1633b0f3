"""Incremental refresh after a new dump month arrives.

State lives under one folder:

* ``ingested_<kind>/`` validated rows, partitioned by (status, yyyy, mm);
* ``current_<kind>/`` snapshots as upserted month by month, the newest per id winning;
* ``partials/`` per dump month, the additive statistics of clean posts by
  (community, UTC weekday, UTC hour): post count, viral count, score and
  comment sums, partitioned by (yyyy, mm);
* ``clean_posts/`` per dump month, the few columns of clean posts that medians,
  percentiles and author reports need, which do not add up over months;
* ``reports/<name>/`` every report of the suite and the heatmap, one CSV each;
* ``log/`` one row per finished (month, step).

The steps run in order, each once for all months that still need it: usually the
one new month, or years of dumps at first.  A log row per month follows when a step has
committed its output.  Every step is idempotent (dynamic partition overwrite
of the months' folders, an upsert that keeps the newest snapshot), so a run
that dies between a write and its log rows simply repeats that step; steps
already logged are skipped, which is how a failed refresh resumes.  Only the
new months' rows are read for these steps; the reports read the partials
and the narrow clean posts, never a text.
"""

from __future__ import annotations

import datetime
import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.columns import count_true, day_name, dayofweek_utc, hour_utc, ratio_half_up, viral_flag
from ..operators import snapshots
from ..operators.clean import clean_posts
from ..session import path_exists
from ..sources import ingest
from ..sources.sinks import published, write_partitioned
from .reports import REPORT_COLUMNS, as_csv, report_builders

#: Step of a month whose posts all reports include.
REPORTED = "reports"

LOG_SCHEMA = StructType([
    StructField("yyyy", IntegerType()),
    StructField("mm", IntegerType()),
    StructField("step", StringType()),
    StructField("rows", LongType()),
    StructField("finished_at", TimestampType()),
])

MONTH_STEPS = ("ingest_submissions", "ingest_comments", "current_submissions", "current_comments", "post_partials", "clean_posts")
PARTIAL_KEYS = ("community", "dayofweek", "hour_utc")


Month = tuple[int, int]


def _of_months(df: DataFrame, months: list[Month]) -> DataFrame:
    # Plain comparisons of partition columns, by which Spark skips all other months' files.
    return df.where(reduce(or_, [(F.col("yyyy") == year) & (F.col("mm") == month) for year, month in months]))


def _rows_per_month(df: DataFrame, months: list[Month]) -> dict[Month, int]:
    counts = _of_months(df, months).groupBy("yyyy", "mm").count().collect()  # one row per month
    return dict.fromkeys(months, 0) | {(r["yyyy"], r["mm"]): r["count"] for r in counts}


def post_partials(clean: DataFrame) -> DataFrame:
    """Additive statistics of clean posts per (yyyy, mm, community, weekday, hour).

    Sums and counts (not means or rates) so that months combine by addition.
    """
    return clean.groupBy(
        "yyyy", "mm", "community",
        dayofweek_utc("created_utc").alias("dayofweek"), hour_utc("created_utc").alias("hour_utc"),
    ).agg(
        F.count(F.lit(1)).alias("total_posts"),
        count_true(viral_flag()).alias("viral_posts"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_n"),
        F.sum("num_comments").alias("comments_sum"),
        F.count("num_comments").alias("comments_n"),
    )


def _rates(partials: DataFrame, keys: list[str], rate: str, means: bool = True) -> DataFrame:
    aggs = [F.sum("total_posts").alias("total_posts"), F.sum("viral_posts").alias("viral_posts")]
    if means:
        aggs += [
            ratio_half_up(F.sum("score_sum"), F.sum("score_n"), 2).alias("avg_score"),
            ratio_half_up(F.sum("comments_sum"), F.sum("comments_n"), 2).alias("avg_comments"),
        ]
    return partials.groupBy(*keys).agg(*aggs).withColumn(
        rate, ratio_half_up("viral_posts", "total_posts", 3, percent=True)
    )


def reports_from_partials(partials: DataFrame, min_posts: int = 1000, top: int = 200) -> dict[str, DataFrame]:
    """The additive reports over every month so far, from the partials alone.

    They equal the reports computed over all clean posts at once: the same
    sums and counts, rounded once at the end.
    """
    by_hour = _rates(partials, ["hour_utc"], "viral_rate_pct").select(
        "hour_utc", "total_posts", "viral_posts", "avg_score", "avg_comments", "viral_rate_pct"
    ).orderBy("hour_utc")
    by_weekday = (
        _rates(partials, ["dayofweek"], "viral_rate_pct")
        .withColumn("day_name", day_name("dayofweek"))
        .select("dayofweek", "day_name", "total_posts", "viral_posts", "avg_score", "avg_comments", "viral_rate_pct")
        .orderBy("dayofweek")
    )
    heatmap = _rates(partials, ["dayofweek", "hour_utc"], "viral_rate_pct", means=False).select(
        "dayofweek", "hour_utc", "total_posts", "viral_posts", "viral_rate_pct"
    ).orderBy("dayofweek", "hour_utc")
    communities = (
        partials.groupBy("community")
        .agg(
            F.sum("total_posts").alias("total_posts"),
            F.sum("viral_posts").alias("viral_posts"),
            (F.sum("score_sum") / F.sum("score_n")).alias("avg_score"),
            (F.sum("comments_sum") / F.sum("comments_n")).alias("avg_comments"),
        )
        .where(F.col("total_posts") >= F.lit(min_posts))
        .withColumn("virality_rate_pct", ratio_half_up("viral_posts", "total_posts", 3, percent=True))
        .orderBy(F.desc("virality_rate_pct"), F.desc("total_posts"), F.asc_nulls_last("community"))
        .limit(top)
    )
    return {
        "viral_rate_by_hour": by_hour,
        "viral_rate_by_weekday": by_weekday,
        "hour_weekday_heatmap": heatmap,
        "community_virality_absolute": communities,
    }


class MonthlyRefresh:
    """Refresh the state folder ``state`` from post and comment dumps."""

    def __init__(self, spark: SparkSession, posts: DataFrame, comments: DataFrame, state: str):
        self.spark = spark
        self.posts = posts
        self.comments = comments
        self.state = state

    def path(self, name: str) -> str:
        return os.path.join(self.state, name)

    def log(self) -> DataFrame:
        if path_exists(self.spark, self.path("log")):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path("log"))
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def _done(self) -> set[tuple[int, int, str]]:
        # One row per finished (month, step): months times a handful of steps.
        return {(r["yyyy"], r["mm"], r["step"]) for r in self.log().select("yyyy", "mm", "step").collect()}

    def _mark(self, rows: list[tuple[int, int, str, int]]) -> None:
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        entries = self.spark.createDataFrame([(*row, now) for row in rows], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.path("log"))

    def source_months(self) -> list[tuple[int, int]]:
        """Dump months present in the post source (a distinct over two partition columns)."""
        rows = self.posts.select("yyyy", "mm").where(F.col("yyyy").isNotNull() & F.col("mm").isNotNull())
        return sorted((r["yyyy"], r["mm"]) for r in rows.distinct().collect())

    def _good(self, kind: str, months: list[Month]) -> DataFrame:
        return _of_months(ingest.read_good(self.spark, self.path(f"ingested_{kind}"), kind), months)

    def run_step(self, step: str, months: list[Month]) -> dict[Month, int]:
        """Do one step for ``months``; returns the rows that each of them has in its output
        (0 for upserts, whose tables are not kept by month)."""
        if step.startswith("ingest_"):
            kind = step[len("ingest_"):]
            source = self.posts if kind == "submissions" else self.comments
            ingest.ingest_rows(self.spark, _of_months(source, months), self.path(f"ingested_{kind}"), kind)
            return _rows_per_month(self._good(kind, months), months)
        if step.startswith("current_"):
            kind = step[len("current_"):]
            snapshots.upsert_latest(self.spark, self.path(f"current_{kind}"), self._good(kind, months), kind)
            return dict.fromkeys(months, 0)
        clean = clean_posts(self._good("submissions", months))
        if step == "post_partials":
            write_partitioned(post_partials(clean), self.path("partials"))
            return _rows_per_month(self.spark.read.parquet(self.path("partials")), months)
        if step == "clean_posts":
            write_partitioned(clean.select(*REPORT_COLUMNS, "yyyy", "mm"), self.path("clean_posts"))
            return _rows_per_month(self.spark.read.parquet(self.path("clean_posts")), months)
        raise ValueError(f"unknown step {step}")

    def write_reports(self) -> dict[str, int]:
        clean = self.spark.read.parquet(self.path("clean_posts")).select(*REPORT_COLUMNS)
        reports = dict(report_builders(clean)) | reports_from_partials(self.spark.read.parquet(self.path("partials")))
        return {
            name: published(as_csv(report), self.path(os.path.join("reports", name))).count() for name, report in reports.items()
        }

    def run(self) -> DataFrame:
        """Do every step for the source months that lack it, then rebuild the reports if they
        lack a month; return the log.

        That the reports hold a month is logged as a step of that month, so a run that failed
        while writing them is made up for by the next one.
        """
        done = self._done()
        months = self.source_months()
        for step in MONTH_STEPS:
            pending = [month for month in months if (*month, step) not in done]
            if pending:
                self._mark([(*month, step, rows) for month, rows in self.run_step(step, pending).items()])
        missing = [(year, month) for year, month in months if (year, month, REPORTED) not in done]
        if missing:
            written = [(0, 0, f"report:{name}", rows) for name, rows in self.write_reports().items()]
            self._mark(written + [(*month, REPORTED, 0) for month in missing])
        return self.log()


def incremental_monthly_refresh(spark: SparkSession, posts: DataFrame, comments: DataFrame, state: str) -> DataFrame:
    """Bring ``state`` up to date with the dumps; see :class:`MonthlyRefresh`."""
    return MonthlyRefresh(spark, posts, comments, state).run()

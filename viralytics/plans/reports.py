"""The exploratory report suite: every report over one post table, one CSV each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import authors, distribution, virality
from ..operators.clean import clean_posts
from ..sources.sinks import published

#: What the reports read of a clean post.
REPORT_COLUMNS = ("author", "community", "score", "num_comments", "created_utc")
SUITE_SCHEMA = StructType([StructField("report", StringType()), StructField("rows_written", LongType())])


def report_builders(clean: DataFrame) -> list[tuple[str, DataFrame]]:
    """The reports in run order, each with its default parameters.

    ``clean`` holds clean posts; the author history is shared by the two author reports.
    """
    non_negative = clean.where(clean["score"] >= 0)
    history = authors.author_history(clean.where(clean["author"] != "AutoModerator"))
    return [
        ("community_virality_absolute", virality.community_virality_absolute(clean)),
        ("community_virality_relative", virality.community_virality_relative(clean)),
        ("viral_rate_by_hour", virality.viral_rate_by_hour(clean)),
        ("viral_rate_by_weekday", virality.viral_rate_by_weekday(clean)),
        ("score_percentiles", distribution.score_percentiles(non_negative)),
        ("score_bucket_distribution", distribution.score_bucket_distribution(non_negative)),
        ("score_concentration", distribution.score_concentration(non_negative)),
        ("author_activity_buckets", authors.author_activity_buckets(history)),
        ("top_authors_by_posts", authors.top_authors_by_posts(history)),
    ]


def as_csv(report: DataFrame) -> DataFrame:
    """``report`` with array columns (the percentile lists) as JSON text, which CSV can hold."""
    arrays = [f.name for f in report.schema.fields if f.dataType.typeName() == "array"]
    return report.withColumns({name: F.to_json(name) for name in arrays})


def run_report_suite(posts: DataFrame, out_dir: str) -> DataFrame:
    """Write each report as one CSV with header under ``out_dir/<report>``, replacing
    what was there, and return (report, rows_written).

    Reports run in order; the first failure raises and stops the suite.
    """
    spark = posts.sparkSession
    rows = []
    clean = clean_posts(posts).select(*REPORT_COLUMNS).persist()
    for name, report in report_builders(clean):
        rows_written = published(as_csv(report), os.path.join(out_dir, name))
        rows.append((name, rows_written.count()))
    clean.unpersist()
    return spark.createDataFrame(rows, SUITE_SCHEMA)

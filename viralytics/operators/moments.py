"""What was known about a post at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import post_id


def post_score_at_comment(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Each comment with the post's latest snapshot taken before it was written.

    A post has at most one snapshot per delivery, so they travel as one short array and
    comments are never sorted with them: a busy discussion may be split over many tasks.
    Comments on posts without an earlier snapshot, or in no dump at all, keep nulls.
    """
    snapshots = (
        posts.where(F.col("retrieved_on").isNotNull())
        .groupBy("id", "retrieved_on")
        .agg(F.max("score").alias("score"), F.max("num_comments").alias("num_comments"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("retrieved_on", "score", "num_comments"))).alias("snapshots"))
    )
    written_at = comments.select(F.col("id").alias("comment_id"), post_id("link_id").alias("post_id"), "created_utc").distinct()
    earlier = F.filter("snapshots", lambda s: s["retrieved_on"] <= F.col("created_utc"))
    found = written_at.join(snapshots, F.col("post_id") == F.col("id"), "left").withColumn("seen", F.try_element_at(earlier, F.lit(-1)))
    return found.select(
        "comment_id", "post_id", "created_utc",
        F.col("seen.retrieved_on").alias("snapshot_utc"),
        F.col("seen.score").alias("post_score"),
        F.col("seen.num_comments").alias("post_comments"),
    )

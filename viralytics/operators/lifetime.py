"""How posts gain attention between dump snapshots.

A post is dumped again each time the site is crawled; later snapshots carry the
votes and comments it gathered since.  Comparing a post's earliest and latest
snapshot gives its growth and growth rate, and grouping that by the viral flag
shows how much faster viral posts pick up attention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import viral_flag

SECONDS_PER_HOUR = 3600.0

# Fields carried from a snapshot; struct order is the tie-break among snapshots
# taken at the same moment (lowest values for the first, highest for the last;
# NULL sorts lowest).
_CARRIED = ("score", "num_comments", "community", "created_utc")


def post_lifetime_engagement(posts: DataFrame) -> DataFrame:
    """Per post id: distinct snapshot times, first and latest snapshot's score and
    comment count, their gains, hours between the two snapshots, the score gain per
    hour (NULL when both were taken at once), hours from creation to the first
    snapshot, and the viral flag of the latest snapshot.

    Two keyed aggregations, both with map-side partial aggregation: first per
    (id, snapshot time), which folds exact repeats, then per id.  No group is ever
    gathered in one place, so a post with very many snapshots costs the same per
    row as any other.
    """
    carried = F.struct(*_CARRIED)
    per_time = (
        posts.where(F.col("id").isNotNull() & F.col("retrieved_on").isNotNull())
        .groupBy("id", "retrieved_on")
        .agg(F.min(carried).alias("_lo"), F.max(carried).alias("_hi"))
    )
    per_post = per_time.groupBy("id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(F.struct("retrieved_on", "_lo")).alias("_first"),
        F.max(F.struct("retrieved_on", "_hi")).alias("_last"),
    )
    first, last = F.col("_first"), F.col("_last")
    hours = (last["retrieved_on"] - first["retrieved_on"]) / F.lit(SECONDS_PER_HOUR)
    score_gain = last["_hi"]["score"] - first["_lo"]["score"]
    return per_post.select(
        "id",
        last["_hi"]["community"].alias("community"),
        last["_hi"]["created_utc"].alias("created_utc"),
        "snapshots",
        first["retrieved_on"].alias("first_retrieved_on"),
        last["retrieved_on"].alias("last_retrieved_on"),
        first["_lo"]["score"].alias("first_score"),
        last["_hi"]["score"].alias("last_score"),
        score_gain.alias("score_gain"),
        first["_lo"]["num_comments"].alias("first_num_comments"),
        last["_hi"]["num_comments"].alias("last_num_comments"),
        (last["_hi"]["num_comments"] - first["_lo"]["num_comments"]).alias("comment_gain"),
        hours.alias("hours_observed"),
        F.when(hours > 0, score_gain / hours).alias("score_gain_per_hour"),
        ((first["retrieved_on"] - last["_hi"]["created_utc"]) / F.lit(SECONDS_PER_HOUR)).alias(
            "hours_to_first_snapshot"
        ),
        viral_flag(last["_hi"]["score"], last["_hi"]["num_comments"]).alias("viral"),
    )


def engagement_growth_by_group(lifetime: DataFrame) -> DataFrame:
    """Over posts seen in at least two snapshots, per group of the latest snapshot
    ('viral', 'average', NULL when the flag is unknown): posts, average hours
    between first and latest snapshot, average score and comment gain, and the
    average score gain per hour."""
    group = F.when(F.col("viral"), F.lit("viral")).when(~F.col("viral"), F.lit("average"))
    return (
        lifetime.where(F.col("snapshots") >= 2)
        .groupBy(group.alias("group"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("hours_observed").alias("avg_hours_observed"),
            F.avg("score_gain").alias("avg_score_gain"),
            F.avg("comment_gain").alias("avg_comment_gain"),
            F.avg("score_gain_per_hour").alias("avg_score_gain_per_hour"),
        )
    )

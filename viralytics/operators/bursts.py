"""Bursts in which a discussion flares up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest silence within a burst, and comments that it needs.
GAP_SECONDS = 1800
MIN_COMMENTS = 5


def comment_bursts(rows: DataFrame, gap: int = GAP_SECONDS, min_comments: int = MIN_COMMENTS) -> DataFrame:
    """Bursts of ``rows`` (``post_id``, comment ``id``, ``created_utc``).

    Comments in the same slot of ``gap`` seconds are always in one burst, so only the first
    and last time of each slot is put in order per post.  A busy post has as many rows there
    as its discussion has half hours, not comments.
    """
    slotted = rows.withColumn("slot", F.floor(F.col("created_utc") / gap))
    by_time = Window.partitionBy("post_id").orderBy("slot")
    slots = slotted.groupBy("post_id", "slot").agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last"))
    starts = F.when(F.col("first") - F.lag("last").over(by_time) <= gap, None).otherwise(F.col("first"))
    slots = slots.withColumn("start", starts).select(
        "post_id", "slot", F.last("start", ignorenulls=True).over(by_time).alias("burst_start_utc")
    )
    return (
        slotted.join(slots, ["post_id", "slot"])
        .groupBy("post_id", "burst_start_utc", "id").agg(F.max("created_utc").alias("last"))
        .groupBy("post_id", "burst_start_utc").agg(F.max("last").alias("burst_end_utc"), F.count(F.lit(1)).alias("comments"))
        .where(F.col("comments") >= min_comments)
    )

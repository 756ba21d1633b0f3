"""Whether communities keep their audience from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import BOT, DELETED, month_utc
from ..session import written

#: Log2 of the authors a sketch holds.  Smaller audiences are counted exactly, larger ones
#: within about 2 % of the authors of both months together.
SKETCH_LOG2 = 14


def active_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Different ``community``, ``month`` and ``author`` of posts and of comments on them."""
    known = F.col("author").isNotNull() & ~F.col("author").isin(DELETED, BOT)
    places = posts.where(F.col("community").isNotNull())
    # Comments are reduced to one row per author and month first, so a busy post joins few rows.
    talk = comments.where(known).select("link_id", "author", month_utc("created_utc").alias("month")).distinct()
    links = places.select(F.concat(F.lit("t3_"), "id").alias("link_id"), "community").distinct()
    return (
        places.where(known).select("community", month_utc("created_utc").alias("month"), "author")
        .unionByName(talk.join(links, "link_id").select("community", "month", "author"))
    )


def community_audience_kept(active: DataFrame, sketch_log2: int = SKETCH_LOG2) -> DataFrame:
    """Per community and month: ``authors`` active in it, ``prior_authors`` active in the
    calendar month before, and ``kept_authors`` active in both.

    Each month's authors are held in a theta sketch, and two sketches are intersected, so
    no author is compared with another and a community of any size takes one small row.
    """
    sketches = written(
        active.groupBy("community", "month").agg(F.theta_sketch_agg("author", F.lit(sketch_log2)).alias("who")), "audiences"
    )
    before = sketches.select("community", F.add_months("month", 1).alias("month"), F.col("who").alias("who_before"))

    def estimate(sketch):
        return F.coalesce(F.round(F.theta_sketch_estimate(sketch)).cast("bigint"), F.lit(0).cast("bigint"))

    return sketches.join(before, ["community", "month"], "left").select(
        "community", "month",
        estimate("who").alias("authors"),
        estimate("who_before").alias("prior_authors"),
        estimate(F.theta_intersection("who", "who_before")).alias("kept_authors"),
    )

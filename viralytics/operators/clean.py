"""Row filters that define which posts and comments the analyses use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import BOT, DELETED, REMOVED, is_clean_post


def clean_posts(posts: DataFrame, drop_bots: bool = False, non_negative_score: bool = False,
                non_negative_comments: bool = False) -> DataFrame:
    """Ordinary posts: drop deleted authors and moderator/community interventions.

    Optional: drop the ``AutoModerator`` bot, NULL/negative scores, NULL/negative
    comment counts.  Rows are kept as they stand (repeats stay).  Pure filters, so
    Catalyst pushes them into the Parquet scan.
    """
    cond = is_clean_post([BOT] if drop_bots else [])
    if non_negative_score:
        cond = cond & (F.col("score") >= 0)
    if non_negative_comments:
        cond = cond & (F.col("num_comments") >= 0)
    return posts.where(cond)


def usable_comments(comments: DataFrame, min_body_length: int = 10) -> DataFrame:
    """Comments with real text: body present, not a tombstone, longer than
    ``min_body_length`` characters, author not deleted (NULL author dropped)."""
    return comments.where(
        F.col("body").isNotNull()
        & ~F.col("body").isin(DELETED, REMOVED)
        & (F.length("body") > F.lit(min_body_length))
        & (F.col("author") != F.lit(DELETED))
    )


def rated_comments(comments: DataFrame) -> DataFrame:
    """Comments counted by the controversiality rate: author not deleted and body
    not removed (NULL author or body dropped by SQL logic)."""
    return comments.where((F.col("author") != F.lit(DELETED)) & (F.col("body") != F.lit(REMOVED)))

"""Shared authors between the largest communities.

For the ``k`` communities with the most distinct post authors, count for every pair how
many authors posted in both.  Authors with the same set of these communities are counted
together first, so pairs are only made per set, never per author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import BOT, DELETED
from ..session import written


def active_post_authors(posts: DataFrame) -> DataFrame:
    """Distinct (author, community) pairs of posts by real accounts: NULL names,
    deleted accounts and the moderation bot do not count."""
    return (
        posts.where(
            F.col("author").isNotNull()
            & F.col("community").isNotNull()
            & ~F.col("author").isin(DELETED, BOT)
        )
        .select("author", "community")
        .distinct()
    )


def largest_communities(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` communities with the most distinct authors (ties by name), with
    their author count and position 0..k-1.  The positions are numbered after the
    top-k cut, so the window only ever sees ``k`` rows."""
    top = (
        pairs.groupBy("community")
        .agg(F.count(F.lit(1)).alias("authors"))
        .orderBy(F.desc("authors"), F.asc("community"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("authors"), F.asc("community"))
    return top.select("community", "authors", (F.row_number().over(order) - 1).alias("position"))


def community_author_overlap(posts: DataFrame, k: int = 20) -> DataFrame:
    """Per pair of the ``k`` largest communities (by distinct post authors):
    each side's author count, the authors who posted in both, and the Jaccard
    index shared / (authors_a + authors_b - shared).  ``community_a`` is the
    larger of the two."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    pairs = written(active_post_authors(posts), "community-authors")
    top = written(largest_communities(pairs, k), "largest-communities")
    sets = (
        pairs.join(top, "community")
        .groupBy("author")
        .agg(F.array_sort(F.collect_set("position")).alias("places"))
        .groupBy("places")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    both = sets.select("places", "n", F.explode("places").alias("a")).select("a", "n", F.explode("places").alias("b"))
    shared = both.where("a < b").groupBy("a", "b").agg(F.sum("n").alias("shared"))
    side_a = top.select(F.col("position").alias("a"), F.col("community").alias("community_a"), F.col("authors").alias("authors_a"))
    side_b = top.select(F.col("position").alias("b"), F.col("community").alias("community_b"), F.col("authors").alias("authors_b"))
    n = F.coalesce("shared", F.lit(0))
    return side_a.join(side_b, F.col("a") < F.col("b")).join(shared, ["a", "b"], "left").select(
        "community_a", "community_b", "authors_a", "authors_b", n.alias("shared_authors"),
        (n / (F.col("authors_a") + F.col("authors_b") - n)).alias("jaccard"),
    )

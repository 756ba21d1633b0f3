"""Author activity: per-author history, activity buckets, top authors, prior history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bucketize, count_true, mean_half_up, ratio_half_up, viral_flag
from .prefix import grouped_running_sums

# Activity buckets by number of clean posts: (inclusive upper bound, label).
ACTIVITY_BUCKETS = (
    (1, "1 post"),
    (5, "2-5 posts"),
    (20, "6-20 posts"),
    (100, "21-100 posts"),
    (None, "100+ posts"),
)

HISTORY_COLUMNS = ["author", "post_count", "viral_posts", "avg_score", "avg_comments", "max_score", "viral_rate_pct"]


def author_history(clean: DataFrame) -> DataFrame:
    """Per author: posts, viral posts, mean score/comments (2 dp), best score, viral share.

    ``clean`` should already exclude bots.  A prolific author is absorbed by
    partial aggregation before the shuffle on ``author``.
    """
    return (
        clean.groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            count_true(viral_flag()).alias("viral_posts"),
            mean_half_up("score", 2).alias("avg_score"),
            mean_half_up("num_comments", 2).alias("avg_comments"),
            F.max("score").alias("max_score"),
        )
        .withColumn("viral_rate_pct", ratio_half_up("viral_posts", "post_count", 3, percent=True))
        .select(*HISTORY_COLUMNS)
    )


def _mean_of_2dp(c: str) -> F.Column:
    # Mean of values that already carry 2 decimals: sum them as integer cents,
    # then round the mean of cents exactly (half-up) back to 2 decimals.
    cents = F.when(F.col(c).isNotNull(), F.round(F.col(c) * 100).cast("bigint"))
    return ratio_half_up(F.sum(cents), F.count(cents), 0) / F.lit(100.0)


def author_activity_buckets(history: DataFrame, buckets=ACTIVITY_BUCKETS) -> DataFrame:
    """Roll the per-author history up to activity buckets.

    Means are unweighted over authors and taken of the already rounded
    per-author means (the order of rounding is part of the definition).
    """
    order = F.create_map(*[x for i, (_, label) in enumerate(buckets) for x in (F.lit(label), F.lit(i))])
    return (
        history.groupBy(bucketize("post_count", buckets).alias("activity_bucket"))
        .agg(
            F.count(F.lit(1)).alias("unique_authors"),
            F.sum("post_count").cast("bigint").alias("total_posts"),
            F.sum("viral_posts").cast("bigint").alias("viral_posts"),
            _mean_of_2dp("avg_score").alias("avg_score"),
            _mean_of_2dp("avg_comments").alias("avg_comments"),
        )
        .withColumn("viral_rate_pct", ratio_half_up("viral_posts", "total_posts", 3, percent=True))
        .orderBy(order[F.col("activity_bucket")])
    )


def top_authors_by_posts(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active authors; ties by author name in code-point order."""
    return history.orderBy(F.desc("post_count"), F.asc("author")).limit(k)


def distinct_authors_approx(clean: DataFrame, buckets=ACTIVITY_BUCKETS, lg_k: int = 14) -> DataFrame:
    """Approximate distinct authors per activity bucket and overall.

    Buckets depend on each author's posts, which have to be counted anyway, so their authors
    are counted exactly.  The overall row is a sketch over the clean rows directly (partial
    sketches per task, merged once), within about 1 % at ``lg_k = 14``, and needs no shuffle
    by author.
    """
    per_author = clean.groupBy("author").agg(F.count(F.lit(1)).alias("post_count"))
    by_bucket = per_author.groupBy(bucketize("post_count", buckets).alias("activity_bucket")).agg(
        F.count("author").alias("approx_authors")
    )
    overall = clean.where(F.col("author").isNotNull()).agg(
        F.lit("all").alias("activity_bucket"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)), F.lit(0)).alias("approx_authors"),
    )
    return by_bucket.unionByName(overall).select("activity_bucket", F.col("approx_authors").cast("bigint"))


def with_author_prior(clean: DataFrame) -> DataFrame:
    """Clean rows with the author's earlier clean rows and how many went viral.

    "Earlier" = strictly smaller ``created_utc``; rows in the same second are
    not prior to each other, repeated rows count again.  Rows are first
    aggregated per (author, second); running totals are then taken per
    (author, UTC day) slice and offset by the author's earlier days, so an
    author with a large share of all posts is spread over one task per day.
    The totals join back on (author, second), which is unique on that side.
    """
    viral = F.when(viral_flag(), 1).otherwise(0)
    per_second = clean.where(F.col("author").isNotNull()).groupBy("author", "created_utc").agg(
        F.count(F.lit(1)).alias("n"), F.sum(viral).alias("v")
    ).withColumn("day", F.call_function("div", F.col("created_utc"), F.lit(86400)))
    prior = grouped_running_sums(per_second, ["author"], "created_utc", "day", ["n", "v"]).select(
        "author", "created_utc", F.col("before_n").alias("_pp"), F.col("before_v").alias("_pv")
    )
    out = clean.join(prior, ["author", "created_utc"], "left")
    posts = F.coalesce(F.col("_pp"), F.lit(0)).cast("bigint")
    vir = F.coalesce(F.col("_pv"), F.lit(0)).cast("bigint")
    return out.select(
        *clean.columns,
        posts.alias("prior_posts"),
        vir.alias("prior_viral"),
        F.when(posts > 0, vir / posts).alias("prior_viral_rate"),
    )


def author_prior_history(clean: DataFrame) -> DataFrame:
    """For each clean row: id, author, time, earlier posts, earlier viral posts, rate."""
    return with_author_prior(clean).select(
        "id", "author", "created_utc", "prior_posts", "prior_viral", "prior_viral_rate"
    )

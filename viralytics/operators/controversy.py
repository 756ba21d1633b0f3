"""Controversy of discussions: sentiment spread of comments and the site's own marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DELETED, REMOVED, count_true, mean_half_up, post_id
from ..functions.text import letter_words
from .clean import rated_comments, usable_comments
from .sentiment import POSITIVE, label_texts
from ..session import spread


def comment_sentiment_labels(comments: DataFrame, model: DataFrame, with_id: bool = True) -> DataFrame:
    """Usable comments with their sentiment label and 0/1 value (1 only for positive).

    Every column is carried along with each word of a comment.  Where only posts matter,
    ``with_id=False`` leaves out ``comment_id``.
    """
    rows = usable_comments(comments).select(
        F.col("id").alias("comment_id"), post_id("link_id").alias("post_id"), "body", "score"
    )
    # Tokenizing is the costly part: make sure every core gets comments to score.
    rows = spread(rows, "comment_id")
    ids = ["comment_id", "post_id"] if with_id else ["post_id"]
    labelled = label_texts(rows, "body", model, keep=[*ids, "score"])
    return labelled.select(
        *ids,
        "sentiment_label",
        F.when(F.col("sentiment_label") == F.lit(POSITIVE), 1.0).otherwise(0.0).alias("sentiment_num"),
        "score",
    )


def sentiment_spread(labelled: DataFrame, min_comments: int = 5) -> DataFrame:
    """Per post: comments, share positive, sample variance of the 0/1 values, mean
    comment score, and ``is_controversial`` when the variance reaches 0.25.

    The variance of k ones among n values is ``k(n-k)/(n(n-1))``; the flag is the
    exact integer test ``4k(n-k) >= n(n-1)``.  A post with a very large share
    of all comments is absorbed by partial aggregation.
    """
    stats = labelled.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_true(F.col("sentiment_num") == 1.0).alias("k"),
        F.avg("score").alias("avg_comment_score"),
    ).where(F.col("n") >= F.lit(min_comments))
    n, k = F.col("n"), F.col("k")
    return stats.select(
        "post_id",
        n.alias("comment_count"),
        (k / n).alias("mean_sentiment"),
        F.when(n > 1, (k * (n - k)) / (n * (n - 1))).alias("sentiment_variance"),
        "avg_comment_score",
        F.when(F.lit(4) * k * (n - k) >= n * (n - 1), 1).otherwise(0).cast("int").alias("is_controversial"),
    )


def spread_with_posts(spread: DataFrame, posts: DataFrame) -> DataFrame:
    """Each spread row joined to every (uncleaned) post row with that id."""
    return spread.join(
        posts.select(F.col("id").alias("post_id"), "community", "score", "num_comments"), "post_id", "inner"
    )


def controversy_vs_consensus(joined: DataFrame) -> DataFrame:
    """Engagement of sentiment-split posts against posts whose comments agree."""
    var_cents = F.sum(F.col("sentiment_variance"))
    return (
        joined.groupBy("is_controversial")
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            mean_half_up("score", 2).alias("avg_score"),
            mean_half_up("num_comments", 2).alias("avg_num_comments"),
            F.round(var_cents / F.count("sentiment_variance"), 4).alias("avg_sentiment_variance"),
            F.avg("mean_sentiment").alias("avg_mean_sentiment"),
        )
        .orderBy("is_controversial")
    )


def top_controversial_communities(joined: DataFrame, min_posts: int = 5, top: int = 30) -> DataFrame:
    """Communities with the most sentiment-split posts."""
    return (
        joined.where(F.col("is_controversial") == 1)
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("controversial_posts"),
            F.round(F.avg("sentiment_variance"), 4).alias("avg_variance"),
            F.avg("score").alias("avg_score"),
        )
        .where(F.col("controversial_posts") >= F.lit(min_posts))
        .orderBy(F.desc("controversial_posts"), F.asc_nulls_last("community"))
        .limit(top)
    )


def controversy_rate_per_post(comments: DataFrame, min_comments: int = 5, threshold: float = 0.20) -> DataFrame:
    """Per post: share of comments the site marked controversial, and a label at ``threshold``.

    The label compares integers (``marked * 10^6 >= round(threshold * 10^6) * rated``)
    so a rate exactly at the threshold is never lost to floating point.
    """
    scale = 10**6
    marked = F.col("_marked").cast("decimal(38,0)") * F.lit(scale)
    bar = F.lit(round(threshold * scale)).cast("decimal(38,0)") * F.col("_rated").cast("decimal(38,0)")
    return (
        rated_comments(comments)
        .groupBy(post_id("link_id").alias("post_id"))
        .agg(
            F.count(F.lit(1)).alias("comment_count"),
            F.avg("controversiality").alias("controversy_rate"),
            F.avg("score").alias("avg_comment_score"),
            F.sum("controversiality").alias("_marked"),
            F.count("controversiality").alias("_rated"),
        )
        .where(F.col("comment_count") >= F.lit(min_comments))
        .withColumn(
            "is_controversial",
            F.when(F.col("_rated") == 0, F.lit(None)).when(marked >= bar, 1).otherwise(0).cast("int"),
        )
        .drop("_marked", "_rated")
    )


def controversy_label_agreement(spread: DataFrame, rates: DataFrame) -> DataFrame:
    """Cross-tabulation of the variance label against the site's rate label."""
    return (
        spread.select("post_id", F.col("is_controversial").alias("variance_label"))
        .join(rates.select("post_id", F.col("is_controversial").alias("rate_label")), "post_id")
        .groupBy("variance_label", "rate_label")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def divisive_comment_words(comments: DataFrame, stop_words: DataFrame, min_comments: int = 5) -> DataFrame:
    """Words found more, or less, often in comments the site marked controversial.

    ``log_odds`` compares the odds of a comment being controversial with and without the
    word, half a comment added to each count, and ``z`` is its size in standard errors.
    """
    usable = comments.where(
        (F.col("author") != DELETED) & ~F.col("body").isin(DELETED, REMOVED) & F.col("controversiality").isNotNull()
    ).select((F.col("controversiality") == 1).cast("int").alias("marked"), "body")
    counted = usable.select("marked", F.explode(F.array_distinct(letter_words("body"))).alias("word"))
    words = counted.groupBy("word").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("marked").alias("controversial_comments")
    ).where((F.col("comments") >= min_comments) & (F.col("word") != ""))
    # Stop words are left out once per word, not once per comment.
    stops = stop_words.select(F.explode(letter_words("word")).alias("word")).distinct()
    total = usable.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("marked"), F.lit(0)).alias("n_marked"))  # one row
    a, b = F.col("controversial_comments") + 0.5, F.col("comments") - F.col("controversial_comments") + 0.5
    c, d = F.col("n_marked") + 1 - a, F.col("n") - F.col("n_marked") + 1 - b
    return words.join(stops, "word", "left_anti").crossJoin(F.broadcast(total)).select(
        "word", "comments", "controversial_comments", F.ln(a * d / (b * c)).alias("log_odds"),
        (F.ln(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z"),
    )

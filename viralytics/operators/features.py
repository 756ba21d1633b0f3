"""Feature tables, categorical indexes, class weights and scaling statistics for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import dayofweek_utc, flag_double, hour_utc, length_or_zero, viral_flag
from .clean import clean_posts
from .sampling import global_positions

REGRESSION_FEATURES = ("score", "hour_utc", "dayofweek", "title_length", "body_length", "is_self", "over_18")
VIRAL_FEATURES = ("hour_utc", "dayofweek", "title_length", "body_length", "is_self", "over_18")
CONTROVERSY_FEATURES = (
    "avg_comment_score", "hour_utc", "dayofweek", "title_length", "score", "num_comments", "over_18",
)


def _zero(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _timing_and_text() -> list:
    return [
        hour_utc("created_utc").cast("double").alias("hour_utc"),
        dayofweek_utc("created_utc").cast("double").alias("dayofweek"),
        length_or_zero("title").cast("double").alias("title_length"),
        length_or_zero("selftext").cast("double").alias("body_length"),
        flag_double("is_self").alias("is_self"),
        flag_double("over_18").alias("over_18"),
    ]


def comment_regression_features(posts: DataFrame) -> DataFrame:
    """Clean posts with non-negative score and comment count; label = num_comments."""
    rows = clean_posts(posts, non_negative_score=True, non_negative_comments=True)
    return rows.select(
        "id",
        "community",
        F.col("num_comments").cast("double").alias("label"),
        F.col("score").cast("double").alias("score"),
        *_timing_and_text(),
    )


def viral_features(posts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean posts with what is known at posting time; label = viral (NULL flag = 0).

    ``extra`` columns of ``posts`` are carried along as doubles, NULL as 0.0.
    """
    rows = clean_posts(posts)
    return rows.select(
        "id",
        "community",
        F.when(viral_flag(), 1.0).otherwise(0.0).alias("label"),
        *_timing_and_text(),
        *[_zero(F.col(c)).alias(c) for c in extra],
    )


def controversy_features(rates: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-post controversy rates joined to post attributes (author not deleted,
    not stickied); numeric NULLs become 0.0."""
    kept = posts.where((F.col("author") != F.lit("[deleted]")) & ~F.col("stickied"))
    joined = rates.join(kept, rates["post_id"] == kept["id"], "inner")
    return joined.select(
        kept["id"],
        kept["community"],
        _zero(rates["is_controversial"]).alias("label"),
        _zero(rates["controversy_rate"]).alias("controversy_rate"),
        _zero(rates["avg_comment_score"]).alias("avg_comment_score"),
        _zero(hour_utc(kept["created_utc"])).alias("hour_utc"),
        _zero(dayofweek_utc(kept["created_utc"])).alias("dayofweek"),
        length_or_zero(kept["title"]).cast("double").alias("title_length"),
        _zero(kept["score"]).alias("score"),
        _zero(kept["num_comments"]).alias("num_comments"),
        flag_double(kept["over_18"]).alias("over_18"),
    )


def community_index(rows: DataFrame, column: str = "community") -> DataFrame:
    """Dense index of names by descending frequency (ties by name), plus the extra
    bucket: a row with NULL name whose index is the number of distinct names.

    Positions come from a distributed range sort, so the name table is never
    gathered in one task.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_positions(counts.withColumn("_neg", -F.col("rows")), ["_neg", column]).select(
        F.col(column).alias("community"), F.col("_position").cast("int").alias("index"), "rows"
    )
    extra = rows.agg(
        F.lit(None).cast("string").alias("community"),
        F.lit(0).alias("_i"),
        F.count(F.when(F.col(column).isNull(), 1)).alias("rows"),
    )
    n_names = counts.agg(F.count(F.lit(1)).cast("int").alias("index"))
    extra_row = extra.crossJoin(n_names).select("community", "index", "rows")
    return ranked.unionByName(extra_row)


def attach_index(df: DataFrame, index: DataFrame, column: str = "community", out: str = "community_index",
                 cap: int | None = None) -> DataFrame:
    """Add ``out`` = index of ``column`` from an index table; NULL and unseen names
    get the extra bucket.  With ``cap``, indexes at or above ``cap`` fold into ``cap``
    (the most frequent ``cap`` names plus one "other")."""
    extra = index.where(F.col("community").isNull()).select(F.col("index").alias("_extra"))
    names = index.where(F.col("community").isNotNull()).select(
        F.col("community").alias("_name"), F.col("index").alias("_idx")
    )
    joined = df.join(names, df[column] == names["_name"], "left").crossJoin(F.broadcast(extra))
    idx = F.coalesce(F.col("_idx"), F.col("_extra"))
    if cap is not None:
        idx = F.least(idx, F.lit(cap))
    return joined.withColumn(out, idx.cast("double")).drop("_name", "_idx", "_extra")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight (N - V)/V for label 1.0 and 1.0 for label 0.0, from training rows."""
    totals = train.agg(
        F.count(F.lit(1)).alias("_N"), F.count(F.when(F.col(label) == 1.0, 1)).alias("_V")
    )
    per = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per.crossJoin(F.broadcast(totals))
        .select(
            "label",
            "rows",
            F.when(F.col("label") == 1.0, (F.col("_N") - F.col("_V")) / F.col("_V")).otherwise(1.0).alias("weight"),
        )
        .orderBy("label")
    )


def with_class_weight(train: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Add ``out``: (N - V)/V on positive rows, 1.0 elsewhere (1.0 everywhere when V = 0)."""
    totals = train.agg(F.count(F.lit(1)).alias("_N"), F.count(F.when(F.col(label) == 1.0, 1)).alias("_V"))
    w = F.when((F.col(label) == 1.0) & (F.col("_V") > 0), (F.col("_N") - F.col("_V")) / F.col("_V")).otherwise(1.0)
    return train.crossJoin(F.broadcast(totals)).withColumn(out, w).drop("_N", "_V")


def feature_scaling_stats(train: DataFrame, features: Sequence[str] = REGRESSION_FEATURES) -> DataFrame:
    """Per feature: rows, mean, sample std (NULL below 2 rows), scale = 1/std (0 when
    std is 0 or NULL).  One pass computes every feature's moments side by side."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.stddev_samp(f).alias(f"_s{i}")]
    one = train.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"))
          for i, f in enumerate(features)]
    )
    std = F.when(F.col("_rows") >= 2, F.col("std"))
    return one.select("_rows", F.inline(rows)).select(
        "feature",
        F.col("_rows").alias("rows"),
        "mean",
        std.alias("std"),
        F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise(F.lit(1.0) / std).alias("scale"),
    )


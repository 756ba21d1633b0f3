"""Viral share of clean posts by community, time of day, weekday and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    count_true,
    day_name,
    dayofweek_utc,
    hour_utc,
    mean_half_up,
    month_utc,
    ratio_half_up,
    viral_flag,
    viral_relative,
)


def _rank_communities(stats: DataFrame, rate: str, top: int) -> DataFrame:
    # Top-k with a full, deterministic tie-break; Spark plans this as
    # TakeOrderedAndProject (a bounded heap per partition), not a global sort.
    return stats.orderBy(F.desc(rate), F.desc("total_posts"), F.asc_nulls_last("community")).limit(top)


def community_virality_absolute(clean: DataFrame, min_posts: int = 1000, top: int = 200,
                                min_score: int = 1000, min_comments: int = 100) -> DataFrame:
    """Communities ranked by share of clean posts with ``score >= S OR comments >= C``.

    One partial + final hash aggregate on ``community``: a hot community is
    absorbed by map-side partial aggregation before the shuffle.
    """
    flag = viral_flag("score", "num_comments", min_score, min_comments)
    stats = (
        clean.groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("total_posts"),
            count_true(flag).alias("viral_posts"),
            F.avg("score").alias("avg_score"),
            F.avg("num_comments").alias("avg_comments"),
        )
        .where(F.col("total_posts") >= F.lit(min_posts))
        .withColumn("virality_rate_pct", ratio_half_up("viral_posts", "total_posts", 3, percent=True))
    )
    return _rank_communities(stats, "virality_rate_pct", top).select(
        "community", "total_posts", "viral_posts", "avg_score", "avg_comments", "virality_rate_pct"
    )


def community_medians(clean: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per community (NULL is its own group): post count, mean score and median score.

    Exact median = lower median (``percentile_disc(0.5)``); approximate median uses
    ``percentile_approx`` with rank error at most n/accuracy.  Both are
    aggregates with partial buffers per key, so a hot community never needs a
    sort of all its rows in one task (a window would).
    """
    median = (
        F.percentile_approx("score", 0.5, accuracy)
        if approx
        else F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY score)")
    )
    return clean.groupBy("community").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.avg("score").alias("avg_score"),
        median.cast("bigint").alias("median_score"),
    )


def community_virality_relative(clean: DataFrame, min_posts: int = 1000, multiplier: int = 10,
                                top: int = 200, approx: bool = False) -> DataFrame:
    """Communities ranked by share of posts scoring ``>= multiplier * max(median, 1)``.

    Two aggregates instead of a window: medians per community (small, one row
    per community that passes ``min_posts``) are joined back null-safely; the
    join side is one row per community, and AQE turns it into a broadcast
    when the runtime size allows, else a shuffle join.  The second aggregate
    counts viral rows.
    """
    medians = community_medians(clean, approx=approx).where(F.col("total_posts") >= F.lit(min_posts))
    joined = clean.select("community", "score").join(
        medians.select(F.col("community").alias("m_community"), "median_score"),
        F.col("community").eqNullSafe(F.col("m_community")),
        "inner",
    )
    viral = joined.groupBy("community").agg(
        count_true(viral_relative("score", "median_score", multiplier)).alias("viral_posts")
    )
    stats = medians.join(viral, medians["community"].eqNullSafe(viral["community"]), "inner").select(
        medians["community"],
        medians["total_posts"],
        viral["viral_posts"],
        medians["median_score"],
        medians["avg_score"],
        ratio_half_up(viral["viral_posts"], medians["total_posts"], 3, percent=True).alias("virality_rate_pct"),
    )
    return _rank_communities(stats, "virality_rate_pct", top)


def _time_rates(clean: DataFrame, keys: Sequence, rate_name: str, with_means: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_posts"), count_true(viral_flag()).alias("viral_posts")]
    if with_means:
        aggs += [mean_half_up("score", 2).alias("avg_score"), mean_half_up("num_comments", 2).alias("avg_comments")]
    return clean.groupBy(*keys).agg(*aggs).withColumn(
        rate_name, ratio_half_up("viral_posts", "total_posts", 3, percent=True)
    )


def viral_rate_by_hour(clean: DataFrame) -> DataFrame:
    """Viral share and mean engagement by UTC hour of creation (24 groups at most)."""
    return (
        _time_rates(clean, [hour_utc("created_utc").alias("hour_utc")], "viral_rate_pct")
        .select("hour_utc", "total_posts", "viral_posts", "avg_score", "avg_comments", "viral_rate_pct")
        .orderBy("hour_utc")
    )


def viral_rate_by_weekday(clean: DataFrame) -> DataFrame:
    """Viral share and mean engagement by UTC weekday (1 = Sunday) of creation."""
    return (
        _time_rates(clean, [dayofweek_utc("created_utc").alias("dayofweek")], "viral_rate_pct")
        .withColumn("day_name", day_name("dayofweek"))
        .select("dayofweek", "day_name", "total_posts", "viral_posts", "avg_score", "avg_comments", "viral_rate_pct")
        .orderBy("dayofweek")
    )


def hour_weekday_heatmap(clean: DataFrame) -> DataFrame:
    """Viral share for every (UTC weekday, hour) pair: 168 groups at most."""
    keys = [dayofweek_utc("created_utc").alias("dayofweek"), hour_utc("created_utc").alias("hour_utc")]
    return (
        _time_rates(clean, keys, "viral_rate_pct", with_means=False)
        .select("dayofweek", "hour_utc", "total_posts", "viral_posts", "viral_rate_pct")
        .orderBy("dayofweek", "hour_utc")
    )


def community_monthly_trend(clean: DataFrame) -> DataFrame:
    """Clean post volume and viral share per (community, UTC creation month)."""
    return (
        clean.groupBy("community", month_utc("created_utc").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_posts"),
            count_true(viral_flag()).alias("viral_posts"),
            mean_half_up("score", 2).alias("avg_score"),
        )
        .withColumn("viral_rate_pct", ratio_half_up("viral_posts", "total_posts", 3, percent=True))
        .select("community", "month", "total_posts", "viral_posts", "viral_rate_pct", "avg_score")
    )


def viral_flag_summary(clean: DataFrame) -> DataFrame:
    """One row: clean posts, viral ones, rows with an unknown (NULL) flag, viral share."""
    flag = viral_flag()
    return clean.agg(
        F.count(F.lit(1)).alias("total_posts"),
        count_true(flag).alias("viral_posts"),
        count_true(flag.isNull()).alias("unknown_posts"),
    ).withColumn("viral_share_pct", ratio_half_up("viral_posts", "total_posts", 3, percent=True))

"""Effects of time: the posting hour itself, and lasting changes of posting volume."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_true, date_utc, hour_utc, viral_flag

#: A new level of posting must last at least this many days.
MIN_DAYS = 7


def posting_hour_effect(clean: DataFrame) -> DataFrame:
    """Viral posts per UTC hour against those that such posts usually bring.

    Every post is expected to go viral as often as its peers, the posts of the same
    community and kind, do over the whole day.  An hour that merely attracts other
    communities or kinds of post therefore has an effect of 1.
    """
    peers = ["community", "is_self"]
    hours = clean.groupBy(*peers, hour_utc("created_utc").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("posts"), count_true(viral_flag()).alias("viral")
    )
    # At most 24 rows per group of peers are left.
    day = Window.partitionBy(*peers)
    expected = F.col("posts") * F.sum("viral").over(day) / F.sum("posts").over(day)
    return (
        hours.withColumn("expected", expected)
        .groupBy("hour_utc")
        .agg(
            F.sum("posts").alias("total_posts"),
            F.sum("viral").alias("viral_posts"),
            F.sum("expected").alias("expected_viral_posts"),
        )
        .withColumn("effect", F.try_divide("viral_posts", "expected_viral_posts"))
    )


def level_periods(counts: np.ndarray, min_days: int = MIN_DAYS) -> list[tuple[int, int]]:
    """Cut daily ``counts`` into periods (start, end) of a steady level.

    Each period costs the negative log likelihood of its posts at a constant rate, and each
    cut 2 ln(days).  The cheapest division is found from the last day backwards.  Of equally
    cheap ones the one with fewer cuts is taken, then the one that cuts earlier.
    """
    days = len(counts)
    if days < 2 * min_days:
        return [(0, days)]
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, cuts = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    following = np.full(days + 1, days)
    cost[days], cuts[days] = -2 * np.log(days), -1
    for start in range(days - min_days, -1, -1):
        ends = np.arange(start + min_days, days + 1)
        posts = total[ends] - total[start]
        level = np.where(posts > 0, -posts * np.log(np.maximum(posts, 1) / (ends - start)), 0.0)
        costs = level + 2 * np.log(days) + cost[ends]
        # Sums of the same terms in another order may differ in the last digits.
        close = np.flatnonzero(costs <= costs.min() + 1e-9 * max(1.0, abs(costs.min())))
        best = close[np.argmin(cuts[ends[close]])]
        cost[start], cuts[start], following[start] = costs[best], cuts[ends[best]] + 1, ends[best]
    periods, start = [], 0
    while start < days:
        periods.append((start, int(following[start])))
        start = periods[-1][1]
    return periods


def community_level_shifts(posts: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Periods in which a community's number of new posts a day stayed at one level.

    Posts are counted in Spark; a task then gets one number per day and community, and its
    time grows with the square of the days, not with the posts.
    """
    day = F.unix_date(date_utc("created_utc"))
    span = posts.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))  # one row
    daily = (
        posts.where(F.col("community").isNotNull())
        .groupBy("community", day.alias("day"), "id").agg(F.lit(1).alias("one"))
        .groupBy("community", "day").agg(F.count(F.lit(1)).alias("posts"))
        .crossJoin(F.broadcast(span))
    )

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first_day"].iloc[0]), int(rows["last_day"].iloc[0])
        counts = np.zeros(last - first + 1, np.int64)
        counts[rows["day"] - first] = rows["posts"]
        found = [(start + first, end + first - 1, int(counts[start:end].sum())) for start, end in level_periods(counts, min_days)]
        return pd.DataFrame(found, columns=["first", "last", "posts"]).assign(community=rows["community"].iloc[0])

    # The counts are small but take long to cut, so they are dealt out to all cores.
    spark = posts.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    periods = daily.repartition(tasks, "community").groupBy("community").applyInPandas(cut, "community string, first int, last int, posts bigint")
    return periods.select(
        "community",
        F.date_from_unix_date("first").alias("period_start"),
        F.date_from_unix_date("last").alias("period_end"),
        "posts",
        (F.col("posts") / (F.col("last") - F.col("first") + 1)).alias("posts_per_day"),
    )

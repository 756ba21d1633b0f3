"""How far the posts of a new month are from those that models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import VIRAL_FEATURES, viral_features

MEASURED = (*VIRAL_FEATURES, "label")


def _with_months_since(counts: DataFrame) -> DataFrame:
    """Per dump month, ``feature`` and ``value``: rows ``now`` in the month and ``before`` it.

    ``counts`` has one row per month, feature and value; each also counts for all later months.
    """
    months = counts.select("month").distinct().agg(F.sort_array(F.collect_set("month")).alias("months"))
    later = counts.crossJoin(F.broadcast(months)).select(
        "feature", "value", "n", F.col("month").alias("of"),
        F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("month"),
    )
    is_now = F.col("of") == F.col("month")
    return later.groupBy("month", "feature", "value").agg(
        F.sum(F.when(is_now, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(is_now, 0).otherwise(F.col("n"))).alias("before")
    )


def feature_drift_by_month(posts: DataFrame) -> DataFrame:
    """Distance of each feature of the viral models between a dump month and all earlier ones.

    For numbers it is the largest difference between the shares of posts up to any value
    (Kolmogorov-Smirnov), for communities half the sum of the differences between their
    shares.  Posts are counted once per month and value; the rest works on these counts.
    """
    rows = viral_features(posts, extra=("yyyy", "mm")).withColumn("month", (F.col("yyyy") * 100 + F.col("mm")).cast("int"))
    numbers = rows.select("month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in MEASURED
    ]))).groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    places = rows.groupBy("month", F.lit("community").alias("feature"), F.col("community").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy("month", "feature")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    of_numbers = _with_months_since(numbers).select(
        "month", "feature", "now", "before",
        F.abs(F.try_divide(F.sum("now").over(up_to), F.sum("now").over(group))
              - F.try_divide(F.sum("before").over(up_to), F.sum("before").over(group))).alias("apart"),
    )

    def distances(apart: DataFrame, distance) -> DataFrame:
        return apart.groupBy("month", "feature").agg(
            F.sum("now").alias("month_rows"), F.sum("before").alias("earlier_rows"), distance.alias("distance")
        )

    of_places = _with_months_since(places)
    totals = of_places.groupBy("month").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    of_places = of_places.join(totals, "month").select(
        "month", "feature", "now", "before",
        F.abs(F.try_divide("now", "all_now") - F.try_divide("before", "all_before")).alias("apart"),
    )
    found = distances(of_numbers, F.max("apart")).unionByName(distances(of_places, F.sum("apart") / 2))
    return found.where((F.col("earlier_rows") > 0) & (F.col("month_rows") > 0)).select(
        F.floor(F.col("month") / 100).cast("int").alias("yyyy"), (F.col("month") % 100).cast("int").alias("mm"),
        "feature", "month_rows", "earlier_rows", "distance",
    )

"""What scores are usual in a community, from summaries kept per dump month.

A month of a community is summed up once, as its number of posts and a KLL sketch of their
scores.  Sketches merge, so percentiles over any months need only the summaries, and a new
month leaves the posts of earlier ones unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import path_exists
from ..sources.sinks import write_partitioned

PERCENTILES = (0.5, 0.9, 0.99)
#: Size of the sketches.  Ranks are exact up to about this many scores, and off by less
#: than 0.05 % of the scores beyond that.
SKETCH_SIZE = 16384


def month_sketches(clean: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Number of posts and sketch of their scores per community and dump month."""
    scored = clean.where(F.col("score") >= 0)
    return scored.groupBy("community", "yyyy", "mm").agg(
        F.count(F.lit(1)).alias("posts"), F.kll_sketch_agg_bigint("score", F.lit(size)).alias("scores")
    )


def add_new_months(spark: SparkSession, clean: DataFrame, table: str) -> DataFrame:
    """Sum up the dump months of ``clean`` that ``table`` does not have yet; return the table.

    Months are told apart by the partition columns alone.  To redo a month that was
    delivered again, write its :func:`month_sketches` over the old ones.
    """
    if path_exists(spark, table):
        stored = spark.read.parquet(table).select("yyyy", "mm").distinct()
        months = clean.select("yyyy", "mm").distinct().join(stored, ["yyyy", "mm"], "left_anti").collect()
        # One comparison a month lets the scan skip the folders of all others.
        new = F.lit(False)
        for month in months:
            new = new | ((F.col("yyyy") == month["yyyy"]) & (F.col("mm") == month["mm"]))
        if not months:
            return spark.read.parquet(table)
        clean = clean.where(new)
    write_partitioned(month_sketches(clean), table)
    return spark.read.parquet(table)


def community_score_norms(sketches: DataFrame, percentiles: Sequence[float] = PERCENTILES) -> DataFrame:
    """Per community and dump month: posts and score percentiles of that month, and of all
    dump months up to it."""
    so_far = Window.partitionBy("community").orderBy("yyyy", "mm")

    def cuts(sketch: str):
        return F.array(*[F.kll_sketch_get_quantile_bigint(sketch, F.lit(float(p))) for p in percentiles])

    merged = sketches.withColumn("scores_to_date", F.kll_merge_agg_bigint("scores").over(so_far))
    return merged.select(
        "community", F.col("yyyy").cast("int").alias("yyyy"), F.col("mm").cast("int").alias("mm"), "posts",
        F.sum("posts").over(so_far).alias("posts_to_date"),
        cuts("scores").alias("month_pcts"),
        cuts("scores_to_date").alias("to_date_pcts"),
    )

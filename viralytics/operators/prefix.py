"""Running sums over a sorted column without funnelling all rows into one task.

A window with ``ORDER BY`` and no ``PARTITION BY`` sends every row to a single
task.  Here the value range is cut into ``buckets`` ranges at approximate
quantiles; per-range totals (a table of ``buckets`` rows) give each range its
offset, and the running sum inside a range is a window partitioned by the
range.  The result is exact; only the balance of the ranges is approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_bucket(df: DataFrame, value: str, buckets: int, name: str = "_range") -> DataFrame:
    """Add ``name`` = index (0..buckets-1) of the quantile range holding ``value``.

    The quantile boundaries come from one ``percentile_approx`` aggregate (a
    single row of ``buckets - 1`` numbers, broadcast to every task).
    """
    if buckets <= 1:
        return df.withColumn(name, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn(name, F.size(F.filter("_bounds", lambda b: b < F.col(value))))
        .drop("_bounds")
    )


def running_sums(df: DataFrame, order: str, sums: Sequence[str], descending: bool = False,
                 buckets: int = 64) -> DataFrame:
    """Add ``before_<c>`` = sum of ``c`` over rows strictly before each row and
    ``total_<c>`` = sum over all rows, ordered by ``order``.

    ``order`` must be unique (e.g. a histogram of distinct values) and non-NULL.
    """
    key_col = "_order"
    work = df.withColumn(key_col, -F.col(order) if descending else F.col(order))
    work = range_bucket(work, key_col, buckets)
    per_range = work.groupBy("_range").agg(*[F.sum(c).alias(f"_rt_{c}") for c in sums])
    whole = Window.partitionBy(F.lit(0))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows: a single-task window here is bounded by the parameter.
    offsets = per_range.select(
        "_range",
        *[F.coalesce(F.sum(f"_rt_{c}").over(upto), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_rt_{c}").over(whole).alias(f"total_{c}") for c in sums],
    )
    inside = Window.partitionBy("_range").orderBy(key_col).rowsBetween(Window.unboundedPreceding, -1)
    out = work.join(F.broadcast(offsets), "_range")
    return out.select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"_off_{c}")).alias(f"before_{c}") for c in sums],
        *[F.col(f"total_{c}") for c in sums],
    )


def grouped_running_sums(df: DataFrame, keys: Sequence[str], order: str, coarse: str,
                         sums: Sequence[str]) -> DataFrame:
    """Per ``keys``, add ``before_<c>`` = sum of ``c`` over rows with smaller ``order``.

    ``order`` must be unique within ``keys``.  ``coarse`` is a column that is
    monotone in ``order`` (e.g. the day of a timestamp): running sums are first
    taken over per-(keys, coarse) totals, then inside each (keys, coarse) slice.
    A key holding a large share of all rows is thereby spread over many tasks,
    one per slice, and no task sees more than one slice of one key plus the
    slice totals of that key.
    """
    slice_tot = df.groupBy(*keys, coarse).agg(*[F.sum(c).alias(f"_st_{c}") for c in sums])
    before_slice = Window.partitionBy(*keys).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_tot.select(
        *keys, coarse, *[F.coalesce(F.sum(f"_st_{c}").over(before_slice), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    inside = Window.partitionBy(*keys, coarse).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = df.select(
        *df.columns, *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}") for c in sums]
    )
    joined = with_inside.join(offsets, [*keys, coarse])
    return joined.select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"before_{c}") for c in sums]
    )

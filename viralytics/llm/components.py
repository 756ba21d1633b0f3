"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of every node, and the node itself, to the smallest of them.

    With ``larger_only`` this covers each node's larger neighbours, otherwise the node
    and its smaller ones.  ``edges`` are pairs ``node`` > ``root``.
    """
    both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    around = both if larger_only else edges
    least = written(
        around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least")),
        "least-neighbours",
    )
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = moved.select(F.col("root").alias("node"), F.col("least").alias("root")).unionAll(
            least.select("node", F.col("least").alias("root"))
        )
    return moved.where(F.col("node") > F.col("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of
    ``links`` (columns ``a`` and ``b``) that is not itself the smallest.

    Every round hangs neighbours on the smallest one among them, first the larger, then
    the smaller neighbours of each node, until only stars are left.  That takes about
    log(n) rounds, and only a count and a checksum of the links reach the driver.
    """
    edges = written(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))]
    before, now = None, edges.agg(*mark).first()
    while now[0] and now != before:
        edges = written(_hang_on_smallest(_hang_on_smallest(edges, True), False), "links")
        before, now = now, edges.agg(*mark).first()
    return edges

"""Carry deletions through all stored snapshots of a post or comment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DELETED, REMOVED


def erase_deleted(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` where every snapshot of an id hides what its newest snapshots show as deleted.

    A text that is ``[deleted]`` or else ``[removed]`` in the newest snapshot is so in all
    of them, and likewise an author ``[deleted]``.  All other values and columns stay.
    """
    def any_is(column: str, value: str):
        return F.coalesce(F.max(F.col(column) == F.lit(value)), F.lit(False))

    newest = (
        rows.groupBy("id", "retrieved_on")
        .agg(any_is(text, DELETED).alias("_deleted"), any_is(text, REMOVED).alias("_removed"), any_is("author", DELETED).alias("_left"))
        .groupBy("id")
        .agg(F.max(F.struct("retrieved_on", "_deleted", "_removed", "_left")).alias("_newest"))
        .select("id", "_newest._deleted", "_newest._removed", "_newest._left")
        .where("_deleted OR _removed OR _left")
    )
    marked = rows.join(newest, "id", "left")
    hidden = F.when(F.col("_deleted"), F.lit(DELETED)).when(F.col("_removed"), F.lit(REMOVED)).otherwise(F.col(text))
    author = F.when(F.col("_left"), F.lit(DELETED)).otherwise(F.col("author"))
    return marked.withColumns({text: hidden, "author": author}).select(rows.columns)

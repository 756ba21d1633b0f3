"""Current state per id from repeated snapshots, and upserts of that state.

Merging is an aggregate (``min`` over a struct whose leading fields encode the
precedence), so it is associative, commutative and idempotent: dumps can be
merged in any order, one at a time or all at once, and re-merging the same dump
changes nothing.  Being an aggregate it also gets partial (map-side) merging,
so an id with very many copies never lands whole in one task.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, shuffled_for, subfolders

#: Folders of a table: generations, each with its deltas.
GENERATION = "generation"
DELTA = "delta"
#: Delta that holds the rows of the generation before.  It sorts before all others, so the
#: batches that follow, also one that is replayed, take precedence.
MERGED = "a-merged"
MOST_DELTAS = 8


def _first_by_precedence(df: DataFrame, precedence: list[Column]) -> DataFrame:
    """One row per non-NULL id: the row that sorts first by ``precedence`` (then by
    all columns, so the pick is deterministic)."""
    keys = [c.alias(f"_k{i}") for i, c in enumerate(precedence)]
    packed = F.struct(*keys, *[F.col(c) for c in df.columns])
    best = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def _null_last_desc(c: str) -> list[Column]:
    return [F.col(c).isNull(), -F.col(c)]


def latest_submissions(df: DataFrame) -> DataFrame:
    """Newest snapshot per post id: largest retrieved_on (NULL loses), then larger
    score, larger num_comments (NULL last), then earlier dump month."""
    month = F.col("yyyy") * 100 + F.col("mm")
    precedence = [
        *_null_last_desc("retrieved_on"),
        *_null_last_desc("score"),
        *_null_last_desc("num_comments"),
        month.isNull(),
        month,
    ]
    return _first_by_precedence(df, precedence)


def latest_comments(df: DataFrame) -> DataFrame:
    """Newest snapshot per comment id: largest retrieved_on (NULL loses), then larger
    score (NULL last), earlier dump month, then body first in code points (NULL
    last).  A newer tombstone (``[deleted]``) still wins."""
    month = F.col("yyyy") * 100 + F.col("mm")
    precedence = [
        *_null_last_desc("retrieved_on"),
        *_null_last_desc("score"),
        month.isNull(),
        month,
        F.col("body").isNull(),
        F.col("body"),
    ]
    return _first_by_precedence(df, precedence)


def _generation(spark: SparkSession, table: str) -> int:
    """Number of the newest complete generation of ``table``."""
    numbers = [int(name.split("=")[1]) for name in subfolders(spark, table) if name.startswith(f"{GENERATION}=")]
    done = [n for n in numbers if path_exists(spark, os.path.join(_folder(table, n), f"{DELTA}={MERGED}", "_SUCCESS"))]
    return max(done, default=0)


def _folder(table: str, generation: int) -> str:
    return os.path.join(table, f"{GENERATION}={generation:06d}")


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(_folder(table, _generation(spark, table)))


def _add_delta(table: str, rows: DataFrame, delta: str, merge: Callable[[DataFrame], DataFrame] | None) -> None:
    """Write ``rows`` as a delta of the newest generation.  Once that has many deltas, merge
    them into a new generation, which all later reads and upserts use."""
    spark = rows.sparkSession
    generation = _generation(spark, table)
    folder = _folder(table, generation)
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"{DELTA}={delta}"))
    if merge and len(subfolders(spark, folder)) > MOST_DELTAS:
        merged = merge(spark.read.parquet(folder))
        merged.write.mode("overwrite").parquet(os.path.join(_folder(table, generation + 1), f"{DELTA}={MERGED}"))


def current_snapshots(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The winner per id over all deltas of ``table``."""
    merge = latest_submissions if kind == "submissions" else latest_comments
    return merge(_stored(spark, table).drop(DELTA))


def upsert_latest(spark: SparkSession, table: str, updates: DataFrame, kind: str, delta: str | None = None) -> DataFrame:
    """Add the newest snapshots of ``updates`` to ``table`` and return its current rows.

    An upsert only writes its own rows, as a new folder (delta) of the table; readers
    take the winner per id over all deltas.  So no upsert rewrites stored rows, their
    order never matters, and results that are still being read keep their files.  A
    ``delta`` named by the caller replaces itself when the same batch is replayed.

    Every ``MOST_DELTAS`` upserts the deltas are merged into a new generation of the table,
    so reads never go over more than these.  Older generations stay for their readers until
    the table's owner drops them.  One upsert may run on a table at a time.
    """
    merge = latest_submissions if kind == "submissions" else latest_comments
    with shuffled_for(spark, updates.count()):
        _add_delta(table, merge(updates), delta or f"u-{uuid.uuid4().hex}", lambda rows: merge(rows.drop(DELTA)))
    return current_snapshots(spark, table, kind)


def _newest_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [c for c in rows.columns if c != DELTA]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), DELTA).alias("_row"))
    return newest.select("_row.*")


def upsert_by_key(table: str, updates: DataFrame, batch: int, keys: Sequence[str] = ()) -> None:
    """Add ``updates``, which carry the full current value of their keys, as the delta of
    one streaming batch.  Replaying the batch replaces it.  With ``keys``, many deltas are
    merged as in :func:`upsert_latest`."""
    _add_delta(table, updates, f"b-{batch:012d}", (lambda rows: _newest_by_key(rows, keys)) if keys else None)


def current_by_key(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Per key the row of the latest batch."""
    return _newest_by_key(_stored(spark, table), keys)

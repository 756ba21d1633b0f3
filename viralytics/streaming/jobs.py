"""Streaming jobs: current comment snapshots, comment counts per post, hourly
activity and viral alerts.

Each job reads Parquet files as they arrive in a folder (declared schema),
keeps what it must remember in Spark's checkpointed state store, and writes
its result table through ``foreachBatch`` as keyed upserts.  Every sink write
is idempotent (re-applying a micro-batch after a crash leaves the table as it
was), and the checkpoint records which files were consumed, so a restart
resumes without losing or double-applying rows.  No watermark is set: late
rows of any age must still count, so state is kept for every key; use
the RocksDB state store provider on large inputs (set by :func:`state_conf`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import post_id, viral_flag
from ..operators import bursts
from ..operators.snapshots import current_by_key, current_snapshots, upsert_by_key, upsert_latest
from ..session import path_exists, subfolders

#: Folders over which a stream's stored rows are spread by post.
SHELVES = 64
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_conf(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream: DataFrame, checkpoint: str, sink, mode: str = "update", once: bool = False) -> None:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def comment_snapshots(spark: SparkSession, comments: DataFrame, table: str, checkpoint: str,
                      once: bool = False) -> DataFrame:
    """Keep the current snapshot per comment id in ``table``.

    Each micro-batch is merged into the table by the snapshot precedence rule
    (newest retrieved_on wins); the merge is idempotent and order-free, so
    out-of-order, repeated or replayed rows never change the final table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, table, batch, "comments", delta=f"b-{batch_id:012d}")

    _run(comments, checkpoint, sink, mode="append", once=once)
    if not path_exists(spark, table):
        return spark.createDataFrame([], comments.schema)
    return current_snapshots(spark, table, "comments")


def _keep_per_post(comments: DataFrame, table: str, checkpoint: str, result, once: bool) -> str:
    """Run a stream that keeps ``result`` of all comments of a post up to date; return its table.

    ``seen/`` keeps the comments' times, in folders by a hash of the post, and only the
    folders of posts in a batch are read again.  ``posts/`` gets a new row for each of
    these posts, and the latest row of a post counts.
    """
    seen, found = os.path.join(table, "seen"), os.path.join(table, "posts")
    rows = comments.where(F.col("link_id").isNotNull() & F.col("id").isNotNull()).select(
        post_id("link_id").alias("post_id"), "id", "created_utc"
    )
    shelf = F.pmod(F.xxhash64("post_id"), F.lit(SHELVES)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = os.path.join(seen, f"batch={batch_id}")
        batch.distinct().withColumn("shelf", shelf).write.mode("overwrite").partitionBy("shelf").parquet(path)
        if not subfolders(spark, path):
            return
        touched = [int(name.split("=")[1]) for name in subfolders(spark, path)]
        posts = spark.read.parquet(path).select("post_id").distinct()
        stored = spark.read.parquet(seen).where(F.col("shelf").isin(touched)).select("post_id", "id", "created_utc").distinct()
        now = result(stored.join(posts, "post_id", "left_semi"))
        upsert_by_key(found, posts.join(now, "post_id", "left"), batch_id, ["post_id"])

    _run(rows, checkpoint, sink, mode="append", once=once)
    return found


def post_comment_counts(spark: SparkSession, comments: DataFrame, table: str, checkpoint: str,
                        once: bool = False) -> DataFrame:
    """Distinct comments and latest comment time per post, kept in ``table``.

    Every batch counts the posts it touches anew from the comments seen so far, so repeats in
    later batches neither count twice nor hide a later time.
    """

    def counts(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("post_id", "id").agg(F.max("created_utc").alias("created_utc"))
        return newest.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"), F.max("created_utc").alias("last_comment_utc"))

    found = _keep_per_post(comments, table, checkpoint, counts, once)
    columns = "post_id string, comments bigint, last_comment_utc bigint"
    return current_by_key(spark, found, ["post_id"]) if path_exists(spark, found) else spark.createDataFrame([], columns)


def hourly_activity(spark: SparkSession, posts: DataFrame, comments: DataFrame, table: str, checkpoint: str,
                    once: bool = False) -> DataFrame:
    """Distinct new posts and comments per UTC hour of creation, kept in ``table``."""
    state_conf(spark)
    events = (
        posts.select(F.lit("post").alias("kind"), "id", "created_utc")
        .unionByName(comments.select(F.lit("comment").alias("kind"), "id", "created_utc"))
        .where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
        .dropDuplicates(["kind", "id"])
    )
    hour = F.timestamp_seconds(F.floor(F.col("created_utc") / 3600) * 3600).alias("window_start")
    counts = events.groupBy(hour, "kind").agg(F.count(F.lit(1)).alias("events"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, batch_id, ["window_start", "kind"])

    _run(counts, checkpoint, sink, once=once)
    return current_by_key(spark, table, ["window_start", "kind"]).select("window_start", "kind", "events")


def viral_alerts(spark: SparkSession, posts: DataFrame, table: str, checkpoint: str,
                 once: bool = False) -> DataFrame:
    """One alert per post: its earliest viral snapshot (smallest retrieved_on, ties by
    larger score), kept in ``table`` keyed by id."""
    state_conf(spark)
    viral = posts.where(F.coalesce(viral_flag(), F.lit(False)) & F.col("id").isNotNull())
    first = viral.groupBy("id").agg(
        F.min(
            F.struct(
                F.col("retrieved_on").isNull().alias("_rn"),
                F.col("retrieved_on").alias("first_viral_seen"),
                F.col("score").isNull().alias("_sn"),
                (-F.col("score")).alias("_neg_score"),
                "community",
                "created_utc",
            )
        ).alias("_first")
    )
    alerts = first.select(
        "id", "_first.community", "_first.created_utc", "_first.first_viral_seen"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, batch_id, ["id"])

    _run(alerts, checkpoint, sink, once=once)
    return current_by_key(spark, table, ["id"]).select("id", "community", "created_utc", "first_viral_seen")


def comment_bursts(spark: SparkSession, comments: DataFrame, table: str, checkpoint: str,
                   gap: int = bursts.GAP_SECONDS, min_comments: int = bursts.MIN_COMMENTS, once: bool = False) -> DataFrame:
    """Bursts of comments per post, kept in ``table``.

    For every post of a batch, all its bursts are found anew.  A late comment may thus join
    two bursts, whatever its age.
    """

    def listed(rows: DataFrame) -> DataFrame:
        return bursts.comment_bursts(rows, gap, min_comments).groupBy("post_id").agg(
            F.collect_list(F.struct("burst_start_utc", "burst_end_utc", "comments")).alias("bursts")
        )

    found = _keep_per_post(comments, table, checkpoint, listed, once)
    if not path_exists(spark, found):
        return spark.createDataFrame([], "post_id string, burst_start_utc bigint, burst_end_utc bigint, comments bigint")
    return current_by_key(spark, found, ["post_id"]).select("post_id", F.inline("bursts"))

"""Completeness, referential and delivery checks over the raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_utc, post_id


def late_arrival_counts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows per (table, dump month, months late): dump month minus UTC creation month."""

    def one(df: DataFrame, name: str) -> DataFrame:
        ts = date_utc("created_utc")
        late = (F.col("yyyy") * 12 + F.col("mm")) - (F.year(ts) * 12 + F.month(ts))
        return (
            df.where(F.col("created_utc").isNotNull() & F.col("yyyy").isNotNull() & F.col("mm").isNotNull())
            .groupBy("yyyy", "mm", late.cast("int").alias("months_late"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "yyyy", "mm", "months_late", "rows")
        )

    return one(submissions, "submissions").unionByName(one(comments, "comments"))


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments whose post id matches no post in any dump (NULL link_id included).

    A left-anti join needs no distinct post ids.  Both sides are plain shuffles, so
    adaptive execution can split the comments of a hot post over several tasks.
    """
    posts = submissions.where(F.col("id").isNotNull()).select(F.col("id").alias("post_id"))
    rows = comments.select(F.col("id").alias("comment_id"), "link_id", post_id("link_id").alias("post_id"))
    return rows.join(posts, "post_id", "left_anti").select("comment_id", "link_id", "post_id")


def comment_count_reconciliation(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Reported comment count of each post's newest snapshot vs distinct comments found.

    Comments are reduced to (link_id, comment id) pairs and counted per link
    before the join, so the megathread collapses to one row early; the join is
    then one row per post on each side.
    """
    newest = submissions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("retrieved_on", "num_comments")).alias("_s")
    )
    found = (
        comments.where(F.col("id").isNotNull() & F.col("link_id").isNotNull())
        .select("link_id", "id")
        .distinct()
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("found_comments"))
    )
    joined = newest.join(found, F.concat(F.lit("t3_"), newest["id"]) == found["link_id"], "left")
    reported = F.col("_s.num_comments")
    found_n = F.coalesce(F.col("found_comments"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("id").alias("post_id"),
        reported.alias("reported_comments"),
        found_n.alias("found_comments"),
        (reported - found_n).alias("difference"),
    )


def dump_inventory(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per table and dump month, from its first to its last: rows, ids, repeats and time span.

    Months without rows are listed with zeros.  Rows are the same when all their columns
    are; they are compared by a SHA-256 digest, so that no text is shuffled.
    """

    def one(df: DataFrame, name: str) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)).cast("binary"), 256))
        month = (F.col("yyyy") * 12 + F.col("mm") - 1).alias("month")
        rows = df.where(F.col("mm").between(1, 12) & F.col("yyyy").isNotNull()).select(month, "id", "created_utc", digest.alias("row"))
        span = [F.min("first_created_utc").alias("first_created_utc"), F.max("last_created_utc").alias("last_created_utc")]
        found = (
            rows.groupBy("month", "id", "row")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("created_utc").alias("first_created_utc"),
                 F.max("created_utc").alias("last_created_utc"))
            .groupBy("month", "id")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("different"), *span)
            .groupBy("month")
            .agg(F.sum("rows").alias("rows"), F.count("id").alias("distinct_ids"),
                 (F.sum("rows") - F.sum("different")).alias("repeated_rows"), *span)
        )
        months = found.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
        listed = months.select(F.explode(F.sequence("low", "high")).alias("month")).join(found, "month", "left")
        return listed.select(
            F.lit(name).alias("table_name"), F.floor(F.col("month") / 12).cast("int").alias("yyyy"),
            (F.col("month") % 12 + 1).alias("mm"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "distinct_ids", "repeated_rows")],
            "first_created_utc", "last_created_utc",
        )

    return one(submissions, "submissions").unionByName(one(comments, "comments"))

"""Reply trees: how deep and how wide discussions go, and how score changes with depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import post_id
from ..session import written


def reply_tree(parents: DataFrame) -> DataFrame:
    """Place of every comment in its discussion: ``comment_id``, ``post_id``, ``depth`` (1
    answers the post) and ``size``, the comments of its branch with itself.

    A comment whose parents lead out of the post, to a missing comment or in a circle is
    detached: its ``depth`` is null.

    Each round doubles the distance that every comment looks up its branch, so even a
    chain of a million replies takes about twenty rounds.
    """
    nodes = parents.select("comment_key", "parent_key", "comment_id", post_id("link_id").alias("post_id"))
    known = nodes.select(F.col("comment_key").alias("parent_key"), "post_id", F.col("comment_key").alias("up"))
    top = F.col("parent_key").isNull()
    tree = nodes.where(top).select("comment_key", F.lit(None).cast("bigint").alias("up"), F.lit(True).alias("attached"))
    replies = nodes.where(~top).join(known, ["parent_key", "post_id"], "left")
    tree = tree.unionAll(replies.select("comment_key", "up", F.lit(False).alias("attached")))
    tree = written(tree.select("*", F.lit(1).alias("depth"), F.lit(1).cast("bigint").alias("size")), "reply-tree")

    climbing, before = tree.where("up IS NOT NULL").count(), None
    # Of comments that end somewhere, some arrive in every round; what is left over runs in circles.
    while climbing and climbing != before:
        looking = tree.where("up IS NOT NULL")
        branches = looking.groupBy(F.col("up").alias("comment_key")).agg(F.sum("size").alias("more"))
        above = tree.select(
            F.col("comment_key").alias("up"), F.col("up").alias("next"), F.col("attached").alias("ends"), F.col("depth").alias("further")
        )
        climbed = looking.join(above, "up").select(
            "comment_key", F.col("next").alias("up"), F.col("ends").alias("attached"), (F.col("depth") + F.col("further")).alias("depth"), "size"
        )
        moved = tree.where("up IS NULL").unionByName(climbed).join(branches, "comment_key", "left")
        tree = written(
            moved.select("comment_key", "up", "attached", "depth", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")),
            "reply-tree",
        )
        climbing, before = tree.where("up IS NOT NULL").count(), climbing
    return nodes.join(tree, "comment_key").select("comment_id", "post_id", F.when(F.col("attached"), F.col("depth")).alias("depth"), "size")


def thread_shape(tree: DataFrame) -> DataFrame:
    """Per post: comments, detached ones, depth and width of the tree, and its structural
    virality, the mean distance between any two of its nodes (the post is one of them).

    Cutting the tree above a comment with a branch of ``s`` nodes parts ``s * (all - s)``
    pairs, and a pair is as far apart as there are such cuts.
    """
    size = F.col("size").cast("double")
    levels = tree.groupBy("post_id", "depth").agg(
        F.count(F.lit(1)).alias("n"), F.sum(size).alias("sizes"), F.sum(size * size).alias("squares")
    )
    attached = F.col("depth").isNotNull()
    posts = levels.groupBy("post_id").agg(
        F.sum("n").alias("comments"),
        F.coalesce(F.sum(F.when(~attached, F.col("n"))), F.lit(0)).alias("detached"),
        F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("n"))), F.lit(0)).alias("top_level"),
        F.max("depth").alias("max_depth"),
        (F.sum(F.col("depth") * F.col("n")) / F.sum(F.when(attached, F.col("n")))).alias("mean_depth"),
        F.coalesce(F.max(F.when(attached, F.col("n"))), F.lit(0)).alias("max_width"),
        F.sum(F.when(attached, F.col("sizes"))).alias("_sizes"),
        F.sum(F.when(attached, F.col("squares"))).alias("_squares"),
    )
    n = (F.col("comments") - F.col("detached") + 1).cast("double")
    distance = (n * F.col("_sizes") - F.col("_squares")) / (n * (n - 1) / 2)
    return posts.select(
        "post_id", "comments", "detached", "top_level", "max_depth", "mean_depth", "max_width",
        F.when(n > 1, distance).alias("structural_virality"),
    )


def reply_depth_profile(tree: DataFrame, comments: DataFrame) -> DataFrame:
    """Per depth: attached comments, their mean score and the share marked controversial,
    both from the newest snapshot of each comment."""
    newest = (
        comments.where(F.col("id").isNotNull())
        .groupBy("id", "retrieved_on")
        .agg(F.max("score").alias("score"), F.max("controversiality").alias("controversiality"))
        .groupBy(F.col("id").alias("comment_id"))
        .agg(F.max(F.struct("retrieved_on", "score", "controversiality")).alias("newest"))
    )
    return (
        tree.where(F.col("depth").isNotNull())
        .join(newest, "comment_id", "left")
        .groupBy("depth")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.avg("newest.score").alias("avg_score"),
            F.avg("newest.controversiality").alias("controversial_share"),
        )
    )

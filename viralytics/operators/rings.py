"""Accounts that may push posts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import BOT, DELETED
from ..session import written

#: Authors meet on a post when they comment on it within this many seconds ...
WINDOW_SECONDS = 300
#: ... and are partners when they meet on at least this many posts.
MIN_POSTS = 3


def _same_order(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _meetings(slots: DataFrame, window: int) -> DataFrame:
    """``a`` < ``b`` and ``link_id`` of authors who meet there.

    ``slots`` has one row per author, post and slot of ``window`` seconds with the first and
    last comment.  Comments of one slot are always close enough; of neighbouring slots the
    last of the one and the first of the next decide.
    """
    earlier = slots.select("link_id", "slot", F.col("author").alias("x"), "last")
    later = slots.select("link_id", F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"), F.col("author").alias("y"), "first")
    # In one slot each pair would be found twice; there the last comment may follow the first.
    same_slot = F.floor(F.col("first") / window) == F.col("slot")
    close = F.when(same_slot, F.col("x") < F.col("y")).otherwise((F.col("x") != F.col("y")) & (F.col("first") - F.col("last") <= window))
    return earlier.join(later, ["link_id", "slot"]).where(close).select(*_same_order("x", "y"), "link_id").distinct()


def _connected(pairs: DataFrame) -> DataFrame:
    """``author`` and ``ring``, the first name among all that ``pairs`` (both ways) connect.

    Names spread to neighbours, and every author then takes over the name that the holder of
    their name has found, so long chains need few rounds.
    """
    names = written(pairs.groupBy(F.col("a").alias("author")).agg(F.least(F.col("author"), F.min("b")).alias("ring")), "rings")
    while True:
        near = pairs.join(names.select(F.col("author").alias("b"), "ring"), "b").groupBy(F.col("a").alias("author")).agg(F.min("ring").alias("near"))
        spread = names.join(near, "author").select("author", F.col("ring").alias("before"), F.least("ring", "near").alias("ring"))
        holders = names.select(F.col("author").alias("ring"), F.col("ring").alias("further"))
        found = written(
            spread.join(holders, "ring", "left").select("author", "before", F.least("ring", "further").alias("ring")), "rings"
        )
        names = found.select("author", "ring")
        if not found.where(F.col("before") != F.col("ring")).limit(1).count():
            return names


def _shared_busy_posts(possible: DataFrame, visits: DataFrame, min_posts: int) -> DataFrame:
    """Posts that both authors of a pair visited and that are among the ``min_posts`` - 1
    busiest of one of them: a few rows per pair, however active the authors are.

    ``x`` is the one of ``a`` and ``b`` who wrote in fewer slots there, ``y`` the other.
    """
    both_ways = possible.select(F.col("a").alias("author"), F.col("b").alias("other")).unionByName(
        possible.select(F.col("b").alias("author"), F.col("a").alias("other"))
    )
    mine = visits.where(F.col("place") < min_posts).select("link_id", "author", F.struct("slots", "author").alias("mine"))
    theirs = visits.select("link_id", F.col("author").alias("other"), F.struct("slots", "author").alias("theirs"))
    shared = both_ways.join(mine, "author").join(theirs, ["link_id", "other"]).select(
        *_same_order("author", "other"), "link_id",
        F.least("mine", "theirs")["author"].alias("x"), F.greatest("mine", "theirs")["author"].alias("y"),
    )
    return shared.distinct()


def co_commenting_rings(comments: DataFrame, window: int = WINDOW_SECONDS, min_posts: int = MIN_POSTS) -> DataFrame:
    """Authors who repeatedly comment on the same posts within minutes, and their rings.

    Comparing everybody on a very busy post would take a row for each pair of its authors.
    But of the posts on which two partners meet, the least busy one cannot be among the
    ``min_posts`` - 1 busiest of either.  So authors are first compared outside these.  Those
    who meet there can only have missed each other on their few busiest posts, and these are
    looked at only if the two share enough posts at all.
    """
    known = comments.where(F.col("author").isNotNull() & ~F.col("author").isin(DELETED, BOT))
    slots = written(
        known.groupBy("link_id", "author", F.floor(F.col("created_utc") / window).alias("slot")).agg(
            F.min("created_utc").alias("first"), F.max("created_utc").alias("last")
        ),
        "comment-slots",
    )
    visits = written(slots.groupBy("link_id", "author").agg(F.count(F.lit(1)).alias("slots")), "visited-posts")
    total = visits.groupBy("author").agg(F.count(F.lit(1)).alias("commented_posts")).where(F.col("commented_posts") >= min_posts)
    busy = visits.groupBy("link_id").agg(F.count(F.lit(1)).alias("authors"))
    busiest = Window.partitionBy("author").orderBy(F.desc("authors"), "link_id")
    visits = written(
        visits.join(total, "author", "left_semi").join(busy, "link_id").select(
            "link_id", "author", "slots", F.row_number().over(busiest).alias("place")
        ),
        "ranked-posts",
    )
    quiet = slots.join(visits.where(F.col("place") >= min_posts), ["link_id", "author"], "left_semi")
    met = written(_meetings(quiet, window), "quiet-meetings")

    possible = written(met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("met")), "possible-partners")
    shared = written(_shared_busy_posts(possible, visits, min_posts), "shared-busy-posts")
    busy_posts = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    enough = possible.join(busy_posts, ["a", "b"], "left").where(F.col("met") + F.coalesce("shared", F.lit(0)) >= min_posts)
    enough = written(enough.select("a", "b"), "compared-authors")
    # Rows are made for the slots of the one who wrote less there.
    of_x = slots.select("link_id", F.col("author").alias("x"), "slot", F.col("first").alias("x_first"), F.col("last").alias("x_last"))
    of_y = slots.select("link_id", F.col("author").alias("y"), F.col("slot").alias("near"), "first", "last")
    fewer = shared.join(enough, ["a", "b"], "left_semi").join(of_x, ["x", "link_id"]).withColumn(
        "near", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    )
    apart = F.greatest(F.col("first") - F.col("x_last"), F.col("x_first") - F.col("last"))
    on_busy = fewer.join(of_y, ["y", "link_id", "near"]).where(apart <= window).select("a", "b", "link_id").distinct()
    met = written(met.join(enough, ["a", "b"], "left_semi").unionByName(on_busy), "meetings")

    partners = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts)
    met = met.join(partners, ["a", "b"], "left_semi")
    met = written(met.unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b"), "link_id")), "partner-meetings")
    rings = _connected(met.select("a", "b").distinct())
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_authors"))
    joint = met.groupBy(F.col("a").alias("author")).agg(
        F.count_distinct("b").alias("partners"), F.count_distinct("link_id").alias("joint_posts")
    )
    return joint.join(rings, "author").join(sizes, "ring").join(total, "author").select(
        "author", "ring", "ring_authors", "partners", "joint_posts", "commented_posts"
    )

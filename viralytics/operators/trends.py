"""How titles travel between communities, which words rise, and which authors return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import BOT, DELETED, bucketize, count_true, date_utc, mean_half_up, ratio_half_up, viral_flag
from ..functions.text import split_terms

EARLY_COMMENT_GROUPS = [(0, "0"), (1, "1"), (5, "2-5"), (20, "6-20"), (100, "21-100"), (None, "100+")]


def title_spread(clean: DataFrame, min_length: int = 10) -> DataFrame:
    """Titles found in several communities: where each started, when it reached the next
    community, and how well it did.  Case and white space of titles do not matter."""
    key = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    rows = clean.where(F.col("community").isNotNull() & F.col("title").isNotNull()).select(
        key.alias("title_key"), "community", "id", "created_utc", "score", F.coalesce(viral_flag(), F.lit(False)).alias("viral")
    ).where(F.length("title_key") > F.lit(min_length))
    start = F.struct("created_utc", "id", "community")
    starts = rows.groupBy("title_key", "community").agg(F.min(start).alias("start"), F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("title_key").orderBy("start"))
    first, second = F.col("place") == 1, F.col("place") == 2
    spread = (
        starts.withColumn("place", place)
        .groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("communities"),
            F.max(F.when(first, F.col("start"))).alias("first"),
            F.max(F.when(second, F.col("start.created_utc"))).alias("next"),
            F.max("score").alias("best_score"),
        )
        .where(F.col("communities") > 1)
    )
    posts = rows.groupBy("title_key", "id").agg(F.max("viral").alias("viral")).groupBy("title_key").agg(
        F.count(F.lit(1)).alias("posts"), count_true(F.col("viral")).alias("viral_posts")
    )
    return spread.join(posts, "title_key").select(
        "title_key", "communities", "posts", F.col("first.community").alias("first_community"),
        F.col("first.created_utc").alias("first_created_utc"), (F.col("next") - F.col("first.created_utc")).alias("seconds_to_next"),
        "viral_posts", "best_score",
    )


def trending_title_words(clean: DataFrame, stop_words: DataFrame, min_posts: int = 5, weeks: int = 4, top: int = 50) -> DataFrame:
    """Per week the ``top`` title words that grew most against the ``weeks`` weeks before.

    Weeks start on Monday, 00:00 UTC.  The first ``weeks`` weeks have too little before
    them and are left out, as are words in fewer than ``min_posts`` titles of the week.
    """
    docs = clean.where((F.length("title") > 5) & F.col("created_utc").isNotNull())
    week = F.trunc(date_utc("created_utc"), "week")
    first = docs.agg(F.min(week).alias("first_week"))
    counts = (
        docs.select(week.alias("week"), F.explode(F.array_distinct(split_terms("title"))).alias("term"))
        .groupBy("week", "term")
        .agg(F.count(F.lit(1)).alias("week_posts"))
        .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    )
    days = Window.partitionBy("term").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    prior = F.coalesce(F.sum("week_posts").over(days), F.lit(0))
    grown = (
        counts.withColumn("prior_posts", prior)
        .where(F.col("week_posts") >= F.lit(min_posts))
        .crossJoin(first)
        .where(F.datediff("week", "first_week") >= 7 * weeks)
        .withColumn("growth", (F.col("week_posts") + 1) / (F.col("prior_posts") / F.lit(weeks) + 1))
    )
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("growth"), F.desc("week_posts"), "term"))
    return grown.withColumn("rank", rank).where(F.col("rank") <= F.lit(top)).select(
        "week", "rank", "term", "week_posts", "prior_posts", "growth"
    )


def author_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per month in which authors first appear and each month since: how many are active.

    Authors are active where they post or comment; months without any activity count too.
    """
    day = date_utc("created_utc")
    seen = [
        rows.where(F.col("author").isNotNull() & ~F.col("author").isin(DELETED, BOT) & F.col("created_utc").isNotNull())
        .select("author", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
        for rows in (posts, comments)
    ]
    # An author has at most one entry for each month, however busy.
    months = seen[0].unionAll(seen[1]).groupBy("author").agg(F.collect_set("month").alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_authors"))
    )
    cohorts = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active_authors").alias("cohort_authors"))
    grid = cohorts.crossJoin(active.agg(F.max("month").alias("last"))).select(
        "cohort", "cohort_authors", F.explode(F.sequence("cohort", "last")).alias("month")
    )
    counted = grid.join(active, ["cohort", "month"], "left").withColumn("active_authors", F.coalesce("active_authors", F.lit(0)))
    return counted.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_authors", "active_authors",
        ratio_half_up("active_authors", "cohort_authors", 3, percent=True).alias("retention_pct"),
    )


def viral_rate_by_early_comments(clean: DataFrame, comments: DataFrame, window: int = 3600) -> DataFrame:
    """Viral share of posts by the number of comments in their first ``window`` seconds."""
    posts = clean.select("id", "created_utc", "score", "num_comments")
    starts = posts.select("id", F.concat(F.lit("t3_"), "id").alias("link_id"), F.col("created_utc").alias("start")).distinct()
    replies = comments.select("link_id", F.col("id").alias("comment_id"), F.col("created_utc").alias("at"))
    early = (
        replies.join(starts, "link_id")
        .where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + F.lit(window)))
        .groupBy("id", F.col("start").alias("created_utc"))
        .agg(F.count_distinct("comment_id").alias("early"))
    )
    group = bucketize(F.coalesce("early", F.lit(0)), EARLY_COMMENT_GROUPS)
    return (
        posts.join(early, ["id", "created_utc"], "left")
        .groupBy(group.alias("early_comments"))
        .agg(
            F.count(F.lit(1)).alias("total_posts"),
            count_true(viral_flag()).alias("viral_posts"),
            mean_half_up("num_comments", 2).alias("avg_comments"),
        )
        .select(
            "early_comments", "total_posts", "viral_posts",
            ratio_half_up("viral_posts", "total_posts", 3, percent=True).alias("viral_rate_pct"), "avg_comments",
        )
    )


def virality_by_tone(labelled: DataFrame, discussions: DataFrame) -> DataFrame:
    """Viral share of posts by title sentiment and by whether their comments agree.

    ``labelled`` has a ``sentiment_label`` per post, ``discussions`` an ``is_controversial``
    per ``post_id``.
    """
    split = F.col("is_controversial")
    kind = F.when(split == 1, "split").when(split == 0, "agreed").otherwise("unknown")
    return (
        labelled.join(discussions.select(F.col("post_id").alias("id"), "is_controversial"), "id", "left")
        .groupBy("sentiment_label", kind.alias("discussion"))
        .agg(
            F.count(F.lit(1)).alias("total_posts"),
            count_true(viral_flag()).alias("viral_posts"),
            mean_half_up("score", 2).alias("avg_score"),
        )
        .select(
            "sentiment_label", "discussion", "total_posts", "viral_posts",
            ratio_half_up("viral_posts", "total_posts", 3, percent=True).alias("viral_rate_pct"), "avg_score",
        )
    )

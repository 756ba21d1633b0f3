"""Remove boilerplate lines, judged site by site.

A line that comes back on many different pages of one site is a menu, a footer or a
notice.  The same line on a single page of another site is text and stays there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names

#: A line on more than this share of a site's pages is boilerplate ...
MAX_SHARE = 0.01
#: ... if it stands on at least this many of them; on small sites chance repeats weigh too much.
MIN_PAGES = 5
#: Pages are near copies if lines that their site repeats make up at least this share of their characters.
NEAR_COPY = 0.8


def _lines(text: Column) -> Column:
    """The lines of a text that hold a letter, without surrounding spaces.

    Brackets, rules and blank lines come back on every page of code or tables, and mean
    nothing away from their place.
    """
    return F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line.rlike(r"\p{L}"))


def _frequent_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """``site`` and ``line`` of each line on more than ``max_share`` of the site's different
    ``page`` values, and the smallest ``text`` among its pages.

    Lines that stand several times on most of their pages belong to the text, like the
    refrain of a song or the keywords of a program.
    """
    # The page itself is counted as one more line, numbered null, which gives the site's total.
    whole = F.array(F.struct(F.lit(None).cast("bigint").alias("line"), F.lit(0).alias("several")))
    marked = F.transform("lines", lambda line: F.struct(
        line.alias("line"), F.array_contains("repeated", line).cast("int").alias("several")
    ))
    lines = pages.select("site", "page", "text", F.explode(F.concat(whole, marked)).alias("l")).select("site", "page", "text", "l.*")
    on_pages = lines.groupBy("site", "page", "line").agg(F.max("several").alias("several"), F.min("text").alias("text"))
    counts = on_pages.groupBy("site", "line").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("several").alias("several"), F.min("text").alias("text")
    )
    counts = written(counts.where((F.col("pages") >= min_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.where(F.col("line").isNull()).select("site", F.col("pages").alias("total"))
    frequent = counts.where(F.col("line").isNotNull()).join(totals, "site").where(
        (F.col("pages") > F.col("total") * F.lit(max_share)) & (2 * F.col("several") <= F.col("pages"))
    )
    return frequent.select("site", "line", "text")


def _near_copies_as_one(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """Give near copies the same ``page``.

    Near copies consist almost wholly of lines that their site repeats.  They are known by
    the smallest hash among these lines: copies that each lack a few of the lines still
    have at most a few such hashes between them, however many copies there are.
    """
    known = frequent.groupBy("site").agg(F.collect_list("line").alias("frequent"))
    shared = F.array_intersect("lines", "frequent")
    length = F.aggregate(
        F.arrays_zip("lines", "lengths"),
        F.lit(0),
        lambda total, line: total + F.when(F.array_contains("shared", line["lines"]), line["lengths"]).otherwise(0),
    )
    whole = F.aggregate("lengths", F.lit(0), lambda total, n: total + n)
    near = (F.size("shared") > 1) & (length >= whole * F.lit(NEAR_COPY))
    return pages.join(known, "site", "left").withColumn("shared", shared).withColumn(
        "page", F.when(near, F.array_min("shared")).otherwise(F.col("page"))
    ).select(pages.columns)


def boilerplate_lines(
    pages: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """One row per site that repeats lines: ``site`` and its ``lines``, each the hash of a
    ``line`` and of the ``text`` that keeps it, null if none does.

    Pages of a site with the same text count once.  A line on many unrelated pages is
    boilerplate and stays nowhere.  A line that is frequent only because pages are near
    copies of each other stays on one of them, so that nothing unique to the site is lost,
    be it an article with many versions or a menu above very short pages.  Per site at
    most (mean lines per page) / ``max_share`` lines can pass, which bounds each array.
    """
    lines = _lines(F.col(text_col))
    ordered = F.array_sort(F.transform(lines, lambda line: F.xxhash64(line)))
    pages = pages.select(
        F.col(site_col).alias("site"),
        F.xxhash64(text_col).alias("page"),
        F.xxhash64(text_col).alias("text"),
        F.transform(F.array_distinct(lines), lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(F.array_distinct(lines), F.length).alias("lengths"),
        F.filter(ordered, lambda line, at: (at > 0) & (line == F.get(ordered, at - 1))).alias("repeated"),
    ).where(F.col("site").isNotNull() & (F.size("lines") > 0))
    frequent = written(_frequent_lines(pages, max_share, min_pages), "frequent-lines")
    boilerplate = _frequent_lines(_near_copies_as_one(pages, frequent), max_share, min_pages)
    found = frequent.unionByName(boilerplate.withColumn("text", F.lit(None).cast("bigint")))
    # Of the two entries of a line that is boilerplate, the one without a text holds.
    found = found.groupBy("site", "line").agg(F.when(F.count("text") == F.count(F.lit(1)), F.min("text")).alias("text"))
    return found.groupBy("site").agg(F.collect_list(F.struct("line", "text")).alias("lines"))


def drop_boilerplate(
    pages: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    dropped_col: str = "dropped_lines",
) -> DataFrame:
    """Every page without the boilerplate lines of its site, and how many lines went.

    No page is dropped, even if nothing is left of its text.  Of near copies one page keeps
    the lines that they share, see :func:`boilerplate_lines`.  Pages of no known site
    (null) and missing texts stay as they are, with 0 lines dropped.  Lines without a
    letter always stay, and the other lines keep their order and spacing.  An existing
    column ``dropped_col`` is replaced.
    """
    pages = pages.drop(dropped_col)
    site, known, gone = free_names(pages, "boilerplate_site", "boilerplate", "gone_lines")
    lines = written(boilerplate_lines(pages, site_col, text_col, max_share, min_pages), "boilerplate")
    found = pages.join(lines.select(F.col("site").alias(site), F.col("lines").alias(known)), F.col(site_col) == F.col(site), "left")
    # The site's long list is cut to the lines of this page before any line is looked up in it.
    own = F.array_intersect(F.transform(_lines(F.col(text_col)), lambda line: F.xxhash64(line)), F.col(known)["line"])
    kept_here = F.transform(F.filter(known, lambda line: line["text"] == F.xxhash64(text_col)), lambda line: line["line"])
    found = found.withColumn(gone, own).withColumn(gone, F.when(F.size(gone) > 0, F.array_except(gone, kept_here)))
    split = F.split(text_col, "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(gone, F.xxhash64(F.trim(line))))
    touched = F.size(gone) > 0
    return (
        found.withColumn(dropped_col, F.when(touched, F.size(split) - F.size(kept)).otherwise(0))
        .withColumn(text_col, F.when(touched, F.array_join(kept, "\n")).otherwise(F.col(text_col)))
        .drop(site, known, gone)
    )

"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETED = "[deleted]"
REMOVED = "[removed]"
BOT = "AutoModerator"

# Default viral bar of the reports: a post is viral with this many points or comments.
VIRAL_SCORE = 1000
VIRAL_COMMENTS = 100


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean_post(extra_bots: Sequence[str] = ()) -> Column:
    """Ordinary post: not a deleted author, not stickied/locked/quarantined, not distinguished.

    Plain SQL comparisons, so a NULL author or NULL flag makes the predicate
    NULL and ``where`` drops the row.
    """
    cond = (
        (F.col("author") != F.lit(DELETED))
        & ~F.col("stickied")
        & ~F.col("locked")
        & ~F.col("quarantine")
        & F.col("distinguished").isNull()
    )
    for bot in extra_bots:
        cond = cond & (F.col("author") != F.lit(bot))
    return cond


def viral_flag(score: str | Column = "score", comments: str | Column = "num_comments",
               min_score: int = VIRAL_SCORE, min_comments: int = VIRAL_COMMENTS) -> Column:
    """``score >= S OR comments >= C`` with SQL three-valued logic (may be NULL)."""
    return (col(score) >= F.lit(min_score)) | (col(comments) >= F.lit(min_comments))


def viral_relative(score: str | Column, median: str | Column, multiplier: int = 10, floor: int = 1) -> Column:
    """``score >= multiplier * max(median, floor)``; a NULL median counts as ``floor``."""
    bar = F.lit(multiplier) * F.greatest(F.coalesce(col(median), F.lit(floor)), F.lit(floor))
    return col(score) >= bar


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL and false do not count); 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_half_up(num: str | Column, den: str | Column, digits: int, percent: bool = False) -> Column:
    """Exact ``round(num/den [*100], digits)`` with half-up (away from zero) rounding.

    ``num`` and ``den`` are integral; the rounding happens in 64-bit integers
    (``q = (2|num|*10^d + den) div 2den``), so the result is the decimal value
    rounded once, with no binary floating point error.  NULL when ``den`` is 0
    or NULL.
    """
    n = col(num).cast("bigint")
    d = col(den).cast("bigint")
    scale = 10 ** (digits + (2 if percent else 0))
    q = _div(F.lit(2) * F.abs(n) * F.lit(scale) + d, F.lit(2) * d)
    signed = F.when(n < 0, -q).otherwise(q)
    out = signed.cast("double") / F.lit(float(10 ** digits))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(out)


def mean_half_up(c: str | Column, digits: int) -> Column:
    """Aggregate: mean of the non-NULL integral values, rounded half-up exactly."""
    return ratio_half_up(F.sum(col(c)), F.count(col(c)), digits)


def date_utc(epoch: str | Column = "created_utc") -> Column:
    """UTC calendar day of epoch seconds, counted in whole days, so no session time zone matters."""
    return F.date_from_unix_date(F.floor(col(epoch) / 86400).cast("int"))


def hour_utc(epoch: str | Column = "created_utc") -> Column:
    """UTC hour 0..23 of epoch seconds."""
    return F.pmod(F.floor(col(epoch) / 3600), F.lit(24)).cast("int")


def dayofweek_utc(epoch: str | Column = "created_utc") -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(date_utc(epoch)).cast("int")


def month_utc(epoch: str | Column = "created_utc") -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(date_utc(epoch), "month")


def day_name(dow: str | Column) -> Column:
    """English weekday name of a 1 = Sunday .. 7 = Saturday number."""
    # Weekday names in the order of Spark's dayofweek numbering (1 = Sunday).
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    return F.element_at(F.array(*[F.lit(n) for n in names]), col(dow).cast("int"))


def post_id(link: str | Column = "link_id") -> Column:
    """Post id of a comment: ``link_id`` without a leading, case-sensitive ``t3_``."""
    return F.regexp_replace(col(link), r"^t3_", "")


def md5_bucket(key: str | Column, modulus: int) -> Column:
    """First 8 hex digits of MD5(utf-8 bytes of key) as an unsigned int, mod ``modulus``.

    Depends only on the key, so a sample or split is the same on any cluster
    layout and every row of the same key falls on the same side.
    """
    return F.pmod(F.conv(F.substring(F.md5(col(key)), 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def bucketize(c: str | Column, bounds: Sequence[tuple[int | None, str]]) -> Column:
    """Ordered CASE: first ``(upper, label)`` with ``c <= upper`` wins; ``None`` = no upper bound."""
    expr = None
    for upper, label in bounds:
        cond = F.lit(True) if upper is None else (col(c) <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def length_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.length(col(c)), F.lit(0))


def flag_double(c: str | Column) -> Column:
    """Boolean as 1.0 / 0.0, NULL as 0.0."""
    return F.coalesce(col(c).cast("double"), F.lit(0.0))

"""Audit how the word use of each source differs from its language and from other sources.

Copies are collapsed first: identical texts of a language become one text with the number
of rows that each source has of it.  Every text is then cut into terms once, and its counts
are weighted by those numbers.  Two sources are compared by the terms that both of them
use; terms that only one of them or neither uses enter through sums made once per source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .columns import text_batches

#: A term of a language counts if at least this many of its documents hold it.
MIN_DOCS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this fraction.
SCALE = 1_000_000_000
#: Different (source, term) pairs that a task gathers before it hands them on.
GATHERED = 500_000

# Terms are runs of ASCII letters and of anything beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTED = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64()),
])


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; none for a missing text."""
    return text.translate(_FOLD).split() if text else []


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts and document frequencies of weighted texts, added up within the task."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        flat = [
            (lang, source, term.decode("utf-8", "replace"), n, docs[term])
            for (lang, source), (words, docs) in found.items()
            for term, n in words.items()
        ]
        found.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*flat), _COUNTED)], schema=_COUNTED
        )

    size = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, text, copies in zip(batch.column("lang").to_pylist(), texts, batch.column("copies").to_pylist()):
            terms = terms_of(text.as_py())
            different = set(terms)
            for copy in copies:
                words, docs = found.setdefault((lang, copy["source"]), (Counter(), Counter()))
                before = len(words)
                if copy["times"] == 1:
                    words.update(terms)
                    docs.update(different)
                else:
                    for term, n in Counter(terms).items():
                        words[term] += n * copy["times"]
                        docs[term] += copy["times"]
                size += len(words) - before
            if size > GATHERED:
                yield rows()
                size = 0
    if size:
        yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` and the ``docs`` that hold it, per ``lang`` and
    ``source``, from rows with ``lang``, ``source`` and ``text`` that are never null."""
    keyed = docs.withColumn("key", F.unhex(F.md5("text")))
    copies = (
        keyed.groupBy("lang", "key", "source")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("lang", "key")
        .agg(F.collect_list(F.struct("source", "times")).alias("copies"))
    )
    texts = keyed.groupBy("lang", "key").agg(F.first("text").alias("text"))
    collapsed = texts.join(copies, ["lang", "key"]).select("lang", "text", "copies")
    counted = collapsed.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in units of 1 / ``SCALE``, never 0.  Decimals keep it exact."""
    return F.expr(f"1 + ({SCALE} * cast({count} + 1 as decimal(28, 0))) div cast({total} + {terms} as decimal(20, 0))")


def _distance(p: Column | str, q: Column | str) -> Column:
    """Whole part of (p - q)^2 / q."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Rank what sets each source of a language apart: ``lang, source, part, item, value, rank``.

    Part ``term`` lists the terms that the source uses more than its language does, up to
    ``top_terms``; part ``pair`` lists every other source of the language.  ``value`` is the
    squared difference of smoothed term shares relative to the share compared with, for
    pairs summed over all terms of the language.  Equal values rank by item.

    A missing language, source or text counts as an empty one.  A source without terms is
    compared all the same; with no term in the whole language every pair has value 0.  An
    empty table gives no rows, repeated rows count each, and further columns are ignored.
    """
    docs = docs.select(*[
        F.coalesce(F.col(old), F.lit("")).alias(new)
        for old, new in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
    ])
    with text_batches(docs.sparkSession):
        counts = written(term_counts(docs), "term-counts")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    known = written(known.where(F.col("docs") >= min_docs).drop("docs"), "audited-terms")
    langs = known.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.drop("docs").join(known, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    # p0 is the share of a term that the source never uses.
    groups = written(
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "used", "terms", "lang_total"])
        .withColumn("p0", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1)),
        "audited-sources",
    )
    shares = written(
        used.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "p0",
            _share("n", "total", "terms").alias("p"),
            _share("lang_n", "lang_total", "terms").alias("lang_p"),
        ),
        "term-shares",
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_terms = (
        shares.where(F.col("p") > F.col("lang_p"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                _distance("p", "lang_p").alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )
    ranked_pairs = (
        _compare_sources(groups, shares)
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
        .withColumn("rank", F.row_number().over(by_value))
    )
    return ranked_terms.select(columns).unionByName(ranked_pairs.select(columns))


def _compare_sources(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``value`` of each ``lang``, ``source`` and ``other`` source, summed over all terms.

    With p0 and q0 the shares of unused terms, the sum over all terms is that of
    d(p0, q0), plus d(p, q0) - d(p0, q0) over the terms of the one source, plus
    d(p0, q) - d(p0, q0) over those of the other, plus what is left for common terms.
    """
    pairs = groups.select("lang", "source", "p0", "terms").join(
        groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0")), "lang"
    ).where(F.col("source") != F.col("other"))
    # Many terms of a source have the same share, so each different share is compared once.
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    unused = _distance("p0", "q0")
    of_source = pairs.join(levels, ["lang", "source"]).select(
        "lang", "source", "other", (F.col("times") * (_distance("p", "q0") - unused)).alias("value")
    )
    of_other = pairs.join(levels.withColumnRenamed("source", "other"), ["lang", "other"]).select(
        "lang", "source", "other", (F.col("times") * (_distance("p0", "p") - unused)).alias("value")
    )
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("users"))
    common = (
        users.where(F.size("users") > 1)
        .select("lang", "users", F.explode("users").alias("a"))
        .select("lang", "a", F.explode("users").alias("b"))
        .where(F.col("a.source") != F.col("b.source"))
        .select(
            "lang", F.col("a.source").alias("source"), F.col("b.source").alias("other"),
            (_distance("a.p", "b.p") - _distance("a.p", "b.p0") - _distance("a.p0", "b.p")
             + _distance("a.p0", "b.p0")).alias("value"),
        )
    )
    base = pairs.select("lang", "source", "other", (F.col("terms") * unused).alias("value"))
    parts = base.unionByName(of_source).unionByName(of_other).unionByName(common)
    return parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))

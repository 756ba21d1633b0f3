"""Mix sources of documents to target weights.

Sources share a word budget by weight.  No source may be repeated more often than
``max_epochs`` times, so sources that would exceed this are clamped, and what they
leave is shared again by weight until nothing exceeds its limit (water-filling).
A source's target is then met by whole repetitions of all its documents and one
seeded fractional repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .columns import free_names

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source, by hash of the document id; the fractional repetition takes whole
#: slices and a share of the words of one more.
SLICES = 1024


def share_budget(sources: DataFrame, budget_share: float, max_epochs: float) -> float:
    """The word level per unit of weight at which the sources use up the budget.

    ``sources`` has one row per source, with ``source_size`` and ``weight``.  A source
    gets the smaller of level times weight and its limit.  Each round is one small
    aggregate: it finds who exceeds the limit at the present level, and the next level
    spreads the rest of the budget over the others.
    """
    limit = F.col("source_size") * max_epochs
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        free = F.col("weight") * F.lit(level) < limit
        clamped, weight = sources.agg(
            F.sum(F.when(free, 0.0).otherwise(limit)), F.sum(F.when(free, F.col("weight")).otherwise(0.0))
        ).first()
        if not weight:
            return level
        higher = (words * budget_share - clamped) / weight
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    whole_documents: bool = False,
) -> DataFrame:
    """Add ``mix`` to every document: its ``size`` in words, the ``source_size`` and
    ``target`` of its source, and the words ``taken`` from it, repeats counted.

    ``weights`` has one row per source (``source``, ``weight``); null is a source like any
    other, and a source without a weight gets nothing.  ``budget_share`` is the size of the
    mix against all documents.  ``taken`` never exceeds ``max_epochs`` times the size, and
    runs with one ``seed`` agree.  A missing or empty text has size 0.  An existing
    column named ``mix`` is replaced.

    A target seldom ends between two documents.  By default the documents in the slice where
    it ends are taken in part.  With ``whole_documents`` each of them is taken or left as a
    whole, by further bits of its hash, and the target is met approximately.

    Only one row per source and slice is ever gathered, whatever a source's share of the
    documents; the sources' plan is joined back without moving documents where it is small.
    """
    size, slice_, source, plan = free_names(docs, "size", "slice", "mix_source", "plan")
    place = F.xxhash64(F.lit(seed), id_col)
    measured = docs.drop("mix").withColumns(
        {
            size: F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint"),
            slice_: F.pmod(place, F.lit(SLICES)),
        }
    )
    slices = written(
        measured.groupBy(F.col(source_col).alias("source"), F.col(slice_).alias("slice")).agg(
            F.sum(size).alias("words")
        ),
        "mix-slices",
    )
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = written(
        slices.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        "mix-sources",
    )
    level = share_budget(sources, budget_share, max_epochs)
    target = F.least(F.col("weight") * level, F.col("source_size") * F.lit(max_epochs))
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    targets = sources.withColumn("target", target).withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    # At most SLICES rows per source enter this window.
    upto = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumnRenamed("source", "of").withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    cut = (F.col("before") <= F.col("rest")) & (F.col("words") > 0)
    plans = written(
        targets.join(before, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.max(F.when(cut, F.struct("slice", ((F.col("rest") - F.col("before")) / F.col("words")).alias("share")))).alias("cut"))
        .select(F.col("source").alias(source), F.struct("source_size", "target", "whole", "cut").alias(plan)),
        "mix-plan",
    )
    share = F.least(F.lit(1.0), f"{plan}.cut.share")
    if whole_documents:
        within = F.pmod(F.floor(place / SLICES), F.lit(1_000_000)) / 1_000_000
        share = F.when(within < share, 1.0).otherwise(0.0)
    partly = F.when(F.col(slice_) < F.col(f"{plan}.cut.slice"), F.col(size)).when(
        F.col(slice_) == F.col(f"{plan}.cut.slice"), F.round(F.col(size) * share)
    )
    taken = F.col(f"{plan}.whole") * F.col(size) + F.coalesce(partly, F.lit(0))
    joined = measured.join(plans, F.col(source_col).eqNullSafe(F.col(source)), "left")
    return joined.withColumn(
        "mix",
        F.struct(
            F.col(size).alias("size"),
            F.col(f"{plan}.source_size").alias("source_size"),
            F.col(f"{plan}.target").alias("target"),
            taken.cast("bigint").alias("taken"),
        ),
    ).drop(size, slice_, source, plan)


def repeated_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: each document as often as it was taken, numbered from 1 in
    ``repetition``.  A last repetition that is taken in part keeps the first words of the
    text with their spacing.  Documents without words cannot be repeated and go."""
    size, taken = F.col("mix.size"), F.col("mix.taken")
    left = taken - (F.col("repetition") - 1) * size
    words = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return (
        mixed.where(taken > 0)
        .withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(taken / size))))
        .withColumn(
            text_col,
            F.when(left >= size, F.col(text_col)).otherwise(F.array_join(F.slice(words, 1, left.cast("int")), "")),
        )
    )


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weights for the sources of ``docs``: the ``cycle`` repeated over the sources in code
    point order, null last.  One row per source is ranked, not one per document."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", F.element_at(values, (place % len(cycle) + 1).cast("int")).alias("weight"))

"""What posts are about: topics learned from their titles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ratio_half_up
from ..functions.text import split_terms
from ..operators.vocabulary import title_vocabulary
from ..session import written
from .modeling import fit_partitions

TOPICS = 20
#: Passes over all titles.
PASSES = 10
#: A title's topics are settled when their weights change by less than this on average.
SETTLED = 1e-3
#: Terms of titles whose topics are found together.
TOGETHER = 50_000


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp of the logarithmic derivative of the gamma function, for positive numbers."""
    # Three steps up, then the asymptotic series.
    low, x = 1 / x + 1 / (x + 1) + 1 / (x + 2), x + 3
    square = 1 / (x * x)
    return x * np.exp(-0.5 / x - square * (1 / 12 - square * (1 / 120 - square / 252)) - low)


def _term_shares(weights: np.ndarray) -> np.ndarray:
    """The expected share of each term in each topic, given the terms' weights."""
    return (exp_digamma(weights) / exp_digamma(weights.sum(axis=1, keepdims=True))).astype(np.float32)


def titles_topics(titles: pa.ListArray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """How much each topic weighs in titles, given as lists of term numbers.

    ``words`` has a row per topic with the shares of all terms.  Titles of equal length come
    together: their rows, weights (topic, title), terms (place, title) and the shares of the
    topics in these (topic, place, title).
    """
    starts, flat = titles.offsets.to_numpy() - titles.offsets[0].as_py(), titles.flatten().to_numpy()
    sizes = np.diff(starts)
    topics = len(words)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for rows in np.array_split(alike, 1 + len(alike) * size // TOGETHER):
            terms = flat[starts[rows] + np.arange(size)[:, None]]
            shares = words[:, terms]
            weights = np.ones((topics, len(rows)), dtype=np.float32)
            left, mine, now = np.arange(len(rows)), shares, weights
            while len(left):
                topic = exp_digamma(now)
                found = np.einsum("ktn,kn->tn", mine, topic)
                after = 1 / topics + topic * np.einsum("ktn,tn->kn", mine, 1 / found)
                moving = np.abs(after - now).mean(axis=0) > SETTLED
                now = after
                if moving.sum() < 0.8 * len(left):  # settled titles need no more rounds
                    weights[:, left] = now
                    left, mine, now = left[moving], mine[:, :, moving], now[:, moving]
            shares = shares * exp_digamma(weights)[:, None]
            yield rows, weights, terms, shares / shares.sum(axis=0)


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(each.as_py()) for each in table["counts"])
    return pa.table({"topic": table["topic"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _learned(titles: DataFrame, n_terms: int, topics: int) -> np.ndarray:
    """The weight of each term in each topic, by latent Dirichlet allocation.

    Each pass finds the topics of all titles anew and moves the weights towards the counts
    of terms per topic, less in later passes.
    """
    context = titles.sparkSession.sparkContext
    weights = np.random.default_rng(11).gamma(100, 1 / 100, (topics, n_terms))
    for number in range(PASSES):
        shared = context.broadcast(_term_shares(weights))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((topics, n_terms))
            for batch in batches:
                for _, _, terms, shares in titles_topics(batch.column("terms"), shared.value):
                    for topic in range(topics):
                        counts[topic] += np.bincount(terms.ravel(), shares[topic].ravel(), n_terms)
            packed = pa.array([each.tobytes() for each in counts], pa.binary())
            yield pa.RecordBatch.from_pydict({"topic": np.arange(topics), "counts": packed})

        found = titles.select("terms").mapInArrow(counted, "topic bigint, counts binary")
        found = found.groupBy("topic").applyInArrow(_summed, "topic bigint, counts binary").collect()
        counts = np.stack([np.frombuffer(row["counts"]) for row in sorted(found, key=lambda row: row["topic"])])
        step = (2 + number) ** -0.51
        weights = (1 - step) * weights + step * (counts + 1 / topics)
    return weights


def title_topics(docs: DataFrame, stop_words: DataFrame, topics: int = TOPICS, words: int = 10) -> DataFrame:
    """Posts, viral posts and heaviest words of each of ``topics`` topics of title ``docs``.

    Topics come from latent Dirichlet allocation over the title vocabulary.  Titles are
    short, so each is expected to be about few topics, and counts for the one that weighs
    most in it.  Titles without a word of the vocabulary are left out.
    """
    spark = docs.sparkSession
    columns = "topic int, words array<string>"
    # The vocabulary has a fixed largest size.
    terms = [row["term"] for row in title_vocabulary(docs, stop_words).orderBy(F.desc("term_count"), "term").collect()]
    if not terms:
        empty = spark.createDataFrame([(topic, []) for topic in range(topics)], columns)
        zero = F.lit(0).cast("bigint")
        return empty.select("topic", zero.alias("posts"), zero.alias("viral_posts"), F.lit(None).cast("double").alias("viral_rate_pct"), "words")
    numbers = spark.sparkContext.broadcast({term: number for number, term in enumerate(terms)})

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[numbers.value[t] for t in title if t in numbers.value] for title in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_pydict({"group": batch.column("group"), "terms": pa.array(found, pa.list_(pa.int32()))})

    texts = docs.where(F.col("title").isNotNull()).select("group", split_terms("title").alias("terms"))
    titles = written(texts.mapInArrow(numbered, "group string, terms array<int>").where(F.size("terms") > 0), "title-terms")
    titles = titles.repartition(fit_partitions(titles.count(), spark.sparkContext.defaultParallelism)).persist()
    weights = _learned(titles, len(terms), topics)
    shared = spark.sparkContext.broadcast(_term_shares(weights))

    def heaviest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found, _, _ in titles_topics(batch.column("terms"), shared.value):
                groups = batch.column("group").take(pa.array(rows))
                yield pa.RecordBatch.from_pydict({"group": groups, "topic": found.argmax(axis=0).astype(np.int32)})

    per_topic = written(
        titles.mapInArrow(heaviest, "group string, topic int")
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("group") == "viral").alias("viral_posts")),
        "topic-posts",
    )
    titles.unpersist()
    named = [(topic, [terms[i] for i in np.argsort(-each, kind="stable")[:words]]) for topic, each in enumerate(weights)]
    return (
        spark.createDataFrame(named, columns)
        .join(per_topic, "topic", "left")
        .na.fill(0, ["posts", "viral_posts"])
        .select("topic", "posts", "viral_posts", ratio_half_up("viral_posts", "posts", 3, percent=True).alias("viral_rate_pct"), "words")
    )

"""Suggest communities to authors, learned from where all authors are active."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.features import community_index
from ..session import written

SUGGESTIONS = 10
FACTORS = 32
PASSES = 8
#: How much more an activity counts than its absence, and the pull of all factors to zero.
ALPHA = 20.0
REGULARISATION = 0.05
#: Communities whose sums a task holds, and those whose factors one group finds.
HELD = 20_000
GROUP = 100
#: Numbers in the largest arrays of a task.
CELLS = 2_000_000

_UPPER = np.triu_indices(FACTORS + 1)


def _places(active: DataFrame) -> DataFrame:
    """Communities with dense numbers by falling number of authors."""
    places = community_index(active.select("author", "community").distinct()).where(F.col("community").isNotNull())
    return written(places.select("community", F.col("index").alias("community_no")), "communities")


def _activity(active: DataFrame, places: DataFrame) -> DataFrame:
    """Each author with the numbers of the communities they are active in, ``known``."""
    tasks = active.sparkSession.sparkContext.defaultParallelism
    pairs = active.select("author", "community").join(places, "community").repartition(tasks, "author")
    return written(pairs.groupBy("author").agg(F.sort_array(F.collect_set("community_no")).alias("known")), "activity")


def _known(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """How many communities each author knows, and all these one after the other."""
    known = batch.column("known")
    return np.diff(known.offsets.to_numpy()), known.flatten().to_numpy()


def author_factors(sizes: np.ndarray, known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The factors of authors that fit best to those of all communities, ``places``."""
    found = np.empty((len(sizes), FACTORS))
    starts = np.cumsum(sizes) - sizes
    everywhere = places.T @ places
    for n in np.unique(sizes):
        rows = np.flatnonzero(sizes == n)
        base = everywhere + REGULARISATION * n * np.eye(FACTORS)
        for some in np.array_split(rows, 1 + len(rows) * n * FACTORS // CELLS):
            mine = places[known[starts[some][:, None] + np.arange(n)]]
            if n < FACTORS:  # the same solution from a system with a row per community
                near = mine @ np.linalg.inv(base)
                system = np.eye(n) + ALPHA * near @ mine.transpose(0, 2, 1)
                found[some] = (near * np.linalg.solve(system, np.ones((len(some), n, 1)))).sum(axis=1)
            else:
                system = base + ALPHA * mine.transpose(0, 2, 1) @ mine
                found[some] = np.linalg.solve(system, mine.sum(axis=1)[:, :, None])[:, :, 0]
    return (1 + ALPHA) * found


def _packed(group: np.ndarray, place: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    packed = [each.tobytes() for each in sums[:, *_UPPER].astype(np.float32)]
    return pa.RecordBatch.from_pydict({"group": group, "place": place, "sums": pa.array(packed, pa.binary())})


def sums_of_communities(authors: DataFrame, places: np.ndarray) -> DataFrame:
    """What the factors of communities follow from: the products of each two factors of an
    author, summed over all authors of a community (``place``) and over all authors (-1).

    Each task gives one row per community, however many authors it has.
    """
    shared = authors.sparkSession.sparkContext.broadcast(places)
    groups = len(places) // GROUP + 1

    def held(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        place = np.array(list(totals), dtype=np.int64)
        return _packed(place % groups, place, np.stack(list(totals.values())))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everyone, totals = np.zeros((FACTORS + 1, FACTORS + 1)), {}
        for batch in batches:
            sizes, known = _known(batch)
            # With a one added, the products sum up factors and authors too.
            factors = np.column_stack([author_factors(sizes, known, shared.value), np.ones(len(sizes))])
            everyone += factors.T @ factors
            order = np.argsort(known, kind="stable")
            found, first = np.unique(known[order], return_index=True)
            members = np.split(np.repeat(np.arange(len(sizes)), sizes)[order], first[1:])
            for place, some in zip(found.tolist(), members):
                mine = factors[some]
                totals[place] = totals.get(place, 0) + mine.T @ mine
            if len(totals) > HELD:
                yield held(totals)
                totals = {}
        if totals:
            yield held(totals)
        # Every group of communities needs the sum over all authors.
        yield _packed(np.arange(groups), np.full(groups, -1), np.broadcast_to(everyone, (groups, *everyone.shape)))

    return authors.select("known").mapInArrow(sums, "group bigint, place bigint, sums binary")


def _community_factors(table: pa.Table) -> pa.Table:
    """The factors of a group of communities that fit best to those of all authors."""
    place, row = np.unique(table["place"].to_numpy(), return_inverse=True)
    packed = np.zeros((len(place), len(_UPPER[0])))
    np.add.at(packed, row, np.frombuffer(b"".join(table["sums"].to_pylist()), np.float32).reshape(len(row), -1))
    total = np.zeros((len(place), FACTORS + 1, FACTORS + 1))
    total[:, *_UPPER] = packed
    total[:, *_UPPER[::-1]] = packed
    everyone, mine = total[0, :-1, :-1], total[1:]
    system = everyone + ALPHA * mine[:, :-1, :-1] + REGULARISATION * mine[:, -1:, -1:] * np.eye(FACTORS)
    factors = np.linalg.solve(system, (1 + ALPHA) * mine[:, :-1, -1:])[:, :, 0]
    return pa.table({"place": place[1:], "factors": pa.array(list(factors), pa.list_(pa.float64()))})


def _fit(authors: DataFrame, n_places: int) -> np.ndarray:
    """Factors of all communities by implicit matrix factorisation with alternating least squares.

    Authors stay where they are: tasks find their factors anew in each pass.
    """
    places = np.random.default_rng(17).standard_normal((n_places, FACTORS))
    places /= np.linalg.norm(places, axis=1, keepdims=True)
    for _ in range(PASSES):
        groups = sums_of_communities(authors, places).groupBy("group")
        found = groups.applyInArrow(_community_factors, "place bigint, factors array<double>").toArrow()
        places = np.empty_like(places)
        places[found["place"].to_numpy()] = found["factors"].combine_chunks().flatten().to_numpy().reshape(-1, FACTORS)
    return places


def _suggest(authors: DataFrame, factors: np.ndarray, count: int) -> DataFrame:
    """The rows of ``authors`` with ``rank``, ``community_no`` and ``score`` of the ``count``
    likeliest new communities instead of ``known``."""
    shared = authors.sparkSession.sparkContext.broadcast(factors)
    kept = [name for name in authors.columns if name != "known"]

    def suggested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        wanted = min(count, len(places))
        for whole in batches:
            step = max(1, CELLS // max(1, len(places)))
            for batch in (whole.slice(start, step) for start in range(0, len(whole), step)):
                sizes, known = _known(batch)
                scores = author_factors(sizes, known, places) @ places.T
                scores[np.repeat(np.arange(len(sizes)), sizes), known] = -np.inf
                best = np.argpartition(-scores, wanted - 1, axis=1)[:, :wanted]
                score = np.take_along_axis(scores, best, axis=1)
                order = np.lexsort((best, -score), axis=1)
                best, score = (np.take_along_axis(each, order, axis=1) for each in (best, score))
                row, rank = np.nonzero(score > -np.inf)
                columns = {name: batch.column(name).take(pa.array(row)) for name in kept}
                found = {"rank": (rank + 1).astype(np.int32), "community_no": best[row, rank].astype(np.int32), "score": score[row, rank]}
                yield pa.RecordBatch.from_pydict(columns | found)

    fields = [f"`{name}` {authors.schema[name].dataType.simpleString()}" for name in kept]
    return authors.select(*kept, "known").mapInArrow(suggested, ", ".join([*fields, "rank int, community_no int, score double"]))


def recommend_communities(active: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """For every author of ``active`` (``author``, ``community``) the ``count`` communities
    they are likeliest to join next, by implicit matrix factorisation."""
    places = _places(active)
    authors = _activity(active, places)
    return _suggest(authors, _fit(authors, places.count()), count).join(places, "community_no").select(
        "author", "rank", "community", "score"
    )


def suggestions_come_true(active: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """How often suggestions learned without the latest ``month`` of ``active`` come true in it.

    Looks at known authors who turned to a new community in that month: for what share of
    them it was among ``count`` suggestions, and among the ``count`` most popular
    communities that were new to them.
    """
    latest = active.agg(F.max("month").alias("latest"))  # one row
    dated = active.crossJoin(F.broadcast(latest))
    before = dated.where(F.col("month") < F.col("latest"))
    places = _places(before)
    authors = _activity(before, places)
    now = dated.where(F.col("month") == F.col("latest")).join(places, "community")
    now = now.groupBy("author").agg(F.collect_set("community_no").alias("now"))
    joined = authors.join(now, "author").select("author", "known", F.array_except("now", "known").alias("new"))
    joined = written(joined.where(F.size("new") > 0), "newly-joined")
    # Communities are numbered by falling popularity; those the author knows don't take a place.
    popular = joined.select(
        F.exists("new", lambda c: c - F.size(F.filter("known", lambda k: k < c)) < count).alias("hit")
    )
    suggested = _suggest(joined, _fit(authors, places.count()), count)
    hits = suggested.where(F.array_contains("new", F.col("community_no"))).select("author").distinct()
    learned = joined.join(hits.withColumn("hit", F.lit(True)), "author", "left").select(F.coalesce("hit", F.lit(False)).alias("hit"))

    def share(hits: DataFrame, method: str) -> DataFrame:
        return hits.agg(F.count(F.lit(1)).alias("authors"), F.count_if("hit").alias("came_true")).select(
            F.lit(method).alias("suggestions"), "authors", "came_true",
            F.try_divide("came_true", "authors").alias("share"),
        )

    return share(learned, "learned").unionByName(share(popular, "most popular"))

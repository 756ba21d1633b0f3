"""Exact search for the largest inner products.

Vectors are sorted by descending length and searched block by block.  Once a query
has enough hits, its weakest one is a bar.  The Cauchy-Schwarz inequality tells which
vectors cannot reach it: first by length alone, then from a partial sum over the
leading directions of a singular value decomposition plus the product of what both
vectors have left.  Only the remaining pairs are computed in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path, written

#: Queries searched at once; a larger set goes block by block.
QUERY_BLOCK = 8192
#: Longest vectors, from which each query gets its first bar.
HEAD_ROWS = 2048
#: Vectors on which the rotation is fitted; it only affects speed.
ROTATION_ROWS = 4096
#: Share of the squared lengths that the leading directions hold.
LEADING_SHARE = 0.8

_CHUNK = 2048
_PAIRS = 65536


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id``, the ``vector`` with components floor(scale * x), and its squared length ``norm``.
    Rows without an id, and vectors that are missing or hold a missing or non-finite
    component, are left out."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vector = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    rows = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).withColumn("norm", square)


def as_matrix(vectors, width: int) -> np.ndarray:
    """Integer matrix of vectors, the shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


class TopProducts:
    """The best hits so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rotation = rotation
        self.leading, self.left, self.length = self._parts(queries)
        self.bar = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0), dtype=np.int64)  # query row, vector id, score

    def _parts(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leading coordinates, length of the rest, and whole length."""
        x = x.astype(np.float64)
        leading = x @ self.rotation
        square = (x**2).sum(axis=1)
        return leading, np.sqrt(np.maximum(0, square - (leading**2).sum(axis=1))), np.sqrt(square)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search vectors, best in descending order of length."""
        for at in range(0, len(ids), _CHUNK):
            self._add_chunk(ids[at : at + _CHUNK], vectors[at : at + _CHUNK])

    def _add_chunk(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        leading, left, length = self._parts(vectors)
        # Bounds are floating-point sums; the margin is far above their error.
        margin = 1e-9 * self.length * length.max(initial=0) + 1e-6
        rows = np.flatnonzero(self.length * length.max(initial=0) + margin >= self.bar)
        bound = self.leading[rows] @ leading.T + np.outer(self.left[rows], left) + margin[rows, None]
        near = (bound >= self.bar[rows, None]) & (self.ids[rows, None] != ids)
        query, vector = np.nonzero(near)
        query = rows[query]
        fresh = [self.found]
        for at in range(0, len(query), _PAIRS):
            q, v = query[at : at + _PAIRS], vector[at : at + _PAIRS]
            score = np.einsum("ij,ij->i", self.queries[q], vectors[v])
            good = score >= self.bar[q]
            fresh.append(np.stack([q[good], ids[v][good], score[good]]))
        if len(fresh) > 1:
            self._keep_best(np.concatenate(fresh, axis=1))

    def _keep_best(self, found: np.ndarray) -> None:
        # A vector id that occurs in several rows counts once, with its best score.
        found = found[:, np.lexsort((-found[2], found[1], found[0]))]
        new = np.ones(found.shape[1], dtype=bool)
        new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        found = found[:, new]
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        last = rank == self.k - 1
        self.bar[found[0][last]] = np.maximum(self.bar[found[0][last]], found[2][last])
        self.found = found[:, rank < self.k]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` largest inner products of every row of ``queries`` with all ``vectors``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    id, and all hits where there are fewer than ``k``.  Components are compared as
    floor(``scale`` * x); scores must fit in 64 bits.  A vector with the query's own id is
    no hit.  If an id occurs in several rows, the best score of its rows counts.  Missing
    vectors, and such with missing or non-finite components, take no part; of vectors of
    different widths the shorter counts as filled up with zeros.

    Vectors are sorted into ranges of length and each range is searched by its own task.
    The queries go to the tasks in blocks of about ``query_block``.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, vector_col, scale)
    asked = integer_vectors(queries, id_col, vector_col, scale)
    n_queries = asked.count()
    n_rows, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    if not n_queries or not n_rows:
        return empty
    # The sample is drawn by hash; twice the wanted share makes too small a draw unlikely.
    share = min(1.0, 2 * ROTATION_ROWS / n_rows)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).limit(ROTATION_ROWS)
    matrix = as_matrix([row["vector"] for row in sample.select("vector").collect()], width).astype(np.float64)
    _, spread, directions = np.linalg.svd(np.vstack([matrix, np.zeros((1, width))]), full_matrices=False)
    energy = np.cumsum(spread**2) / max((spread**2).sum(), 1e-300)
    rotation = directions[: int(np.searchsorted(energy, LEADING_SHARE)) + 1].T
    head = rows.orderBy(F.desc("norm"), "id").limit(HEAD_ROWS).select("id", "vector").collect()
    head_ids, head_vectors = np.array([r["id"] for r in head]), as_matrix([r["vector"] for r in head], width)

    ranged = written(
        rows.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm")).select("id", "vector"), "vectors-by-length"
    )
    blocks = -(-n_queries // query_block)
    columns = "query_id bigint, vec_id bigint, score bigint"
    hits = scratch_path(spark, "inner-products")
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "vector").collect()
        if not block:
            continue
        start = TopProducts(
            np.array([r["id"] for r in block]), as_matrix([r["vector"] for r in block], width), rotation, k
        )
        start.add(head_ids, head_vectors)
        sent = spark.sparkContext.broadcast((start.ids, start.queries, rotation, start.bar))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            ids, asked_vectors, rotation, bar = sent.value
            best = TopProducts(ids, asked_vectors, rotation, k)
            best.bar = bar.copy()
            for batch in batches:
                best.add(batch["id"].to_numpy(), as_matrix(batch["vector"].to_list(), asked_vectors.shape[1]))
            yield pd.DataFrame({"query_id": ids[best.found[0]], "vec_id": best.found[1], "score": best.found[2]})

        # Each block is finished before the next, so neither the plan nor what is sent to the
        # tasks grows with the number of queries.
        ranged.mapInPandas(search, columns).write.mode("append").parquet(hits)
        sent.destroy()
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(columns).parquet(hits).groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

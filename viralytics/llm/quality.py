"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics.  For good and for bad
texts a Gaussian is fitted to them; its covariance is shrunk towards the pooled
covariance and towards a sphere, so that few or uniform examples still give a
usable one.  The score compares both log densities, taken from Mahalanobis
distances with the Cholesky factors kept in the model.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import written

STATISTICS = (
    "log mean word length",
    "log share of capitals",
    "log share of marks",
    "log share of digits",
    "log distinct words per log words",
    "log share of one-letter words",
    "log share of words that repeat the one before",
)
#: Every share is taken as if the text also held this much average text, so that a
#: statistic of a short text stays near the average and says little.
TYPICAL_CHARS = 100
TYPICAL_WORDS = 20
#: Weight of the pooled covariance, and of the sphere, in a class covariance.
POOLED_WEIGHT = 0.1
SPHERE_WEIGHT = 0.01
#: Smallest score of an accepted text.
ACCEPT = 0.3

_CAPITALS = string.ascii_uppercase.encode()
_MARKS = string.punctuation.encode()
_DIGITS = string.digits.encode()


def text_statistics(text: str | None) -> list[float]:
    """The statistics of ``text``, named in ``STATISTICS``; a missing text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, lengths = len(words), list(map(len, words))

    def share(chars: bytes, typical: float) -> float:
        count = len(data) - len(data.translate(None, chars))
        return math.log((count + TYPICAL_CHARS * typical) / (len(data) + TYPICAL_CHARS))

    return [
        math.log((sum(lengths) + 5 * TYPICAL_WORDS) / (n + TYPICAL_WORDS)),
        share(_CAPITALS, 0.02),
        share(_MARKS, 0.02),
        share(_DIGITS, 0.004),
        math.log1p(len(set(words)) + TYPICAL_WORDS) / math.log1p(n + TYPICAL_WORDS),
        math.log((lengths.count(1) + 0.03 * TYPICAL_WORDS) / (n + TYPICAL_WORDS)),
        math.log((sum(map(eq, words, words[1:])) + 0.005 * TYPICAL_WORDS) / (n + TYPICAL_WORDS)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    """The statistics of every whole text."""
    return texts.map(text_statistics)


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian, with the inverse of its covariance's Cholesky factor."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log of class share times density, up to a constant all classes have in common."""
        distance = (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)
        return self.log_share + np.log(np.diag(self.whiten)).sum() - distance / 2


@dataclass(frozen=True)
class QualityModel:
    """Densities of bad and good texts; without examples of both, a fixed score."""

    bad: ClassDensity | None
    good: ClassDensity | None
    fallback: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        if self.bad is None or self.good is None:
            return np.full(len(x), self.fallback)
        return 1 / (1 + np.exp(np.clip(self.bad.log_density(x) - self.good.log_density(x), -500, 500)))


def fit_quality(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality") -> QualityModel:
    """Fit the model on all rows of ``labelled`` whose label is 0 or 1.

    Counts, sums and sums of products per class are one Spark aggregate; only these
    two rows reach the driver.  If a class has fewer than two rows, every text
    scores the smoothed share of label 1.
    """
    d = len(STATISTICS)
    x = [F.col(statistics_col)[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
    )
    rows = {row["label"]: row for row in sums.collect()}
    counts = [rows[label]["n"] if label in rows else 0 for label in (0, 1)]
    total = sum(counts)
    if min(counts) < 2:
        return QualityModel(None, None, (counts[1] + 1) / (total + 2))
    means, covariances = [], []
    for label in (0, 1):
        mean = np.array(rows[label]["sums"]) / counts[label]
        second = np.zeros((d, d))
        for (i, j), value in zip(pairs, rows[label]["products"]):
            second[i, j] = second[j, i] = value / counts[label]
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    pooled = sum(n * c for n, c in zip(counts, covariances)) / total
    made = []
    for n, mean, own in zip(counts, means, covariances):
        shrunk = (1 - POOLED_WEIGHT) * own + POOLED_WEIGHT * pooled
        sphere = np.eye(d) * (np.trace(shrunk) / d + 1e-6)
        factor = np.linalg.cholesky((1 - SPHERE_WEIGHT) * shrunk + SPHERE_WEIGHT * sphere)
        made.append(ClassDensity(math.log(n / total), mean, np.linalg.inv(factor)))
    return QualityModel(made[0], made[1], 0.5)


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Score between 0 and 1 of a column of statistics; higher means likelier good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.stack(batch.to_list())) if len(batch) else [], dtype="float64")

    return score(statistics)


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = ACCEPT
) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``.  The model learns from those whose
    id is in ``labels`` (``id_col`` and ``quality``)."""
    described = written(docs.select(id_col, statistics_of(text_col).alias("statistics")), "text-statistics")
    model = fit_quality(described.join(labels, id_col))
    return docs.where(quality_score(model, statistics_of(text_col)) >= accept)

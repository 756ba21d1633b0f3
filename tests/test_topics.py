"""Topics of made-up titles about two unrelated subjects."""

import random

import numpy as np
import pyarrow as pa

from viralytics.operators.vocabulary import title_documents
from viralytics.plans.topics import exp_digamma, title_topics, titles_topics


def test_topics_keep_two_subjects_apart(spark):
    pick = random.Random(1)
    subjects = [[f"{name}{i}" for i in range(60)] for name in ("garden", "engine")]
    rows = [(" ".join(pick.choices(subjects[i % 2], k=pick.randrange(2, 8))), pick.choice([5, 2000, None]), 0) for i in range(1500)]
    rows += [("the same", 1, 1), ("unseen-word-here", 1, 1)]
    docs = title_documents(spark.createDataFrame(rows, "title string, score bigint, num_comments bigint"))
    found = title_topics(docs, spark.createDataFrame([("the",)], "word string")).collect()
    assert sorted(r["topic"] for r in found) == list(range(20))
    assert sum(r["posts"] for r in found) == 1500
    assert sum(r["viral_posts"] for r in found) == sum(score == 2000 for _, score, _ in rows)
    pure = sum(r["posts"] for r in found if max(sum(w.startswith(s) for w in r["words"]) for s in ("garden", "engine")) >= 8)
    assert pure >= 0.9 * 1500


def test_no_titles_give_empty_topics(spark):
    docs = title_documents(spark.createDataFrame([], "title string, score bigint, num_comments bigint"))
    found = title_topics(docs, spark.createDataFrame([("the",)], "word string"), topics=3).collect()
    assert [tuple(r) for r in found] == [(i, 0, 0, None, []) for i in range(3)]


def test_topics_of_many_titles_are_found_together():
    """Each title's weights are those that its terms give back."""
    pick = np.random.default_rng(2)
    words = pick.dirichlet(np.full(300, 0.1), 20).astype(np.float32) + np.float32(1e-6)
    titles = [pick.integers(0, 300, pick.integers(1, 12)).tolist() for _ in range(20_000)]
    found = list(titles_topics(pa.array([[7], *titles], pa.list_(pa.int32())).slice(1), words))
    assert sorted(row for rows, *_ in found for row in rows) == list(range(20_000))
    for rows, weights, terms, shares in found:
        assert terms[:, 0].tolist() == titles[rows[0]]
        assert np.allclose(shares.sum(axis=0), 1, atol=1e-4)
        assert np.abs(weights - 1 / 20 - shares.sum(axis=1)).mean(axis=0).max() < 2e-3


def test_exp_digamma_of_known_values():
    euler = 0.5772156649
    known = np.exp([-euler, 1 - euler, -euler - 2 * np.log(2), -20.4978449913])
    assert np.allclose(exp_digamma(np.array([1, 2, 0.5, 0.05])), known, rtol=1e-5)

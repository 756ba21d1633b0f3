"""Reports on rows made up for the tests, against plain Python."""

import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest

from viralytics import jobs
from viralytics.operators import authors, controversy, sentiment

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def half_up(value, digits):
    return float(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def spread_posts():
    """Posts with the sentiment spread of their comments."""
    pick = random.Random(9)
    return [
        (f"p{i}", pick.choice([0.25, 0.24, 0.125, 0.0]), pick.choice([0.0, 0.5, 1.0]), i % 3 % 2,
         pick.choice(["a", "b", "c", None]), pick.randrange(500), pick.choice([None, 3, 70]))
        for i in range(200)
    ]


SPREAD = (
    "post_id string, sentiment_variance double, mean_sentiment double, is_controversial int, community string, "
    "score bigint, num_comments bigint"
)


def test_controversy_against_consensus(spark, spread_posts):
    found = controversy.controversy_vs_consensus(spark.createDataFrame(spread_posts, SPREAD)).collect()
    assert [r["is_controversial"] for r in found] == [0, 1]
    for row in found:
        mine = [p for p in spread_posts if p[3] == row["is_controversial"]]
        assert row["post_count"] == len(mine)
        assert row["avg_score"] == half_up(Decimal(sum(p[5] for p in mine)) / len(mine), 2)
        comments = [p[6] for p in mine if p[6] is not None]
        assert row["avg_num_comments"] == half_up(Decimal(sum(comments)) / len(comments), 2)
        assert row["avg_sentiment_variance"] == pytest.approx(mean(p[1] for p in mine), abs=5.1e-5)
        assert row["avg_mean_sentiment"] == pytest.approx(mean(p[2] for p in mine))


def test_top_controversial_communities(spark, spread_posts):
    found = controversy.top_controversial_communities(spark.createDataFrame(spread_posts, SPREAD), min_posts=14, top=3)
    groups = defaultdict(list)
    for post in spread_posts:
        if post[3] == 1:
            groups[post[4]].append(post)
    ranked = sorted((-len(g), name is None, name or "", name) for name, g in groups.items() if len(g) >= 14)[:3]
    assert [(r["community"], r["controversial_posts"]) for r in found.collect()] == [(name, -n) for n, _, _, name in ranked]
    for row in found.collect():
        assert row["avg_score"] == pytest.approx(mean(p[5] for p in groups[row["community"]]))


def test_largest_community_and_sentiment_pairs(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", "b", None]), pick.choice(["positive", "negative", "na", None])) for _ in range(300)]
    found = sentiment.community_sentiment_mix(spark.createDataFrame(rows, "community string, sentiment_label string"), top=7)
    counts = Counter(rows)
    order = sorted(counts, key=lambda pair: (-counts[pair], *[(v is None, v or "") for v in pair]))
    assert [tuple(r) for r in found.collect()] == [(*pair, counts[pair]) for pair in order[:7]]


def test_distinct_authors(spark):
    rows = [(f"a{i}",) for i in range(900) for _ in range(1 + i % 4)] + [(None,)] * 5
    found = dict(map(tuple, authors.distinct_authors_approx(spark.createDataFrame(rows, "author string")).collect()))
    total = found.pop("all")
    assert sum(found.values()) == 900 and abs(total - 900) <= 18


def test_labels_come_from_the_saved_model(spark, monkeypatch):
    data = os.path.join(DATA_ROOT, "sf0.001")
    model = jobs.train_sentiment_model_job(spark, data)

    def fail(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(sentiment, "train_sentiment_model", fail)
    assert sorted(map(str, jobs._sentiment_model(spark, data).collect())) == sorted(map(str, model.collect()))
    assert jobs.title_sentiment_labels_job(spark, data).where("sentiment_label = 'positive'").count() > 0

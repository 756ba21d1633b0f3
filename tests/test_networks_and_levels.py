"""Reply circles, clustering, level shifts, bursts and suggestions on made-up rows."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from viralytics.operators.rings import _shared_busy_posts, co_commenting_rings
from viralytics.operators.timing import level_periods
from viralytics.plans.recommend import (
    ALPHA, FACTORS, REGULARISATION, author_factors, recommend_communities, suggestions_come_true, sums_of_communities,
)
from viralytics.sources.schemas import SCHEMAS
from viralytics.sources.tables import read_comments, stream_location
from viralytics.streaming import jobs as streaming

DATA_ROOT = os.environ["TEST_DATA_DIR"]
NETWORK = "sender string, receiver string, replies bigint"


def test_levels_match_a_search_of_all_divisions():
    def divisions(days, start=0):
        yield [(start, days)]
        for cut in range(start + 7, days - 6):
            for rest in divisions(days, cut):
                yield [(start, cut), *rest]

    def cost(counts, periods):
        posts = [(counts[a:b].sum(), b - a) for a, b in periods]
        return sum(-p * np.log(p / n) for p, n in posts if p) + 2 * np.log(len(counts)) * (len(periods) - 1)

    pick = np.random.default_rng(1)
    for _ in range(40):
        days = int(pick.integers(10, 31))
        rates = np.repeat(pick.choice([0, 1, 2, 9], 5), 7)[:days]
        counts = pick.poisson(rates)
        best = min(divisions(days), key=lambda p: (round(cost(counts, p), 7), len(p), p)) if days >= 14 else [(0, days)]
        assert level_periods(counts) == best


def test_suggestions_stay_in_the_authors_group(spark):
    pick = random.Random(7)
    rows = []
    for author in range(400):
        group = author % 4
        for place in pick.sample(range(12), pick.randrange(3, 9)):
            rows.append((f"u{author}", f"c{group}-{place}", pick.choice(["2024-01-01", "2024-02-01"])))
    active = spark.createDataFrame(rows, "author string, community string, month string").selectExpr(
        "author", "community", "cast(month as date) as month"
    )
    known = {(author, community) for author, community, _ in rows}
    found = recommend_communities(active).collect()
    assert not known & {(r["author"], r["community"]) for r in found}
    assert len(found) == len({(r["author"], r["community"]) for r in found}) == 4000
    first = [r for r in found if r["rank"] == 1]
    inside = sum(int(r["community"][1]) == int(r["author"][1:]) % 4 for r in first)
    assert inside >= 0.8 * len(first) == 320
    shares = {r["suggestions"]: r["share"] for r in suggestions_come_true(active).collect()}
    assert shares["learned"] > shares["most popular"]


def test_author_factors_solve_the_weighted_least_squares():
    pick = np.random.default_rng(5)
    places = pick.standard_normal((90, FACTORS))
    known = [np.sort(pick.choice(90, n, replace=False)) for n in (1, 3, 3, 31, 32, 70)]
    found = author_factors(np.array([len(each) for each in known]), np.concatenate(known), places)
    for mine, factors in zip(known, found):
        weight = np.ones(90)
        weight[mine] += ALPHA
        system = (places.T * weight) @ places + REGULARISATION * len(mine) * np.eye(FACTORS)
        assert np.allclose(factors, np.linalg.solve(system, (1 + ALPHA) * places[mine].sum(axis=0)))


def test_more_authors_do_not_ship_more_sums(spark):
    places = np.random.default_rng(5).standard_normal((20, FACTORS))
    for authors in (100, 5000):
        rows = spark.range(0, authors, 1, 2).selectExpr("array(int(id % 20), int((id + 7) % 20)) as known")
        assert sums_of_communities(rows, places).count() == 2 * (20 + 1)


def test_authors_in_most_communities_get_the_few_that_are_left(spark):
    rows = [("all", c) for c in "abcd"] + [("most", c) for c in "abc"] + [("one", "a")]
    found = recommend_communities(spark.createDataFrame(rows, "author string, community string")).collect()
    assert sorted((r["author"], r["rank"]) for r in found) == [("most", 1), ("one", 1), ("one", 2), ("one", 3)]
    assert {r["community"] for r in found if r["author"] == "most"} == {"d"}
    assert recommend_communities(spark.createDataFrame([], "author string, community string")).collect() == []


def test_streams_from_a_uri_after_a_restart_give_the_same_bursts(spark, tmp_path):
    """Comments arrive in three files under a ``file://`` root, with a restart after each."""
    data = os.path.join(DATA_ROOT, "odd")
    assert stream_location(spark, f"file://{data}", "comments") == (f"file://{data}", "comments.parquet")
    comments = read_comments(spark, data)
    root = f"file://{tmp_path}"
    runs = {}
    for name, parts in (("whole", 1), ("pieces", 3)):
        for part in comments.repartition(parts, "id").randomSplit([1.0] * parts, seed=3):
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}/comments")
            stream = streaming.read_stream(spark, f"{root}/{name}/comments", SCHEMAS["comments"])
            found = streaming.comment_bursts(spark, stream, f"{root}/{name}/table", f"{root}/{name}/checkpoint")
        runs[name] = sorted(map(tuple, found.collect()))
    assert runs["whole"] == runs["pieces"] != []


def test_rings_match_brute_force(spark):
    pick = random.Random(3)
    rows = [(f"t3_{pick.choice([0, 0, 0, 0, *range(1, 25)])}", f"u{pick.randrange(60)}", pick.randrange(9000)) for _ in range(900)]
    for ring, size in ((0, 4), (1, 3)):
        for post in range(5):
            start = pick.randrange(5000)
            # Each member meets only the next one, so the ring is a chain.
            rows += [(f"t3_r{ring}-{post}", f"ring{ring}-{i}", start + 290 * i) for i in range(size)]
    met = {}
    for post, a, t in rows:
        for other, b, u in rows:
            if post == other and a != b and abs(t - u) <= 300:
                met.setdefault((a, b), set()).add(post)
    partners = {pair: posts for pair, posts in met.items() if len(posts) >= 3}
    ring = {a: a for a, _ in partners}
    for _ in ring:
        for a, b in partners:
            ring[a] = ring[b] = min(ring[a], ring[b])
    expected = {
        (a, name, sum(r == name for r in ring.values()), sum(x == a for x, _ in partners),
         len(set().union(*[posts for (x, _), posts in partners.items() if x == a])), len({p for p, x, _ in rows if x == a}))
        for a, name in ring.items()
    }
    found = co_commenting_rings(spark.createDataFrame(rows * 2, "link_id string, author string, created_utc bigint"))
    assert {tuple(r) for r in found.collect()} == expected
    assert ("ring0-3", "ring0-0", 4, 1, 5, 5) in expected


def test_partners_of_a_very_active_author_take_few_rows(spark):
    # "busy" visits 200 posts, each of 50 others the first ten of them.
    visits = [(f"t3_{p}", "busy", 1, p + 1) for p in range(200)]
    visits += [(f"t3_{p}", f"u{i}", 1, p + 1) for i in range(50) for p in range(10)]
    pairs = spark.createDataFrame([("busy", f"u{i}") for i in range(50)], "a string, b string")
    shared = _shared_busy_posts(pairs, spark.createDataFrame(visits, "link_id string, author string, slots long, place int"), 3)
    assert sorted({r["link_id"] for r in shared.collect()}) == ["t3_0", "t3_1"]
    assert shared.count() == 100

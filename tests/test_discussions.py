"""Reply trees, author influence, tone and carried deletions on small made-up rows."""

import itertools
import os

import numpy as np
import pytest

from viralytics import jobs
from viralytics.operators.deletions import erase_deleted
from viralytics.operators.threads import reply_tree, thread_shape
from viralytics.sources.schemas import COMMENT_PARENTS

# (comment_key, parent_key, post): a branching tree, a long chain, and comments that lead
# to a missing one, to another post, to themselves and in a circle.
REPLIES = (
    [(1, None, "a"), (2, 1, "a"), (3, 1, "a"), (4, 3, "a"), (5, None, "a"), (6, 99, "a"), (7, 6, "a"), (8, 20, "a")]
    + [(20, None, "b")] + [(k, k - 1, "b") for k in range(21, 60)]
    + [(70, 70, "c"), (71, 72, "c"), (72, 73, "c"), (73, 71, "c"), (74, 73, "c")]
    + [(80 + k, None, "d") for k in range(6)]
)


def _depth(key, parents):
    depth, post, seen = 1, parents[key][1], set()
    while parents[key][0] is not None:
        seen.add(key)
        key = parents[key][0]
        if key in seen or key not in parents or parents[key][1] != post:
            return None
        depth += 1
    return depth


def _mean_distance(keys, parents):
    def line(key):
        return [] if key is None else line(parents[key][0]) + [key]

    lines = [[]] + [line(k) for k in keys]
    far = []
    for x, y in itertools.combinations(lines, 2):
        same = sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(x, y)))
        far.append(len(x) + len(y) - 2 * same)
    return sum(far) / len(far)


def test_thread_shape_matches_brute_force(spark):
    parents = {k: (up, post) for k, up, post in REPLIES}
    rows = [(k, up, f"c{k}", f"t3_{post}") for k, up, post in REPLIES]
    tree = reply_tree(spark.createDataFrame(rows, COMMENT_PARENTS))
    got = {r["post_id"]: r for r in thread_shape(tree).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    for post, row in got.items():
        mine = [k for k in parents if parents[k][1] == post]
        depths = {k: d for k in mine if (d := _depth(k, parents))}
        levels = list(depths.values())
        assert (row["comments"], row["detached"]) == (len(mine), len(mine) - len(levels))
        assert row["top_level"] == levels.count(1)
        assert row["max_width"] == max((levels.count(d) for d in levels), default=0)
        assert row["max_depth"] == max(levels, default=None)
        if levels:
            assert row["mean_depth"] == pytest.approx(np.mean(levels))
            assert row["structural_virality"] == pytest.approx(_mean_distance(depths, parents))
        else:
            assert row["mean_depth"] is None and row["structural_virality"] is None
    assert got["d"]["structural_virality"] == pytest.approx(2 * 6 / 7)


def test_thread_shape_of_no_comments(spark):
    assert thread_shape(reply_tree(spark.createDataFrame([], COMMENT_PARENTS))).count() == 0


def test_erasing_twice_changes_nothing(spark):
    rows = [("a", 1, "ann", "text", 7), ("a", 2, "ann", "[deleted]", 8), ("b", 1, "bob", "[removed]", 7), ("b", 2, "[deleted]", "back", 8),
            ("c", None, "cy", "[deleted]", 7), ("c", 1, "cy", None, 7), ("d", 1, "dee", "[removed]", 7), ("d", 1, "dee", "[deleted]", 7)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, author string, body string, mm int")
    once = erase_deleted(df, "body")
    got = sorted(map(tuple, once.collect()), key=str)
    assert got == sorted(map(tuple, erase_deleted(once, "body").collect()), key=str)
    assert got == sorted(
        [("a", 1, "ann", "[deleted]", 7), ("a", 2, "ann", "[deleted]", 8), ("b", 1, "[deleted]", "[removed]", 7), ("b", 2, "[deleted]", "back", 8),
         ("c", None, "cy", "[deleted]", 7), ("c", 1, "cy", None, 7), ("d", 1, "dee", "[deleted]", 7), ("d", 1, "dee", "[deleted]", 7)], key=str
    )


def test_tone_counts_add_up_to_the_sentiment_report(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sums = {}
    for r in jobs.virality_by_tone_and_controversy_job(spark, data_dir).collect():
        posts, viral = sums.get(r["sentiment_label"], (0, 0))
        sums[r["sentiment_label"]] = (posts + r["total_posts"], viral + r["viral_posts"])
    whole = jobs.sentiment_engagement_job(spark, data_dir).collect()
    assert sums == {r["sentiment_label"]: (r["post_count"], r["viral_posts"]) for r in whole}

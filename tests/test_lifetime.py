"""Snapshot growth against a plain-Python version on hand-built odd rows."""

import math

from viralytics.operators.lifetime import engagement_growth_by_group, post_lifetime_engagement
from viralytics.sources.schemas import SUBMISSIONS


def _row(**kw):
    base = {f.name: None for f in SUBMISSIONS.fields}
    base.update(kw)
    return tuple(base[f.name] for f in SUBMISSIONS.fields)


# Invented posts: ties at one snapshot time, NULL values, exact repeats, a single
# snapshot, a NULL snapshot time and a NULL id.
ROWS = [
    dict(id="a", community="X", score=10, num_comments=1, created_utc=0, retrieved_on=3600),
    dict(id="a", community="X", score=10, num_comments=1, created_utc=0, retrieved_on=3600),
    dict(id="a", community="X", score=2000, num_comments=5, created_utc=0, retrieved_on=7200),
    dict(id="a", community="Y", score=1500, num_comments=9, created_utc=0, retrieved_on=7200),
    dict(id="b", community="Z", score=None, num_comments=3, created_utc=100, retrieved_on=1000),
    dict(id="b", community="Z", score=4, num_comments=3, created_utc=100, retrieved_on=1000),
    dict(id="c", community="Z", score=5, num_comments=200, created_utc=10, retrieved_on=50),
    dict(id="c", community="Z", score=7, num_comments=None, created_utc=10, retrieved_on=None),
    dict(id=None, community="Z", score=7, num_comments=1, created_utc=10, retrieved_on=60),
    dict(id="d", community=None, score=1, num_comments=0, created_utc=0, retrieved_on=0),
    dict(id="d", community=None, score=3, num_comments=None, created_utc=0, retrieved_on=36000),
]

FIELDS = ("score", "num_comments", "community", "created_utc")


def _brute():
    out = {}
    rows = [r for r in ROWS if r["id"] is not None and r["retrieved_on"] is not None]
    for pid in {r["id"] for r in rows}:
        mine = [r for r in rows if r["id"] == pid]
        first = min(mine, key=lambda r: (r["retrieved_on"], [(r[f] is not None, r[f] or 0) for f in FIELDS]))
        last = max(mine, key=lambda r: (r["retrieved_on"], [(r[f] is not None, r[f] or 0) for f in FIELDS]))
        hours = (last["retrieved_on"] - first["retrieved_on"]) / 3600.0

        def sub(a, b):
            return None if a is None or b is None else a - b

        gain = sub(last["score"], first["score"])
        s, c = last["score"], last["num_comments"]
        hit = (s is not None and s >= 1000) or (c is not None and c >= 100)
        viral = True if hit else (False if s is not None and c is not None else None)
        out[pid] = dict(
            community=last["community"],
            snapshots=len({r["retrieved_on"] for r in mine}),
            first_score=first["score"],
            last_score=last["score"],
            score_gain=gain,
            comment_gain=sub(last["num_comments"], first["num_comments"]),
            hours_observed=hours,
            score_gain_per_hour=None if gain is None or hours <= 0 else gain / hours,
            hours_to_first_snapshot=(first["retrieved_on"] - last["created_utc"]) / 3600.0,
            viral=viral,
        )
    return out


def _frame(spark):
    return spark.createDataFrame([_row(**r) for r in ROWS], SUBMISSIONS)


def test_post_lifetime_matches_brute_force(spark):
    got = {r["id"]: r.asDict() for r in post_lifetime_engagement(_frame(spark)).collect()}
    want = _brute()
    assert set(got) == set(want) == {"a", "b", "c", "d"}
    for pid, exp in want.items():
        for k, v in exp.items():
            g = got[pid][k]
            if isinstance(v, float):
                assert math.isclose(g, v), (pid, k, g, v)
            else:
                assert g == v, (pid, k, g, v)


def test_ties_pick_lowest_first_and_highest_last(spark):
    row = post_lifetime_engagement(_frame(spark)).where("id = 'a'").first()
    assert (row["first_score"], row["last_score"], row["community"]) == (10, 2000, "X")
    assert row["snapshots"] == 2 and row["viral"] is True


def test_growth_by_group_only_counts_repeated_posts(spark):
    rows = {r["group"]: r for r in engagement_growth_by_group(post_lifetime_engagement(_frame(spark))).collect()}
    want = _brute()
    for group, flag in (("viral", True), ("average", False), (None, None)):
        mine = [p for p in want.values() if p["snapshots"] >= 2 and p["viral"] is flag]
        if not mine:
            assert group not in rows
            continue
        assert rows[group]["posts"] == len(mine)
        assert math.isclose(rows[group]["avg_hours_observed"], sum(p["hours_observed"] for p in mine) / len(mine))

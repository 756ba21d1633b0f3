"""Shared authors between communities against a plain-Python version."""

import itertools

import pytest

from viralytics.operators.overlap import community_author_overlap
from viralytics.sources.schemas import SUBMISSIONS


def _frame(spark, pairs):
    rows = []
    for author, community in pairs:
        base = {f.name: None for f in SUBMISSIONS.fields}
        base.update(author=author, community=community)
        rows.append(tuple(base[f.name] for f in SUBMISSIONS.fields))
    return spark.createDataFrame(rows, SUBMISSIONS)


# Invented authors: repeats, NULLs, a deleted account, the bot, tied community sizes.
PAIRS = [
    ("ann", "A"), ("ann", "A"), ("ann", "B"), ("ann", "C"),
    ("bob", "A"), ("bob", "B"),
    ("cy", "A"), ("cy", "D"),
    ("dee", "B"), ("dee", "C"),
    ("eve", "C"), ("eve", "D"), ("eve", "E"),
    ("[deleted]", "A"), ("[deleted]", "B"), ("AutoModerator", "C"), ("AutoModerator", "D"),
    (None, "A"), ("fay", None), ("fay", "E"),
]


def _brute(pairs, k):
    real = {(a, c) for a, c in pairs if a and c and a not in ("[deleted]", "AutoModerator")}
    members = {}
    for a, c in real:
        members.setdefault(c, set()).add(a)
    top = sorted(members, key=lambda c: (-len(members[c]), c))[:k]
    out = {}
    for x, y in itertools.combinations(top, 2):
        shared = len(members[x] & members[y])
        out[(x, y)] = (len(members[x]), len(members[y]), shared,
                       shared / (len(members[x]) + len(members[y]) - shared))
    return out


@pytest.mark.parametrize("k", [2, 3, 4, 7])
def test_overlap_matches_brute_force(spark, k):
    got = {
        (r["community_a"], r["community_b"]): (r["authors_a"], r["authors_b"], r["shared_authors"], r["jaccard"])
        for r in community_author_overlap(_frame(spark, PAIRS), k=k).collect()
    }
    want = _brute(PAIRS, k)
    assert set(got) == set(want)
    for pair, (a, b, shared, jaccard) in want.items():
        assert got[pair][:3] == (a, b, shared), pair
        assert got[pair][3] == pytest.approx(jaccard), pair


def test_overlap_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError):
        community_author_overlap(_frame(spark, PAIRS), k=1)

"""The sentiment model and labels against a plain-Python version of the same rules."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from viralytics import jobs
from viralytics.functions.text import sentiment_tokens
from viralytics.operators import sentiment
from viralytics.operators.controversy import sentiment_spread

DATA_ROOT = os.environ["TEST_DATA_DIR"]
NEGATORS = {
    "not", "no", "never", "nor", "dont", "doesnt", "didnt", "isnt", "wasnt", "arent",
    "werent", "cant", "couldnt", "wont", "wouldnt", "shouldnt", "aint",
}


def tokens(text):
    if text is None:
        return None
    out, in_scope = [], False
    for piece in regex.split(r"\p{White_Space}+", text):
        if not piece:
            continue
        word = regex.sub(r"[^\p{L}]", "", piece.lower())
        if word:
            if word in NEGATORS:
                out.append(word)
                in_scope = True
            else:
                out.append("not_" + word if in_scope else word)
        if piece[-1] in ".,!?;:":
            in_scope = False
    return out


def train(examples):
    pos, neg, n_pos, n_neg = Counter(), Counter(), 0, 0
    for text, label in examples:
        if text is None or label not in ("positive", "negative"):
            continue
        toks = tokens(text)
        if label == "positive":
            n_pos += 1
            pos.update(toks)
        else:
            n_neg += 1
            neg.update(toks)
    model = {t: (pos[t], neg[t]) for t in set(pos) | set(neg)}
    return model, (n_pos, n_neg)


def label(text, model, priors):
    toks = tokens(text)
    if toks is None or not toks:
        return None
    known = [t for t in toks if t in model]
    if not known:
        return "na"
    p = sum(c[0] for c in model.values())
    n = sum(c[1] for c in model.values())
    v = len(model)
    total = priors[0] + priors[1]
    sp = math.log(priors[0] / total) + sum(math.log(model[t][0] + 1) for t in known) - len(known) * math.log(p + v)
    sn = math.log(priors[1] / total) + sum(math.log(model[t][1] + 1) for t in known) - len(known) * math.log(n + v)
    if abs(sp - sn) < 1e-9 * max(1.0, abs(sp)):
        return "tie"
    return "positive" if sp > sn else "negative"


def same_label(got, want):
    # Scores within rounding of each other may fall either way; both sides call it a tie.
    return want == "tie" and got in ("positive", "negative", "na") or got == want


# Made-up example sentences for the test, with odd spacing, punctuation and case.
EXAMPLES = [
    ("I love this, it is GREAT!", "positive"),
    ("not good at all. terrible service", "negative"),
    ("Never  bad; always fine", "positive"),
    ("dont like it: awful!!", "negative"),
    ("", "positive"),
    (None, "negative"),
    ("good good good", "neutral"),
    ("... ,,, 123", "negative"),
    ("Ünïcode ÉCOLE café", "positive"),
    ("not. good", "positive"),
]


@pytest.fixture(scope="module")
def small_examples(spark):
    return spark.createDataFrame(
        [(i, t, lab) for i, (t, lab) in enumerate(EXAMPLES)], "example_id long, text string, label string"
    )


def test_tokens_on_built_rows(spark, small_examples):
    got = {r["example_id"]: r["t"] for r in small_examples.select(
        "example_id", sentiment.sentiment_tokens("text").alias("t")).collect()}
    for i, (text, _) in enumerate(EXAMPLES):
        assert got[i] == tokens(text), (text, got[i], tokens(text))


def test_model_on_built_rows(spark, small_examples):
    got = {r["token"]: (r["pos_count"], r["neg_count"])
           for r in sentiment.train_sentiment_model(small_examples).collect()}
    model, priors = train(EXAMPLES)
    assert got.pop(None) == priors
    assert got == model


def _table(data_dir, name, cols):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=cols).to_pylist()


@pytest.mark.parametrize("set_name", ["sf0.001", "odd"])
def test_model_and_title_labels(spark, set_name):
    data_dir = os.path.join(DATA_ROOT, set_name)
    ex = _table(data_dir, "sentiment_examples", ["text", "label"])
    model, priors = train([(r["text"], r["label"]) for r in ex])
    got = {r["token"]: (r["pos_count"], r["neg_count"]) for r in jobs.train_sentiment_model_job(spark, data_dir).collect()}
    assert got.pop(None) == priors
    assert got == model

    posts = _table(data_dir, "submissions", ["id", "title"])
    labelled = jobs.title_sentiment_labels_job(spark, data_dir).collect()
    assert len(labelled) == len(posts)
    want = Counter((p["id"], p["title"], label(p["title"], model, priors)) for p in posts)
    got_rows = Counter((r["id"], r["title"], r["sentiment_label"]) for r in labelled)
    if want != got_rows:
        by_key = {(i, t): lab for (i, t, lab) in want}
        for (i, t, lab) in got_rows:
            assert same_label(lab, by_key[(i, t)]), (t, lab, by_key[(i, t)])


@pytest.mark.parametrize("set_name", ["sf0.001", "odd"])
def test_comment_spread(spark, set_name):
    data_dir = os.path.join(DATA_ROOT, set_name)
    ex = _table(data_dir, "sentiment_examples", ["text", "label"])
    model, priors = train([(r["text"], r["label"]) for r in ex])
    comments = _table(data_dir, "comments", ["link_id", "author", "body", "score"])
    groups = {}
    for c in comments:
        body = c["body"]
        if body is None or body in ("[deleted]", "[removed]") or len(body) <= 10:
            continue
        if c["author"] is None or c["author"] == "[deleted]":
            continue
        pid = c["link_id"][3:] if c["link_id"].startswith("t3_") else c["link_id"]
        groups.setdefault(pid, []).append((label(body, model, priors), c["score"]))
    want = {}
    for pid, rows in groups.items():
        n = len(rows)
        if n < 5 or any(lab == "tie" for lab, _ in rows):
            continue
        k = sum(1 for lab, _ in rows if lab == "positive")
        scores = [s for _, s in rows if s is not None]
        want[pid] = (n, k / n, k * (n - k) / (n * (n - 1)), sum(scores) / len(scores) if scores else None,
                     1 if 4 * k * (n - k) >= n * (n - 1) else 0)
    got = {r["post_id"]: tuple(r)[1:] for r in jobs.comment_sentiment_spread_job(spark, data_dir).collect()}
    assert set(want) <= set(got)
    for pid, w in want.items():
        g = got[pid]
        assert g[0] == w[0] and g[4] == w[4], (pid, g, w)
        for a, b in zip(g[1:4], w[1:4]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (pid, g, w)


def test_spread_on_built_rows(spark):
    # n = 5 with k = 2 gives variance 0.3 (controversial); n = 4 is too small; one hot post.
    rows = [("c%d" % i, "p1", "positive" if i < 2 else "negative", 1.0 if i < 2 else 0.0, i) for i in range(5)]
    rows += [("d%d" % i, "p2", "negative", 0.0, None) for i in range(4)]
    rows += [("h%d" % i, "hot", "positive", 1.0, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "comment_id string, post_id string, sentiment_label string, "
                                     "sentiment_num double, score long")
    got = {r["post_id"]: r for r in sentiment_spread(df).collect()}
    assert set(got) == {"p1", "hot"}
    assert got["p1"]["comment_count"] == 5 and got["p1"]["is_controversial"] == 1
    assert math.isclose(got["p1"]["sentiment_variance"], 0.3)
    assert got["hot"]["sentiment_variance"] == 0.0 and got["hot"]["is_controversial"] == 0


def test_tokens_pass_over_a_text_once(spark):
    assert str(sentiment_tokens("text")).count("regexp_replace") == 1

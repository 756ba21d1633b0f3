"""Model queries: fixed counts equal SQL over the split feature rows; learned
metrics stay within their bounds."""

import math
import os

import pytest

from tests.compare import duck_rows
from viralytics import jobs
from viralytics.operators import sql as reference_sql

DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
TEST_SIDE = "CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 100 < 20"


def split_counts(feature_query: str, label_test: str | None = None):
    """(train rows, test rows[, positive test rows]) of a feature table's SQL."""
    extra = f", count(*) FILTER (WHERE {TEST_SIDE} AND {label_test})" if label_test else ""
    sql = (f"WITH f AS ({reference_sql.load(feature_query)}) SELECT count(*) FILTER (WHERE NOT ({TEST_SIDE})), "
           f"count(*) FILTER (WHERE {TEST_SIDE}){extra} FROM f")
    return duck_rows(sql, DATA_DIR)[1][0]


def mean_predictor_rmse(feature_query: str) -> float:
    sql = (f"WITH f AS ({reference_sql.load(feature_query)}), "
           f"m AS (SELECT avg(label) AS mu FROM f WHERE NOT ({TEST_SIDE})) "
           f"SELECT sqrt(avg((label - mu) * (label - mu))) FROM f, m WHERE {TEST_SIDE}")
    return duck_rows(sql, DATA_DIR)[1][0][0]


def by_model(df):
    return {r["model"]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def regression(spark):
    return by_model(jobs.comment_count_regression_job(spark, DATA_DIR))


def test_comment_count_regression(regression):
    n_train, n_test = split_counts("comment_regression_features")
    assert set(regression) == {"linear_regression", "random_forest", "gradient_boosted_trees"}
    for row in regression.values():
        assert (row["train_rows"], row["test_rows"]) == (n_train, n_test)
        assert row["rmse"] > 0 and row["r2"] <= 1


def test_comment_count_regression_beats_mean(regression):
    bar = mean_predictor_rmse("comment_regression_features")
    for name, row in regression.items():
        assert row["rmse"] <= 1.05 * bar, (name, row["rmse"], bar)


def test_regression_feature_importance(spark):
    rows = jobs.regression_feature_importance_job(spark, DATA_DIR).collect()
    features = {"score", "hour_utc", "dayofweek", "title_length", "body_length", "is_self", "over_18"}
    assert {r["feature"] for r in rows} == features
    assert all(r["importance"] >= 0 for r in rows)
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)
    ordered = sorted(rows, key=lambda r: (-r["importance"], r["feature"]))
    assert [r["rank"] for r in ordered] == list(range(1, 8))


@pytest.fixture(scope="module")
def with_community(spark):
    return by_model(jobs.comment_regression_with_community_job(spark, DATA_DIR))


def test_comment_regression_with_community(with_community, regression):
    n_train, n_test = split_counts("comment_regression_features")
    assert set(with_community) == set(regression)
    for name, row in with_community.items():
        assert (row["train_rows"], row["test_rows"]) == (n_train, n_test)
        assert row["rmse"] > 0 and row["r2"] <= 1
        assert math.isclose(row["base_rmse"], regression[name]["rmse"], rel_tol=1e-6)


def test_comment_regression_with_community_beats_mean(with_community):
    bar = mean_predictor_rmse("comment_regression_features")
    for name, row in with_community.items():
        assert row["rmse"] <= 1.05 * bar, (name, row["rmse"], bar)


def _check_classifier(rows, counts, auc_fields=("auc",)):
    assert set(rows) == {"logistic_regression", "random_forest"}
    for name, row in rows.items():
        assert (row["train_rows"], row["test_rows"]) == counts[:2]
        for f in auc_fields:
            assert row[f] > 0.5, (name, f, row[f])
        assert 0 <= row["f1"] <= 1 and 0 <= row["accuracy"] <= 1


def test_controversy_classifier(spark):
    counts = split_counts("controversy_features", "label = 1.0")
    rows = by_model(jobs.controversy_classifier_job(spark, DATA_DIR))
    _check_classifier(rows, counts)
    assert all(r["positive_test_rows"] == counts[2] for r in rows.values())


def test_controversy_classifier_with_spread(spark):
    counts = split_counts("controversy_features")
    _check_classifier(by_model(jobs.controversy_classifier_with_spread_job(spark, DATA_DIR)), counts,
                      ("auc", "base_auc"))


def test_sentiment_model_evaluation(spark):
    row = jobs.sentiment_model_evaluation_job(spark, DATA_DIR).first()
    sql = ("SELECT count(*) FILTER (WHERE example_id % 5 <> 0), count(*) FILTER (WHERE example_id % 5 = 0), "
           "greatest(count(*) FILTER (WHERE example_id % 5 = 0 AND label = 'positive'), "
           "count(*) FILTER (WHERE example_id % 5 = 0 AND label = 'negative')) "
           "FROM sentiment_examples WHERE text IS NOT NULL AND label IN ('positive', 'negative')")
    n_train, n_test, majority = duck_rows(sql, DATA_DIR)[1][0]
    assert (row["train_examples"], row["test_examples"]) == (n_train, n_test)
    assert math.isclose(row["majority_accuracy"], majority / n_test)
    assert row["accuracy"] >= row["majority_accuracy"] + 0.05

"""How many tasks a pass over the feature rows of a model gets, and how often rows are written."""

from pyspark.sql import functions as F

from viralytics.operators import models
from viralytics.plans.modeling import MAX_TASK_ROWS, compare_with_extra, fit_partitions


def test_few_rows_get_few_tasks_and_many_rows_no_large_ones():
    assert fit_partitions(0, 8) == 1
    assert fit_partitions(5_000, 8) == 3
    assert fit_partitions(1_000_000, 8) == 8
    for n_rows in (10**8, 10**10):
        assert n_rows / fit_partitions(n_rows, 1000) <= MAX_TASK_ROWS


def test_models_with_and_without_extra_features_share_their_rows(spark, monkeypatch):
    names, write = [], models.written
    monkeypatch.setattr(models, "written", lambda df, name: names.append(name) or write(df, name))
    rows = spark.range(200).select(
        F.col("id").cast("string").alias("id"),
        F.concat(F.lit("c"), F.col("id") % 3).alias("community"),
        (F.col("id") % 2).cast("double").alias("label"),
        (F.col("id") % 7).cast("double").alias("score"),
        (2 * (F.col("id") % 2) + F.col("id") % 3 / 2).cast("double").alias("extra"),
    )
    found = {r["model"]: r for r in compare_with_extra(rows, ["score"], ["extra"], weighted_lr=False, lr_iter=5).collect()}
    assert names.count("classifier-rows") == 2
    assert all(r["train_rows"] + r["test_rows"] == 200 and r["auc"] > 0.95 for r in found.values())

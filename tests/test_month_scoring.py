"""Scoring a new month: trained once, on earlier months, better than chance."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from viralytics import jobs
from viralytics.operators.features import viral_features
from viralytics.plans import scoring
from viralytics.sources.tables import read_submissions


def test_saved_model_ranks_viral_posts_higher(spark, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.score_new_posts_viral_job(spark, data_dir)
    posts = read_submissions(spark, data_dir)
    year, month = scoring.latest_month(posts)
    truth = viral_features(posts.where((F.col("yyyy") == year) & (F.col("mm") == month)))
    assert scored.count() == truth.count()
    labels = truth.groupBy("id").agg(F.max("label").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored.join(labels, "id"))
    assert auc > 0.5

    monkeypatch.setattr(scoring, "train_viral_model", lambda *a: (_ for _ in ()).throw(AssertionError("trained again")))
    assert jobs.score_new_posts_viral_job(spark, data_dir).count() == truth.count()

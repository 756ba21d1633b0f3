"""Train the viral classifier on past dump months, save it, and score a new month.

Training and scoring are separate steps: the scoring step only loads the saved
pipeline, so a scoring run never retrains.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import models
from ..session import path_exists, written
from ..sources.sinks import write_partitioned

MODEL = "pipeline"
#: The community index of the training rows; saved last, so it also marks a complete model.
COMMUNITIES = "communities"


def month_key(year: int, month: int) -> int:
    return year * 100 + month


def is_trained(spark: SparkSession, model_dir: str) -> bool:
    """Whether ``model_dir`` holds a completely saved model."""
    return path_exists(spark, os.path.join(model_dir, COMMUNITIES, "_SUCCESS"))


def train_viral_model(posts: DataFrame, before: int, model_dir: str) -> None:
    """Fit the class-weighted logistic regression of the viral classifier on dump
    months before ``before`` (yyyymm) and save it with its community index under ``model_dir``."""
    past = feat.viral_features(posts.where(F.col("yyyy") * 100 + F.col("mm") < F.lit(before)))
    communities = written(feat.community_index(past), "community-index")
    train = written(feat.attach_index(past, communities), "viral-training-rows")
    pipeline = models.classifier_pipeline([*feat.VIRAL_FEATURES, "community_index"], models.logistic(True, 10))
    pipeline.fit(feat.with_class_weight(train)).write().overwrite().save(os.path.join(model_dir, MODEL))
    communities.write.mode("overwrite").parquet(os.path.join(model_dir, COMMUNITIES))


def score_month(spark: SparkSession, posts: DataFrame, year: int, month: int, model_dir: str,
                out: str) -> DataFrame:
    """Score the clean posts of dump month (year, month) with the saved model and write
    (id, probability, predicted) partitioned by yyyy and mm; returns the written rows."""
    model = PipelineModel.load(os.path.join(model_dir, MODEL))
    rows = posts.where((F.col("yyyy") == year) & (F.col("mm") == month))
    communities = spark.read.parquet(os.path.join(model_dir, COMMUNITIES))
    scored = model.transform(feat.attach_index(feat.viral_features(rows), communities))
    prob = vector_to_array("probability")[1]
    result = scored.select(
        "id",
        prob.alias("probability"),
        F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("predicted"),
        F.lit(year).cast("int").alias("yyyy"),
        F.lit(month).cast("int").alias("mm"),
    )
    write_partitioned(result, out)
    predictions = spark.read.parquet(out)
    return predictions.where((F.col("yyyy") == year) & (F.col("mm") == month)).select("id", "probability", "predicted")


def latest_month(posts: DataFrame) -> tuple[int, int]:
    """The newest dump month present (a single aggregate value)."""
    key = posts.agg(F.max(F.col("yyyy") * 100 + F.col("mm")).alias("k")).first()["k"]
    return key // 100, key % 100

"""Model workflows: build features, split by id, fit, evaluate, write and save.

Each workflow returns its comparison table as a DataFrame; metric rows are a
handful of numbers per model, turned into a DataFrame at the end.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..operators import features as feat
from ..operators import models
from ..session import path_exists, written
from ..sources.sinks import published

REGRESSION_SCHEMA = StructType([
    StructField("model", StringType()), StructField("train_rows", LongType()), StructField("test_rows", LongType()),
    StructField("rmse", DoubleType()), StructField("r2", DoubleType()),
])
IMPORTANCE_SCHEMA = StructType([
    StructField("feature", StringType()), StructField("importance", DoubleType()), StructField("rank", IntegerType()),
])


#: Feature rows that make up for the cost of a task of their own, and most rows of one task.
MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 250_000


def fit_partitions(n_rows: int, cores: int) -> int:
    """Tasks for one pass over ``n_rows`` feature rows: one per core, but fewer where rows
    are few, and more where a task would get too many."""
    return min(n_rows // MIN_TASK_ROWS + 1, max(cores, -(-n_rows // MAX_TASK_ROWS)))


def _persisted_split(rows: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Train and test sides, kept in memory (spilling to disk), and their numbers of rows.

    Fits read the narrow feature rows many times, and most of the time of a fit on few
    rows is the start of its tasks; so the rows are dealt by id over as many as they need.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    train, test = models.split(written(rows, "feature-rows"))
    n_train, n_test = train.count(), test.count()
    train, test = (
        side.repartition(fit_partitions(n, cores), "id").persist() for side, n in ((train, n_train), (test, n_test))
    )
    return train, test, n_train, n_test


def importance_table(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)], IMPORTANCE_SCHEMA)


def comment_count_regression(posts: DataFrame, out_dir: str) -> DataFrame:
    """Linear, forest and boosted-tree regressors of comment count, compared on held-out
    posts; writes the comparison and forest importances as CSV and saves the models."""
    spark = posts.sparkSession
    train, test, n_train, n_test = _persisted_split(feat.comment_regression_features(posts))
    fitted = models.fit_regressions(train, test, feat.REGRESSION_FEATURES)
    rows = [(name, n_train, n_test, rmse, r2) for name, (_, rmse, r2) in fitted.items()]
    for name, (model, _, _) in fitted.items():
        model.write().overwrite().save(os.path.join(out_dir, "models", name))
    importance = importance_table(spark, models.importances(fitted["random_forest"][0], feat.REGRESSION_FEATURES))
    published(importance, os.path.join(out_dir, "feature_importance"))
    train.unpersist()
    test.unpersist()
    return published(spark.createDataFrame(rows, REGRESSION_SCHEMA), os.path.join(out_dir, "comparison"))


def regression_feature_importance(posts: DataFrame, out_dir: str) -> DataFrame:
    """Importances of the random forest that :func:`comment_count_regression` saved under
    ``out_dir``, ranked, written as CSV.  Without a saved model it is trained first."""
    spark = posts.sparkSession
    saved = os.path.join(out_dir, "models", "random_forest")
    if not path_exists(spark, saved):
        comment_count_regression(posts, out_dir)
    table = importance_table(spark, models.importances(PipelineModel.load(saved), feat.REGRESSION_FEATURES))
    return published(table, os.path.join(out_dir, "feature_importance"))


def comment_regression_with_community(posts: DataFrame) -> DataFrame:
    """Regressions with the community added (capped index for trees, indicators for
    the linear model), next to the same models without it."""
    spark = posts.sparkSession
    train, test, n_train, n_test = _persisted_split(feat.comment_regression_features(posts))
    base = models.fit_regressions(train, test, feat.REGRESSION_FEATURES)
    tr, te = models.with_community(train, test)
    # Written once: every fit and metric would otherwise index and join again.
    tr, te = (written(side, "regression-rows") for side in models.attach_capped(tr, te))
    with_c = models.fit_regressions(
        tr, te, feat.REGRESSION_FEATURES, linear_extra=["community_onehot"], tree_extra=["community_top"],
        extra_stages=[models.one_hot_top()],
    )
    rows = [(name, n_train, n_test, with_c[name][1], with_c[name][2], base[name][1]) for name in base]
    schema = StructType(REGRESSION_SCHEMA.fields + [StructField("base_rmse", DoubleType())])
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, schema)


CLASSIFIER_FIELDS = [
    StructField("model", StringType()), StructField("train_rows", LongType()), StructField("test_rows", LongType()),
]


def viral_classifier(posts: DataFrame, out_dir: str) -> DataFrame:
    """Class-weighted logistic regression and a forest for viral posts; writes the
    comparison as CSV.  Class weights come from the training side only."""
    spark = posts.sparkSession
    train, test, n_train, n_test = _persisted_split(feat.viral_features(posts))
    n_viral = test.where(F.col("label") == 1.0).count()
    sides = models.classifier_rows(train, test)
    fitted = models.fit_classifiers(*sides, feat.VIRAL_FEATURES, weighted_lr=True, lr_iter=10)
    rows = [(name, n_train, n_test, n_viral, auc, f1, acc) for name, (_, auc, f1, acc) in fitted.items()]
    schema = StructType(CLASSIFIER_FIELDS + [
        StructField("viral_test_rows", LongType()), StructField("auc", DoubleType()),
        StructField("f1", DoubleType()), StructField("accuracy", DoubleType()),
    ])
    train.unpersist()
    test.unpersist()
    return published(spark.createDataFrame(rows, schema), os.path.join(out_dir, "comparison"))


def controversy_classifier(feature_rows: DataFrame, out_dir: str) -> DataFrame:
    """Logistic regression and a forest predicting controversial discussions."""
    spark = feature_rows.sparkSession
    train, test, n_train, n_test = _persisted_split(feature_rows)
    n_pos = test.where(F.col("label") == 1.0).count()
    sides = models.classifier_rows(train, test)
    fitted = models.fit_classifiers(*sides, feat.CONTROVERSY_FEATURES, weighted_lr=False, lr_iter=20)
    rows = [(name, n_train, n_test, n_pos, auc, f1, acc) for name, (_, auc, f1, acc) in fitted.items()]
    schema = StructType(CLASSIFIER_FIELDS + [
        StructField("positive_test_rows", LongType()), StructField("auc", DoubleType()),
        StructField("f1", DoubleType()), StructField("accuracy", DoubleType()),
    ])
    train.unpersist()
    test.unpersist()
    return published(spark.createDataFrame(rows, schema), os.path.join(out_dir, "comparison"))


def compare_with_extra(feature_rows: DataFrame, base_features, extra_features, weighted_lr: bool,
                       lr_iter: int) -> DataFrame:
    """The two classifiers with and without ``extra_features`` on the same split."""
    spark = feature_rows.sparkSession
    train, test, n_train, n_test = _persisted_split(feature_rows)
    sides = models.classifier_rows(train, test)
    base = models.fit_classifiers(*sides, base_features, weighted_lr, lr_iter)
    more = models.fit_classifiers(*sides, list(base_features) + list(extra_features), weighted_lr, lr_iter)
    rows = [(name, n_train, n_test, more[name][1], base[name][1], more[name][2], more[name][3]) for name in base]
    schema = StructType(CLASSIFIER_FIELDS + [
        StructField("auc", DoubleType()), StructField("base_auc", DoubleType()),
        StructField("f1", DoubleType()), StructField("accuracy", DoubleType()),
    ])
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, schema)

"""Model training and evaluation with Spark MLlib.

Every model is a ``Pipeline`` of an assembler, a std-only scaler and an
estimator; MLlib trains them with distributed aggregates (gradients and split
statistics are tree-aggregated), and evaluation metrics are distributed jobs.
Splits are by a hash of the post id, so they are the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .features import attach_index, community_index, with_class_weight
from .sampling import train_test_split

SEED = 42
TOP_COMMUNITIES = 1000
#: Columns of the comment-count regression that its models see as log(1 + x).
LOG_SCALED = ("label", "score", "title_length", "body_length")


def split(df: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Train and test sides by a hash of ``id``."""
    s = train_test_split(df, test_share)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def _pipeline(features: Sequence[str], estimator, scale: bool = True, extra_stages=()) -> Pipeline:
    stages = list(extra_stages)
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep")
    stages.append(assembler)
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    else:
        assembler.setOutputCol("features")
    stages.append(estimator)
    return Pipeline(stages=stages)


def regressors() -> dict:
    """The three comment-count regressors with their fixed settings."""
    return {
        "linear_regression": LinearRegression(regParam=0.1, maxIter=20, labelCol="label", featuresCol="features"),
        "random_forest": RandomForestRegressor(numTrees=50, maxDepth=6, seed=SEED, labelCol="label",
                                               featuresCol="features"),
        "gradient_boosted_trees": GBTRegressor(maxIter=30, maxDepth=5, seed=SEED, labelCol="label",
                                               featuresCol="features"),
    }


def regression_metrics(pred: DataFrame) -> tuple[float, float]:
    """RMSE and R² of predictions, from one pass over them."""
    error = F.col("label") - F.col("prediction")
    squares, variance = pred.agg(F.avg(error * error), F.var_pop("label")).first()
    if squares is None:
        return float("nan"), float("nan")
    return squares**0.5, 1 - squares / variance if variance else float("nan")


def log_scaled(df: DataFrame) -> DataFrame:
    """Heavy-tailed inputs and the label on a log scale, so that no single huge post rules a fit."""
    return df.withColumns({c: F.log1p(c) for c in LOG_SCALED})


def regression_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predictions on the label's own scale for rows that are not log-scaled."""
    return model.transform(log_scaled(df)).withColumns({c: F.expm1(c) for c in ("prediction", "label")})


def fit_regressions(train: DataFrame, test: DataFrame, features: Sequence[str],
                    linear_extra: Sequence[str] = (), tree_extra: Sequence[str] = (), extra_stages=()) -> dict:
    """Fit the three regressors on log-scaled rows; returns name -> (fitted PipelineModel, rmse, r2)."""
    scaled = log_scaled(train)
    out = {}
    for name, est in regressors().items():
        cols = list(features) + list(linear_extra if name == "linear_regression" else tree_extra)
        model = _pipeline(cols, est, extra_stages=extra_stages if name == "linear_regression" else ()).fit(scaled)
        rmse, r2 = regression_metrics(regression_predictions(model, test))
        out[name] = (model, rmse, r2)
    return out


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Feature importances of the tree stage of a fitted pipeline (one small vector)."""
    vec = model.stages[-1].featureImportances
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def classification_metrics(pred: DataFrame) -> tuple[float, float, float]:
    """AUC on the positive-class probability, weighted F1, accuracy."""
    scored = pred.withColumn("_p1", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_p1",
                                        metricName="areaUnderROC").evaluate(scored)
    mc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    return auc, mc.evaluate(pred, {mc.metricName: "f1"}), mc.evaluate(pred, {mc.metricName: "accuracy"})


def with_community(train: DataFrame, test: DataFrame, cap: int | None = None,
                   out: str = "community_index") -> tuple[DataFrame, DataFrame]:
    """Index communities by frequency on the training rows and attach the index to
    both sides (unseen and NULL names take the extra bucket)."""
    index = community_index(train)
    return attach_index(train, index, out=out, cap=cap), attach_index(test, index, out=out, cap=cap)


def classifier_pipeline(features: Sequence[str], estimator) -> Pipeline:
    """Assembler, std-only scaler and ``estimator``, as the classifiers use them."""
    return _pipeline(features, estimator)


def logistic(weighted: bool, max_iter: int) -> LogisticRegression:
    lr = LogisticRegression(regParam=0.01, maxIter=max_iter, labelCol="label", featuresCol="features")
    if weighted:
        lr.setWeightCol("weight")
    return lr


def forest_classifier() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=50, maxDepth=6, seed=SEED, labelCol="label", featuresCol="features")


def classifier_rows(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the community indexes that :func:`fit_classifiers` needs, written
    once: every fit and metric would otherwise index and join again."""
    tr, te = (written(side, "classifier-rows") for side in attach_capped(*with_community(train, test)))
    return tr, te


def fit_classifiers(tr: DataFrame, te: DataFrame, features: Sequence[str], weighted_lr: bool, lr_iter: int) -> dict:
    """Logistic regression on the plain community index and a forest on the capped index,
    from :func:`classifier_rows`; returns name -> (fitted model, auc, f1, accuracy)."""
    if weighted_lr:
        tr = with_class_weight(tr)
    out = {}
    lr_model = _pipeline(list(features) + ["community_index"], logistic(weighted_lr, lr_iter)).fit(tr)
    out["logistic_regression"] = (lr_model, *classification_metrics(lr_model.transform(te)))
    rf_model = _pipeline(list(features) + ["community_top"], forest_classifier()).fit(tr)
    out["random_forest"] = (rf_model, *classification_metrics(rf_model.transform(te)))
    return out


def attach_capped(train: DataFrame, test: DataFrame, cap: int = TOP_COMMUNITIES) -> tuple[DataFrame, DataFrame]:
    """Add ``community_top`` = index capped to the ``cap`` most frequent names + other.

    Trees split it by frequency rank.  As a category with 1,000 values it only led them
    to learn the few viral posts of small tables by heart.
    """
    capped = F.least(F.col("community_index"), F.lit(float(cap))).alias("community_top")
    return train.select("*", capped), test.select("*", capped)


def one_hot_top(cap: int = TOP_COMMUNITIES) -> OneHotEncoder:
    """Indicators for the ``cap`` most frequent communities (the "other" bucket is the
    dropped last category)."""
    return OneHotEncoder(inputCols=["community_top"], outputCols=["community_onehot"], dropLast=True,
                         handleInvalid="keep")

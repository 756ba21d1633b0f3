"""Two-class word-count (Naive Bayes) sentiment model with negation handling.

Training counts token occurrences per class with one distributed aggregate.
Scoring looks tokens up in the model with a hash join (broadcast when the
model's size allows) and sums per text with map-side combined aggregation.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import count_true, mean_half_up, ratio_half_up, viral_flag
from ..functions.text import sentiment_tokens
from ..session import path_exists

#: Partition column of saved models: when each was saved.
SAVED = "saved"
POSITIVE = "positive"
NEGATIVE = "negative"


def labelled_examples(examples: DataFrame) -> DataFrame:
    """Examples usable for training: text present, label exactly positive/negative."""
    return examples.where(F.col("text").isNotNull() & F.col("label").isin(POSITIVE, NEGATIVE))


def train_sentiment_model(examples: DataFrame) -> DataFrame:
    """Model table: one row per token with ``pos_count``/``neg_count`` occurrences,
    plus a row with NULL token holding the numbers of positive/negative examples."""
    used = labelled_examples(examples).select("label", sentiment_tokens("text").alias("tokens"))
    is_pos = F.col("label") == F.lit(POSITIVE)
    tokens = (
        used.select("label", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count_true(F.col("label") == F.lit(POSITIVE)).alias("pos_count"),
             count_true(F.col("label") == F.lit(NEGATIVE)).alias("neg_count"))
    )
    priors = used.agg(
        F.lit(None).cast("string").alias("token"),
        count_true(is_pos).alias("pos_count"),
        count_true(~is_pos).alias("neg_count"),
    )
    return tokens.unionByName(priors)


def save_model(model: DataFrame, folder: str) -> DataFrame:
    """Save ``model`` beside the earlier ones in ``folder``, which running jobs may still read."""
    path = os.path.join(folder, f"{SAVED}={time.time_ns()}")
    model.write.parquet(path)
    return model.sparkSession.read.schema(model.schema).parquet(path)


def saved_model(spark: SparkSession, folder: str) -> DataFrame | None:
    """The model saved last in ``folder``, or None."""
    if not path_exists(spark, folder):
        return None
    models = spark.read.parquet(folder)
    latest = models.agg(F.max(SAVED)).first()[0]
    return models.where(F.col(SAVED) == latest).drop(SAVED)


def _model_stats(model: DataFrame) -> DataFrame:
    """One row: class priors (log), log denominators ``P+V`` and ``N+V``."""
    words = model.where(F.col("token").isNotNull())
    prior = model.where(F.col("token").isNull())
    stats = words.agg(
        F.coalesce(F.sum("pos_count"), F.lit(0)).alias("_P"),
        F.coalesce(F.sum("neg_count"), F.lit(0)).alias("_N"),
        F.count(F.lit(1)).alias("_V"),
    )
    total = F.col("pos_count") + F.col("neg_count")
    return stats.crossJoin(prior.select(
        F.ln(F.col("pos_count") / total).alias("_lp_prior"),
        F.ln(F.col("neg_count") / total).alias("_ln_prior"),
    )).select(
        "_lp_prior", "_ln_prior",
        F.ln(F.col("_P") + F.col("_V")).alias("_lp_den"),
        F.ln(F.col("_N") + F.col("_V")).alias("_ln_den"),
    )


def label_texts(df: DataFrame, text: str, model: DataFrame, out: str = "sentiment_label",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``out`` = positive / negative / na (no known token or a tie) / NULL (no tokens).

    Scores are ``ln(prior) + sum over known token occurrences ln((count+1)/(P+V))``
    per class.  Tokens are exploded and joined with the model; Spark
    broadcasts the model where its size in bytes allows.  The per-row sums are then an aggregate on a row key whose rows sit
    in one partition, so map-side partial aggregation reduces them to one row
    per input row before anything is shuffled.  ``keep`` = columns carried to
    the output (default: all of ``df``).
    """
    keep = list(df.columns) if keep is None else list(keep)
    stats = _model_stats(model)
    words = model.where(F.col("token").isNotNull()).select(
        "token", F.ln(F.col("pos_count") + 1).alias("_p"), F.ln(F.col("neg_count") + 1).alias("_n")
    )
    keyed = df.select(*keep, F.monotonically_increasing_id().alias("_row"), sentiment_tokens(text).alias("_tokens"))
    exploded = keyed.select(
        "_row", *keep, F.coalesce(F.size("_tokens"), F.lit(0)).alias("_ntok"), F.explode_outer("_tokens").alias("token")
    )
    per_row = exploded.join(words, "token", "left").groupBy("_row", *keep, "_ntok").agg(
        F.coalesce(F.sum("_p"), F.lit(0.0)).alias("_sp"),
        F.coalesce(F.sum("_n"), F.lit(0.0)).alias("_sn"),
        F.count("_p").alias("_k"),
    )
    k = F.col("_k")
    lp = F.col("_lp_prior") + F.col("_sp") - k * F.col("_lp_den")
    ln_ = F.col("_ln_prior") + F.col("_sn") - k * F.col("_ln_den")
    label = (
        F.when(F.col("_ntok") == 0, F.lit(None).cast("string"))
        .when(k == 0, F.lit("na"))
        .when(lp > ln_, F.lit(POSITIVE))
        .when(lp < ln_, F.lit(NEGATIVE))
        .otherwise(F.lit("na"))
    )
    return per_row.crossJoin(F.broadcast(stats)).select(*keep, label.alias(out))


def sentiment_engagement(labelled: DataFrame) -> DataFrame:
    """Engagement and viral share of clean titled posts by title sentiment."""
    return (
        labelled.groupBy("sentiment_label")
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            mean_half_up("score", 2).alias("avg_score"),
            mean_half_up("num_comments", 2).alias("avg_comments"),
            count_true(viral_flag()).alias("viral_posts"),
        )
        .withColumn("viral_rate_pct", ratio_half_up("viral_posts", "post_count", 3, percent=True))
        .orderBy(F.asc_nulls_first("sentiment_label"))
    )


def community_sentiment_mix(labelled: DataFrame, top: int = 40) -> DataFrame:
    """The ``top`` largest (community, title sentiment) pairs."""
    return (
        labelled.groupBy("community", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("post_count"))
        .orderBy(F.desc("post_count"), F.asc_nulls_last("community"), F.asc_nulls_last("sentiment_label"))
        .limit(top)
    )


def sentiment_model_evaluation(examples: DataFrame, test_mod: int = 5) -> DataFrame:
    """Hold-out accuracy: ``example_id mod test_mod = 0`` is test, the rest trains."""
    used = labelled_examples(examples)
    is_test = F.pmod(F.col("example_id"), F.lit(test_mod)) == 0
    train = used.where(~is_test)
    test = used.where(is_test)
    model = train_sentiment_model(train)
    scored = label_texts(test, "text", model, "predicted")
    right = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_examples"),
        count_true(right).alias("_right"),
        count_true(F.col("label") == F.lit(POSITIVE)).alias("_pos"),
    )
    return counts.crossJoin(train.agg(F.count(F.lit(1)).alias("train_examples"))).select(
        "train_examples",
        "test_examples",
        (F.col("_right") / F.col("test_examples")).alias("accuracy"),
        (F.greatest(F.col("_pos"), F.col("test_examples") - F.col("_pos")) / F.col("test_examples")).alias(
            "majority_accuracy"
        ),
    )

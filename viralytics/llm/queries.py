"""Entry points of the corpus operators: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .columns import id_fold, read_corpus, text_batches
from .decontaminate import find_test_passages, hit_words
from .inner_products import top_inner_products
from .language_id import identify_languages, learn_dictionaries
from .line_dedup import drop_boilerplate
from .mixing import cycled_weights, mix_sources
from .ngram_join import similar_groups
from .personal_data import KINDS, find_personal_data
from .quality import ACCEPT, fit_quality, quality_score, statistics_of
from .repeated_passages import drop_repeated_passages
from .source_audit import audit_sources
from .url_filter import judge_urls

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_corpus(spark, data_dir, "benchmark")).drop("text")
    n_hit = hit_words()
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("contamination.hits").alias("hits"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    known = learn_dictionaries(docs.where(id_fold("doc_id", 4) != 2))
    guessed = identify_languages(docs.select("doc_id", "text"), known)
    return guessed.select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.margin").alias("margin"),
        F.col("language.accepted").alias("accepted"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL may be used, and the rule that says so."""
    judged = judge_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "judgement.host", "judgement.path", "judgement.rule", "judgement.verdict")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    described = written(docs.select("doc_id", statistics_of("text").alias("statistics")), "text-statistics")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality").where(id_fold("doc_id", 5) != 0)
    model = fit_quality(described.join(labels, "doc_id"))
    return described.select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        quality_score(model, F.col("statistics")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, cycled_weights(docs, (3, 1, 2)))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share at least 85 percent of their four-word shingles."""
    return similar_groups(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), n=4, percent=85)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds email and IP addresses, card and phone numbers."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document remains without passages of 200 bytes that occur elsewhere."""
    found = drop_repeated_passages(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("passages.removed", lambda span: span["end"] - span["start"])
    with text_batches(spark):
        return written(
            found.select(
                "doc_id",
                "passages.n_bytes",
                F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_removed"),
                F.size("passages.removed").cast("bigint").alias("n_spans"),
                F.sha2("passages.kept", 256).alias("kept_sha256"),
            ),
            "kept-text",
        )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the word use of each source apart from its language and from other sources."""
    return audit_sources(read_corpus(spark, data_dir, "documents"))

"""Clean a corpus for training: from raw documents to the final mix of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viralytics.llm.columns import free_names, id_fold, read_corpus
from viralytics.llm.decontaminate import without_test_passages
from viralytics.llm.line_dedup import drop_boilerplate
from viralytics.llm.mixing import cycled_weights, mix_sources, repeated_documents
from viralytics.llm.ngram_join import one_of_each_group
from viralytics.llm.quality import keep_good
from viralytics.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; one fold of labels is never learned from."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", "quality").where(id_fold("doc_id", 5) != 0)
    return keep_good(docs, labels)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove from every document the lines that its source repeats on many documents."""
    (dropped,) = free_names(docs, "dropped_lines")
    length = F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return drop_boilerplate(docs, dropped_col=dropped).withColumn("n_chars", length).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_test_passages(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat whole documents so that their sources stand in about the wanted proportions."""
    return repeated_documents(mix_sources(docs, cycled_weights(docs, (3, 1, 2)), whole_documents=True))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each to what the one before has written."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

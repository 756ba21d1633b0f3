"""Title vocabulary, TF-IDF by viral group and words distinctive of viral titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_true, viral_flag
from ..functions.text import split_terms

GROUPS = ("viral", "average")


def title_tokens(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per post with a title: lower-cased terms, stop words and empty strings removed.

    The stop words travel with the titles as one array: a list for a language, whose
    length does not grow with the posts.
    """
    stop = stop_words.where(F.col("word").isNotNull()).agg(F.collect_set("word").alias("_stop"))
    rows = posts.where(F.col("title").isNotNull()).crossJoin(stop)
    return rows.select("id", split_terms("title", F.col("_stop")).alias("terms"))


def title_documents(clean: DataFrame, min_title_length: int = 5) -> DataFrame:
    """Documents of the vocabulary jobs: titles of clean posts longer than
    ``min_title_length`` with their viral group ('viral', 'average', NULL when the flag
    is unknown)."""
    flag = viral_flag()
    return clean.where(F.length("title") > F.lit(min_title_length)).select(
        "title", F.when(flag, F.lit("viral")).when(~flag, F.lit("average")).alias("group")
    )


def term_statistics(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per term: how often and in how many documents it stands, overall and per group.

    One pass over the titles; stop words are taken out of the far smaller result.
    """
    terms = docs.select("group", F.array_sort(split_terms("title")).alias("terms"))
    # Among sorted terms, a term is new to its document where the one before it differs.
    marked = F.transform(
        "terms", lambda t, i: F.struct(t.alias("term"), (~F.get("terms", i - 1).eqNullSafe(t)).alias("first"))
    )
    counts = [F.count(F.lit(1)).alias("term_count"), count_true(F.col("first")).alias("doc_count")]
    for group in GROUPS:
        mine = F.col("group") == group
        counts += [count_true(mine).alias(f"{group}_count"), count_true(mine & F.col("first")).alias(f"{group}_docs")]
    stats = terms.select("group", F.inline(marked)).groupBy("term").agg(*counts)
    return stats.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")


def _vocabulary(docs: DataFrame, stop_words: DataFrame, size: int = 10000, min_docs: int = 5) -> DataFrame:
    stats = term_statistics(docs, stop_words).where(F.col("doc_count") >= F.lit(min_docs))
    totals = docs.agg(
        F.count(F.lit(1)).alias("all_titles"), *[count_true(F.col("group") == g).alias(f"{g}_titles") for g in GROUPS]
    )
    top = stats.orderBy(F.desc("term_count"), F.asc("term")).limit(size)
    return top.crossJoin(totals).withColumn("idf", F.ln((F.col("all_titles") + 1) / (F.col("doc_count") + 1)))


def title_vocabulary(docs: DataFrame, stop_words: DataFrame, size: int = 10000, min_docs: int = 5) -> DataFrame:
    """Terms in at least ``min_docs`` documents, the ``size`` most frequent (ties by
    term), with term count, document count and ``idf = ln((m+1)/(df+1))``."""
    return _vocabulary(docs, stop_words, size, min_docs).select("term", "term_count", "doc_count", "idf")


def viral_vocabulary_tfidf(docs: DataFrame, stop_words: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` vocabulary terms of each group by TF-IDF summed over the group's titles
    (score 0 excluded), ranked, with the mean over these titles."""
    per_group = F.array(
        *[F.struct(F.lit(g).alias("group"), F.col(f"{g}_count").alias("n"), F.col(f"{g}_titles").alias("titles")) for g in GROUPS]
    )
    score = F.col("n") * F.col("idf")
    scores = _vocabulary(docs, stop_words).select("term", "idf", F.inline(per_group)).where(score > 0).select(
        "group", "term", score.alias("tfidf_score"), (score / F.col("titles")).alias("mean_tfidf")
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("tfidf_score"), F.asc("term")))
    return (
        scores.withColumn("rank", rank)
        .where(F.col("rank") <= F.lit(top))
        .select("group", F.col("rank").cast("int"), "term", "tfidf_score", "mean_tfidf")
        .orderBy("group", "rank")
    )


def distinctive_viral_words(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Vocabulary terms found in viral titles and in no average title."""
    return _vocabulary(docs, stop_words).where((F.col("viral_docs") > 0) & (F.col("average_docs") == 0)).select(
        "term", "viral_docs", (F.col("viral_count") * F.col("idf")).alias("tfidf_score")
    )

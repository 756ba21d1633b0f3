"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables (``submissions``, ``comments``,
``sentiment_examples``, ``stop_words``) as Parquet.  Jobs that publish a report
write it under :func:`viralytics.session.output_dir` and return the rows as
written.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    audience,
    authors,
    circles,
    controversy,
    deletions,
    distribution,
    drift,
    influence,
    lifetime,
    overlap,
    features,
    models,
    moments,
    quality,
    rings,
    sampling,
    score_norms,
    sentiment,
    snapshots,
    survival,
    threads,
    timing,
    trends,
    virality,
    vocabulary,
)
from .operators.clean import clean_posts
from .plans import modeling, recommend, refresh, reports, scoring, topics
from .sources import ingest
from .sources.schemas import SCHEMAS
from .streaming import jobs as streaming
from .session import output_dir, spread, written
from .sources.sinks import published, write_partitioned
from .sources.tables import (
    read_comment_parents,
    read_comments,
    read_month,
    read_sentiment_examples,
    read_stop_words,
    read_submissions,
    read_table,
    stream_location,
    table_path,
)


def _report_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_dir(spark), "reports", name)


def _clean(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return clean_posts(read_submissions(spark, data_dir), **kw)


# --- posts and virality -------------------------------------------------------

def clean_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary posts used by the analyses."""
    return _clean(spark, data_dir)


def community_virality_absolute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 communities by share of viral posts (fixed bar), written as CSV."""
    result = virality.community_virality_absolute(_clean(spark, data_dir))
    return published(result, _report_path(spark, "community_virality_absolute"))


def community_virality_relative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 communities by share of posts at 10x their median score, written as CSV."""
    result = virality.community_virality_relative(_clean(spark, data_dir))
    return published(result, _report_path(spark, "community_virality_relative"))


def community_virality_relative_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative viral share with an approximate community median."""
    return virality.community_virality_relative(_clean(spark, data_dir), approx=True)


def viral_rate_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = virality.viral_rate_by_hour(_clean(spark, data_dir))
    return published(result, _report_path(spark, "viral_rate_by_hour"))


def viral_rate_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = virality.viral_rate_by_weekday(_clean(spark, data_dir))
    return published(result, _report_path(spark, "viral_rate_by_weekday"))


def hour_weekday_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return virality.hour_weekday_heatmap(_clean(spark, data_dir))


def community_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return virality.community_monthly_trend(_clean(spark, data_dir))


def viral_flag_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return virality.viral_flag_summary(_clean(spark, data_dir))


# --- distribution ---------------------------------------------------------------

def score_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.score_percentiles(_clean(spark, data_dir, non_negative_score=True))


def score_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.score_percentiles(_clean(spark, data_dir, non_negative_score=True), approx=True)


def score_bucket_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = distribution.score_bucket_distribution(_clean(spark, data_dir, non_negative_score=True))
    return published(result, _report_path(spark, "score_bucket_distribution"))


def score_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = distribution.score_concentration(_clean(spark, data_dir, non_negative_score=True))
    return published(result, _report_path(spark, "score_concentration"))


def gini_coefficient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.gini_coefficient(_clean(spark, data_dir, non_negative_score=True))


def lorenz_cut_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.lorenz_cut_shares(_clean(spark, data_dir, non_negative_score=True))


# --- authors ----------------------------------------------------------------------

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.author_history(_clean(spark, data_dir, drop_bots=True))


def author_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir)


def author_activity_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = authors.author_activity_buckets(_history(spark, data_dir))
    return published(result, _report_path(spark, "author_activity_buckets"))


def top_authors_by_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = authors.top_authors_by_posts(_history(spark, data_dir))
    return published(result, _report_path(spark, "top_authors_by_posts"))


def distinct_authors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.distinct_authors_approx(_clean(spark, data_dir, drop_bots=True))


def author_prior_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.author_prior_history(_clean(spark, data_dir))


def community_author_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared real post authors for every pair of the 20 communities with the most authors."""
    return overlap.community_author_overlap(read_submissions(spark, data_dir))


# --- sampling and data quality ------------------------------------------------------

def hash_sample_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 % of posts by a hash of their id."""
    return sampling.hash_sample(read_submissions(spark, data_dir), n=200)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.train_test_split(read_submissions(spark, data_dir), test_share=20).select("id", "split")


def first_posts_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500,000 post rows in id order (development subset)."""
    return sampling.first_rows(read_submissions(spark, data_dir), 500_000)


def month_partition_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump month 2023-06 of the posts."""
    return read_month(read_submissions(spark, data_dir), 2023, 6)


def late_arrival_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_counts(read_submissions(spark, data_dir), read_comments(spark, data_dir))


def orphan_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_comments(read_comments(spark, data_dir), read_submissions(spark, data_dir))


def comment_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.comment_count_reconciliation(read_submissions(spark, data_dir), read_comments(spark, data_dir))


def dump_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids, repeats and time span of every dump month, missing months shown."""
    return quality.dump_inventory(read_submissions(spark, data_dir), read_comments(spark, data_dir))


def erase_deleted_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dumps by month with deletions carried to all snapshots; return what each row shows."""
    shown = []
    for kind, name, text in (("post", "submissions", "selftext"), ("comment", "comments", "body")):
        rows = deletions.erase_deleted(read_table(spark, data_dir, name), text)
        write_partitioned(rows, _table_path(spark, data_dir, f"erased_{name}"))
        shown.append(rows.select(F.lit(kind).alias("kind"), "id", "retrieved_on", "yyyy", "mm", "author", F.col(text).alias("text")))
    return shown[0].unionByName(shown[1])


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:10]
    return os.path.join(output_dir(spark), "tables", f"{os.path.basename(data_dir.rstrip('/'))}-{key}", name)


def latest_submission_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the post dump into the current-posts table and return that table."""
    table = _table_path(spark, data_dir, "submissions_current")
    return snapshots.upsert_latest(spark, table, read_submissions(spark, data_dir), "submissions")


def latest_comment_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the comment dump into the current-comments table and return that table."""
    table = _table_path(spark, data_dir, "comments_current")
    return snapshots.upsert_latest(spark, table, read_comments(spark, data_dir), "comments")


# --- snapshot growth ---------------------------------------------------------------

def post_lifetime_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: growth in score and comments from its first to its latest dump snapshot."""
    return lifetime.post_lifetime_engagement(read_submissions(spark, data_dir))


def engagement_growth_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast viral and average posts gain score and comments between snapshots."""
    return lifetime.engagement_growth_by_group(lifetime.post_lifetime_engagement(read_submissions(spark, data_dir)))


# --- vocabulary ----------------------------------------------------------------------

def title_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = spread(read_submissions(spark, data_dir).select("id", "title"), "id")
    return vocabulary.title_tokens(posts, read_stop_words(spark, data_dir))


def _title_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = spread(_clean(spark, data_dir).select("id", "title", "score", "num_comments"), "id")
    return vocabulary.title_documents(posts)


def title_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.title_vocabulary(_title_docs(spark, data_dir), read_stop_words(spark, data_dir))


def viral_vocabulary_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = vocabulary.viral_vocabulary_tfidf(_title_docs(spark, data_dir), read_stop_words(spark, data_dir))
    return published(result, _report_path(spark, "viral_vocabulary_tfidf"))


def distinctive_viral_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.distinctive_viral_words(_title_docs(spark, data_dir), read_stop_words(spark, data_dir))


def title_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of all titles, with their volume and viral share."""
    return topics.title_topics(_title_docs(spark, data_dir), read_stop_words(spark, data_dir))


# --- sentiment -----------------------------------------------------------------------

def train_sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model, save it for the jobs that label texts, and return it."""
    model = sentiment.train_sentiment_model(read_sentiment_examples(spark, data_dir))
    return sentiment.save_model(model, _table_path(spark, data_dir, "sentiment_model"))


def _sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model saved last; trained first if there is none yet."""
    saved = sentiment.saved_model(spark, _table_path(spark, data_dir, "sentiment_model"))
    return train_sentiment_model_job(spark, data_dir) if saved is None else saved


def title_sentiment_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = spread(read_submissions(spark, data_dir).select("id", "title"), "id")
    return sentiment.label_texts(posts, "title", _sentiment_model(spark, data_dir))


def comment_sentiment_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = controversy.comment_sentiment_labels(read_comments(spark, data_dir), _sentiment_model(spark, data_dir))
    return labelled.drop("score")


def sentiment_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_model_evaluation(read_sentiment_examples(spark, data_dir))


def _labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    titled = clean.where(F.col("title").isNotNull() & (F.length("title") > 10)).select(
        "id", "community", "score", "num_comments", "title"
    )
    # Only the columns the title reports use travel with each label.
    return sentiment.label_texts(
        spread(titled, "id"), "title", _sentiment_model(spark, data_dir),
        keep=["id", "community", "score", "num_comments"],
    )


def sentiment_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = sentiment.sentiment_engagement(_labelled_titles(spark, data_dir))
    return published(result, _report_path(spark, "sentiment_engagement"))


def community_sentiment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = sentiment.community_sentiment_mix(_labelled_titles(spark, data_dir))
    return published(result, _report_path(spark, "community_sentiment_mix"))


# --- controversy ---------------------------------------------------------------------

def _spread(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _sentiment_model(spark, data_dir)
    labelled = controversy.comment_sentiment_labels(read_comments(spark, data_dir), model, with_id=False)
    return controversy.sentiment_spread(labelled)


def comment_sentiment_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spread(spark, data_dir)


def controversy_vs_consensus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = controversy.spread_with_posts(_spread(spark, data_dir), read_submissions(spark, data_dir))
    result = controversy.controversy_vs_consensus(joined)
    return published(result, _report_path(spark, "controversy_vs_consensus"))


def top_controversial_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = controversy.spread_with_posts(_spread(spark, data_dir), read_submissions(spark, data_dir))
    result = controversy.top_controversial_communities(joined)
    return published(result, _report_path(spark, "top_controversial_communities"))


def controversy_rate_per_post_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return controversy.controversy_rate_per_post(read_comments(spark, data_dir))


def controversy_label_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = controversy.controversy_rate_per_post(read_comments(spark, data_dir))
    return controversy.controversy_label_agreement(_spread(spark, data_dir), rates)


def virality_by_tone_and_controversy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether positive, negative or disputed posts go viral, written as CSV."""
    result = trends.virality_by_tone(_labelled_titles(spark, data_dir), _spread(spark, data_dir))
    return published(result, _report_path(spark, "virality_by_tone_and_controversy"))


# --- discussions and trends ------------------------------------------------------------

def thread_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, width and structural virality of each post's reply tree."""
    return threads.thread_shape(threads.reply_tree(read_comment_parents(spark, data_dir)))


def reply_depth_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and controversy of comments by their depth in the discussion."""
    tree = threads.reply_tree(read_comment_parents(spark, data_dir))
    return threads.reply_depth_profile(tree, read_comments(spark, data_dir))


def author_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors over the network of who answers whom."""
    return influence.author_influence(
        influence.reply_network(
            read_comment_parents(spark, data_dir), read_comments(spark, data_dir), read_submissions(spark, data_dir)
        )
    )


def viral_rate_by_early_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viral share of posts by the comments of their first hour, written as CSV."""
    result = trends.viral_rate_by_early_comments(_clean(spark, data_dir), read_comments(spark, data_dir))
    return published(result, _report_path(spark, "viral_rate_by_early_comments"))


def title_spread_across_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that appear in several communities, and how they moved on."""
    return trends.title_spread(_clean(spark, data_dir))


def trending_title_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's fifty title words with the largest growth."""
    return trends.trending_title_words(_clean(spark, data_dir), read_stop_words(spark, data_dir))


def author_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new authors that is active in every later month."""
    return trends.author_retention(read_submissions(spark, data_dir), read_comments(spark, data_dir))


def community_score_norms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual and outstanding scores per community and dump month, from stored monthly summaries."""
    table = _table_path(spark, data_dir, "community_score_sketches")
    return score_norms.community_score_norms(score_norms.add_new_months(spark, _clean(spark, data_dir), table))


def community_audience_kept_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors active in each community per month, and how many of them were there the month before."""
    return audience.community_audience_kept(
        audience.active_authors(read_submissions(spark, data_dir), read_comments(spark, data_dir))
    )


def _reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.reply_network(
        read_comment_parents(spark, data_dir), read_comments(spark, data_dir), read_submissions(spark, data_dir)
    )


def author_reply_circles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of authors who mostly answer each other."""
    return circles.author_reply_circles(_reply_network(spark, data_dir))


def author_reply_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of an author's conversation partners also talk with each other."""
    return circles.author_reply_clustering(_reply_network(spark, data_dir))


def discussion_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long discussions of viral and of average posts last."""
    return survival.discussion_survival(_clean(spark, data_dir), read_comments(spark, data_dir))


def post_score_at_comment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and size of the discussion that a post had when each comment was written."""
    return moments.post_score_at_comment(read_comments(spark, data_dir), read_submissions(spark, data_dir))


def community_level_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady posting volume per community."""
    return timing.community_level_shifts(read_submissions(spark, data_dir))


def posting_hour_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether posts of the same communities and kinds do better at some hours."""
    return timing.posting_hour_effect(_clean(spark, data_dir))


def recommend_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities that each author may like next; how often such suggestions came true in the
    latest month is written as a report."""
    active = audience.active_authors(read_submissions(spark, data_dir), read_comments(spark, data_dir))
    active = written(active.distinct(), "active-authors")
    published(recommend.suggestions_come_true(active), _report_path(spark, "suggested_communities_come_true"))
    return recommend.recommend_communities(active)


def divisive_comment_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that occur more, or less, often in controversial comments."""
    return controversy.divisive_comment_words(read_comments(spark, data_dir), read_stop_words(spark, data_dir))


def feature_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the viral models has moved in every dump month."""
    return drift.feature_drift_by_month(read_submissions(spark, data_dir))


def co_commenting_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of authors who repeatedly comment on the same posts within minutes of each other."""
    return rings.co_commenting_rings(read_comments(spark, data_dir))


# --- features and models ---------------------------------------------------------------

def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return _table_path(spark, data_dir, os.path.join("models", name))


def comment_regression_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.comment_regression_features(read_submissions(spark, data_dir))


def viral_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.viral_features(read_submissions(spark, data_dir))


def _controversy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = controversy.controversy_rate_per_post(read_comments(spark, data_dir))
    return features.controversy_features(rates, read_submissions(spark, data_dir))


def controversy_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _controversy_features(spark, data_dir)


def community_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.community_index(read_submissions(spark, data_dir))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = models.split(features.viral_features(read_submissions(spark, data_dir)))
    return features.class_weights(train)


def feature_scaling_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = models.split(features.comment_regression_features(read_submissions(spark, data_dir)))
    return features.feature_scaling_stats(train)


def comment_count_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.comment_count_regression(
        read_submissions(spark, data_dir), _model_dir(spark, data_dir, "comment_count_regression")
    )


def regression_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.regression_feature_importance(
        read_submissions(spark, data_dir), _model_dir(spark, data_dir, "comment_count_regression")
    )


def comment_regression_with_community_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.comment_regression_with_community(read_submissions(spark, data_dir))


def viral_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.viral_classifier(read_submissions(spark, data_dir), _model_dir(spark, data_dir, "viral_classifier"))


def controversy_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.controversy_classifier(
        _controversy_features(spark, data_dir), _model_dir(spark, data_dir, "controversy_classifier")
    )


def viral_classifier_with_author_prior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = authors.with_author_prior(clean_posts(read_submissions(spark, data_dir)))
    extra = ["prior_posts", "prior_viral_rate"]
    return modeling.compare_with_extra(
        features.viral_features(rows, extra=extra), features.VIRAL_FEATURES, extra, weighted_lr=True, lr_iter=10
    )


def controversy_classifier_with_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    spread = _spread(spark, data_dir).select(
        F.col("post_id").alias("_pid"), "mean_sentiment", "sentiment_variance"
    )
    rows = _controversy_features(spark, data_dir)
    joined = rows.join(spread, rows["id"] == spread["_pid"], "left").drop("_pid").fillna(
        0.0, ["mean_sentiment", "sentiment_variance"]
    )
    return modeling.compare_with_extra(
        joined, features.CONTROVERSY_FEATURES, ["mean_sentiment", "sentiment_variance"], weighted_lr=False, lr_iter=20
    )


# --- ingestion -------------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    target = _table_path(spark, data_dir, f"ingested_{kind}")
    counts = ingest.ingest(spark, table_path(spark, data_dir, kind), target, kind)
    published(counts, _report_path(spark, f"ingest_{kind}_counts"))
    return ingest.read_good(spark, target, kind)


def ingest_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the post dump; good rows go to a month-partitioned table, bad rows to quarantine."""
    return _ingest(spark, data_dir, "submissions")


def ingest_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the comment dump; good rows go to a month-partitioned table, bad rows to quarantine."""
    return _ingest(spark, data_dir, "comments")


# --- streaming -------------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder, glob = stream_location(spark, data_dir, name)
    return streaming.read_stream(spark, folder, SCHEMAS[name], glob)


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = _table_path(spark, data_dir, os.path.join("streams", name))
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_comment_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, data_dir, "comment_snapshots")
    return streaming.comment_snapshots(spark, _stream(spark, data_dir, "comments"), table, ckpt)


def stream_post_comment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, data_dir, "post_comment_counts")
    return streaming.post_comment_counts(spark, _stream(spark, data_dir, "comments"), table, ckpt)


def stream_hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, data_dir, "hourly_activity")
    return streaming.hourly_activity(
        spark, _stream(spark, data_dir, "submissions"), _stream(spark, data_dir, "comments"), table, ckpt
    )


def stream_viral_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, data_dir, "viral_alerts")
    return streaming.viral_alerts(spark, _stream(spark, data_dir, "submissions"), table, ckpt)


def stream_comment_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts in which discussions flare up."""
    table, ckpt = _stream_paths(spark, data_dir, "comment_bursts")
    return streaming.comment_bursts(spark, _stream(spark, data_dir, "comments"), table, ckpt)


# --- report suite, scoring and refresh ---------------------------------------------------

def run_report_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory reports over the post dump, one CSV each; return their row counts."""
    out = _table_path(spark, data_dir, "report_suite")
    return reports.run_report_suite(read_submissions(spark, data_dir), out)


def score_new_posts_viral_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newest dump month's clean posts with the viral model saved for that month.
    The first run for a month trains it on all months before."""
    posts = read_submissions(spark, data_dir)
    year, month = scoring.latest_month(posts)
    model_dir = _model_dir(spark, data_dir, os.path.join("viral_scoring", str(scoring.month_key(year, month))))
    if not scoring.is_trained(spark, model_dir):
        scoring.train_viral_model(posts, scoring.month_key(year, month), model_dir)
    out = _table_path(spark, data_dir, "viral_predictions")
    return scoring.score_month(spark, posts, year, month, model_dir, out)


def incremental_monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the refresh state up to date with the dumps, month by month; returns the step log."""
    state = _table_path(spark, data_dir, "monthly_refresh")
    return refresh.incremental_monthly_refresh(
        spark, read_submissions(spark, data_dir), read_comments(spark, data_dir), state
    )

"""Declared schemas of the dump tables (never inferred from the data)."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SUBMISSIONS = StructType(
    [
        StructField("id", StringType()),
        StructField("author", StringType()),
        StructField("community", StringType()),
        StructField("title", StringType()),
        StructField("selftext", StringType()),
        StructField("score", LongType()),
        StructField("num_comments", LongType()),
        StructField("created_utc", LongType()),
        StructField("retrieved_on", LongType()),
        StructField("is_self", BooleanType()),
        StructField("over_18", BooleanType()),
        StructField("stickied", BooleanType()),
        StructField("locked", BooleanType()),
        StructField("quarantine", BooleanType()),
        StructField("distinguished", StringType()),
        StructField("yyyy", IntegerType()),
        StructField("mm", IntegerType()),
    ]
)

COMMENTS = StructType(
    [
        StructField("id", StringType()),
        StructField("link_id", StringType()),
        StructField("author", StringType()),
        StructField("body", StringType()),
        StructField("score", LongType()),
        StructField("controversiality", IntegerType()),
        StructField("created_utc", LongType()),
        StructField("retrieved_on", LongType()),
        StructField("yyyy", IntegerType()),
        StructField("mm", IntegerType()),
    ]
)

COMMENT_PARENTS = StructType(
    [
        StructField("comment_key", LongType()),
        StructField("parent_key", LongType()),
        StructField("comment_id", StringType()),
        StructField("link_id", StringType()),
    ]
)

SENTIMENT_EXAMPLES = StructType(
    [
        StructField("example_id", LongType()),
        StructField("text", StringType()),
        StructField("label", StringType()),
    ]
)

STOP_WORDS = StructType([StructField("word", StringType())])

SCHEMAS = {
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
    "comment_parents": COMMENT_PARENTS,
    "sentiment_examples": SENTIMENT_EXAMPLES,
    "stop_words": STOP_WORDS,
}

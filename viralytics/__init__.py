"""Engagement analytics for discussion-site dumps, built on Spark DataFrames.

The package answers questions about posts and their comments: which communities,
hours and authors produce viral posts, how concentrated attention is, which words
set viral titles apart, how sentiment relates to engagement, which discussions are
controversial, and how well engagement can be predicted.  Every operator is a
DataFrame -> DataFrame (or -> Column) function; ``viralytics.jobs`` wires them to
tables stored as Parquet.
"""

__version__ = "0.1.0"

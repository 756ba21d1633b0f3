"""How long discussions stay alive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import viral_flag

#: A discussion is over when nobody has commented for this long.
QUIET_DAYS = 7


def discussion_survival(clean: DataFrame, comments: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of how many hours discussions last, for viral and average posts.

    A discussion lasts from its post to its last comment.  Those with a comment in the last
    ``quiet_days`` of the data may go on, so they count as alive up to their last comment
    and leave the estimate there, instead of passing for short ones.
    """
    posts = clean.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("created_utc").alias("start"),
        F.coalesce(F.bool_or(viral_flag()), F.lit(False)).alias("viral"),
    )
    talk = comments.groupBy("link_id").agg(F.max("created_utc").alias("last"))
    end_of_data = comments.agg(F.max("created_utc").alias("end_of_data"))  # one row
    lasted = posts.join(talk, F.col("link_id") == F.concat(F.lit("t3_"), "id")).crossJoin(F.broadcast(end_of_data))
    hours = F.greatest(F.floor((F.col("last") - F.col("start")) / 3600), F.lit(0)).cast("bigint")
    ended = F.col("end_of_data") - F.col("last") >= quiet_days * 86400
    counts = lasted.groupBy("viral", hours.alias("hours")).agg(
        F.count_if(ended).alias("ended"), F.count_if(~ended).alias("still_open")
    )
    # From here on there is one row per group and hour, however many posts there are.
    longer = Window.partitionBy("viral").orderBy(F.desc("hours"))
    up_to = Window.partitionBy("viral").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_open")).over(longer)).select(
        "viral", "hours", "at_risk", "ended", "still_open",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to).alias("survival"),
    )

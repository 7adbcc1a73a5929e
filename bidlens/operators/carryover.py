"""Audiences that carry over from one day to the next, from summaries kept per advertiser and day.

A summary is a theta sketch of the users who saw the advertiser's ads.  Unlike plain counts, sketches
can be united and intersected afterwards, so any pair of days is compared without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.audience import is_impression, seconds_of
from bidlens.operators.identity import identified_events

LG_NOMINAL = 14  # 2^14 hashes a sketch at most: a standard error of 0.8% of the united audience


def daily_audiences(log: DataFrame, lg_nominal: int = LG_NOMINAL) -> DataFrame:
    """``(advertisersid, day, audience)``: one sketch of the users for each advertiser and day."""
    seen = identified_events(log.where(is_impression())) \
        .where(F.col("user_id").isNotNull() & seconds_of(F.col("requestdate")).isNotNull())
    return seen.groupBy("advertisersid", F.substring("requestdate", 1, 10).alias("day")) \
        .agg(F.theta_sketch_agg("user_id", lg_nominal).alias("audience"))


def audience_carryover(audiences: DataFrame, lg_nominal: int = LG_NOMINAL) -> DataFrame:
    """Estimated users seen on both, and on either, of each day and the next."""
    following = audiences.select(
        F.col("advertisersid").alias("next_advertiser"), F.col("audience").alias("next_audience"),
        F.date_format(F.date_sub(F.col("day").cast("date"), 1), "yyyy-MM-dd").alias("next_day"))
    pairs = audiences.join(following, F.col("advertisersid").eqNullSafe(F.col("next_advertiser"))
                           & (F.col("day") == F.col("next_day")))
    both = F.theta_sketch_estimate(F.theta_intersection("audience", "next_audience"))
    either = F.theta_sketch_estimate(F.theta_union("audience", "next_audience", lg_nominal))
    return pairs.select("advertisersid", "day", both.cast("double").alias("both_days"),
                        either.cast("double").alias("either_day"))

"""Rendered user profiles and the per-day profile store.

A profile renders a user's merged tag weights as ``(tag,n),(tag,n)`` in ascending
code-point order of tag.  Stored profiles are parsed back into long form with the
same rule: pieces separated by ``),(`` inside the outer parentheses, the tag being the
text before a piece's last comma and ``n`` the integer after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def render_profiles(weights: DataFrame) -> DataFrame:
    """``(user_id, tags)`` from long-form ``(user_id, tag, weight)``."""
    entries = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    rendered = F.array_join(
        F.transform(entries, lambda e: F.concat(F.lit("("), e["tag"], F.lit(","),
                                                e["weight"].cast("string"), F.lit(")"))), ",")
    return weights.groupBy("user_id").agg(rendered.alias("tags"))


def parse_profiles(store: DataFrame) -> DataFrame:
    """Long form ``(user_id, day, tag, n)`` of stored rendered profiles."""
    inner = F.regexp_replace(F.col("tags"), r"\A\(|\)\z", "")
    pieces = F.when(F.col("tags") == "", F.array().cast("array<string>")) \
        .otherwise(F.split(inner, r"\),\(", -1))
    exploded = store.select("user_id", "day", F.explode(pieces).alias("piece"))
    pattern = r"(?s)\A(.*),([^,]*)\z"
    return exploded.select(
        "user_id", "day",
        F.regexp_extract("piece", pattern, 1).alias("tag"),
        F.regexp_extract("piece", pattern, 2).try_cast("bigint").alias("n"))


def profile_history_totals(store: DataFrame) -> DataFrame:
    """Per (user, tag): weight summed over all stored days and the number of days."""
    parsed = parse_profiles(store)
    per_day = parsed.groupBy("user_id", "tag", "day").agg(F.sum("n").alias("n"))
    return per_day.groupBy("user_id", "tag").agg(
        F.sum("n").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("days"))


def latest_profiles(store: DataFrame) -> DataFrame:
    """Each user's stored row with the greatest day."""
    latest = store.groupBy("user_id").agg(F.max(F.struct("day", "tags")).alias("m"))
    return latest.select("user_id", "m.day", "m.tags")


def merge_day(old_day: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """One day's rows after an upsert: old rows of users without a new profile, plus the
    new profiles."""
    kept = old_day.select("user_id", "tags").join(
        new_profiles.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(new_profiles.select("user_id", "tags"))


def profile_day_changes(store: DataFrame) -> DataFrame:
    """Per stored day: users stored for the first time, users whose profile differs from
    their previous stored day, and users whose profile is unchanged.  A user's history
    has one row per stored day, so the window per user stays small."""
    previous = F.lag("tags").over(Window.partitionBy("user_id").orderBy("day"))
    marked = store.select("day", F.col("tags"), previous.alias("prev"))
    return marked.groupBy("day").agg(
        F.count_if(F.col("prev").isNull()).alias("new_users"),
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("tags"))).alias("changed_users"),
        F.count_if(F.col("prev") == F.col("tags")).alias("unchanged_users"))

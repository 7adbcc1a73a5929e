"""Identified events and per-user summaries.

An event is identified when any device-id column is a non-empty string; its user id
is the highest-priority non-blank id (null when all present ids are only white space).
Per-user summaries aggregate in two levels: first by (group, user), which combines a
hot device's rows map-side, then by group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.identity import all_user_ids, is_identified, user_id
from bidlens.functions.parsing import exact_time
from bidlens.operators.lookups import (LOOKUP_ID, OWN_NAME, app_lookup_keys,
                                       attach_app_name, broadcast_if_small)


def identified_events(log: DataFrame) -> DataFrame:
    """Identified rows with a ``user_id`` column (null when every present id is blank)."""
    return log.where(is_identified()).withColumn("user_id", user_id())


def event_user_ids(log: DataFrame) -> DataFrame:
    return identified_events(log).select("sessionid", "user_id")


def event_all_user_ids(log: DataFrame) -> DataFrame:
    return log.where(is_identified()).select("sessionid", all_user_ids().alias("user_ids"))


def users_per_region(log: DataFrame) -> DataFrame:
    """Distinct users and their events per (provincename, cityname)."""
    per_user = (identified_events(log).where(F.col("user_id").isNotNull())
                .groupBy("provincename", "cityname", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events"))


def _digits_of_time(time: Column) -> Column:
    """A well-formed time as one number in the same order, which hash aggregation can hold."""
    return F.translate(time, "- :", "").cast("bigint")


def _time_of_digits(digits: Column) -> Column:
    return F.regexp_replace(F.lpad(digits.cast("string"), 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$",
                            "$1-$2-$3 $4:$5:$6")


def user_activity_summary(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Per user: events, first and last well-formed request time, distinct app names.

    Rows are first reduced to one per (user, app key); only those meet the dictionary.
    """
    events = identified_events(log).where(F.col("user_id").isNotNull())
    keyed = app_lookup_keys(events.select("user_id", "appid", "appname",
                                          _digits_of_time(exact_time(F.col("requestdate"))).alias("t")))
    per_app = keyed.groupBy("user_id", OWN_NAME, LOOKUP_ID).agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"))
    named = attach_app_name(per_app, broadcast_if_small(entries), "app")
    return named.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("events"),
        _time_of_digits(F.min("first")).alias("first_seen"),
        _time_of_digits(F.max("last")).alias("last_seen"),
        F.count_distinct("app").alias("apps"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct identified users and their events per request day and province (rows
    without a well-formed request time fall in the null day)."""
    day = F.substring(exact_time(F.col("requestdate")), 1, 10)
    per_user = (identified_events(log).where(F.col("user_id").isNotNull())
                .groupBy(day.alias("day"), "provincename", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("day", "provincename").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events"))

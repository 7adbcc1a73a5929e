"""User identity, tag and profile jobs.

``daily_profile_job`` is the scheduled job: it tags one day's log, merges the weights
per user, renders profiles and upserts them into the per-day store.  The other
functions read the tables of a folder and return one result each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import identity as I
from bidlens.operators import profiles as PR
from bidlens.operators import tags as TG
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.sinks.profile_store import read_store, upsert_day
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines,
                                    read_profile_table, read_stop_words, table_path)


def _log(spark, tables_dir):
    return read_ad_log(spark, table_path(tables_dir, "ad_log"))


def _entries(spark, tables_dir):
    return app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))


def _stop(spark, tables_dir):
    return read_stop_words(spark, table_path(tables_dir, "stop_words"))


def daily_profile_job(spark: SparkSession, log_path: str, dictionary_path: str,
                      stop_words_path: str, store_path: str, day: str,
                      lookup_format: str = "parquet") -> DataFrame:
    """Builds every user's profile from the log and upserts it into the store for ``day``;
    creates the store when absent.  Returns the store after the write."""
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, dictionary_path, lookup_format))
    weights = TG.user_tag_weights(read_ad_log(spark, log_path), entries,
                                  read_stop_words(spark, stop_words_path, lookup_format))
    upsert_day(spark, PR.render_profiles(weights), store_path, day)
    return read_store(spark, store_path)


def event_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.event_user_ids(_log(spark, tables_dir))


def event_all_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.event_all_user_ids(_log(spark, tables_dir))


def users_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.users_per_region(_log(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.user_activity_summary(_log(spark, tables_dir), _entries(spark, tables_dir))


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TG.event_tags(_log(spark, tables_dir), _entries(spark, tables_dir),
                         _stop(spark, tables_dir))


def user_tag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TG.user_tag_weights(_log(spark, tables_dir), _entries(spark, tables_dir),
                               _stop(spark, tables_dir))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TG.top_keywords(_log(spark, tables_dir), _stop(spark, tables_dir))


def profile_history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_history_totals(
        read_profile_table(spark, table_path(tables_dir, "profile_store")))


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.latest_profiles(read_profile_table(spark, table_path(tables_dir, "profile_store")))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.daily_active_users(_log(spark, tables_dir))


def profile_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_day_changes(read_profile_table(spark, table_path(tables_dir, "profile_store")))

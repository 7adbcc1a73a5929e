"""Audience and billing reports over the ``ad_log`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import audience as A
from bidlens.operators import bidding as B
from bidlens.operators import carryover as C
from bidlens.operators.expansion import audience_expansion as most_alike
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.paths import slot_removal_effect as removal_effect
from bidlens.operators.patterns import app_sequences as frequent_sequences
from bidlens.operators.patterns import keyword_rules as frequent_keywords
from bidlens.operators.reports import query_log
from bidlens.operators.tags import user_tag_weights
from bidlens.session import new_work_dir
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_stop_words,
                                    table_path)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_log(spark, table_path(tables_dir, "ad_log"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_retention(_log(spark, tables_dir))


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_visits(_log(spark, tables_dir))


def reach_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reach_frequency(_log(spark, tables_dir))


def advertiser_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.advertiser_statement(_log(spark, tables_dir))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.click_attribution(_log(spark, tables_dir))


def log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.column_profile(_log(spark, tables_dir))


def log_sql(spark: SparkSession, tables_dir: str,
            text: str = "select provincename,cityname from data") -> DataFrame:
    """Runs the caller's SQL over the log, which it sees as ``data``."""
    return query_log(_log(spark, tables_dir), text)


def bid_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bid_landscape(_log(spark, tables_dir))


def store_daily_audiences(spark: SparkSession, log_path: str, audiences_path: str) -> None:
    """Adds the summaries of a log's days to those stored; each day's log is read once, when it is complete."""
    C.daily_audiences(read_ad_log(spark, log_path)).write.mode("append").parquet(audiences_path)


def audience_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users an advertiser reached on two days running, from stored daily summaries alone."""
    stored = new_work_dir(spark, "daily-audiences")
    store_daily_audiences(spark, table_path(tables_dir, "ad_log"), stored)
    return C.audience_carryover(spark.read.parquet(stored))


def slot_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that would be lost without each ad slot type."""
    return removal_effect(_log(spark, tables_dir))


def keyword_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that occur together in sessions, and how strongly some point to another."""
    return frequent_keywords(_log(spark, tables_dir), read_stop_words(spark, table_path(tables_dir, "stop_words")))


def app_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which many users move from app to app."""
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))
    return frequent_sequences(_log(spark, tables_dir), entries)


def audience_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who never clicked an advertiser's ads but resemble those who did."""
    log = _log(spark, tables_dir)
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))
    return most_alike(log, user_tag_weights(log, entries, read_stop_words(spark, table_path(tables_dir, "stop_words"))))

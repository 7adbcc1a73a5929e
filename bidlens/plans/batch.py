"""Whole batch runs: from raw files to reports and stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.geo import refresh_area_table
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.profiles import render_profiles
from bidlens.operators.tags import user_tag_weights
from bidlens.plans import ingest, profiles, reports
from bidlens.session import checkpoint_root
from bidlens.sinks.profile_store import upsert_day
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_area_cells,
                                    read_geo_reply_lines, read_stop_words)


def log_batch_job(spark: SparkSession, raw_log: str, dictionary: str, stop_words: str, output: str,
                  store: str, day: str, lookups: str = "text") -> DataFrame:
    """Types the raw log, writes the three reports and upserts the day's profiles.

    The typed log and the reports go to folders of ``output``.  Returns the profile store.
    """
    typed = f"{output.rstrip('/')}/typed_log"
    ingest.ingest_path_job(spark, raw_log, typed)
    reports.region_count_job(spark, typed, f"{output.rstrip('/')}/region_counts")
    reports.region_funnel_job(spark, typed, f"{output.rstrip('/')}/region_funnel")
    reports.media_funnel_job(spark, typed, f"{output.rstrip('/')}/media_funnel", dictionary, lookups)
    return profiles.daily_profile_job(spark, typed, dictionary, stop_words, store, day, lookups)


def located_profile_job(spark: SparkSession, typed_log: str, dictionary: str, stop_words: str,
                        area_table: str, replies: str, refreshed_table: str, store: str, day: str,
                        lookups: str = "text") -> DataFrame:
    """Refreshes the area table from reply lines, then stores profiles that include its areas.

    The refreshed table is written to a new folder.  Returns the users' tag weights.
    """
    log = read_ad_log(spark, typed_log)
    refresh_area_table(log, read_area_cells(spark, area_table), read_geo_reply_lines(spark, replies)) \
        .write.parquet(refreshed_table)
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, dictionary, lookups))
    checkpoint_root(spark)
    weights = user_tag_weights(log, entries, read_stop_words(spark, stop_words, lookups),
                               area_cells=read_area_cells(spark, refreshed_table)).checkpoint()
    upsert_day(spark, render_profiles(weights), store, day)
    return weights

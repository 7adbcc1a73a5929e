"""Report jobs: region counts, delivery funnels and their variants.

``*_job`` functions take explicit input and output paths, as a scheduled job would.
The other functions take the folder that holds the tables (``<folder>/<table>.parquet``)
and return the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import reports as R
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.session import checkpoint_root, new_work_dir
from bidlens.sinks.text import (media_funnel_line, region_count_line, region_funnel_line,
                                write_report_text)
from bidlens.sources.tables import read_ad_log, read_app_dictionary_lines, table_path


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_log(spark, table_path(tables_dir, "ad_log"))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))


# --- jobs with explicit paths -------------------------------------------------------

def region_count_job(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Counts rows per region, writes ``(province,city,ct)`` lines in two part files and
    returns the counts (checkpointed, so the write and the caller share one run)."""
    report = R.region_counts(read_ad_log(spark, log_path))
    checkpoint_root(spark)
    report = report.checkpoint()
    write_report_text(report, region_count_line(), output_path)
    return report


def region_funnel_job(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Nine funnel metrics per region, written as ``((province,city),List(...))`` lines."""
    report = R.region_funnel(read_ad_log(spark, log_path))
    checkpoint_root(spark)
    report = report.checkpoint()
    write_report_text(report, region_funnel_line(), output_path)
    return report


def media_funnel_job(spark: SparkSession, log_path: str, output_path: str,
                     dictionary_path: str, lookup_format: str = "parquet") -> DataFrame:
    """Nine funnel metrics per resolved app name, written as ``(app,List(...))`` lines."""
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, dictionary_path, lookup_format))
    report = R.media_funnel(read_ad_log(spark, log_path), entries)
    checkpoint_root(spark)
    report = report.checkpoint()
    write_report_text(report, media_funnel_line(), output_path)
    return report


# --- reports over a folder of tables ------------------------------------------------

def region_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_count_job(spark, table_path(tables_dir, "ad_log"),
                            new_work_dir(spark, "region-count-text"))


def region_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_funnel_job(spark, table_path(tables_dir, "ad_log"),
                             new_work_dir(spark, "region-funnel-text"))


def media_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_funnel_job(spark, table_path(tables_dir, "ad_log"),
                            new_work_dir(spark, "media-funnel-text"),
                            table_path(tables_dir, "app_dictionary"))


def app_dictionary_entries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entries(spark, tables_dir)


def region_media_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.region_media_funnel(_log(spark, tables_dir), _entries(spark, tables_dir))


def funnel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.funnel_rollup(_log(spark, tables_dir))


def app_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.app_funnel_rates(R.media_funnel(_log(spark, tables_dir), _entries(spark, tables_dir)))


def top_apps_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_apps_by_spend(R.media_funnel(_log(spark, tables_dir),
                                              _entries(spark, tables_dir)))


def hourly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_funnel(_log(spark, tables_dir))


def daily_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_region_funnel(_log(spark, tables_dir))


def slot_type_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.slot_type_funnel(_log(spark, tables_dir))


def device_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.device_mix_by_region(_log(spark, tables_dir))


def duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_sessions(_log(spark, tables_dir))

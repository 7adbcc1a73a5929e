"""Streaming jobs over a folder of tables, each run until it has caught up.

Each function reads its table as a stream of arriving Parquet files, keeps its
checkpoint and output under the session's checkpoint folder, and returns the output
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.funnel import FUNNEL_METRICS
from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.plans.ingest import RETURNED
from bidlens.session import new_work_dir
from bidlens.sources.tables import read_app_dictionary_lines, table_path
from bidlens.streaming import advertisers as AD
from bidlens.streaming import jobs as S
from bidlens.streaming.common import latest_per_key, stream_parquet

REPLY_SCHEMA = "reply_id bigint, lat string, long string, body string"


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, "ad_log"), LOG_SCHEMA)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))


def stream_ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    lines = stream_parquet(spark, table_path(tables_dir, "raw_log_lines"), "value string")
    S.ingest_stream(lines, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{work}/out").select(*RETURNED)


def stream_session_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dedup")
    S.dedup_sessions_stream(_log_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{work}/out") \
        .select("sessionid", "requestdate", "appid", "iswin")


def stream_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-region-funnel")
    S.region_funnel_stream(_log_stream(spark, tables_dir), f"{work}/changes",
                           f"{work}/checkpoint")
    keys = ["provincename", "cityname"]
    return S.read_changes(spark, f"{work}/changes", keys).select(*keys, *FUNNEL_METRICS)


def stream_media_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-media-funnel")
    S.media_funnel_stream(_log_stream(spark, tables_dir), _entries(spark, tables_dir),
                          f"{work}/changes", f"{work}/checkpoint")
    return S.read_changes(spark, f"{work}/changes", ["appname"]) \
        .select("appname", *FUNNEL_METRICS)


def stream_poi_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-poi")
    replies = stream_parquet(spark, table_path(tables_dir, "geo_replies"), REPLY_SCHEMA)
    S.poi_count_stream(replies, f"{work}/changes", f"{work}/checkpoint")
    return S.read_changes(spark, f"{work}/changes", ["kind", "name"]).select("kind", "name", "ct")


def stream_hourly_funnel_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-hourly")
    S.hourly_funnel_stream(_log_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("hour", *FUNNEL_METRICS)


def stream_frequency_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users to leave out of further bids, by day and advertiser."""
    work = new_work_dir(spark, "stream-frequency-cap")
    S.frequency_cap_stream(_log_stream(spark, tables_dir), f"{work}/changes", f"{work}/checkpoint")
    changes = spark.read.schema(S.CAP_CHANGES).parquet(f"{work}/changes")
    return latest_per_key(changes, ["day", "user_id", "advertisersid"])


def stream_impression_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks within a day of an impression of the same advertiser, both arriving as streams."""
    work = new_work_dir(spark, "stream-impression-clicks")
    AD.impression_click_stream(_log_stream(spark, tables_dir), _log_stream(spark, tables_dir),
                               f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_spend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers whose charges stopped for a day or jumped within an hour."""
    work = new_work_dir(spark, "stream-spend-alerts")
    AD.spend_alert_stream(_log_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return AD.current_alerts(spark, f"{work}/out")

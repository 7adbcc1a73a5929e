"""The published daily region report, kept current when late batches reach the stored log.

The report is a folder of numbered versions: the first holds every row, later ones only rows that were
restated.  Readers take each key's newest row, so nothing published is ever rewritten.

A restatement first notes which keys it is about to change, under ``_pending/<version>``.  If it dies
after the log was extended, that version is missing, and the next run restates the noted keys too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.funnel import FUNNEL_METRICS
from bidlens.operators.reports import daily_region_funnel
from bidlens.sinks.files import names_in
from bidlens.sinks.log_store import read_days, request_day, rows_to_add, write_log_store

KEYS = ["day", "provincename", "cityname"]
KEY_SCHEMA = "day string, provincename string, cityname string, is_new boolean"


def _versions(spark: SparkSession, report_path: str) -> list[int]:
    """Numbers of the complete versions."""
    found = [n for n in names_in(spark, report_path) if n.startswith("version=")]
    return sorted(int(n.removeprefix("version=")) for n in found if "_SUCCESS" in names_in(spark, f"{report_path}/{n}"))


def publish_daily_report(log: DataFrame, report_path: str) -> None:
    """Starts a report with one row per day, province and city of the log."""
    daily_region_funnel(log).write.parquet(f"{report_path}/version=0")


def read_daily_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The report as it stands, restated rows in place of older ones."""
    paths = [f"{report_path}/version={n}" for n in _versions(spark, report_path)]
    rows = spark.read.option("basePath", report_path).parquet(*paths)
    return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*FUNNEL_METRICS), "version").alias("newest")) \
        .select(*KEYS, "newest.*")


def _same_key(left: DataFrame, right: DataFrame):
    return (left["day"].eqNullSafe(right["day"]) & left["provincename"].eqNullSafe(right["provincename"])
            & left["cityname"].eqNullSafe(right["cityname"]))


def restate_daily_report(batch: DataFrame, store_path: str, report_path: str) -> DataFrame:
    """Adds a late batch to the stored log and restates the report's rows that it affects.

    Returns those rows with ``is_new``: whether the report had none with that key before.  A batch
    whose rows are all stored already changes nothing and returns nothing.
    """
    spark = batch.sparkSession
    version = max(_versions(spark, report_path)) + 1
    pending, run = f"{report_path}/_pending/{version}", uuid.uuid4().hex
    added = rows_to_add(batch, store_path).checkpoint()
    keys = added.select(request_day().alias("day"), *KEYS[1:]).distinct()
    published = read_daily_report(spark, report_path).select(*KEYS, F.lit(True).alias("known"))
    keys.join(published, _same_key(keys, published), "left") \
        .select(*(keys[k] for k in KEYS), F.col("known").isNull().alias("is_new")).write.parquet(f"{pending}/{run}")
    write_log_store(added, store_path, "append")

    runs = [f"{pending}/{name}" for name in names_in(spark, pending) if "_SUCCESS" in names_in(spark, f"{pending}/{name}")]
    changed = spark.read.schema(KEY_SCHEMA).parquet(*runs).distinct()
    totals = daily_region_funnel(read_days(spark, store_path, changed.select("day")))
    path = f"{report_path}/version={version}"
    totals.join(changed, _same_key(totals, changed)).select(*(totals[k] for k in KEYS), "is_new", *FUNNEL_METRICS) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*KEYS, "is_new", *FUNNEL_METRICS)

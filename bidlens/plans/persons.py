"""Jobs that treat all device ids of a person as one: merged profiles and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.persons import person_profiles, persons
from bidlens.session import new_work_dir
from bidlens.sinks.profile_store import read_store
from bidlens.sources.tables import read_ad_log, read_app_dictionary_lines, read_stop_words, table_path

PROFILE_SCHEMA = "person_key string, tag string, log_weight bigint, past_weight bigint, day string"
PROFILE_DAY = "20260301"


def _replace_day(rows: DataFrame, path: str, day: str) -> None:
    rows.withColumn("day", F.lit(day)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def person_profile_job(spark: SparkSession, log_path: str, dictionary_path: str, stop_words_path: str,
                       store_path: str, persons_path: str, profiles_path: str, day: str,
                       lookup_format: str = "parquet") -> DataFrame:
    """Stores who uses which device id and each person's profile, both for ``day``.

    Earlier profiles come from ``store_path``.  Only the two output folders are written, and a run
    replaces what an earlier one stored there for the day, so a failed run is simply repeated.
    Returns the stored profiles.
    """
    log = read_ad_log(spark, log_path)
    devices, events = persons(log)
    _replace_day(devices, persons_path, day)
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, dictionary_path, lookup_format))
    profiles = person_profiles(log, entries, read_stop_words(spark, stop_words_path, lookup_format),
                               read_store(spark, store_path), day, devices, events)
    _replace_day(profiles, profiles_path, day)
    return spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path).where(F.col("day") == day).drop("day")


def person_profile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles of all persons in the log, with their stored history."""
    work = new_work_dir(spark, "person-profiles")
    paths = [table_path(tables_dir, t) for t in ("ad_log", "app_dictionary", "stop_words", "profile_store")]
    return person_profile_job(spark, *paths, f"{work}/persons", f"{work}/profiles", PROFILE_DAY)

"""Erases people from the stored log and the stored profiles.

Whom to erase is decided once, from both stores as they were, and kept in the run's own folder
together with the account of the run.  A run that failed half-way is repeated with the same
folder: it then finds the same people, although part of their events may be gone already.
Only days that hold rows of erased people are written again.  Their remaining rows are staged
in full before the store is touched, so no row is lost if executors or the job itself stop.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.lookups import broadcast_if_small
from bidlens.operators.persons import id_set, persons
from bidlens.sinks.files import exists, names_in, write_small_text
from bidlens.sinks.log_store import DAY, read_log_store
from bidlens.sinks.profile_store import read_store

ACCOUNT = "store string, day string, kept_rows bigint, erased_rows bigint"
DAYS_AT_ONCE = 4
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def erase_people(spark: SparkSession, log_path: str, profiles_path: str, requests_path: str,
                 run_path: str) -> DataFrame:
    """Removes everyone who holds an id listed in the text file ``requests_path``.

    All their events and stored profiles go, under all their ids and on all days.  Events without
    a device id stay.  Returns ``(store, day, kept_rows, erased_rows)`` for every stored day.
    ``run_path`` names a folder for this run alone; the remaining rows of rewritten days stay
    there until the caller removes it.  Profiles still waiting to become part of their day
    must be merged first (``upsert_day``).
    """
    _refuse_waiting_profiles(spark, profiles_path)
    if not exists(spark, f"{run_path}/account/_SUCCESS"):
        _decide(spark, log_path, profiles_path, requests_path, run_path)
    account = spark.read.schema(ACCOUNT).parquet(f"{run_path}/account")
    if not exists(spark, f"{run_path}/_DONE"):
        _rewrite(spark, log_path, DAY, account.where("store = 'ad_log'"), f"{run_path}/ad_log",
                 lambda: _marked_log(spark, log_path, run_path))
        _rewrite(spark, profiles_path, "day", account.where("store = 'profile_store'"), f"{run_path}/profile_store",
                 lambda: _marked_profiles(spark, profiles_path, run_path))
        write_small_text(spark, f"{run_path}/_DONE", "done")
    return account


def _refuse_waiting_profiles(spark: SparkSession, path: str) -> None:
    """Versions that a stream stored would keep erased profiles readable."""
    for day in names_in(spark, f"{path}/_recent"):
        if any(n.startswith("version=") for n in names_in(spark, f"{path}/_recent/{day}")):
            raise ValueError(f"{path} holds separate profile versions for {day}: merge and remove them first")


def _decide(spark: SparkSession, log_path: str, profiles_path: str, requests_path: str, run_path: str) -> None:
    devices, events = persons(read_log_store(spark, log_path))
    requested = spark.read.text(requests_path).select(F.col("value").alias("device_id")).distinct()
    people = devices.join(requested, "device_id", "left_semi").select("person_key").distinct().checkpoint()
    events.join(people, "person_key", "left_semi").select("id_set") \
        .write.mode("overwrite").parquet(f"{run_path}/id_sets")
    # An id that only the profiles hold is a person by itself.
    devices.join(people, "person_key", "left_semi").select("device_id").unionByName(requested).distinct() \
        .write.mode("overwrite").parquet(f"{run_path}/device_ids")

    def counts(marked: DataFrame, store: str, day: str) -> DataFrame:
        return marked.groupBy(F.col(day).alias("day")).agg(
            F.count_if(~F.col("_erased")).alias("kept_rows"), F.count_if("_erased").alias("erased_rows")) \
            .select(F.lit(store).alias("store"), "day", "kept_rows", "erased_rows")

    counts(_marked_log(spark, log_path, run_path), "ad_log", DAY) \
        .unionByName(counts(_marked_profiles(spark, profiles_path, run_path), "profile_store", "day")) \
        .write.mode("overwrite").parquet(f"{run_path}/account")


def _marked(rows: DataFrame, key: Column, erased: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: whether ``key`` is among the single column of ``erased``."""
    found = broadcast_if_small(erased.toDF("_found"))
    return rows.join(found, key == F.col("_found"), "left") \
        .withColumn("_erased", F.col("_found").isNotNull()).drop("_found")


def _marked_log(spark: SparkSession, path: str, run_path: str) -> DataFrame:
    # Events without ids are spread by session; as one null key they would all meet in one task.
    key = F.coalesce(id_set(), F.concat(F.lit("session without ids "), F.col("sessionid")).cast("binary"))
    return _marked(read_log_store(spark, path), key, spark.read.schema("id_set binary").parquet(f"{run_path}/id_sets"))


def _marked_profiles(spark: SparkSession, path: str, run_path: str) -> DataFrame:
    return _marked(read_store(spark, path), F.col("user_id"),
                   spark.read.schema("device_id string").parquet(f"{run_path}/device_ids"))


def _rewrite(spark: SparkSession, path: str, day: str, account: DataFrame, staged: str, marked) -> None:
    """Replaces each day that holds erased rows by its other rows.

    Each day is written by itself, straight from its own files; several at once would have to be
    shuffled or sorted by day, with all their columns.
    """
    touched = account.where("erased_rows > 0").select("day", "kept_rows").collect()  # one row per day
    if not touched:
        return
    schema = spark.read.parquet(path).drop(day).schema
    left = [r.day for r in touched if r.kept_rows]
    if left and not exists(spark, f"{staged}/_COMPLETE"):
        _write_days(marked().where(~F.col("_erased")).drop("_erased"), day, left, staged)
        write_small_text(spark, f"{staged}/_COMPLETE", "complete")
    if left:
        _write_days(spark.read.schema(f"{schema.toDDL()}, {day} string").parquet(staged), day, left, path)
    for gone in (r for r in touched if not r.kept_rows):  # a day without rows is not overwritten above
        name = NO_DAY if gone.day is None else gone.day
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{day}={name}")


def _write_days(rows: DataFrame, day: str, days: list[str | None], path: str) -> None:
    def write(value: str | None) -> None:
        one = F.lit(value).cast("string")
        rows.where(F.col(day).eqNullSafe(one)).withColumn(day, one) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)

    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(write, days))

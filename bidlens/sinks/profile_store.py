"""The per-day profile store: Parquet ``(user_id, tags)`` partitioned by ``day``.

An upsert for one day replaces that day's row of every user who has a new profile,
adds rows for new users and leaves other users and days untouched.  It is safe to
rerun after a failure:

1. the merged day is written to a fresh staging folder under ``_staging/day=<day>/``
   (underscore folders are invisible to Parquet readers of the store);
2. a ``_CURRENT`` marker then names that folder;
3. the day partition is replaced from the staging folder by a dynamic partition
   overwrite, so other days are never rewritten;
4. the marker and the staging folder are removed.

If a run dies during step 3 the day partition may be damaged, but the marker still
names a complete copy of the merged day; the next run reads the day's old rows from
that copy instead of the partition.

Small upserts, such as those of a stream, need not rewrite the day: ``add_profiles`` only
stores the new rows, as a numbered version under ``_recent/day=<day>/``.  ``read_store``
puts the newest version of a user's profile in place of the day's row, and the next
``upsert_day`` makes the versions part of the day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.profiles import merge_day
from bidlens.sinks.files import exists, names_in, read_small_text, remove_own, write_small_text

STORE_SCHEMA = "user_id string, tags string, day string"


def _recent_versions(spark: SparkSession, store_path: str, day: str, after: int | None = None) -> dict[int, str]:
    """Paths of the day's versions that are not part of the day yet (or that follow ``after``)."""
    folder = f"{store_path}/_recent/day={day}"
    names = names_in(spark, folder)
    if after is None:
        after = int(read_small_text(spark, f"{folder}/_FOLDED")) if "_FOLDED" in names else 0
    numbers = sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))
    return {n: f"{folder}/version={n}" for n in numbers if n > after}


def _with_recent(spark: SparkSession, rows: DataFrame, store_path: str, versions: list[str]) -> DataFrame:
    if not versions:
        return rows
    recent = spark.read.schema(f"{STORE_SCHEMA}, version bigint").option("basePath", f"{store_path}/_recent") \
        .parquet(*versions).groupBy("user_id", "day").agg(F.max_by("tags", "version").alias("tags"))
    return rows.join(recent, ["user_id", "day"], "left_anti").select("user_id", "tags", "day") \
        .unionByName(recent)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store with ``day`` kept as text (no partition type inference), recent versions included."""
    days = [n.removeprefix("day=") for n in names_in(spark, f"{store_path}/_recent") if n.startswith("day=")]
    versions = [path for day in days for path in _recent_versions(spark, store_path, day).values()]
    return _with_recent(spark, spark.read.schema(STORE_SCHEMA).parquet(store_path), store_path, versions)


def add_profiles(spark: SparkSession, new_profiles: DataFrame, store_path: str, day: str) -> int:
    """Upserts ``(user_id, tags)`` profiles at the cost of these rows alone; the store must exist.

    Returns how many versions now wait to become part of the day.  The same profiles added twice,
    as after a restart, change nothing.
    """
    known = _recent_versions(spark, store_path, day, after=0)
    path = f"{store_path}/_recent/day={day}/version={max(known, default=0) + 1}"
    new_profiles.select("user_id", "tags").write.parquet(path)
    return len(_recent_versions(spark, store_path, day))


def write_store(rows: DataFrame, store_path: str, mode: str = "errorifexists") -> None:
    """Writes ``(user_id, tags, day)`` rows as a new store partitioned by day."""
    rows.select("user_id", "tags", "day").write.mode(mode).partitionBy("day").parquet(store_path)


def upsert_day(spark: SparkSession, new_profiles: DataFrame, store_path: str, day: str) -> None:
    """Upserts ``(user_id, tags)`` profiles into the store for ``day``."""
    new_rows = new_profiles.select("user_id", "tags")
    schema = "user_id string, tags string"
    if not exists(spark, store_path):
        write_store(new_rows.withColumn("day", F.lit(day)), store_path)
        return
    staging_root = f"{store_path}/_staging/day={day}"
    marker = f"{staging_root}/_CURRENT"
    if exists(spark, marker):
        previous, *included = read_small_text(spark, marker).split()
        versions = _recent_versions(spark, store_path, day, int(included[0]) if included else None)
        old_day = spark.read.schema(schema).parquet(f"{staging_root}/{previous}").withColumn("day", F.lit(day))
    else:
        versions = _recent_versions(spark, store_path, day)
        old_day = spark.read.schema(STORE_SCHEMA).parquet(store_path).where(F.col("day") == day)
    newest = max(_recent_versions(spark, store_path, day, after=0), default=0)
    old_day = _with_recent(spark, old_day, store_path, list(versions.values()))
    run = uuid.uuid4().hex
    staged, fresh = f"{staging_root}/{run}", f"{staging_root}/{run}-new"
    new_rows.write.parquet(fresh)  # the merge reads the new profiles twice
    merged = merge_day(old_day, spark.read.schema(schema).parquet(fresh))
    merged.write.parquet(staged)
    write_small_text(spark, marker, f"{run} {newest}")
    (spark.read.schema(schema).parquet(staged)
     .withColumn("day", F.lit(day))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_path))
    if newest:
        write_small_text(spark, f"{store_path}/_recent/day={day}/_FOLDED", str(newest))
    remove_own(spark, marker)
    remove_own(spark, staged)
    remove_own(spark, fresh)

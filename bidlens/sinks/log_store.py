"""The stored log: all 85 typed columns, in Parquet folders by request day.

A batch adds the rows that the store does not hold yet.  That also makes a failed run safe to
repeat: whatever it had stored is found there and not stored again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.parsing import exact_time
from bidlens.functions.schema import LOG_COLUMNS, LOG_SCHEMA
from bidlens.operators.lookups import broadcast_if_small
from bidlens.session import checkpoint_root

DAY = "request_day"


def request_day() -> Column:
    """The day of a well-formed request time, else null."""
    return F.substring(exact_time(F.col("requestdate")), 1, 10)


def write_log_store(log: DataFrame, store_path: str, mode: str = "errorifexists") -> None:
    """Writes log rows by request day; a busy day is split into several files."""
    log.select(*LOG_COLUMNS, request_day().alias(DAY)).hint("rebalance", DAY) \
        .write.mode(mode).partitionBy(DAY).parquet(store_path)


def read_log_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored log with its day as text."""
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField(DAY, T.StringType())])
    return spark.read.schema(schema).parquet(store_path)


def read_days(spark: SparkSession, store_path: str, days: DataFrame) -> DataFrame:
    """The stored log of the days in the first column of ``days``, null included.

    Each day is a folder of the store, so there are few at any size of the log: they are broadcast,
    and no log row is shuffled to meet them.
    """
    wanted = days.select(F.coalesce(days[0], F.lit("")).alias("_day")).distinct()
    return read_log_store(spark, store_path) \
        .join(F.broadcast(wanted), F.coalesce(DAY, F.lit("")) == F.col("_day"), "left_semi")


def _row_hash() -> Column:
    """A hash of all columns; equal rows have equal ones."""
    return F.xxhash64(*(F.col(f.name) + 0.0 if f.dataType == T.DoubleType() else F.col(f.name) for f in LOG_SCHEMA))


def rows_to_add(batch: DataFrame, store_path: str) -> DataFrame:
    """The distinct rows of ``batch`` that the store lacks.

    Rows are equal when all 85 columns are, with null equal to null and NaN to NaN.  Only stored days
    that the batch names are read.  Stored rows meet the batch as hashes; just those whose hash
    occurs in it are compared in full.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    new = batch.select(*LOG_COLUMNS).distinct().withColumn("_hash", _row_hash()).checkpoint()
    stored = read_days(spark, store_path, new.select(request_day())).withColumn("_hash", _row_hash())
    known = broadcast_if_small(
        new.select("_hash").distinct().join(stored.select("_hash"), "_hash", "left_semi").checkpoint())
    alike = new.join(known, "_hash", "left_semi").select(*LOG_COLUMNS) \
        .subtract(stored.join(known, "_hash", "left_semi").select(*LOG_COLUMNS))
    return new.join(known, "_hash", "left_anti").select(*LOG_COLUMNS).unionByName(alike)


def append_to_log_store(batch: DataFrame, store_path: str) -> DataFrame:
    """Adds the rows of ``batch`` that the store lacks; ``(day, stored_rows, added_rows)``."""
    spark = batch.sparkSession
    checkpoint_root(spark)

    def counts(name: str) -> DataFrame:
        return read_log_store(spark, store_path).groupBy(F.col(DAY).alias("day")) \
            .agg(F.count(F.lit(1)).alias(name))

    before = counts("stored_rows").checkpoint()
    write_log_store(rows_to_add(batch, store_path), store_path, "append")
    old = before.select(F.col("day").alias("_day"), "stored_rows")
    known = F.coalesce("stored_rows", F.lit(0)).cast("bigint")
    return counts("rows").join(old, F.col("day").eqNullSafe(F.col("_day")), "left") \
        .select("day", known.alias("stored_rows"), (F.col("rows") - known).alias("added_rows"))

"""Readers for the log and its side inputs.

Every reader takes a path and returns a DataFrame with a fixed schema, so later jobs
never depend on schema inference and Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.schema import LOG_COLUMNS, LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed 85-column log, columns in schema order."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_log_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Raw log lines as one ``value`` column.

    ``fmt='text'`` reads text files (one line per row); ``fmt='parquet'`` reads a table
    that already holds the lines in a ``value`` column.
    """
    if fmt == "text":
        return spark.read.text(path, lineSep="\n")
    return spark.read.schema("value string").parquet(path).select("value")


def read_app_dictionary_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Dictionary lines with their 1-based line number (``line_no``, ``value``), or with a
    sortable one when read from text files."""
    if fmt == "text":
        return read_app_dictionary_text(spark, path)
    return spark.read.schema("line_no bigint, value string").parquet(path)


def read_app_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary lines from text files, with a sortable ``line_no`` key.

    The key orders lines by file name, byte offset of the split and position within
    it, so later lines win over earlier ones without numbering the lines in one task.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("pos")).alias("line_no"),
        "value")


def read_stop_words(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stop words (whole values or text lines, compared exactly; repeats are harmless to the
    anti join that applies them)."""
    if fmt == "text":
        return spark.read.text(path, lineSep="\n").select(F.col("value").alias("word"))
    return spark.read.schema("word string").parquet(path).select("word")


def read_geo_replies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "reply_id bigint, lat string, long string, body string").parquet(path)


def read_geo_reply_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replies stored as JSON lines, shaped like the reply table.

    A line holds ``lat`` and ``long`` as queried and the reply as ``body`` (an object, or its
    text).  A line without ``body`` is itself a reply, whose point is unknown (null).
    """
    line = F.from_json("value", "lat string, long string, body string")
    known = line["body"].isNotNull()
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("reply_id"), F.when(known, line["lat"]).alias("lat"),
        F.when(known, line["long"]).alias("long"), F.coalesce(line["body"], "value").alias("body"))


def read_area_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("geohash string, areas array<string>").parquet(path)


def read_profile_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("user_id string, tags string, day string").parquet(path)


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id bigint, name string, age int").parquet(path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("src bigint, dst bigint").parquet(path)

"""Shared streaming plumbing: sources, running to completion, and change logs.

Aggregating streams run in update mode and append each micro-batch's updated rows,
tagged with the batch id, to a Parquet change log.  The current result is, per key,
the row of the highest batch id.  A replayed batch after a restart appends the same
rows again under the same batch id, which the reader collapses, so the log is
exactly-once in effect without ever rewriting files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_parquet(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or one Parquet file) read as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Processes everything available now, then stops (restartable from the checkpoint)."""
    query = writer.trigger(availableNow=True).start(path) if path else \
        writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_changes(changes_path: str):
    """A ``foreachBatch`` function appending each batch's updated rows to a change log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(changes_path)
    return write


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The current result from a change log: per key, the values of the last batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

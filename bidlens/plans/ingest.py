"""Ingest jobs: raw log lines to typed Snappy Parquet.

``ingest_job`` writes the typed log to ``output_path`` (failing when it exists unless
``mode='overwrite'``) and the rejected lines beside it in ``<output_path>_rejected``.
``ingest_by_region_job`` stores the typed log in folders by province, then city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators import ingest as IG
from bidlens.operators.reports import region_funnel
from bidlens.session import new_work_dir
from bidlens.sinks.text import write_ad_log
from bidlens.sources.tables import read_log_lines, table_path

RETURNED = ["sessionid", "requestmode", "iswin", "winprice", "adpayment", "provincename",
            "cityname", "mediatype"]
REGION_RETURNED = ["sessionid", "iswin", "winprice", "provincename", "cityname", "mediatype"]


def rejected_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_rejected"


def ingest_job(spark: SparkSession, lines: DataFrame, output_path: str,
               mode: str = "errorifexists") -> None:
    """Writes kept lines as typed Snappy Parquet and rejected lines beside them."""
    write_ad_log(IG.typed_log(lines), output_path, mode=mode)
    IG.rejected_lines(lines).write.mode(mode).parquet(rejected_path(output_path))


def ingest_path_job(spark: SparkSession, input_path: str, output_path: str,
                    fmt: str = "text", mode: str = "errorifexists") -> None:
    """The ingest job over text files (or a Parquet table of lines with ``fmt='parquet'``)."""
    ingest_job(spark, read_log_lines(spark, input_path, fmt), output_path, mode)


def ingest_by_region_job(spark: SparkSession, lines: DataFrame, output_path: str,
                         mode: str = "errorifexists") -> None:
    """Writes the typed log partitioned by provincename, then cityname.

    A rebalance by the partition columns gathers each region's rows before writing, so
    a folder holds a few large files instead of one small file per input task; adaptive
    execution splits a heavy region into several right-sized files."""
    write_ad_log(IG.typed_log(lines), output_path, by_region=True, mode=mode)


def read_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Reads a region-partitioned log with the declared schema: partition values stay
    text (leading zeros kept) and the empty-name folder reads back as ''."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return df.withColumn("provincename", F.coalesce("provincename", F.lit(""))) \
        .withColumn("cityname", F.coalesce("cityname", F.lit("")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(tables_dir, "raw_log_lines"), "parquet")


def ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest")
    ingest_job(spark, _lines(spark, tables_dir), out)
    return spark.read.schema(LOG_SCHEMA).parquet(out).select(*RETURNED)


def ingest_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest")
    ingest_job(spark, _lines(spark, tables_dir), out)
    return spark.read.schema("value string, field_count int").parquet(rejected_path(out))


def ingest_field_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IG.field_faults(_lines(spark, tables_dir))


def ingest_log_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest-by-region")
    ingest_by_region_job(spark, _lines(spark, tables_dir), out)
    return read_by_region(spark, out).select(*REGION_RETURNED)


def raw_log_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region funnel computed straight from raw lines (typing and report in one
    plan, nothing written), to check ingest and the report agree end to end."""
    return region_funnel(IG.typed_log(_lines(spark, tables_dir)))

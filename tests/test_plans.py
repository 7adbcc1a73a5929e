"""Physical plan properties: pruned scans, one log scan per job, no Python evaluation,
broadcast of proven-small lookups."""

import contextlib
import io
import re

import pytest

from bidlens.plans import graph, profiles, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans_per_table(text: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    for table in re.findall(r"Location: [^\n]*/([a-z_]+)\.parquet\]", text):
        counts[table] = counts.get(table, 0) + 1
    return counts


def test_funnel_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.region_media_funnel(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert len(schema.split(",")) == 13
    assert "title" not in schema and "keywords" not in schema


def test_tags_broadcast_small_lookups(spark, sf001):
    text = plan_text(profiles.event_tags(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    df = reports._log(spark, sf001).where(F.col("provincename") == "x").select("cityname")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(provincename), EqualTo(provincename,x)]" in text


@pytest.mark.parametrize("hot", [True, False])
def test_users_of_a_popular_app_are_shared_by_several_tasks(spark, monkeypatch, hot):
    """With a dictionary too large to broadcast, adaptive execution must be able to split the app."""
    from pyspark.sql import functions as F

    from bidlens.functions.schema import LOG_SCHEMA
    from bidlens.operators import lookups
    from bidlens.operators.identity import user_activity_summary

    monkeypatch.setattr(lookups, "BROADCAST_MAX_BYTES", -1)
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.coalescePartitions.enabled": "false", "files.maxPartitionBytes": "1m",
                "adaptive.advisoryPartitionSizeInBytes": "64k", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in settings}
    for k, v in settings.items():
        spark.conf.set(f"spark.sql.{k}", v)
    try:
        app = F.when(F.col("id") % 2 == 0, "popular").otherwise((F.col("id") % 997).cast("string")) if hot else F.col("id") % 997
        values = {"imei": F.col("id").cast("string"), "appid": app.cast("string"), "appname": F.lit("")}
        log = spark.range(0, 60000, 1, 6).select(*[
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])
        entries = spark.range(997).select(F.col("id").cast("string").alias("appid"), F.lit("x").alias("appname"), F.col("id").alias("line_no"))
        found = user_activity_summary(log, entries)
        assert len(found.collect()) == 60000
        assert ("skew=true" in found._jdf.queryExecution().toString()) == hot
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.{k}", v)

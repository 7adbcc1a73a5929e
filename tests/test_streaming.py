"""Streaming jobs: restart from the checkpoint after a stop must neither lose nor repeat
input, and the final result must equal the batch job over all input."""

import os

from pyspark.sql import functions as F

from bidlens.functions.funnel import FUNNEL_METRICS
from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators.identity import identified_events
from bidlens.operators import ingest as IG
from bidlens.operators import replies as RP
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.reports import media_funnel, region_funnel
from bidlens.sources.tables import read_ad_log, read_app_dictionary_lines, table_path
from bidlens.streaming import jobs as S
from bidlens.streaming.common import stream_parquet
from tests.helpers import assert_same_rows


def _split_into(df, folder, parts=4):
    """Writes a table as several Parquet files arriving one after another."""
    rows = df.withColumn("_part", F.abs(F.hash("*")) % parts)
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"batch-{p}"))


def _arrive(src, staged, upto):
    os.makedirs(src, exist_ok=True)
    for p in range(upto):
        target = os.path.join(src, f"batch-{p}")
        if not os.path.exists(target):
            os.symlink(os.path.join(staged, f"batch-{p}"), target)


def _log_files(spark, sf, scratch):
    log = read_ad_log(spark, table_path(sf, "ad_log"))
    staged = scratch + "/staged"
    _split_into(log, staged)
    return log, staged


def _stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)


def test_region_funnel_restarts(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    src, ck, changes = scratch + "/src", scratch + "/ck", scratch + "/changes"
    _arrive(src, staged, 2)
    S.region_funnel_stream(_stream(spark, src, LOG_SCHEMA), changes, ck)
    _arrive(src, staged, 4)
    S.region_funnel_stream(_stream(spark, src, LOG_SCHEMA), changes, ck)
    got = S.read_changes(spark, changes, ["provincename", "cityname"]) \
        .select("provincename", "cityname", *FUNNEL_METRICS).collect()
    assert_same_rows(got, region_funnel(log).collect())


def test_media_funnel_restarts(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    entries = app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(sf001, "app_dictionary")))
    src, ck, changes = scratch + "/src", scratch + "/ck", scratch + "/changes"
    _arrive(src, staged, 1)
    S.media_funnel_stream(_stream(spark, src, LOG_SCHEMA), entries, changes, ck)
    _arrive(src, staged, 4)
    S.media_funnel_stream(_stream(spark, src, LOG_SCHEMA), entries, changes, ck)
    got = S.read_changes(spark, changes, ["appname"]).select("appname", *FUNNEL_METRICS).collect()
    assert_same_rows(got, media_funnel(log, entries).collect())


def test_ingest_stream_exactly_once(spark, sf001, scratch):
    lines = spark.read.parquet(table_path(sf001, "raw_log_lines"))
    staged = scratch + "/staged"
    _split_into(lines, staged)
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    _arrive(src, staged, 3)
    S.ingest_stream(_stream(spark, src, "value string"), out, ck)
    S.ingest_stream(_stream(spark, src, "value string"), out, ck)
    _arrive(src, staged, 4)
    S.ingest_stream(_stream(spark, src, "value string"), out, ck)
    got = spark.read.schema(LOG_SCHEMA).parquet(out).collect()
    assert_same_rows(got, IG.typed_log(lines).collect())


def test_session_dedup_restarts(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    _arrive(src, staged, 2)
    S.dedup_sessions_stream(_stream(spark, src, LOG_SCHEMA), out, ck)
    _arrive(src, staged, 4)
    S.dedup_sessions_stream(_stream(spark, src, LOG_SCHEMA), out, ck)
    got = spark.read.schema(LOG_SCHEMA).parquet(out)
    assert got.count() == log.select("sessionid").distinct().count()
    assert got.select("sessionid").distinct().count() == got.count()
    assert got.subtract(log).count() == 0


def test_poi_stream_matches_batch(spark, sf001, scratch):
    replies = spark.read.parquet(table_path(sf001, "geo_replies"))
    staged = scratch + "/staged"
    _split_into(replies, staged)
    src, ck, changes = scratch + "/src", scratch + "/ck", scratch + "/changes"
    schema = "reply_id bigint, lat string, long string, body string"
    _arrive(src, staged, 2)
    S.poi_count_stream(_stream(spark, src, schema), changes, ck)
    _arrive(src, staged, 4)
    S.poi_count_stream(_stream(spark, src, schema), changes, ck)
    got = S.read_changes(spark, changes, ["kind", "name"]).select("kind", "name", "ct").collect()
    assert_same_rows(got, RP.poi_count_report(replies).collect())


def test_hourly_watermark_drops_late_rows(spark, scratch):
    from tests.test_reports import _log
    early = _log(spark, [dict(sessionid=f"a{i}", requestdate=f"2026-03-01 0{i}:10:00",
                              requestmode=1, processnode=1) for i in range(3)])
    later = _log(spark, [dict(sessionid="b", requestdate="2026-03-01 09:00:00", requestmode=1,
                              processnode=1),
                         dict(sessionid="late", requestdate="2026-03-01 00:20:00",
                              requestmode=1, processnode=1)])
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    early.coalesce(1).write.parquet(src + "/batch-0")
    S.hourly_funnel_stream(_stream(spark, src, LOG_SCHEMA), out, ck, lateness="1 hour")
    later.coalesce(1).write.parquet(src + "/batch-1")
    S.hourly_funnel_stream(_stream(spark, src, LOG_SCHEMA), out, ck, lateness="1 hour")
    got = {r.hour: r.raw_requests for r in spark.read.parquet(out).collect()}
    assert got["2026-03-01 00:00:00"] == 1
    assert "2026-03-01 09:00:00" not in got


def test_profile_stream_accumulates(spark, sf0001, scratch):
    from bidlens.operators.profiles import render_profiles
    from bidlens.operators.tags import user_tag_weights
    from bidlens.sinks.profile_store import read_store
    from bidlens.sources.tables import read_stop_words
    log, staged = _log_files(spark, sf0001, scratch)
    entries = app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(sf0001, "app_dictionary")))
    stop = read_stop_words(spark, table_path(sf0001, "stop_words"))
    src, ck, store = scratch + "/src", scratch + "/ck", scratch + "/store"
    _arrive(src, staged, 2)
    S.profile_upsert_stream(_stream(spark, src, LOG_SCHEMA), entries, stop, store, "20260301", ck)
    _arrive(src, staged, 4)
    S.profile_upsert_stream(_stream(spark, src, LOG_SCHEMA), entries, stop, store, "20260301", ck)
    got = read_store(spark, store).select("user_id", "tags").collect()
    want = render_profiles(user_tag_weights(log, entries, stop)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_small_late_batch_costs_what_it_holds(spark, scratch, monkeypatch):
    """Two users on a busy day: the second batch touches one of them only."""
    from bidlens.sinks.profile_store import read_store
    from tests.test_audience import event, log_of
    entries = spark.createDataFrame([], "appid string, appname string, line_no bigint")
    stop, src, ck, store = spark.createDataFrame([], "word string"), scratch + "/src", scratch + "/ck", scratch + "/store"
    wanted = {"a": 3, "b": 1}
    for i, users in enumerate(["ab", "a", "a"]):
        log_of(spark, [event(u, "01 10:00:00", appname="App", keywords="word") for u in users]).coalesce(1).write.parquet(f"{src}/batch-{i}")
        S.profile_upsert_stream(_stream(spark, src, LOG_SCHEMA), entries, stop, store, "20260301", ck)
        day_files = {f: os.stat(f"{store}/day=20260301/{f}").st_mtime_ns for f in os.listdir(f"{store}/day=20260301")}
        if i == 0:
            first = day_files
        assert day_files == first
        # The other user's bucket is neither written nor, as partitions are pruned by bucket, read.
        assert len([d for d in os.listdir(f"{ck}/tag-weights/batch_id={i}") if d.startswith("bucket=")]) == len(users)

    def counts():
        return {r.user_id[4:]: int(r.tags.split("(App,")[1].split(")")[0]) for r in read_store(spark, store).collect()}

    assert counts() == wanted
    monkeypatch.setattr(S, "MAX_VERSIONS", 1)
    log_of(spark, [event("b", "01 11:00:00", appname="App")]).coalesce(1).write.parquet(f"{src}/batch-3")
    S.profile_upsert_stream(_stream(spark, src, LOG_SCHEMA), entries, stop, store, "20260301", ck)
    assert counts() == {"a": 3, "b": 2}
    assert spark.read.parquet(store).where("tags like '%(App,3)%' or tags like '%(App,2)%'").count() == 2


def test_frequency_cap_restarts(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    src, ck, changes = scratch + "/src", scratch + "/ck", scratch + "/changes"
    for parts in (2, 4):
        _arrive(src, staged, parts)
        S.frequency_cap_stream(_stream(spark, src, LOG_SCHEMA), changes, ck)
    keys = ["day", "user_id", "advertisersid"]
    got = S.read_changes(spark, changes, keys).select(*keys, "impressions").collect()
    seen = identified_events(log).where("requestmode = 2 and iseffective = 1 and advertisersid is not null") \
        .where(F.col("user_id").isNotNull() & F.col("requestdate").rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"))
    want = seen.groupBy(F.substring("requestdate", 1, 10).alias("day"), "user_id", "advertisersid") \
        .agg(F.count(F.lit(1)).alias("impressions")).where("impressions >= 3").collect()
    assert want and sorted(map(tuple, got)) == sorted(map(tuple, want))

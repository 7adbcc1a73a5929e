"""Audience reports, faults of odd lines and replies, and the command line, on made-up rows."""

import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from bidlens import session
from bidlens.functions.schema import LOG_COLUMNS, LOG_SCHEMA
from bidlens.operators import audience as A
from bidlens.operators import bidding as B
from bidlens.operators import ingest as IG
from bidlens.operators.replies import poi_rows
from bidlens.plans.batch import located_profile_job
from bidlens.sinks import log_store as LS
from bidlens.submit import run
from tests.helpers import assert_same_rows


def log_of(spark, rows):
    full = [tuple(({"iseffective": 1, "imei": ""} | r).get(c) for c in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def event(user, time, **more):
    return {"imei": user, "requestdate": f"2026-03-{time}", "sessionid": f"{user}{time}", "advertisersid": 1} | more


def test_retention(spark):
    rows = [event("a", "01 10:00:00"), event("a", "01 10:00:00"), event("a", "03 00:00:00"), event("b", "01 23:00:00"),
            event("c", "02 01:00:00"), event("c", "2 bad"), event("", "01 10:00:00")]
    got = sorted(tuple(r) for r in A.user_retention(log_of(spark, rows)).select("first_day", "day", "users", "share").collect())
    assert got == [("2026-03-01", "2026-03-01", 2, 1.0), ("2026-03-01", "2026-03-03", 1, 0.5), ("2026-03-02", "2026-03-02", 1, 1.0)]


def test_visits_end_after_half_an_hour(spark):
    rows = [event("a", t) for t in ("01 23:40:00", "02 00:10:00", "02 00:40:01", "02 00:40:01", "31 99:00:00")]
    got = sorted(tuple(r) for r in A.user_visits(log_of(spark, rows)).collect())
    assert [r[1:] for r in got] == [("2026-03-01 23:40:00", "2026-03-02 00:10:00", 2),
                                    ("2026-03-02 00:40:01", "2026-03-02 00:40:01", 2)]


def test_clicks_are_credited_to_the_latest_impression(spark):
    seen, click = {"requestmode": 2}, {"requestmode": 3}
    rows = [event("a", "01 10:00:00", **seen), event("a", "01 10:05:00", **seen), event("a", "01 10:05:00", **click),
            event("a", "01 09:00:00", **click), event("b", "01 11:00:00", **click), event("a", "01 12:00:00", **(click | {"advertisersid": None}))]
    got = {(r.user_id, r.clicked_at[11:]): r.delay_seconds for r in A.click_attribution(log_of(spark, rows)).collect()}
    assert got == {("IM: a", "10:05:00"): 0, ("IM: a", "09:00:00"): None, ("IM: b", "11:00:00"): None, ("IM: a", "12:00:00"): None}
    reach = [tuple(r) for r in A.reach_frequency(log_of(spark, rows)).collect()]
    assert reach == [(1, 2, 1, 1)]


def test_statement_charges_a_session_once(spark):
    won = {"isbilling": 1, "iswin": 1, "sessionid": "s"}
    rows = [event("a", "01 10:00:00", **won, adpayment=p) for p in (1000.0, 3000.0, None)]
    assert [tuple(r) for r in A.advertiser_statement(log_of(spark, rows)).collect()] == [(1, 1, 3.0, 4.0)]


def test_column_profile(spark):
    rows = [event("a", "01 10:00:00", title="　 ", winprice=x) for x in (0.0, -0.0, float("nan"), float("nan"), None)]
    got = {r.column_name: (r.nulls, r.blanks, r.distinct_values) for r in A.column_profile(log_of(spark, rows)).collect()}
    assert len(got) == 85 and got["title"] == (0, 5, 1) and got["winprice"] == (1, 2, 2) and got["isbid"] == (5, 0, 0)


def test_line_of_85_commas_has_a_bad_last_field(spark):
    got = {r.column_name: r for r in IG.field_faults(spark.createDataFrame([("," * 85,)], "value string")).collect()}
    assert (got["mediatype"].empty_fields, got["mediatype"].bad_fields) == (0, 1)


@pytest.mark.parametrize("more, rows", [("", 1), (" \n", 1), (' {"status":1}', 0), (" junk}", 0), ("] [{}", 0), (', "b":{}', 0), (",{}", 0)])
def test_replies_with_text_after_the_object_fail(spark, more, rows):
    body = '{"status":1,"regeocode":{"pois":[{"type":"x"}]}}' + more
    replies = spark.createDataFrame([(1, "0", "0", body)], "reply_id bigint, lat string, long string, body string")
    assert poi_rows(replies).count() == rows


def test_cluster_without_shared_folder_is_refused(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())


def test_jobs_from_the_command_line_with_text_lookups(spark, scratch):
    fields = dict.fromkeys(LOG_COLUMNS, "") | {"imei": "860", "appid": "ap1", "requestmode": "2", "iseffective": "1", "keywords": "keep|drop"}
    for name, text in {"log": ",".join(fields.values()), "apps": "0\tMaps\t2\t3\tap1", "stops": "drop"}.items():
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write(text + "\n")
    run(["ingest", f"{scratch}/log.txt", f"{scratch}/typed"], spark)
    run(["media-funnel", f"{scratch}/typed", f"{scratch}/media", f"{scratch}/apps.txt"], spark)
    text = "".join(open(p).read() for p in glob.glob(os.path.join(scratch, "media", "part-*")))
    assert text.startswith("(Maps,List(")
    run(["profiles", f"{scratch}/typed", f"{scratch}/store", f"{scratch}/apps.txt", f"{scratch}/stops.txt", "--day", "20260301"], spark)
    tags = spark.read.parquet(f"{scratch}/store").select(F.col("tags")).first().tags
    assert "(Maps,1)" in tags and "(keep,1)" in tags and "drop" not in tags


def test_win_chance_is_the_closest_rising_curve(spark):
    rng = random.Random(3)
    bids = [(rng.choice([1, 2, None]), rng.randrange(30) / 10, rng.random() < 0.5) for _ in range(400)]
    rows = [event("a", "01 10:00:00", adspacetype=t, bidprice=p or rng.choice([0.0, -0.0]), isbilling=1, isbid=1,
                  iswin=1 if won else rng.choice([0, None])) for t, p, won in bids]
    rows += [event("a", "01 10:00:00", adspacetype=1, bidprice=p, isbilling=1, isbid=1) for p in (None, float("nan"))]
    got = {(r.adspacetype, r.bidprice): (r.bids, r.win_chance) for r in B.bid_landscape(log_of(spark, rows)).collect()}
    for kind in (1, 2, None):
        prices = sorted({p for t, p, _ in bids if t == kind})
        own = [[won for t, q, won in bids if t == kind and q == p] for p in prices]

        def share(a, b):
            run = [won for one in own[a:b + 1] for won in one]
            return sum(run) / len(run)

        for i, p in enumerate(prices):
            best = max(min(share(a, b) for b in range(i, len(prices))) for a in range(i + 1))
            assert got.pop((kind, p)) == (len(own[i]), pytest.approx(best))
    assert not got and B.bid_landscape(log_of(spark, rows[:1]).limit(0)).count() == 0


def test_stored_rows_are_not_shuffled_to_meet_a_batch(spark, scratch):
    known = [event("a", "01 10:00:00"), event("b", "x"), event("c", None, cityname=None)]
    LS.write_log_store(log_of(spark, known), f"{scratch}/log")
    fresh = [event("a", "02 10:00:00"), event("b", "y"), event("c", None, cityname="")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        added = LS.rows_to_add(log_of(spark, known + fresh + fresh), f"{scratch}/log")
        plan = added._jdf.queryExecution().executedPlan().toString()
        rows = added.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(rows, log_of(spark, fresh).collect())
    assert "hashpartitioning(coalesce(request_day" not in plan and "hashpartitioning(_hash" not in plan


def test_appending_to_the_log_store_twice_adds_nothing(spark, scratch):
    old = [event("a", "01 10:00:00", winprice=0.0), event("a", "01 10:00:00", winprice=0.0), event("n", "x", winprice=float("nan"))]
    new = [event("a", "01 10:00:00", winprice=-0.0), event("n", "x", winprice=float("nan")), event("b", "01 23:00:00"),
           event("b", "01 23:00:00"), event("b", "02 10:00:00"), event("m", "y")]
    LS.write_log_store(log_of(spark, old), f"{scratch}/log")
    first = {tuple(r) for r in LS.append_to_log_store(log_of(spark, new), f"{scratch}/log").collect()}
    assert first == {("2026-03-01", 2, 1), ("2026-03-02", 0, 1), (None, 1, 1)}
    again = {tuple(r) for r in LS.append_to_log_store(log_of(spark, new), f"{scratch}/log").collect()}
    assert again == {("2026-03-01", 3, 0), ("2026-03-02", 1, 0), (None, 2, 0)}
    assert LS.read_log_store(spark, f"{scratch}/log").select(*LOG_COLUMNS).schema == LOG_SCHEMA


def test_batch_command_and_located_profiles(spark, scratch):
    here = {"lat": "39.9", "long": "116.4", "imei": "860", "appid": "ap1"}
    reply = {"status": 1, "regeocode": {"addressComponent": {"businessAreas": [{"name": "Old Town"}]}}}
    for name, text in {"log": ",".join((dict.fromkeys(LOG_COLUMNS, "") | here).values()), "apps": "0\tMaps\t2\t3\tap1", "stops": "drop",
                       "replies": json.dumps({"lat": "39.9", "long": "116.4", "body": json.dumps(reply)})}.items():
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write(text + "\n")
    lookups = [f"{scratch}/apps.txt", f"{scratch}/stops.txt"]
    run(["batch", f"{scratch}/log.txt", *lookups, f"{scratch}/out", f"{scratch}/store", "--day", "20260301"], spark)
    plain = spark.read.parquet(f"{scratch}/store").first().tags
    assert "(Maps,1)" in plain and {"typed_log", "region_counts", "region_funnel", "media_funnel"} <= set(os.listdir(f"{scratch}/out"))
    spark.createDataFrame([], "geohash string, areas array<string>").write.parquet(f"{scratch}/areas")
    got = located_profile_job(spark, f"{scratch}/out/typed_log", *lookups, f"{scratch}/areas", f"{scratch}/replies.txt",
                              f"{scratch}/refreshed", f"{scratch}/store", "20260301")
    assert {(r.tag, r.weight) for r in got.collect()} >= {("Old Town", 1), ("Maps", 1)}
    assert "(Old Town,1)" in spark.read.parquet(f"{scratch}/store").first().tags

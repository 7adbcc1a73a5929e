"""Streams about advertisers, on the log cut into batches and on made-up late rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators.audience import is_click, is_impression, seconds_of
from bidlens.operators.identity import identified_events
from bidlens.streaming import advertisers as AD
from tests.helpers import assert_same_rows
from tests.test_audience import event, log_of
from tests.test_streaming import _arrive, _log_files, _stream


def expected_pairs(log):
    events = identified_events(log).withColumn("at", seconds_of(F.col("requestdate"))) \
        .where("user_id is not null and advertisersid is not null and at is not null")
    sides = [events.where(kind).select("user_id", "advertisersid", "sessionid", "requestdate", "at").collect()
             for kind in (is_impression(), is_click())]
    shown = defaultdict(list)
    for r in sides[0]:
        shown[r.user_id, r.advertisersid].append(r)
    return [(c.user_id, c.advertisersid, i.sessionid, c.sessionid, i.requestdate, c.requestdate)
            for c in sides[1] for i in shown[c.user_id, c.advertisersid] if 0 <= c.at - i.at <= 86400]


def test_impressions_meet_clicks_across_restarts(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    for parts in (2, 2, 4):  # without a bound on lateness nothing may be missing
        _arrive(src, staged, parts)
        AD.impression_click_stream(_stream(spark, src, LOG_SCHEMA), _stream(spark, src, LOG_SCHEMA), out, ck, lateness="30 days")
    want = expected_pairs(log)
    assert want
    assert_same_rows(spark.read.parquet(out).collect(), want)


def test_pairs_forget_rows_past_their_lateness(spark, scratch):
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    shown, click = {"requestmode": 2}, {"requestmode": 3}
    batches = [[event("a", "01 10:00:00", **shown), event("a", "02 10:00:00", **click)],
               [event("a", "02 10:00:01", **click), event("a", "20 00:00:00", **shown), event("b", "20 00:00:00", **click)],
               [event("a", "01 11:00:00", **click), event("a", "20 00:00:00", **click), event("a", None, **click)]]
    for i, rows in enumerate(batches):
        log_of(spark, rows).coalesce(1).write.parquet(f"{src}/batch-{i}")
        AD.impression_click_stream(_stream(spark, src, LOG_SCHEMA), _stream(spark, src, LOG_SCHEMA), out, ck)
    got = sorted((r.impression_at[8:], r.clicked_at[8:]) for r in spark.read.parquet(out).collect())
    assert got == [("01 10:00:00", "02 10:00:00"), ("20 00:00:00", "20 00:00:00")]


def expected_alerts(log):
    rows = log.withColumn("at", seconds_of(F.col("requestdate"))).where("at is not null")
    now = rows.agg(F.max("at")).first()[0]
    charges = defaultdict(list)
    for r in rows.where("iseffective = 1 and isbilling = 1 and iswin = 1 and advertisersid is not null").collect():
        charges[r.advertisersid].append((r.at, 0 if r.adpayment is None or r.adpayment != r.adpayment else r.adpayment / 1000))
    alerts = set()
    for who, own in charges.items():
        for at in {t for t, _ in own}:
            if at + 86400 <= now and not any(at < t <= at + 86400 for t, _ in own):
                alerts.add((who, "stopped", at))
        for hour in {t // 3600 for t, _ in own}:
            before = [x for t, x in own if hour - 24 <= t // 3600 < hour]
            if before and sum(x for t, x in own if t // 3600 == hour) > sum(before) + 1e-7:
                alerts.add((who, "jumped", hour * 3600))
    return alerts


def stored_alerts(spark, out):
    return {(r.advertisersid, r.kind, r.at) for r in AD.current_alerts(spark, out).withColumn(
        "at", seconds_of(F.col("at"))).collect()}


def test_alerts_after_every_restart(spark, sf001, scratch):
    log, staged = _log_files(spark, sf001, scratch)
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    for parts in (1, 1, 4):
        _arrive(src, staged, parts)
        AD.spend_alert_stream(_stream(spark, src, LOG_SCHEMA), out, ck)
        seen = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        assert stored_alerts(spark, out) == expected_alerts(seen)
    assert stored_alerts(spark, out) == expected_alerts(log) != set()


def test_late_charges_withdraw_alerts_and_none_is_raised_twice(spark, scratch):
    src, ck, out = scratch + "/src", scratch + "/ck", scratch + "/out"
    charge = {"isbilling": 1, "iswin": 1, "adpayment": 1000.0}
    batches = [[event("a", "01 10:00:00", **charge)], [event("b", "02 10:00:00", advertisersid=None)],
               [event("a", "05 10:00:00", **charge | {"adpayment": 9000.0})], [event("a", "02 09:59:59", **charge)],
               [event("a", "04 12:00:00", **charge)], [event("b", "06 10:00:00")]]
    raised = [set(), {("stopped", "01 10:00:00")}, {("stopped", "01 10:00:00")}, {("stopped", "02 09:59:59")},
              {("stopped", "02 09:59:59"), ("jumped", "05 10:00:00")},
              {("stopped", "02 09:59:59"), ("jumped", "05 10:00:00"), ("stopped", "05 10:00:00")}]
    for i, (rows, want) in enumerate(zip(batches, raised)):
        log_of(spark, rows).coalesce(1).write.parquet(f"{src}/batch-{i}")
        AD.spend_alert_stream(_stream(spark, src, LOG_SCHEMA), out, ck)
        assert {(r.kind, r["at"][8:]) for r in AD.current_alerts(spark, out).collect()} == want
    log = spark.read.schema(AD.ALERTS).parquet(out + "/alerts")
    assert log.where("raised").count() == 4 and log.where("not raised").count() == 1

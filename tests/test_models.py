import random

from pyspark.sql import functions as F

from bidlens.operators import models as M
from bidlens.operators.tags import apply_tag_rules, merge_tag_weights
from bidlens.plans import models as P
from tests.test_reports import _log


def _weights(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tag string, weight bigint")


def test_click_model_learns_planted_signal(spark):
    rnd = random.Random(3)
    weights, outcomes = [], []
    for u in range(600):
        good = u % 2 == 0
        user = f"u{u}"
        weights.append((user, "likes_clicking" if good else "ignores_ads", 3))
        weights.append((user, f"noise{rnd.randrange(50)}", 1))
        outcomes.append((user, 10, 10 if good else 0))
    docs = M.tag_documents(_weights(spark, weights))
    out = spark.createDataFrame(outcomes, "user_id string, impressions long, clicks long")
    _, scored, auc = M.train_click_model(docs, out)
    assert auc > 0.95
    probs = {r.user_id: r.click_probability for r in scored.collect()}
    assert probs["u0"] > 0.5 > probs["u1"]


def test_segments_separate_planted_groups(spark):
    rows = []
    for u in range(60):
        group = "a" if u < 30 else "b"
        for t in range(4):
            rows.append((f"u{u}", f"{group}{t}", 1 + (u + t) % 3))
    _, seg = M.user_segments(M.tag_documents(_weights(spark, rows)), k=2)
    got = {r.user_id: r.segment for r in seg.collect()}
    assert len({got[f"u{u}"] for u in range(30)}) == 1
    assert len({got[f"u{u}"] for u in range(30, 60)}) == 1
    assert got["u0"] != got["u59"]


def test_custom_rules_match_brute_force(spark):
    rows = [dict(sessionid="a", imei="1", requestdate="2026-03-01 07:00:00", mediatype=2,
                 device="Pad", winprice=1500.0),
            dict(sessionid="b", imei="1", requestdate="2026-03-01 07:30:00Z", mediatype=2,
                 device=" ", winprice=10.0),
            dict(sessionid="c", mac="m", requestdate="2026-03-02 23:00:00", mediatype=0,
                 device="Phone", winprice=0.0),
            dict(sessionid="d")]
    log = _log(spark, rows)
    events = log.where("imei != '' or mac != ''").withColumn(
        "user_id", F.when(F.col("imei") != "", F.concat(F.lit("IM: "), "imei"))
        .otherwise(F.concat(F.lit("MC: "), "mac")))
    got = {(r.user_id, r.tag): r.weight for r in
           merge_tag_weights(apply_tag_rules(events, P.example_rules(), ["user_id"])).collect()}
    want = {}
    for r in rows:
        if not (r.get("imei") or r.get("mac")):
            continue
        user = f"IM: {r['imei']}" if r.get("imei") else f"MC: {r['mac']}"
        tags = []
        if not r["requestdate"].endswith("Z"):
            tags.append(("H" + r["requestdate"][11:13], 1))
        tags.append((f"MT{r['mediatype']}", 1))
        if r["device"].strip():
            tags.append(("DV" + r["device"], 1))
        if r["winprice"] >= 1000:
            tags.append(("SPEND_HIGH", 2))
        elif r["winprice"] > 0:
            tags.append(("SPEND_LOW", 1))
        for t, w in tags:
            want[(user, t)] = want.get((user, t), 0) + w
    assert got == want


def test_rule_returning_null_array(spark):
    log = _log(spark, [dict(sessionid="a", imei="1")])
    rule = F.when(F.lit(False), F.array(F.struct(F.lit("x").alias("tag"),
                                                  F.lit(1).cast("bigint").alias("weight"))))
    assert apply_tag_rules(log, [rule], ["sessionid"]).count() == 0


def test_model_jobs_run(spark, sf001):
    assert P.custom_rule_tags(spark, sf001).count() > 0
    seg = P.user_tag_segments(spark, sf001)
    assert seg.select("segment").distinct().count() > 1
    scored = P.click_propensity_model(spark, sf001)
    assert scored.where(~F.col("click_probability").between(0, 1)).count() == 0

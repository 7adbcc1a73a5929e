import pytest
from pyspark.sql import functions as F

from bidlens.functions.geohash import PAIR_CHARS
from bidlens.operators import identity as I
from bidlens.operators import profiles as PR
from bidlens.operators import tags as TG
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.plans import profiles as P
from bidlens.plans.statements import load_sql
from bidlens.sinks.profile_store import read_store, upsert_day
from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_reports import _log

CASES = ["event_user_ids", "event_all_user_ids", "users_per_region", "user_activity_summary",
         "event_tags", "user_tag_weights", "top_keywords", "profile_history_totals",
         "latest_profiles"]


def test_identity_priorities(spark):
    log = _log(spark, [dict(sessionid="a", imei="1", mac="m"),
                       dict(sessionid="b", idfa="f", openudid="o"),
                       dict(sessionid="c", imei=" ", idfasha1="z"),
                       dict(sessionid="d", imei=" "),
                       dict(sessionid="e"),
                       dict(sessionid="f", macmd5="　", androididsha1="q")])
    ids = {r.sessionid: r.user_id for r in I.event_user_ids(log).collect()}
    assert ids == {"a": "IM: 1", "b": "OD: o", "c": "IDS: z", "d": None, "f": "ADS: q"}
    alls = {r.sessionid: r.user_ids for r in I.event_all_user_ids(log).collect()}
    assert alls["a"] == ["IM: 1", "MC: m"] and alls["b"] == ["OD: o", "ID: f"]
    assert alls["d"] == [] and "e" not in alls


def _one_event(spark):
    return _log(spark, [dict(sessionid="s", imei="1", adspacetype=3, adspacetypename="banner",
                             appname="News", client=1, networkmannername="WIFI", ispname="移动",
                             keywords="ab|abc|abc|abcdefgh|abcdefghi|旅行箱|News")])


def test_profile_rendering(spark):
    entries = app_dictionary_entries(spark.createDataFrame([], "line_no bigint, value string"))
    stop = spark.createDataFrame([("旅行箱",), ("xl号",)], "word string")
    log = _one_event(spark)
    assert TG.event_tags(log, entries, stop).count() == 10
    weights = TG.user_tag_weights(log, entries, stop)
    profile = PR.render_profiles(weights).collect()
    assert [tuple(r) for r in profile] == [
        ("IM: 1", "(D0001001,2),(D00020001 ,1),(LC03,1),(LNbanner,1),(News,2),(abc,2),(abcdefgh,1)")]


def test_app_named_like_stop_word_keeps_tag(spark):
    entries = app_dictionary_entries(spark.createDataFrame([], "line_no bigint, value string"))
    stop = spark.createDataFrame([("旅行箱",)], "word string")
    log = _log(spark, [dict(sessionid="s", imei="1", appname="旅行箱", keywords="旅行箱x|旅行箱",
                            adspacetype=123)])
    tags = {r.tag for r in TG.event_tags(log, entries, stop).collect()}
    assert "旅行箱" in tags and "LC123" in tags and "旅行箱x" in tags


def test_parse_round_trip(spark):
    store = spark.createDataFrame([("u", "(a,b,2),(x y,3)", "20260301"), ("v", "", "20260301")],
                                  "user_id string, tags string, day string")
    got = sorted(tuple(r) for r in PR.parse_profiles(store).select("user_id", "tag", "n").collect())
    assert got == [("u", "a,b", 2), ("u", "x y", 3)]


def test_upsert_semantics(spark, scratch):
    store = scratch + "/store"
    def prof(rows):
        return spark.createDataFrame(rows, "user_id string, tags string")
    upsert_day(spark, prof([("A", "(a,1)"), ("B", "(b,1)")]), store, "1")
    upsert_day(spark, prof([("A", "(a,2)")]), store, "2")
    before = {(r.user_id, r.day): r.tags for r in read_store(spark, store).collect()}
    upsert_day(spark, prof([("A", "(a,9)")]), store, "1")
    after = {(r.user_id, r.day): r.tags for r in read_store(spark, store).collect()}
    assert len(after) == 3
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {("A", "1")}
    upsert_day(spark, prof([("A", "(a,9)")]), store, "1")
    again = {(r.user_id, r.day): r.tags for r in read_store(spark, store).collect()}
    assert again == after


def test_upsert_recovers_after_failed_replace(spark, scratch):
    """A run that staged the merged day but died while replacing the partition."""
    from bidlens.sinks.files import write_small_text
    store = scratch + "/store"
    prof = lambda rows: spark.createDataFrame(rows, "user_id string, tags string")
    upsert_day(spark, prof([("A", "(a,1)"), ("B", "(b,1)")]), store, "1")
    staging = f"{store}/_staging/day=1"
    prof([("A", "(a,5)"), ("B", "(b,1)")]).write.parquet(staging + "/run1")
    write_small_text(spark, staging + "/_CURRENT", "run1")
    # simulate the lost partition: the day now reads empty
    spark.createDataFrame([], "user_id string, tags string").withColumn("day", F.lit("1")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(store)
    upsert_day(spark, prof([("A", "(a,5)")]), store, "1")
    got = {(r.user_id, r.day): r.tags for r in read_store(spark, store).collect()}
    assert got == {("A", "1"): "(a,5)", ("B", "1"): "(b,1)"}


def test_daily_job_creates_store(spark, scratch, sf0001):
    from bidlens.sources.tables import table_path
    store = scratch + "/new-store"
    out = P.daily_profile_job(spark, table_path(sf0001, "ad_log"),
                              table_path(sf0001, "app_dictionary"),
                              table_path(sf0001, "stop_words"), store, "20260301")
    users = P.user_tag_weights(spark, sf0001).select("user_id").distinct().count()
    assert out.count() == users
    assert out.where(F.col("day") != "20260301").count() == 0


def test_daily_active_users_matches_sql(spark, sf001):
    got = P.daily_active_users(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, load_sql("daily_active_users")))


def test_event_tags_with_area_cells(spark):
    entries = app_dictionary_entries(spark.createDataFrame([], "line_no bigint, value string"))
    stop = spark.createDataFrame([], "word string")
    cells = spark.createDataFrame([("wx4ew8", ["A", "B"])], "geohash string, areas array<string>")
    log = _log(spark, [dict(sessionid="s", imei="1", appname="x", lat="39.991957",
                            long="116.310003")])
    tags = sorted(r.tag for r in TG.event_tags(log, entries, stop, area_cells=cells).collect())
    assert "A" in tags and "B" in tags and len(tags) == 8
    weights = {r.tag: r.weight for r in TG.user_tag_weights(log, entries, stop,
                                                            area_cells=cells).collect()}
    assert weights["A"] == 1 and weights["B"] == 1


def test_profile_day_changes(spark, sf001):
    store = spark.createDataFrame([("a", "(x,1)", "1"), ("a", "(x,1)", "2"), ("a", "(x,2)", "3"),
                                   ("b", "(y,1)", "2")], "user_id string, tags string, day string")
    got = sorted(tuple(r) for r in PR.profile_day_changes(store).collect())
    assert got == [("1", 1, 0, 0), ("2", 1, 0, 1), ("3", 0, 1, 0)]
    rows = P.profile_day_changes(spark, sf001).collect()
    assert_same_rows(rows, duckdb_rows(sf001, load_sql("profile_day_changes")))


def test_tag_weights_are_shuffled_once(spark, sf0001):
    log = P._log(spark, sf0001)
    entries = spark.createDataFrame([("a", "App")], "appid string, appname string")
    stop = spark.createDataFrame([("the",)], "word string")
    plan = TG.user_tag_weights(log, entries, stop)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_event_cells_are_computed_once(spark, sf0001):
    entries = spark.createDataFrame([("a", "App")], "appid string, appname string")
    stop = spark.createDataFrame([("the",)], "word string")
    cells = spark.createDataFrame([("wx4ew8", ["A"])], "geohash string, areas array<string>")
    weights = TG.user_tag_weights(P._log(spark, sf0001), entries, stop, area_cells=cells)
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    assert sum(PAIR_CHARS in line for line in plan.splitlines()) == 1


def test_area_tags_join_the_other_tags_in_one_shuffle(spark):
    entries = app_dictionary_entries(spark.createDataFrame([], "line_no bigint, value string"))
    stop = spark.createDataFrame([("Twice",)], "word string")
    # Made-up cells: one listed twice and once without areas, one for events without a readable place.
    cells = spark.createDataFrame([("wx4ew8", ["A", "Twice"]), ("wx4ew8", ["Twice", None]), ("wx4ew8", None),
                                   ("s00000", ["Nowhere"]), ("u4pruy", []), (None, ["None"])],
                                  "geohash string, areas array<string>")
    log = _log(spark, [dict(sessionid="a", imei="1", appname="x", lat="39.991957", long="116.310003", keywords="Areas"),
                       dict(sessionid="b", imei="1", appname="A", lat="39.991957", long="116.310003"),
                       dict(sessionid="c", imei="2", appname="x", lat="bad", long=None),
                       dict(sessionid="d", imei="3", appname="x", lat="57.64911", long="10.40744"),
                       dict(sessionid="e", imei="4", appname="x", lat="NaN", long="0")])
    found = TG.user_tag_weights(log, entries, stop, area_cells=cells)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    plain = TG.user_tag_weights(log, entries, stop)
    tags = {(r.user_id, r.tag): r.weight for r in found.collect()}
    expected = {(r.user_id, r.tag): r.weight for r in plain.collect()}
    expected |= {("IM: 1", "A"): 3, ("IM: 1", "Twice"): 4, ("IM: 1", None): 2, ("IM: 2", "Nowhere"): 1}
    assert tags == expected

import pytest
from pyspark.sql import functions as F

from bidlens.functions.funnel import FUNNEL_METRICS
from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators import reports as R
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.plans import reports as P
from tests.helpers import assert_same_rows

CASES = [
    ("region_funnel_report", "region_funnel"),
    ("region_count_report", "region_counts"),
    ("media_funnel_report", "media_funnel"),
    ("app_dictionary_entries_report", "app_dictionary_entries"),
    ("region_media_funnel", "region_media_funnel"),
    ("app_funnel_rates", "app_funnel_rates"),
    ("top_apps_by_spend", "top_apps_by_spend"),
    ("funnel_rollup", "funnel_rollup"),
    ("hourly_funnel", "hourly_funnel"),
    ("daily_region_funnel", "daily_region_funnel"),
    ("slot_type_funnel", "slot_type_funnel"),
    ("device_mix_by_region", "device_mix_by_region"),
    ("duplicate_sessions", "duplicate_sessions"),
]


def _log(spark, rows):
    base = {f.name: ("" if f.dataType.simpleString() == "string" else
                     (0.0 if f.dataType.simpleString() == "double" else 0))
            for f in LOG_SCHEMA.fields}
    full = [tuple({**base, **r}[f.name] for f in LOG_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


FUNNEL_COLS = ["cityname", "requestmode", "processnode", "iseffective", "isbilling",
               "isbid", "iswin", "adorderid", "winprice", "adpayment"]
FUNNEL_ROWS = [
    ("C1", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("C1", 1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
    ("C1", 1, 4, 1, 1, 1, 1, 0, 500.0, 250.0),
    ("C1", 2, 0, 1, 1, 0, 1, 9, 1000.0, 500.0),
    ("C1", 3, 0, 1, 0, 1, 1, 9, 9000.0, 9000.0),
    ("C2", 2, 3, 0, 1, 1, 1, 9, 9000.0, 9000.0),
]


def test_region_funnel_hand_case(spark):
    log = _log(spark, [dict(zip(FUNNEL_COLS, r), provincename="P") for r in FUNNEL_ROWS])
    got = {r["cityname"]: [r[m] for m in FUNNEL_METRICS] for r in R.region_funnel(log).collect()}
    assert got["C1"] == [3, 2, 1, 2, 2, 1, 1, 3.5, 1.75]
    assert got["C2"] == [0] * 7 + [0.0, 0.0]
    counts = {r["cityname"]: r["ct"] for r in R.region_counts(log).collect()}
    assert counts == {"C1": 5, "C2": 1}


def test_null_flags_and_nan_price(spark):
    log = _log(spark, [dict(provincename="P", cityname="C", iseffective=1, isbilling=1, iswin=1,
                            adorderid=1, winprice=float("nan"), adpayment=2000.0),
                       dict(provincename=None, cityname="C", requestmode=None)])
    rows = {r["provincename"]: r for r in R.region_funnel(log).collect()}
    assert rows["P"]["wins"] == 1 and rows["P"]["ad_cost"] == 2.0
    assert rows["P"]["win_spend"] != rows["P"]["win_spend"]
    assert rows[None]["raw_requests"] == 0


def test_app_names_resolve_from_dictionary(spark):
    lines = spark.createDataFrame(
        [(1, "x\tOld\tx\tx\ta1"), (2, "x\tNews\tx\tx\ta1"), (3, "x\t\tx\tx\ta2"),
         (4, "x\tShort\tx\tx")], "line_no bigint, value string")
    entries = app_dictionary_entries(lines)
    assert sorted(map(tuple, entries.collect())) == [("a1", "News", 2), ("a2", "", 3)]
    log = _log(spark, [dict(appid="a1", appname="Own"), dict(appid="a1", appname=""),
                       dict(appid="a1", appname="\t"), dict(appid="a1", appname="　"),
                       dict(appid="a2", appname=""), dict(appid="a9", appname="")])
    media = {r["appname"]: r for r in R.media_funnel(log, entries).collect()}
    assert set(media) == {"Own", "News", "", "a9"}


def test_rollup_levels_sum(spark, sf001):
    rows = P.funnel_rollup(spark, sf001).collect()
    total = [r for r in rows if r["level"] == "all"]
    assert len(total) == 1
    for level in ("province", "city"):
        assert sum(r["clicks"] for r in rows if r["level"] == level) == total[0]["clicks"]


def test_text_lines(spark, scratch):
    log = _log(spark, [dict(zip(FUNNEL_COLS, r), provincename="P") for r in FUNNEL_ROWS])
    path = scratch + "/log"
    log.write.parquet(path)
    out = scratch + "/out"
    P.region_funnel_job(spark, path, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines[0] == "((P,C1),List(3.0, 2.0, 1.0, 2.0, 2.0, 1.0, 1.0, 3.5, 1.75))"
    out2 = scratch + "/counts"
    P.region_count_job(spark, path, out2)
    assert sorted(r.value for r in spark.read.text(out2).collect()) == ["(P,C1,5)", "(P,C2,1)"]


def test_dictionary_from_text_files_last_line_wins(spark, scratch):
    from bidlens.sources.tables import read_app_dictionary_text
    path = scratch + "/dict"
    lines = ["x\tOld\tx\tx\ta1", "x\tNews\tx\tx\ta1", "", "# comment", "x\tShort\tx\tx",
             "x\t\tx\tx\ta2"]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    entries = app_dictionary_entries(read_app_dictionary_text(spark, path))
    got = sorted((r.appid, r.appname) for r in entries.collect())
    assert got == [("a1", "News"), ("a2", "")]


def test_query_log_sql(spark):
    from bidlens.operators.reports import query_log
    log = _log(spark, [dict(provincename="P", cityname="C"), dict(provincename="P", cityname="D")])
    got = query_log(log, "SELECT provincename, count(*) AS n FROM data GROUP BY provincename")
    assert [tuple(r) for r in got.collect()] == [("P", 2)]


def test_per_row_funnel_contributions_sum_to_report(spark, sf001):
    from bidlens.functions.funnel import with_funnel_metrics
    log = P._log(spark, sf001)
    per_row = with_funnel_metrics(log).groupBy("provincename", "cityname").agg(
        *[F.sum(m).alias(m) for m in FUNNEL_METRICS])
    assert_same_rows(per_row.collect(), R.region_funnel(log).collect())

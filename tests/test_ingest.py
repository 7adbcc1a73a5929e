import pytest
from pyspark.sql import functions as F

from bidlens.functions.schema import LOG_COLUMNS
from bidlens.operators import ingest as IG
from bidlens.plans import ingest as P


def _line(first="a", **fields):
    values = [""] * 85
    values[0] = first
    for name, v in fields.items():
        values[LOG_COLUMNS.index(name)] = v
    return ",".join(values)


def _lines(spark, values):
    """Raw log lines made up for the test (including deliberately broken ones)."""
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_width_rule(spark):
    lines = [_line(), "a" + "," * 83, "a" + "," * 85, "", '"a,b"' + "," * 84,
             "," * 84, "," * 85]
    kept = IG.typed_log(_lines(spark, lines)).collect()
    assert len(kept) == 2
    assert kept[0]["sessionid"] == "a" and kept[1]["sessionid"] == ""
    assert kept[1]["mediatype"] == 0
    rejected = {r.value: r.field_count for r in IG.rejected_lines(_lines(spark, lines)).collect()}
    assert rejected[""] == 1 and rejected["," * 84] == 84 and rejected["a" + "," * 85] == 86


@pytest.mark.parametrize("text,value", [("12", 12), ("+7", 7), ("-3", -3), ("007", 7),
                                        (" 12", 0), ("1.5", 0), ("1e3", 0), ("abc", 0), ("", 0),
                                        ("2147483648", 0), ("１２", 0)])
def test_int_rule(spark, text, value):
    row = IG.typed_log(_lines(spark, [_line(requestmode=text)])).first()
    assert row["requestmode"] == value


@pytest.mark.parametrize("text,value", [(" 12", 12.0), ("1e3", 1000.0), (".5", 0.5), ("1.5d", 1.5),
                                        ("Infinity", float("inf")), ("abc", 0.0), ("", 0.0),
                                        ("nan", 0.0), ("inf", 0.0)])
def test_double_rule(spark, text, value):
    row = IG.typed_log(_lines(spark, [_line(winprice=text)])).first()
    assert row["winprice"] == value


def test_nan_and_carriage_return(spark):
    row = IG.typed_log(_lines(spark, [_line(winprice="NaN", channelid="c") + "\r"])).first()
    assert row["winprice"] != row["winprice"] and row["mediatype"] == 0
    row = IG.typed_log(_lines(spark, [_line(title="x") + "7\r"])).first()
    assert row["mediatype"] == 0


def test_text_round_trip_and_modes(spark, scratch):
    src = scratch + "/raw"
    lines = [_line("s1", provincename="P", cityname="01"), _line("s2"), "bad"]
    _lines(spark, lines).write.text(src)
    out = scratch + "/typed"
    P.ingest_path_job(spark, src, out)
    assert spark.read.parquet(out).count() == 2
    assert spark.read.parquet(P.rejected_path(out)).count() == 1
    with pytest.raises(Exception):
        P.ingest_path_job(spark, src, out)
    by_region = scratch + "/by-region"
    P.ingest_by_region_job(spark, _lines(spark, lines), by_region)
    got = sorted((r.sessionid, r.provincename, r.cityname)
                 for r in P.read_by_region(spark, by_region).collect())
    assert got == [("s1", "P", "01"), ("s2", "", "")]
    with pytest.raises(Exception):
        P.ingest_by_region_job(spark, _lines(spark, lines), by_region)
    P.ingest_by_region_job(spark, _lines(spark, lines[:1]), by_region, mode="overwrite")
    assert P.read_by_region(spark, by_region).count() == 1

"""Properties of the reports and typing rules, checked against brute-force Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlens.functions.funnel import COUNT_METRICS, FUNNEL_METRICS
from bidlens.functions.parsing import is_not_blank, parse_double, parse_int
from bidlens.operators import reports as R
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.sources.tables import read_ad_log, read_app_dictionary_lines, table_path
from tests.helpers import assert_same_rows


def _log(spark, sf):
    return read_ad_log(spark, table_path(sf, "ad_log"))


def test_funnel_invariants(spark, sf001):
    log = _log(spark, sf001)
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, table_path(sf001, "app_dictionary")))
    region = R.region_funnel(log).collect()
    media = R.media_funnel(log, entries).collect()
    for r in region:
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
    for m in COUNT_METRICS:
        assert sum(r[m] for r in region) == sum(r[m] for r in media)
    assert sum(r.ct for r in R.region_counts(log).collect()) == log.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = _log(spark, sf001)
    one = R.region_funnel(log.repartition(1)).collect()
    many = R.region_funnel(log.repartition(7, "sessionid")).collect()
    assert_same_rows(one, many)


def _py_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return 0
    v = int(s)
    return v if -2**31 <= v < 2**31 else 0


def _py_double(s):
    if s is None:
        return 0.0
    m = re.fullmatch(r"[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)[\x00-\x20]*", s)
    if not m:
        return 0.0
    body = re.sub(r"[fFdD]$", "", m.group(1).strip())
    return float(body.replace("Infinity", "inf").replace("NaN", "nan"))


NUMBERISH = st.text(alphabet="+-0123456789.eEdfNaIinty \t", max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(NUMBERISH, st.just("2147483648"), st.just("-2147483648")),
                min_size=1, max_size=60))
def test_typing_rules_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_int(F.col("s")).alias("i"), parse_double(F.col("s")).alias("d")).collect()
    for r in rows:
        assert r.i == _py_int(r.s), r.s
        want = _py_double(r.s)
        assert (r.d != r.d and want != want) or r.d == want, r.s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n　  ab", max_size=4), min_size=1, max_size=40))
def test_blank_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", is_not_blank(F.col("s")).alias("b")).collect():
        assert r.b == any(ch not in " \t\n　  " for ch in r.s)

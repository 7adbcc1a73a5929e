"""Erasure of people from both stores, also after a run that stopped half-way."""

import pytest
from pyspark.sql import DataFrameWriter

from bidlens.functions.schema import LOG_SCHEMA
from bidlens.sinks import erasure
from bidlens.sinks.log_store import read_log_store, write_log_store
from bidlens.sinks.profile_store import add_profiles, read_store, write_store

# Made-up events: anna uses two devices, ben one; one event has no device id.
EVENTS = [("s1", "2026-03-01 10:00:00", "anna", "m1"), ("s2", "2026-03-02 10:00:00", None, "m1"),
          ("s3", "2026-03-01 11:00:00", "ben", None), ("s4", "2026-03-03 10:00:00", None, "m1"),
          ("s5", None, "anna", None), ("s6", "2026-03-02 12:00:00", "", " "), ("s6", "2026-03-02 12:00:00", "", " ")]
PROFILES = [("IM: anna", "(a,1)", "20260222"), ("MC: m1", "(b,1)", "20260223"), ("IM: ben", "(c,1)", "20260223"),
            ("IM: gone", "(d,1)", "20260223")]


@pytest.fixture()
def stores(spark, scratch):
    rows = [tuple({"sessionid": s, "requestdate": t, "imei": i, "mac": m}.get(f.name) for f in LOG_SCHEMA.fields)
            for s, t, i, m in EVENTS]
    write_log_store(spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch}/log")
    write_store(spark.createDataFrame(PROFILES, "user_id string, tags string, day string"), f"{scratch}/profiles")
    spark.createDataFrame([("IM: anna",), ("IM: gone",)], "value string").write.text(f"{scratch}/requests")
    return [f"{scratch}/{name}" for name in ("log", "profiles", "requests", "run")]


def check(spark, stores, account):
    assert sorted(r.sessionid for r in read_log_store(spark, stores[0]).collect()) == ["s3", "s6", "s6"]
    assert [r.user_id for r in read_store(spark, stores[1]).collect()] == ["IM: ben"]
    assert {tuple(r) for r in account.collect()} == {
        ("ad_log", "2026-03-01", 1, 1), ("ad_log", "2026-03-02", 2, 1), ("ad_log", "2026-03-03", 0, 1),
        ("ad_log", None, 0, 1), ("profile_store", "20260222", 0, 1), ("profile_store", "20260223", 1, 2)}


def test_all_rows_of_a_person_go_and_others_stay(spark, stores):
    check(spark, stores, erasure.erase_people(spark, *stores))
    check(spark, stores, erasure.erase_people(spark, *stores))
    assert set(read_log_store(spark, stores[0]).columns) >= {f.name for f in LOG_SCHEMA.fields}


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_run_that_stopped_is_repeated(spark, stores, monkeypatch, stop_at):
    """The log may have lost the events that tie a person's ids together."""
    rewrite, calls = erasure._rewrite, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        rewrite(*args)

    monkeypatch.setattr(erasure, "_rewrite", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_people(spark, *stores)
    monkeypatch.setattr(erasure, "_rewrite", rewrite)
    check(spark, stores, erasure.erase_people(spark, *stores))


def test_separate_profile_versions_are_refused(spark, stores):
    add_profiles(spark, spark.createDataFrame([("IM: anna", "(z,1)")], "user_id string, tags string"), stores[1], "20260223")
    with pytest.raises(ValueError, match="versions"):
        erasure.erase_people(spark, *stores)


def test_remaining_rows_are_written_without_a_shuffle(spark, stores, monkeypatch):
    write, plans = DataFrameWriter.parquet, {}

    def noting(self, path, *args, **options):
        plans.setdefault(path, []).append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    check(spark, stores, erasure.erase_people(spark, *stores))
    written = [plan for path in (stores[0], f"{stores[3]}/ad_log") for plan in plans[path]]
    assert written and not any("Exchange hashpartitioning" in plan for plan in written)

"""Late batches restate exactly the published rows they affect, also after a failed run."""

import pytest

from bidlens.operators.ingest import typed_log
from bidlens.operators.reports import daily_region_funnel
from bidlens.sinks import daily_report as DR
from bidlens.sinks.log_store import read_log_store, write_log_store
from bidlens.sources.tables import read_ad_log, read_log_lines, table_path
from tests.helpers import assert_same_rows
from tests.test_audience import event, log_of


def test_restated_report_equals_a_new_one(spark, sf001, scratch):
    store, report = scratch + "/log", scratch + "/report"
    log = read_ad_log(spark, table_path(sf001, "ad_log"))
    write_log_store(log, store)
    DR.publish_daily_report(log, report)
    before = {tuple(r)[:3] for r in DR.read_daily_report(spark, report).collect()}
    batch = typed_log(read_log_lines(spark, table_path(sf001, "raw_log_lines"), "parquet"))
    restated = DR.restate_daily_report(batch, store, report).collect()
    assert {tuple(r)[:3] for r in restated if not r.is_new} <= before
    assert restated and not {tuple(r)[:3] for r in restated if r.is_new} & before
    assert_same_rows(DR.read_daily_report(spark, report).collect(), daily_region_funnel(read_log_store(spark, store)).collect())
    assert DR.restate_daily_report(batch, store, report).count() == 0


def test_run_after_a_failure_restates_what_was_left(spark, scratch, monkeypatch):
    store, report = scratch + "/log", scratch + "/report"
    old = log_of(spark, [event("a", "01 10:00:00", provincename="P", requestmode=1, processnode=1),
                         event("a", "01 11:00:00", provincename=None, requestmode=1, processnode=1)])
    late = log_of(spark, [event("b", "01 12:00:00", provincename=None, requestmode=1, processnode=1),
                          event("b", "x", provincename="", requestmode=1, processnode=1)])
    write_log_store(old, store)
    DR.publish_daily_report(old, report)

    def fail(log):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(DR, "daily_region_funnel", fail)
        with pytest.raises(OSError):
            DR.restate_daily_report(late, store, report)
    assert read_log_store(spark, store).count() == 4
    got = {(r.day, r.provincename, r.is_new, r.raw_requests) for r in DR.restate_daily_report(late, store, report).collect()}
    assert got == {("2026-03-01", None, False, 2), (None, "", True, 1)}
    assert DR.restate_daily_report(late, store, report).count() == 0
    assert {(r.provincename, r.raw_requests) for r in DR.read_daily_report(spark, report).collect()} == {("P", 1), (None, 2), ("", 1)}

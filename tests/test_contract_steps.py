"""Steps that jobs perform besides returning rows, and rules on rows that the tests make up."""

from __future__ import annotations

import logging

import pytest

from churnwise.operators.cohorts import class_exit_share
from churnwise.operators.events import clean_events, resessionise_events
from churnwise.operators.labels import labels_for_month
from churnwise.operators.members import keep_last_per_key
from churnwise.plans import backfill, jobs
from churnwise.session import work_dir
from churnwise.sources.scans import scan_lookback, scan_month_range
from tests import rows


def test_malformed_time_of_1970_fails_the_job(spark):
    log = rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "s")])
    for time, session in (("1970xx", "s"), ("2021", "#")):
        bad = log.selectExpr(*[f"'{time}' as vst_dtm" if c == "vst_dtm" else f"'{session}' as sesn_id" if c == "sesn_id" else c for c in log.columns])
        with pytest.raises(Exception, match="invalid vst_dtm"):
            clean_events(bad).collect()


def test_month_range_reaches_the_scan(spark, sf0001):
    plan = jobs.valid_views(spark, sf0001, months=("2020-06", "2020-08"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(vst_dtm,202006)" in plan and "LessThan(vst_dtm,202009)" in plan


def test_clean_events_reports_its_row_counts(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO):
        views = jobs.clean_events(spark, sf0001)
    read = spark.read.parquet(f"{sf0001}/app_log.parquet").count()
    assert f"'rows_read': {read}" in caplog.text and 0 < views.count() < read


def test_labels_are_written_by_month(spark, sf0001):
    table = jobs.churn_labels(spark, sf0001)
    assert table.columns == ["party_id", "month", "class", "reward_expiry", "reward_status"]
    assert all("/month=20" in f for f in table.inputFiles()) and table.exceptAll(jobs.churn_label_table(spark, sf0001)).isEmpty()


def test_backfill_query_does_not_rebuild_finished_months(spark, sf0001, monkeypatch):
    first = jobs.resume_monthly_backfill(spark, sf0001).collect()
    monkeypatch.setattr(backfill, "write_monthly", lambda *_: pytest.fail("a finished month was rebuilt"))
    assert sorted(jobs.resume_monthly_backfill(spark, sf0001).collect()) == sorted(first)
    assert work_dir(spark)


def test_class_without_categorised_exit_has_a_null_share(spark):
    cohort = spark.createDataFrame([(1, "m", "s", 1, "P", "home", 0), (2, "m", "t", 1, "P", None, 1)],
                                   "party_id long, month string, session_id string, ts_full long, page_cd string, cat1 string, class int")
    assert {tuple(r) for r in class_exit_share(cohort).select("class", "exits", "share").collect()} == {(0, 1, 100.0), (1, 0, None)}


def test_sessions_split_at_breaks_only(spark):
    log = rows.app_log(spark, [(1, "1970-01-01 00:00:00", "A", 5, "s"), (1, "2021-01-05 10:00:00", "B", 9000, "s"),
                               (1, "2021-01-05 12:00:00", "C", 5, "s"), (1, "2021-01-05 12:10:00", "D", 0, "s"), (1, "2021-01-05 10:00:00", "E", 7, "#")])
    found = {r.page_cd: (r.new_sesn_id, r.new_sty_tms) for r in resessionise_events(log).collect()}
    assert found == {"A": ("s-1", 5.0), "B": ("s-1", 0.0), "C": ("s-2", 5.0), "D": ("s-2", 0.0), "E": ("#", 7.0)}


def test_scans_keep_their_months_and_skip_malformed_ones(spark):
    log = rows.app_log(spark, [(1, f"2020-{m:02d}-10 10:00:00", f"P{m}", 1, "s") for m in range(5, 13)])
    assert {r.page_cd for r in scan_month_range(log, "2020-06", "2020-08").collect()} == {"P6", "P7", "P8"}
    odd = log.limit(1).selectExpr(*["'20201399000000000' as vst_dtm" if c == "vst_dtm" else c for c in log.columns])
    assert {r.page_cd for r in scan_lookback(log.union(odd), "2020-12", 2, "2020-01").collect()} == {"P11", "P12"}


def test_last_snapshot_and_month_labels(spark):
    days = rows.member_days(spark, [{"party_id": 1, "dt": 20210105, "age": 40}, {"party_id": 1, "dt": 20210131, "age": 41}, {"party_id": 2, "dt": 20210101}])
    assert {(r.party_id, str(r.dt).replace("-", "")) for r in keep_last_per_key(days).collect()} == {(1, "20210131"), (2, "20210101")}
    table = spark.sql("select 1L party_id, date'2020-06-01' month, 1 class, date'2020-07-01' reward_expiry, 'Y' reward_status "
                      "union all select 1L, date'2020-07-01', 0, date'2020-07-01', 'N'")
    assert [r["class"] for r in labels_for_month(table, "2020-06").collect()] == [1]


def test_session_dataset_keeps_the_months_not_run(spark, sf0001, tmp_path):
    first = jobs.session_features(spark, sf0001, "2020-05", "2020-06", str(tmp_path / "sessions"))
    before = {r.month.month: r["count"] for r in first.groupBy("month").count().collect()}
    may = {f for f in first.inputFiles() if "month=2020-05" in f}
    both = jobs.session_features(spark, sf0001, "2020-06", "2020-07", str(tmp_path / "sessions"))
    after = {r.month.month: r["count"] for r in both.groupBy("month").count().collect()}
    assert set(after) == {5, 6, 7} and {m: after[m] for m in before} == before and may <= set(both.inputFiles())
    assert both.schema == first.schema

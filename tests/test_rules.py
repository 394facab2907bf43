"""Hand-built cases for each domain rule, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnwise.functions.columns import goal_rate, health_age, reward_expiry, reward_status, reward_window_flag, round_half_even
from churnwise.operators import cohorts, events, labels, members, missions, quality, sessions
from churnwise.operators.pages import clean_pages
from churnwise.operators.user_features import user_month_features
from churnwise.plans import jobs
from tests import rows

D = dt.date


def test_compact_time_and_cleaning(spark):
    raw = rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "s"), (2, "1970-01-01 00:00:00", "P1", 1, "s"),
                               (3, "2021-01-05 10:00:00", "P1", 1, "#")])
    raw = raw.withColumn("vst_dtm", F.when(F.col("party_id") == 1, F.lit("20210105100000123")).otherwise(F.col("vst_dtm")))
    carrierless = rows.app_log(spark, [(4, "2021-01-05 10:00:00", "P1", 1, "s")]).withColumn("tlcom_co_cd", F.lit(None).cast("string"))
    report = events.RowCountReport()
    out = events.clean_events(raw.unionByName(carrierless), report=report).collect()
    assert [(r.party_id, r.ts, r.ts_full) for r in out] == [
        (1, dt.datetime(2021, 1, 5, 10), dt.datetime(2021, 1, 5, 10, 0, 0, 123000))]
    assert report.get() == {"rows_read": 4, "rows_complete": 3}


def test_invalid_visit_time_fails(spark):
    raw = rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "s")]).withColumn("vst_dtm", F.lit("2021013210000012"))
    with pytest.raises(PySparkException):
        events.clean_events(raw).collect()


def test_posting_lag_and_audit_split_every_award(spark):
    gm = rows.goal_missions(spark, [("1", "20210110", "10", "20210113"), ("1", "20210111", "20.0", "20210101"),
                                    ("1", "20210112", "30", "20210101"), ("#", "20210112", "30", "20210101")])
    clean = missions.clean_missions(gm)
    kept = sorted(r.lag_days for r in missions.mission_posting_lag(clean).collect())
    late = sorted(r.lag_days for r in missions.late_mission_audit(clean).collect())
    assert kept == [-3, 10] and late == [11]


def test_reward_window_and_expiry(spark):
    df = spark.createDataFrame([(D(2020, 11, 3), 168), (D(2020, 11, 3), 169), (D(2020, 11, 4), -1), (D(2020, 11, 4), 84),
                                (D(2020, 11, 4), 85)], "signup date, days int")
    flags = [r[0] for r in df.select(reward_window_flag(F.date_add("signup", F.col("days")), F.col("signup"))).collect()]
    assert flags == ["Y", "N", "Y", "Y", "N"]
    months = spark.createDataFrame([(D(2020, 11, 4), D(2020, 12, 1)), (D(2020, 11, 4), D(2021, 1, 1)),
                                    (D(2020, 11, 4), D(2021, 2, 1))], "signup date, month date")
    out = months.select(reward_expiry("signup").alias("e"), reward_status(F.col("month"), reward_expiry("signup"))).collect()
    assert [r[0] for r in out] == [D(2021, 1, 27)] * 3 and [r[1] for r in out] == ["Y", "Y->N", "N"]


def test_health_age_goal_rate_and_rounding(spark):
    df = spark.createDataFrame([("NOT_ENOUGH_DATA", 40, 3, 4, 0.25), ("45", 40, 0, 0, 1.15), ("45", 40, 1, 0, 2.5)],
                               "v string, age int, a int, b int, x double")
    out = df.select((health_age("v") - F.col("age")).alias("gap"), goal_rate("a", "b").alias("rate"),
                    round_half_even("x", 1).alias("r")).collect()
    assert [r.gap for r in out] == [-40, 5, 5]
    assert [r.rate for r in out] == [0.75, 0.0, 0.0]
    assert [r.r for r in out] == [0.2, 1.2, 2.5]


def test_unknown_tier_fails(spark):
    md = rows.member_days(spark, [{"party_id": 1, "dt": 20210101, "cur_mbrsh_rwrd_st_cd": "Diamond"}])
    with pytest.raises(PySparkException):
        members.tier_ordinals(md).collect()


def test_running_assessments_and_signup_repair(spark):
    md = rows.member_days(spark, [
        {"party_id": 1, "dt": 20210101, "vtlt_age_eff_dt": 99991231}, {"party_id": 1, "dt": 20210102, "vtlt_age_eff_dt": 20201201},
        {"party_id": 1, "dt": 20210103, "vtlt_age_eff_dt": 20201201}, {"party_id": 1, "dt": 20210104, "vtlt_age_eff_dt": 20201215},
        {"party_id": 1, "dt": 20210105, "vtlt_age_eff_dt": 20201201}])
    counts = [r.assessments for r in members.running_assessment_count(md).orderBy("dt").collect()]
    assert counts == [0, 1, 1, 2, 2]
    md2 = rows.member_days(spark, [
        {"party_id": 1, "dt": 20210101, "mbr_scrb_dt": 99991231}, {"party_id": 1, "dt": 20210102, "mbr_scrb_dt": 20200105},
        {"party_id": 1, "dt": 20210103, "mbr_scrb_dt": 20200102},
        {"party_id": 2, "dt": 20210101, "mbr_scrb_dt": 99991231}, {"party_id": 2, "dt": 20210102, "mbr_scrb_dt": 20200105},
        {"party_id": 3, "dt": 20210101, "mbr_scrb_dt": 20200105}, {"party_id": 3, "dt": 20210102, "mbr_scrb_dt": 20200102}])
    fixed = {(r.party_id, r.dt): r.signup for r in members.repair_signup_date(md2).collect()}
    assert fixed == {(1, 20210101): D(2020, 1, 2), (1, 20210102): D(2020, 1, 2), (1, 20210103): D(2020, 1, 2),
                     (3, 20210101): D(2020, 1, 5), (3, 20210102): D(2020, 1, 2)}


def test_return_two_months_later_is_churn(spark):
    views = events.clean_events(rows.app_log(spark, [(1, "2021-01-10 10:00:00", "P1", 1, "s"),
                                                     (1, "2021-03-10 10:00:00", "P1", 1, "t")]))
    out = labels.next_month_churn(views, "2021-01", "2021-02").collect()
    assert [(r.month, r["class"]) for r in out] == [(D(2021, 1, 1), 1)]


def test_uncategorised_sessions_match_member_and_session(spark):
    pages = rows.page_codes(spark, [("P1", "home", "main")])
    raw = rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "x"), (1, "2021-01-05 11:00:00", "P9", 1, "y"),
                               (2, "2021-01-05 10:00:00", "P9", 1, "x"), (2, "2021-01-05 11:00:00", "P1", 1, "y")])
    views = events.clean_events(raw, "resplit")
    kept = {(r.party_id, r.session_id) for r in sessions.drop_uncategorised_sessions(views, clean_pages(pages)).collect()}
    dropped = {(r.party_id, r.session_id) for r in sessions.uncategorised_session_keys(views, clean_pages(pages)).collect()}
    assert kept == {(1, "x"), (2, "y")} and dropped == {(1, "y"), (2, "x")}


def test_session_length_histogram_cap(spark):
    pps = spark.createDataFrame([(1, D(2020, 6, 1), 0, 29.1), (2, D(2020, 6, 1), 0, 30.0), (3, D(2020, 6, 1), 1, 2.0)],
                                "party_id long, month date, class int, pages_per_session double")
    hist = {(r["class"], r.bin): r["count"] for r in cohorts.class_session_length_histogram(pps).collect()}
    assert hist == {(0, 30): 1, (1, 30): 0, (0, 2): 0, (1, 2): 1}


def test_exact_quartiles_interpolate(spark):
    values = spark.createDataFrame([(0, float(v)) for v in [1, 2, 3, 4, 10]], "class int, v double")
    q = cohorts.exact_quantiles(values, "class", "v", [0.25, 0.5, 0.75, 0.9]).collect()[0]
    assert (q.q0, q.q1, q.q2) == (2.0, 3.0, 4.0) and q.q3 == pytest.approx(7.6)


def test_duplicate_page_code_fails_the_check(spark):
    pages = rows.page_codes(spark, [("P1", "home", "main"), ("P1", "home", "other")])
    views = events.clean_events(rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "x")]))
    snap = spark.createDataFrame([(1, D(2020, 1, 1), "N", "N", "N", D(2021, 3, 1), "N")],
                                 "party_id long, signup date, fee_yn string, fcip_yn string, ip_insr_cd string, last_visit date, insured string")
    with pytest.raises(PySparkException):
        quality.join_cardinality_check(views, pages, snap).collect()
    checks = {r.check_name: r.passed for r in quality.join_cardinality_check(views, pages, snap, fail=False).collect()}
    assert checks == {"page_codes.page_cd": False, "member_snapshot.party_id": True}


@pytest.fixture(scope="module")
def worked_example(spark):
    pages = rows.page_codes(spark, [("P1", "home", "main"), ("P2", "reward", "coupon"), ("P3", "reward", None)])
    raw = rows.app_log(spark, [
        (1, "2021-01-05 10:00:00", "P1", 10, "a"), (1, "2021-01-05 10:00:10", "P2", 20, "a"),
        (1, "2021-01-05 10:00:30", "P9", 5, "a"), (1, "2021-01-08 23:59:50", "P2", 30, "b"),
        (1, "2021-01-09 00:00:20", "P1", 40, "b"), (2, "2021-01-07 09:00:00", "P9", 7, "c"),
        (3, "2021-01-07 09:00:00", "P3", 8, "d"), (1, "2021-02-01 08:00:00", "P1", 9, "e")])
    md = rows.member_days(spark, [{"party_id": p, "dt": 20210331, "mbr_scrb_dt": 20201201} for p in (1, 2, 3)])
    snap = members.member_snapshot(md, "2021-03")
    views = events.clean_events(raw)
    label_table = labels.churn_labels(views, snap, "2021-01", "2021-01")
    return pages, raw, snap, views, label_table


def test_worked_example_user_month_features(worked_example):
    pages, _, snap, views, label_table = worked_example
    out = user_month_features(views, pages, snap, label_table, 1, "2021-01", "2021-01", threshold=0)
    got = {(r.party_id, r.category): (r["class"], r.pages_per_session, r.visited, r.exit_share, r.dwell) for r in out.collect()}
    assert got == {
        (1, "home"): (0, 2.5, 1, 100.0, 25.0), (1, "reward"): (0, 2.5, 1, 0.0, 25.0),
        (2, "home"): (1, 1.0, None, None, None), (2, "reward"): (1, 1.0, None, None, None),
        (3, "home"): (1, 1.0, 0, 0.0, 0.0), (3, "reward"): (1, 1.0, 1, 100.0, 8.0),
    }


def test_worked_example_sessions(spark, worked_example):
    pages, raw, _, _, label_table = worked_example
    views = events.views_in_months(events.clean_events(raw, "resplit"), "2021-01", "2021-01")
    out = sessions.session_behaviour_with_class(views, clean_pages(pages), label_table).orderBy("session_id").collect()
    assert [(r.session_id, r.session_date, r.gap_days, r.page_count, r.exit_d1) for r in out] == [
        ("a", D(2021, 1, 5), 0, 3, "reward"), ("b", D(2021, 1, 9), 4, 2, "home")]
    assert out[0].visits_d1 == {"home": 1, "reward": 1} and out[0].dwell_d1 == {"home": 10.0, "reward": 20.0}
    assert out[1].visits_d1 == {"home": 1, "reward": 1} and out[1].dwell_d1 == {"home": 40.0, "reward": 30.0}


def test_stored_sessions_are_narrow_until_they_are_joined(spark, sf0001):
    table = jobs.session_feature_table(spark, sf0001, "2020-05", "2020-06")
    stored = spark.read.parquet(*[f for f in table.inputFiles() if "/sessions-" in f])
    assert {"visits_d1", "dwell_d2"} <= set(table.columns) and not {"visits_d1", "dwell_d2"} & set(stored.columns)

"""How much jobs read and write, on small rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from churnwise.functions import dates
from churnwise.operators import events, history, model, sessions, user_features
from churnwise.plans import jobs
from churnwise.sources import ingest
from tests import rows


def test_dates_of_views_are_those_of_their_times(spark):
    times = ["2020-02-29 23:59:59", "2021-01-31 23:59:60", "2020-12-31 23:59:60", "2020-03-01 00:00:60"]
    views = events.clean_events(rows.app_log(spark, [(1, t, "P1", 1, "s") for t in times])).collect()
    assert len(views) == 4
    assert all(v.dt == v.ts.date() and v.month == v.ts.date().replace(day=1) for v in views)


def test_times_of_views_are_checked_once(spark):
    views = events.clean_events(rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "s")]))
    assert views._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_visit_times_are_valid_to_the_last_digit(spark):
    times = {"20200229235959999": dt.datetime(2020, 2, 29, 23, 59, 59), "20201231235960001": dt.datetime(2021, 1, 1), "20200101000000000": dt.datetime(2020, 1, 1)}
    wrong = ["20210229000000000", "20210101240000000", "20210101006000000", "20210101000061000", "2021010100000000", "2021010100000000x", "+2021010100000000", ""]
    table = spark.createDataFrame([(t,) for t in [*times, *wrong]], "t string")
    found = table.select("t", dates.try_compact_timestamp("t").alias("second"), dates.compact_timestamp("t", millis=True).alias("exact")).collect()
    assert {r.t: r.second for r in found} == {**times, **dict.fromkeys(wrong)}
    assert all(r.exact == times[r.t] + dt.timedelta(milliseconds=int(r.t[-3:])) for r in found if r.t in times)


def test_survival_joins_members_once_to_each_table(spark):
    labels = spark.createDataFrame([(1, dt.date(2020, 1, 1), 0)], "party_id long, month date, class int")
    snapshot = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "party_id long, signup date")
    periods = spark.createDataFrame([(1, dt.date(2020, 1, 1), None, "Gold")], "party_id long, valid_from date, valid_to date, tier string")
    plan = history.churn_survival(labels, snapshot, periods)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2


def test_sequences_build_sessions_of_their_months_only(spark, monkeypatch):
    asked = []
    session = [(1, dt.date(2020, 12, 1), "s", dt.date(2020, 12, 5), 2, 0, 1.0, {"a": 1}, {"b": 1})]
    table = spark.createDataFrame(session, "party_id long, month date, session_id string, session_date date, page_count long, gap_days int, "
                                           "points double, visits_d1 map<string,long>, visits_d2 map<string,long>")
    monkeypatch.setattr(jobs, "session_feature_table", lambda spark, data_dir, *months: asked.append(months) or table)
    assert jobs.session_sequences(spark, "").first().n_sessions == jobs.session_sequences_features(spark, "").first().n_sessions == 1
    assert asked == [("2020-11", "2020-12")] * 2


def test_user_month_features_read_views_once(spark):
    path = tempfile.mkdtemp(prefix="views-", dir="/tmp") + "/log"
    rows.app_log(spark, [(1, "2021-01-05 10:00:00", "P1", 1, "s")]).write.parquet(path)
    pages = rows.page_codes(spark, [("P1", "home", "start")])
    snapshot = spark.createDataFrame([(1, dt.date(2020, 1, 1), "N")], "party_id long, signup date, insured string")
    labels = spark.createDataFrame([(1, dt.date(2021, 1, 1), 0)], "party_id long, month date, class int")
    out = user_features.user_month_features(events.clean_events(spark.read.parquet(path)), pages, snapshot, labels)
    assert not [f for f in out.inputFiles() if path in f]  # what it needs of the views has been stored
    assert [(r.category, r.visited, r.exit_share) for r in out.collect()] == [("home", 1, 100.0)]


def test_visited_pages_hold_exits_of_their_sessions(spark):
    views = events.clean_events(rows.app_log(spark, [
        (1, "2021-01-05 10:00:00", "P1", 4, "a"), (1, "2021-01-05 10:00:09", "P1", 5, "a"), (1, "2021-01-05 10:00:09", "P2", 6, "a"),
        (1, "2021-01-06 10:00:00", "P1", 7, "b"), (2, "2021-01-06 10:00:00", "P1", 8, "b")]))
    found = {(r.party_id, r.page_cd): (r.views, r.dwell, r.timed, r.exits) for r in user_features.visited_pages(views).collect()}
    assert found == {(1, "P1"): (3, 16.0, 3, 1), (1, "P2"): (1, 6.0, 1, 1), (2, "P1"): (1, 8.0, 1, 1)}


def _count_log_reads(monkeypatch):
    reads, read = [], jobs.valid_views
    monkeypatch.setattr(jobs, "valid_views", lambda *a, **k: reads.append(a) or read(*a, **k))
    return reads


def test_user_month_features_and_labels_share_one_read_of_the_log(spark, sf0001, monkeypatch):
    reads = _count_log_reads(monkeypatch)
    assert jobs.user_month_feature_table(spark, sf0001).where("class is not null").count() > 0
    assert len(reads) == 1


def test_folds_read_the_log_once(spark, sf0001, monkeypatch):
    reads = _count_log_reads(monkeypatch)
    monkeypatch.setattr(model, "score_folds", lambda rows, names, folds: folds)
    assert jobs.churn_fold_scores(spark, sf0001).count() > 0
    assert len(reads) == 1


def test_visited_categories_are_summed_once_for_a_session(spark):
    session = spark.createDataFrame([(2, [("home", "main", 2, 6.0, 2)])], "page_count long, pairs array<struct<cat1:string,cat2:string,views:long,dwell:double,timed:long>>")
    visits = sessions.with_category_blocks(session, ["home", "reward"], ["main"]).select("visits_d1")
    assert visits.first().visits_d1 == {"home": 2, "reward": 0}
    each_category = visits._jdf.queryExecution().optimizedPlan().toString().split("transform_values(")[1]
    assert "aggregate(" not in each_category


def test_session_features_join_sessions_once(spark):
    path = tempfile.mkdtemp(prefix="sessions-", dir="/tmp") + "/sessions"
    day = dt.date(2021, 1, 5)
    spark.createDataFrame([(1, day.replace(day=1), "s", day, 0)], "party_id long, month date, session_id string, session_date date, class int").write.parquet(path)
    state = spark.createDataFrame([(1, day, 40, 41, 1, 0, 0.5, 9, 1, "F", "Y")], "party_id long, dt date, age int, health_age int, age_gap int, assessments int, "
                                  "goal_rate double, tenure_days int, tier int, gender_cd string, push_alarm_yn string")
    points = spark.createDataFrame([(1, day, 7.0)], "party_id long, applied date, points double")
    out = sessions.session_features(spark.read.parquet(path), state, points)
    assert not [f for f in out.inputFiles() if path in f]  # the joined rows have been stored, for the codes and for the result
    assert [(r.points, r.gender_code, r.push_code) for r in out.collect()] == [(7.0, 0, 0)]


def test_ingestion_writes_each_month_by_itself(spark):
    log = rows.app_log(spark, [(i, f"2021-0{1 + i % 2}-05 10:00:00", "P1", 1, "s") for i in range(32)]).repartition(8)
    result = ingest.ingest_app_log(log, tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    assert result.rows_written == 32
    assert len(spark.read.parquet(result.table_path).inputFiles()) == 2

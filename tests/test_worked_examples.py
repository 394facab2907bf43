"""Worked examples of single operators: small tables made up for the tests, with results reckoned by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators import cohorts, events, features, labels, members, missions, quality, sessions, user_features
from churnwise.operators.retention import daily_active_members
from churnwise.sources.scans import scan_missions_with_previous
from churnwise.sources.sinks import consolidate_months
from tests import rows

JUNE, JULY = dt.date(2020, 6, 1), dt.date(2020, 7, 1)
day = lambda month, n: dt.date(2020, month, n)


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def ordered(*expected):
    return sorted(expected, key=str)


@pytest.fixture(scope="module")
def cohort(spark):
    """Views of members 1 to 4 on three pages; member 4's month has no class."""
    views = [(1, JUNE, "a", 1, "P1", 4.0, "home", 0), (1, JUNE, "a", 2, "P2", 6.0, "shop", 0), (1, JULY, "b", 1, "P1", 2.0, "home", 0),
             (2, JUNE, "a", 1, "P1", 10.0, "home", 0), (3, JUNE, "c", 1, "P2", 8.0, "shop", 1), (3, JUNE, "c", 2, "P3", 1.0, None, 1),
             (3, JUNE, "d", 1, "P1", 3.0, "home", 1), (4, JUNE, "e", 1, "P2", 99.0, "shop", None)]
    return spark.createDataFrame(views, "party_id long, month date, session_id string, ts_full long, page_cd string, dwell double, cat1 string, class int")


def test_traffic_threshold(spark, cohort):
    uv = spark.createDataFrame([("home", "P1", 50.0), ("shop", "P2", 49.9)], "cat1 string, page_cd string, mean_uv double")
    assert {r.page_cd for r in user_features.drop_low_traffic_pages(cohort, uv).collect()} == {"P1", "P3"}
    assert found(cohorts.class_category_dwell(cohort, uv)) == ordered((0, "home", 16 / 3), (1, "home", 3.0))
    assert found(cohorts.class_category_dwell(cohort, uv, 10)) == ordered((0, "home", 16 / 3), (0, "shop", 6.0), (1, "home", 3.0), (1, "shop", 8.0))
    pages = rows.page_codes(spark, [("P1", "home", None), ("P2", "shop", None), ("P9", "news", None), ("P8", None, None)])
    assert found(cohorts.page_filter_report(uv, pages)) == ordered(("home", 1, 0, 1), ("shop", 1, 1, 0), ("news", 0, 0, 0), (None, 2, 1, 1))
    assert found(cohorts.page_uv_histogram(uv)) == ordered(("home", 50.0, 1), ("shop", 40.0, 1))


def test_visitors_by_class(cohort):
    uv = cohorts.class_category_uv(cohort)
    assert found(uv, "cat1", "class", "uv") == ordered(("home", 0, 1.5), ("shop", 0, 1.0), ("home", 1, 1.0), ("shop", 1, 1.0))
    assert found(cohorts.class_uv_normalise(uv), "cat1", "class", "z", "min_max") == ordered(
        ("home", 0, 1.0, 1.0), ("shop", 0, -1.0, 0.0), ("home", 1, None, None), ("shop", 1, None, None))


def test_category_mean_is_over_page_months(spark):
    views = spark.createDataFrame([(p, m, c) for p, m, c in ((1, JUNE, "P1"), (2, JUNE, "P1"), (2, JUNE, "P1"), (1, JULY, "P1"), (1, JUNE, "P2"), (9, JUNE, "P2"))],
                                  "party_id long, month date, page_cd string")
    snapshot = spark.createDataFrame([(1, JUNE, "N"), (2, JUNE, "N"), (9, JUNE, "Y")], "party_id long, signup date, insured string")
    pages = rows.page_codes(spark, [("P1", "home", None), ("P2", "home", None)])
    assert found(cohorts.category_mean_page_uv(views, snapshot, pages)) == [("home", 4 / 3)]  # months of 2, 1 and 1 visitors


def test_rankings_and_gaps(spark):
    table = spark.createDataFrame([(0, "a", 5.0), (0, "b", 5.0), (0, "c", 9.0), (0, "d", None), (1, "a", 7.0), (1, "b", 5.0), (1, "c", 1.0), (1, "e", 9.0)],
                                  "class int, cat1 string, v double")
    assert found(cohorts.class_top_categories(table, "m", "v", 2), "class", "rank", "cat1") == ordered((0, 1, "c"), (0, 2, "a"), (1, 1, "e"), (1, 2, "a"))
    assert found(cohorts.class_contrast(table, "m", "v"), "direction", "rank", "cat1", "value") == ordered(("retained", 1, "c", 8.0), ("churned", 1, "a", 2.0))
    histogram = spark.createDataFrame([(0, 1, 2), (0, 2, 4), (1, 1, 3)], "class int, bin int, count long")
    assert found(cohorts.histogram_row_zscore(histogram), "class", "bin", F.round("z", 4)) == ordered((0, 1, -0.7071), (0, 2, 0.7071), (1, 1, None))


def test_columns_are_profiled(spark):
    table = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("a", None), ("b", 2.5), (None, None)], "s string, d double")
    assert found(quality.profile_columns(table)) == ordered(("s", 4, True, 2, "a", 2), ("d", 3, True, 2, "1.0", 2))
    assert found(quality.profile_columns(table.limit(0))) == []


def test_codes_follow_code_points(spark):
    table = spark.createDataFrame([("M", "Y"), ("F", None), ("M", "Y")], "gender_cd string, push_alarm_yn string")
    codes = members.category_codes(table)
    assert found(codes) == ordered(("gender_cd", "F", 0), ("gender_cd", "M", 1), ("push_alarm_yn", "Y", 0), ("push_alarm_yn", None, -1))
    coded = members.apply_category_codes(table, codes, "push_alarm_yn", "code")
    assert found(coded, "gender_cd", "code") == ordered(("M", 0), ("F", -1), ("M", 0))


def test_sessions_meet_the_days_state_and_points(spark):
    table = spark.createDataFrame([(1, JUNE, "a", day(6, 5)), (1, JUNE, "b", day(6, 6)), (2, JUNE, "c", day(6, 5))],
                                  "party_id long, month date, session_id string, session_date date")
    state = spark.createDataFrame([(1, day(6, 5), 40, None), (1, day(6, 5), 41, 0.5), (2, day(6, 4), 50, 1.0)], "party_id long, dt date, age int, goal_rate double")
    with_day = sessions.attach_member_day(table, state)
    assert found(with_day, "session_id", "age") == ordered(("a", 40), ("a", 41))  # no row that day: dropped; two rows: repeated
    points = spark.createDataFrame([(1, day(6, 6), 7.0)], "party_id long, applied date, points double")
    assert found(sessions.attach_daily_points(with_day, points), "age", "goal_rate", "points") == ordered((40, 0.0, 0.0), (41, 0.5, 0.0))
    assert found(sessions.session_frequency(table)) == [(JUNE, 1.5, 1.0)]


def test_views_in_time_order(spark):
    pages = rows.page_codes(spark, [("P1", "위젯", None), ("P2", "home", "위젯")])
    log = rows.app_log(spark, [(1, "2020-06-02 10:00:00", "P1", 1, "a"), (1, "2020-06-01 10:00:00", "P2", 2, "b"), (1, "2020-06-02 10:00:00", "P0", 3, "a"), (2, "2020-06-02 11:00:00", "P1", 4, "a")])
    views = events.clean_events(log)
    assert found(events.exit_flag(views), "party_id", "session_id", "page_cd", "exit") == ordered((1, "a", "P1", 1), (1, "a", "P0", 0), (1, "b", "P2", 1), (2, "a", "P1", 1))
    assert found(events.ordered_timeline(views, 1), "position", "page_cd") == [(1, "P2"), (2, "P0"), (3, "P1")]
    assert {r.page_cd for r in events.drop_widget_events(views, pages).collect()} == {"P2", "P0"}
    classes = spark.createDataFrame([(1, JUNE, 1)], "party_id long, month date, class int")
    assert found(labels.restrict_to_labelled(views, classes), "party_id", "page_cd", "class") == ordered((1, "P1", 1), (1, "P2", 1), (1, "P0", 1))


def test_awards_soon_after_others(spark):
    table = spark.createDataFrame([(1, day(6, 1), 5.0), (1, day(6, 5), 1.0), (1, day(6, 5), 2.0), (1, day(6, 10), 3.0)], "party_id long, applied date, points double")
    assert found(missions.mission_gap_days(table), "points", "gap_days") == ordered((5.0, 0), (1.0, 4), (2.0, 0))
    awards = rows.goal_missions(spark, [("1", d, "1", "#") for d in ("20200531", "20200601", "20200430", "20200701")])
    assert {r.p_event_apl_dte for r in scan_missions_with_previous(awards, "2020-06").collect()} == {"20200531", "20200601"}
    assert {r.p_event_apl_dte for r in scan_missions_with_previous(awards, "2020-06", "2020-06").collect()} == {"20200601"}


def test_feature_schema(spark):
    catalogue = features.feature_catalogue(rows.page_codes(spark, [("P1", "b", "x"), ("P2", "a", None), ("P3", "a", "x")]).drop("No"))
    assert [r["name"] for r in catalogue.orderBy("position").collect()] == [
        "visits_d1_a", "visits_d1_b", "visits_d2_x", "dwell_d1_a", "dwell_d1_b", "dwell_d2_x", "exit_d1_a", "exit_d1_b"]
    wide = spark.createDataFrame([(1, 2, 3)], "visits_d1_b int, party_id int, `Unnamed: 0` int")
    aligned = features.align_feature_schema(wide, ["visits_d1_a", "visits_d1_b"])
    assert aligned.columns == ["party_id", "visits_d1_a", "visits_d1_b"] and found(aligned) == [(2, 0.0, 1.0)]


def test_months_with_other_columns_are_merged(spark):
    june = spark.createDataFrame([(1, 1), (2, None)], "party_id int, visited_a int")
    july = spark.createDataFrame([(3, 0)], "party_id int, visited_b int")
    assert found(consolidate_months([june, july]), "party_id", "visited_a", "visited_b") == [(1, 1, 0), (2, None, None), (3, 0, 0)]


def test_model_inputs(spark):
    table = spark.createDataFrame([(1, JUNE, f"s{i}", day(6, 1 + i // 2), i, 0, 1.0) for i in range(6)] + [(1, day(4, 1), "old", day(4, 1), 9, 0, 1.0)],
                                  "party_id long, month date, session_id string, session_date date, page_count long, gap_days int, points double")
    latest = features.session_sequences(table, "2020-06", 2, 3).collect()
    assert [(r.n_sessions, [s.session_id for s in r.sessions]) for r in latest] == [(3, ["s3", "s4", "s5"])]
    values = spark.createDataFrame([(1, JUNE, "a", 1.0), (1, JUNE, "b", 3.0), (1, JULY, "c", 5.0)], "party_id long, month date, session_id string, points double")
    scale = lambda mode: [r.scaled for r in features.scale_features(values, mode, "2020-06", "2020-06", ["points"]).orderBy("session_id").collect()]
    assert scale("standard") == [-1.0, 1.0, 3.0] and scale("minmax") == [0.0, 1.0, 2.0] and scale("raw") == [1.0, 3.0, 5.0]
    months = spark.createDataFrame([(day(m, 1),) for m in (1, 2, 3, 5, 6)], "month date")
    assert found(features.chronological_folds(months, 2, 1)) == ordered(
        (1, day(1, 1), "train"), (1, day(2, 1), "train"), (1, day(5, 1), "test"),
        (2, day(1, 1), "train"), (2, day(2, 1), "train"), (2, day(3, 1), "train"), (2, day(6, 1), "test"))


def test_sequences_carry_visits(spark):
    table = spark.sql("select 1L party_id, date'2020-06-01' month, 's' || id session_id, date'2020-06-05' session_date, id page_count, 0 gap_days, "
                      "1D points, map('a', id) visits_d1 from range(3)")
    row = features.session_sequences(table, "2020-06", extra=("visits_d1",)).first()
    assert [(s.session_id, s.visits_d1) for s in row.sessions] == [("s0", {"a": 0}), ("s1", {"a": 1}), ("s2", {"a": 2})]


def test_drift_is_the_largest_gap_of_distributions(spark):
    values = [(JUNE, 1.0, 0), (JUNE, 2.0, 0), (JUNE, 3.0, 0), (JUNE, 4.0, 0), (JULY, 3.0, 0), (JULY, 9.0, 0), (JULY, None, 0), (day(8, 1), None, 5)]
    table = spark.createDataFrame(values, "month date, points double, home long").withColumn("visits_d1", F.create_map(F.lit("home"), "home"))
    assert found(features.feature_drift(table, "2020-06", "2020-06", ["points"])) == ordered(
        (JUNE, "points", 4, 0.0), (JULY, "points", 2, 0.5), (day(8, 1), "points", 0, None),
        (JUNE, "visits_d1_home", 4, 0.0), (JULY, "visits_d1_home", 3, 0.0), (day(8, 1), "visits_d1_home", 1, 1.0))


def test_daily_active_members_match_brute_force(spark):
    rng = random.Random(1)
    visits = [(rng.randrange(9), day(6, 1) + dt.timedelta(rng.randrange(-3, 90))) for _ in range(80)]
    table = spark.createDataFrame(visits + visits[:9], "party_id long, dt date")
    last = day(6, 1) + dt.timedelta(70)
    expected = []
    for n in range(71):
        now = day(6, 1) + dt.timedelta(n)
        expected.append((now, *[len({p for p, v in visits if max(now - dt.timedelta(k - 1), day(6, 1)) <= v <= now}) for k in (1, 7, 30)]))
    assert found(daily_active_members(table, day(6, 1), last)) == ordered(*expected)

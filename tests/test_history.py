"""Members' history, state as of a date, and survival, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from churnwise.operators.history import DAY_FEATURES, churn_survival, member_state_history, session_state_as_of
from tests import rows

DAY = "2020-01-01"
day = lambda text: dt.date.fromisoformat(text)


def test_periods_of_unchanged_state(spark):
    states = [  # party, date, insurance product, push consent, tier
        (1, 20200101, "N", None, "#"), (1, 20200105, "N", "Y", "Gold"), (1, 20200105, "N", "N", "Gold"), (1, 20200109, None, None, "#"),
        (1, 20200201, "Y", "Y", "Gold"), (1, 20200201, "Y", "Y", "Gold"), (1, 20200301, "N", "Y", "Gold"), (2, 20200101, None, None, None), (None, 20200101, "Y", "Y", "Gold")]
    table = rows.member_days(spark, [{"party_id": p, "dt": d, "fcip_yn": f, "push_alarm_yn": a, "cur_mbrsh_rwrd_st_cd": t} for p, d, f, a, t in states])
    found = sorted((tuple(r) for r in member_state_history(table).collect()), key=str)
    assert found == sorted([
        (1, day("2020-01-01"), day("2020-01-04"), "N", None, None), (1, day("2020-01-05"), day("2020-01-31"), "N", "Y", "Gold"),
        (1, day("2020-02-01"), day("2020-02-29"), "Y", "Y", "Gold"), (1, day("2020-03-01"), None, "N", "Y", "Gold"),
        (2, day("2020-01-01"), None, None, None, None)], key=str)


def test_sessions_take_the_last_known_state(spark):
    rng = random.Random(4)
    date = lambda n: day(DAY) + dt.timedelta(n)
    types = ["int", "int", "int", "int", "double", "int", "int", "string", "string"]
    states = [(rng.randrange(6), date(rng.randrange(40)), *[rng.choice([None, 1, 2, 3]) for _ in range(4)], rng.random(), 5, 1, rng.choice("FM"), "Y") for _ in range(60)]
    sessions = [(rng.randrange(8), date(0), f"s{i}", date(rng.randrange(40))) for i in range(150)]
    features = spark.createDataFrame(states, "party_id long, dt date, " + ", ".join(f"{c} {t}" for c, t in zip(DAY_FEATURES, types)))
    asked = spark.createDataFrame(sessions, "party_id long, month date, session_id string, session_date date")
    expected = set()
    for s in sessions:
        latest = max((r[1] for r in states if r[0] == s[0] and r[1] <= s[3]), default=None)
        same = [r[2:] for r in states if r[:2] == (s[0], latest)]
        expected.add((*s, latest, *([max((v for v in column if v is not None), default=None) for column in zip(*same)] or [None] * 9)))
    found = [tuple(r) for r in session_state_as_of(asked, features).collect()]
    assert len(found) == len(sessions) and set(found) == expected


def test_survival_by_hand(spark):
    """Member 1 churns in its third month, 2 is still there, 3 enters late, 4's labels before signup don't count, 5 has no tier."""
    month = lambda n: dt.date(2020, n, 1)
    labels = [(1, 1, 0), (1, 2, 0), (1, 3, 1), (1, 5, 1), (2, 1, 0), (2, 2, 0), (3, 3, 1), (4, 1, 1), (4, 2, 0), (5, 1, 1)]
    signup = {1: day("2020-01-31"), 2: day("2020-01-01"), 3: day("2020-01-15"), 4: day("2020-02-10"), 5: day("2020-01-02")}
    history = [(p, day("2020-01-01"), day("2020-02-10"), "Gold") for p in (1, 2, 4)] + [(4, day("2020-02-11"), None, "Gold"), (3, day("2020-03-31"), None, "Gold"),
               (5, day("2020-02-01"), None, "Gold")]
    found = churn_survival(
        spark.createDataFrame([(p, month(m), c) for p, m, c in labels], "party_id long, month date, class int"),
        spark.createDataFrame(list(signup.items()), "party_id long, signup date"),
        spark.createDataFrame(history, "party_id long, valid_from date, valid_to date, tier string"))
    assert {tuple(r) for r in found.collect()} == {("Gold", 0, 3, 0, 1.0), ("Gold", 1, 2, 0, 1.0), ("Gold", 2, 2, 2, 0.0), (None, 0, 1, 1, 0.0)}

"""Retention of signup cohorts over made-up members and views."""

from __future__ import annotations

import datetime as dt

from churnwise.operators import events
from churnwise.operators.retention import signup_cohort_retention
from tests import rows


def test_cohorts_have_a_row_for_every_month(spark):
    signups = [(1, 20210105), (1, 20210203), (2, 20210131), (2, 99991231), (3, 20210210), (4, 99991231), (5, 20201231), (None, 20210101)]
    member_days = rows.member_days(spark, [{"party_id": p, "dt": 20210331, "mbr_scrb_dt": d} for p, d in 2 * signups])
    views = [(1, "2021-01-10 10:00:00", "P1", 1, "a"), (1, "2021-01-11 10:00:00", "P1", 1, "b"), (2, "2021-01-31 23:59:59", "P1", 1, "c"),
             (1, "2021-03-01 00:00:00", "P1", 1, "d"), (3, "2021-01-10 10:00:00", "P1", 1, "e"), (4, "2021-02-10 10:00:00", "P1", 1, "f")]
    found = signup_cohort_retention(events.clean_events(rows.app_log(spark, views)), member_days, "2021-01", "2021-03")
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert sorted(tuple(r) for r in found.collect()) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5),
        (february, 0, 1, 0, 0.0), (february, 1, 1, 0, 0.0)]

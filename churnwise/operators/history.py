"""Members' state over time: periods of unchanged state, the state as of a date, and time until churn.

All windows run over one row per member and day at most, so even the heaviest account's are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import strict_yyyymmdd

STATE = ["insured", "push_alarm", "tier"]
DAY_FEATURES = ["age", "health_age", "age_gap", "assessments", "goal_rate", "tenure_days", "tier", "gender_cd", "push_alarm_yn"]


def known(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("#"))


def member_state_history(member_days: DataFrame) -> DataFrame:
    """Periods in which a member's insured status, push consent and tier stay the same.

    A day without a known value keeps the last known one; of several values on one day the largest counts.
    A period lasts until the day before the next one begins; the last one is open (``valid_to`` null). Periods of a
    member neither overlap nor leave gaps. Rows without a member id are left out; repeated rows change nothing.
    """
    flags = [F.col("fcip_yn"), F.col("ip_insr_cd")]
    insured = F.when(flags[0].eqNullSafe("Y") | flags[1].eqNullSafe("Y"), "Y").when((flags[0] == "N") & (flags[1] == "N"), "N")
    rows = member_days.where("party_id is not null").select(
        "party_id", "dt", insured.alias("insured"), known("push_alarm_yn").alias("push_alarm"), known("cur_mbrsh_rwrd_st_cd").alias("tier"))
    days = rows.groupBy("party_id", "dt").agg(*[F.max(c).alias(c) for c in STATE])
    member = Window.partitionBy("party_id").orderBy("dt")
    carried = days.select("party_id", "dt", *[F.last(c, ignorenulls=True).over(member).alias(c) for c in STATE])
    state = F.struct(*STATE)
    begins = carried.withColumn("_begins", ~state.eqNullSafe(F.lag(state).over(member))).where("_begins")
    start = strict_yyyymmdd("dt", "dt")
    return begins.select("party_id", start.alias("valid_from"), F.date_sub(F.lead(start).over(member), 1).alias("valid_to"), *STATE)


def state_on(members: DataFrame, history: DataFrame, date: str) -> DataFrame:
    """``members`` (one row per ``party_id``) with ``tier`` as of their ``date``; null where no period covers it."""
    periods = history.select(F.col("party_id").alias("_member"), "valid_from", "valid_to", "tier")
    covers = (F.col("valid_from") <= F.col(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col(date)))
    return members.join(periods, (F.col("party_id") == F.col("_member")) & covers, "left").select(*members.columns, "tier")


def session_state_as_of(sessions: DataFrame, member_day_features: DataFrame) -> DataFrame:
    """Every session with the member's latest features on or before its date.

    ``state_date`` tells their age; it and the features are null if there are none yet. Of several rows of that day
    each feature takes its largest value. The member's session days and feature days are put in one order, in
    which each session day takes the last features seen; sessions then look up their day.
    """
    state = member_day_features.groupBy("party_id", "dt").agg(*[F.max(c).alias(c) for c in DAY_FEATURES])
    state = state.select("party_id", F.col("dt").alias("day"), F.struct(F.col("dt").alias("state_date"), *DAY_FEATURES).alias("state"))
    asked = sessions.select("party_id", F.col("session_date").alias("day")).distinct()
    both = state.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # Both rows of a day are peers in the window's range, so a session sees the features of its own day.
    until_day = Window.partitionBy("party_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = both.withColumn("state", F.last("state", ignorenulls=True).over(until_day)).where("asked").select(
        "party_id", F.col("day").alias("session_date"), "state")
    return sessions.select("party_id", "month", "session_id", "session_date").join(latest, ["party_id", "session_date"], "left").select(
        "party_id", "month", "session_id", "session_date", "state.*")


def churn_survival(labels: DataFrame, snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Per reward tier and month after signup: members at risk, how many churn, and the share that has not churned by then.

    A member counts from its first label on or after its signup month until it first churns; members who are still
    there at the end leave the risk set without an event, and those who signed up before the first label month enter it
    late. The tier is that on the last day of the first month that counts; members without a known one form a tier of their own.
    """
    number = F.round(F.months_between("month", F.trunc("signup", "month"))).cast("int")
    counted = labels.join(snapshot.select("party_id", "signup"), "party_id").select(
        "party_id", "month", "class", number.alias("month_number")).where("month_number >= 0")
    # One row per member, with its few labels as a list, so that members are joined to their periods once and need no window.
    members = counted.groupBy("party_id").agg(
        F.last_day(F.min("month")).alias("entered"), F.min(F.when(F.col("class") == 1, F.col("month"))).alias("left"),
        F.collect_list(F.struct("month", "month_number", "class")).alias("labels"))
    until_churn = F.filter("labels", lambda label: F.col("left").isNull() | (label["month"] <= F.col("left")))
    counted = state_on(members.select("party_id", "entered", until_churn.alias("labels")), history, "entered").select("tier", F.inline("labels"))
    table = counted.groupBy("tier", "month_number").agg(
        F.count("*").alias("at_risk"), F.sum("class").cast("bigint").alias("churned"))
    earlier = Window.partitionBy("tier").orderBy("month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(earlier)  # one value for each month since signup
    return table.withColumn("survival", F.aggregate(stays, F.lit(1.0), lambda product, share: product * share))

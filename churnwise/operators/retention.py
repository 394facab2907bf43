"""How many members are active: by day, and by month since signup."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import month_literal, month_start, snapshot_date


def signup_cohort_retention(views: DataFrame, member_days: DataFrame, start: str = "2020-01", end: str = "2021-03") -> DataFrame:
    """Members of each signup month and how many of them have a valid view in each month from then to ``end``.

    A member signs up on the earliest date that any of its snapshots gives; members without one are in no
    cohort. Insured, cancelled and never active members count. Months without active members have a row too.
    """
    first, last = month_literal(start), month_literal(end)
    signups = member_days.where("party_id is not null").groupBy("party_id").agg(
        month_start(F.min(snapshot_date("mbr_scrb_dt", "mbr_scrb_dt"))).alias("cohort_month")).where(
        F.col("cohort_month").between(first, last))
    active = views.select("party_id", "month").distinct().join(signups, "party_id").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active"))
    months = F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month")
    grid = signups.groupBy("cohort_month").agg(F.count("*").alias("members")).select("cohort_month", "members", months)
    number = F.months_between("month", "cohort_month").cast("int")
    counted = F.coalesce("active", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", number.alias("month_number"), "members", counted.alias("active"), (counted / F.col("members")).alias("share"))


def daily_active_members(views: DataFrame, first: datetime.date, last: datetime.date, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct members active in the 1, 7 and 30 days that end with each day of the range, days without views included.

    A visit keeps its member active until the period is over or the next visit takes over. So each visit day enters
    its member once and takes it out once, and the daily totals of these changes add up to the members who are active.
    """
    days = views.where(F.col("dt").between(F.lit(first), F.lit(last))).select("party_id", "dt").distinct()
    following = F.lead("dt").over(Window.partitionBy("party_id").orderBy("dt"))
    visits = days.withColumn("_next", following)
    changes = [F.struct(F.col("dt").alias("day"), *[F.lit(1).alias(f"_{n}") for n in periods])]
    for n in periods:
        over = F.least(F.date_add("dt", n), F.col("_next"))
        changes.append(F.struct(over.alias("day"), *[F.lit(-1 if m == n else 0).alias(f"_{m}") for m in periods]))
    daily = visits.select(F.explode(F.array(*changes)).alias("c")).select("c.*").groupBy("day").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in periods])
    calendar = views.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each day of the calendar
    return calendar.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0)).cast("bigint").alias(f"active_{n}") for n in periods])

"""Month-range scans of the raw deliveries.

Monthly deliveries are selected with range predicates on the stored text columns (``ymd``,
``vst_dtm``, ``p_event_apl_dte``), which Parquet row-group statistics can skip, before any
parsing; then every row is checked for a valid date.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import add_months, month_date, month_int_bounds, month_prefix_range, try_yyyymmdd


def scan_month_range(app_log: DataFrame, start: str = "2020-06", end: str = "2020-08") -> DataFrame:
    """Rows of the deliveries (by ``ymd``) of an inclusive month range, with ``file_month``.

    Rows without a valid ``ymd`` belong to no delivery and are left out.
    """
    delivered = try_yyyymmdd("ymd")
    rows = app_log.where(month_prefix_range("ymd", start, end) & delivered.isNotNull())
    return rows.withColumn("file_month", F.trunc(delivered, "month"))


def lookback_window(current: str, count: int, floor: str) -> tuple[str, str]:
    """First and last month of the ``count`` months ending at ``current``, cut at ``floor``."""
    first = add_months(current, 1 - count)
    if month_date(first) < month_date(floor):
        first = floor
    return first, current


def scan_lookback(app_log: DataFrame, current: str = "2020-12", count: int = 4, floor: str = "2020-01") -> DataFrame:
    """Rows whose visit month (first six digits of ``vst_dtm``) lies in the lookback window, with ``month``."""
    first, last = lookback_window(current, count, floor)
    month = F.try_to_date(F.concat(F.substring("vst_dtm", 1, 6), F.lit("01")), "yyyyMMdd")
    rows = app_log.where(month_prefix_range("vst_dtm", first, last))
    return rows.withColumn("month", month).where("month is not null")


def scan_missions_with_previous(goal_missions: DataFrame, month: str = "2020-06", first_month: str = "2020-01") -> DataFrame:
    """Awards delivered (by applied date) in the month and the month before, unless the month is the first."""
    previous = month if month_date(month) <= month_date(first_month) else add_months(month, -1)
    applied = try_yyyymmdd("p_event_apl_dte")
    rows = goal_missions.where(month_prefix_range("p_event_apl_dte", previous, month) & applied.isNotNull())
    return rows.withColumn("file_month", F.trunc(applied, "month"))


class MonthBundle(NamedTuple):
    """Everything that a feature run over a range of months reads, columns as delivered."""

    app_log: DataFrame
    member_days: DataFrame
    goal_missions: DataFrame
    months: dict[str, tuple[str, str]]  # first and last month of each table


DELIVERY_DATE = {"app_log": "ymd", "member_days": "dt", "goal_missions": "p_event_apl_dte"}


def scan_month_bundle(app_log: DataFrame, member_days: DataFrame, goal_missions: DataFrame, start: str = "2020-06",
                      end: str = "2020-08", first_month: str = "2020-01") -> MonthBundle:
    """Views, snapshots and awards of one inclusive range of months.

    Awards also cover the month before the start, unless that is the first month of the data, as points may be
    posted late. Rows without a valid date belong to no month. The range reaches each scan as a range of the stored
    values, so other months are skipped before they are parsed.
    """
    before = start if month_date(start) <= month_date(first_month) else add_months(start, -1)
    months = {"app_log": (start, end), "member_days": (start, end), "goal_missions": (before, end)}
    low, high = month_int_bounds(start)[0], month_int_bounds(end)[1]
    ranges = {"app_log": month_prefix_range("ymd", start, end), "member_days": F.col("dt").between(low, high),
              "goal_missions": month_prefix_range("p_event_apl_dte", before, end)}
    tables = {"app_log": app_log, "member_days": member_days, "goal_missions": goal_missions}
    kept = {name: table.where(ranges[name] & try_yyyymmdd(DELIVERY_DATE[name]).isNotNull()) for name, table in tables.items()}
    return MonthBundle(**kept, months=months)


def bundle_totals(bundle: MonthBundle) -> DataFrame:
    """Rows and members of each table and month of the bundle, months without rows included.

    A feature run compares them with its supplier's totals before it starts.
    """
    totals = []
    for name, (first, last) in bundle.months.items():
        member = F.nullif(F.col("party_id").cast("string"), F.lit("#"))
        counted = getattr(bundle, name).groupBy(F.trunc(try_yyyymmdd(DELIVERY_DATE[name]), "month").alias("month")).agg(
            F.count("*").alias("rows"), F.count_distinct(member).alias("members"))
        months = F.sequence(F.lit(month_date(first)), F.lit(month_date(last)), F.expr("interval 1 month"))
        grid = bundle.app_log.sparkSession.range(1).select(F.lit(name).alias("source"), F.explode(months).alias("month"))
        totals.append(grid.join(counted, "month", "left").select(
            "source", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "members")]))
    return reduce(DataFrame.unionByName, totals)

"""Mission point awards: cleaning, the posting-lag rule, daily totals and award gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import strict_yyyymmdd

MISSING = "#"  # how the delivery spells a missing value in any mission column
MAX_POSTING_LAG_DAYS = 10
GAP_LIMIT_DAYS = 5
MISSION_COLUMNS = ["party_id", "p_event_apl_dte", "points_value", "points_effective_dte", "conn_equip"]


def _strict_cast(c: str, to: str, what: str):
    value = F.col(c).try_cast(to)
    return F.when(F.col(c).isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col(c)))).otherwise(value)


def clean_missions(goal_missions: DataFrame, require_device: bool = False) -> DataFrame:
    """Typed awards: '#' is missing, incomplete awards are dropped, unparsable values fail the job.

    ``require_device`` also drops awards without a device.
    """
    nulled = goal_missions.select([F.nullif(F.col(c), F.lit(MISSING)).alias(c) for c in MISSION_COLUMNS])
    required = ["party_id", "p_event_apl_dte", "points_value", "points_effective_dte"]
    if require_device:
        required.append("conn_equip")
    complete = nulled.na.drop(how="any", subset=required)
    digits = F.col("party_id").rlike(r"^[0-9]+$")
    party = F.when(digits, F.col("party_id").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("invalid party_id: "), F.col("party_id"))).cast("bigint"))
    return complete.select(
        party.alias("party_id"),
        strict_yyyymmdd("p_event_apl_dte", "p_event_apl_dte").alias("applied"),
        strict_yyyymmdd("points_effective_dte", "points_effective_dte").alias("effective"),
        _strict_cast("points_value", "double", "points_value").alias("points"),
    )


def with_lag(missions: DataFrame) -> DataFrame:
    return missions.withColumn("lag_days", F.datediff("applied", "effective"))


def mission_posting_lag(missions: DataFrame, max_lag: int = MAX_POSTING_LAG_DAYS) -> DataFrame:
    """Awards applied at most ``max_lag`` days after they were earned; negative lags pass."""
    return with_lag(missions).where(F.col("lag_days") <= max_lag)


def late_mission_audit(missions: DataFrame, max_lag: int = MAX_POSTING_LAG_DAYS) -> DataFrame:
    """The complement of the posting-lag rule: awards posted more than ``max_lag`` days late."""
    return with_lag(missions).where(F.col("lag_days") > max_lag)


def member_drilldown(missions: DataFrame, party_id: int) -> DataFrame:
    """Every clean award of one member with its posting lag."""
    return with_lag(missions).where(F.col("party_id") == F.lit(party_id))


def daily_points(missions: DataFrame, max_lag: int = MAX_POSTING_LAG_DAYS) -> DataFrame:
    """Points per member and applied date from awards within the lag limit; repeated rows count each time."""
    kept = mission_posting_lag(missions, max_lag)
    return kept.groupBy("party_id", "applied").agg(F.sum("points").alias("points"))


def previous_day_gaps(rows: DataFrame, keys: list[str], day: str, tie_order: list) -> DataFrame:
    """Adds ``gap_days``: days since the previous row of the same keys ordered by ``day``.

    Rows sharing a day have gap 0, except the first of the day by ``tie_order``, which gets the
    days since the previous active day (0 when there is none). Only the per-day table (one row
    per key and active day, bounded by the calendar) is ordered as a whole; rows are numbered
    within their day, so no member's full history lands in one sorted task.
    """
    days = rows.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys).orderBy(day)
    days = days.select(*keys, day, F.coalesce(F.datediff(F.col(day), F.lag(day).over(by_key)), F.lit(0)).alias("_day_gap"))
    within_day = Window.partitionBy(*keys, day).orderBy(*tie_order)
    numbered = rows.withColumn("_rank_in_day", F.row_number().over(within_day))
    joined = numbered.join(days, [*keys, day], "inner")
    gap = F.when(F.col("_rank_in_day") == 1, F.col("_day_gap")).otherwise(F.lit(0)).cast("int")
    return joined.withColumn("gap_days", gap).drop("_rank_in_day", "_day_gap")


def mission_gap_days(missions: DataFrame, limit: int = GAP_LIMIT_DAYS) -> DataFrame:
    """Awards applied less than ``limit`` days after the member's previous award (first award: gap 0).

    Awards of one day are ordered by points, so which of them carries the day's gap is fixed.
    """
    gaps = previous_day_gaps(missions.select("party_id", "applied", "points"), ["party_id"], "applied", ["points"])
    return gaps.where(F.col("gap_days") < limit).select("party_id", "applied", "points", "gap_days")

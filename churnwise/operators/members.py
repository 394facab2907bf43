"""Member snapshot operators: the member dimension, per-day features and their repairs.

Daily snapshots are small per member (one row per day at most, plus repeats), so the windows
here partition by member and calendar month and stay bounded even for the heaviest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import goal_rate, health_age, insured_flag, tier_ordinal
from churnwise.functions.dates import SENTINEL_DATE, month_int_bounds, snapshot_date, strict_yyyymmdd

SNAPSHOT_FLAGS = ["fee_yn", "fcip_yn", "ip_insr_cd"]
FEATURE_REQUIRED = ["party_id", "dt", "age", "vtlt_age", "vtlt_age_eff_dt", "cur_mbrsh_pd_goal_achv_cnt",
                    "cur_mbrsh_pd_goal_alct_cnt", "mbr_scrb_dt", "cur_mbrsh_rwrd_st_cd", "gender_cd", "push_alarm_yn"]


def _member_month(dt_col: str = "dt"):
    """Calendar month of a ``yyyyMMdd`` integer, as a compact integer key yyyyMM."""
    return (F.col(dt_col) / 100).cast("int")


def member_snapshot(member_days: DataFrame, snapshot_month: str = "2021-03") -> DataFrame:
    """One row per member from the snapshot month's latest complete rows.

    Rows need a member id, a known signup (not ``99991231``), the three flags and a last visit.
    Among the member's rows of the latest day, signup is the earliest, last visit the latest,
    and each flag 'Y' if any row says 'Y', else its smallest value. ``insured`` is 'Y' when
    ``fcip_yn`` or ``ip_insr_cd`` is 'Y'; ``fee_yn`` does not count. The snapshot month is a
    parameter: a late snapshot filters every earlier month, which looks ahead in time.
    """
    lo, hi = month_int_bounds(snapshot_month)
    needed = ["party_id", "mbr_scrb_dt", *SNAPSHOT_FLAGS, "lst_vst_dt"]
    rows = member_days.where(F.col("dt").between(lo, hi) & (F.col("mbr_scrb_dt") != SENTINEL_DATE)).na.drop(
        how="any", subset=needed)
    latest_day = F.max("dt").over(Window.partitionBy("party_id"))
    latest = rows.withColumn("_latest", latest_day).where(F.col("dt") == F.col("_latest"))
    flags = [F.when(F.bool_or(F.col(f) == "Y"), F.lit("Y")).otherwise(F.min(f)).alias(f) for f in SNAPSHOT_FLAGS]
    merged = latest.groupBy("party_id").agg(
        F.min("mbr_scrb_dt").alias("_signup"), F.max("lst_vst_dt").alias("_last_visit"), *flags)
    return merged.select(
        "party_id",
        strict_yyyymmdd("_signup", "mbr_scrb_dt").alias("signup"),
        "fee_yn", "fcip_yn", "ip_insr_cd",
        strict_yyyymmdd("_last_visit", "lst_vst_dt").alias("last_visit"),
        insured_flag().alias("insured"),
    )


def uninsured_members(snapshot: DataFrame) -> DataFrame:
    """party_id and signup of snapshot members marked uninsured."""
    return snapshot.where(F.col("insured") == "N").select("party_id", "signup")


def keep_last_per_key(member_days: DataFrame) -> DataFrame:
    """Each member's row with the latest dt (any one of tied rows), by a single aggregate."""
    latest = F.max_by(F.struct("dt", "mbr_scrb_dt", "fcip_yn", "ip_insr_cd"), "dt").alias("r")
    return (member_days.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(latest)
            .select("party_id", "r.dt", "r.mbr_scrb_dt", "r.fcip_yn", "r.ip_insr_cd"))


def parse_dates(member_days: DataFrame) -> DataFrame:
    """The snapshot's date integers as dates; ``99991231`` and null become null, other bad values fail."""
    return member_days.select(
        "party_id",
        snapshot_date("dt", "dt").alias("dt"),
        snapshot_date("vtlt_age_eff_dt", "vtlt_age_eff_dt").alias("assessed_on"),
        snapshot_date("mbr_scrb_dt", "mbr_scrb_dt").alias("signup"),
        snapshot_date("lst_vst_dt", "lst_vst_dt").alias("last_visit"),
        snapshot_date("cancelled_dt", "cancelled_dt").alias("cancelled"),
    )


def health_age_gap(member_days: DataFrame, unknown_as_null: bool = False) -> DataFrame:
    """Health age minus age; an unknown health age is 0 (so the gap is minus the age) or null."""
    rows = member_days.where(F.col("age").isNotNull() & F.col("vtlt_age").isNotNull())
    ha = health_age("vtlt_age", unknown_as_null)
    return rows.select("party_id", "dt", "age", ha.alias("health_age"), (ha - F.col("age")).alias("age_gap"))


def goal_achievement_rate(member_days: DataFrame) -> DataFrame:
    rows = member_days.where(F.col("cur_mbrsh_pd_goal_achv_cnt").isNotNull() & F.col("cur_mbrsh_pd_goal_alct_cnt").isNotNull())
    return rows.select("party_id", "dt", goal_rate().alias("goal_rate"))


def membership_tenure(member_days: DataFrame) -> DataFrame:
    """Days from signup to the snapshot date, for rows with a known signup; may be negative."""
    rows = member_days.where(F.col("mbr_scrb_dt") != SENTINEL_DATE)
    dt = strict_yyyymmdd("dt", "dt")
    return rows.select("party_id", dt.alias("dt"), F.datediff(dt, strict_yyyymmdd("mbr_scrb_dt", "mbr_scrb_dt")).alias("tenure_days"))


def tier_ordinals(member_days: DataFrame) -> DataFrame:
    rows = member_days.where(F.col("cur_mbrsh_rwrd_st_cd").isNotNull())
    return rows.select("party_id", "dt", tier_ordinal().alias("tier"))


def with_running_assessments(rows: DataFrame) -> DataFrame:
    """Adds ``assessments``: distinct known assessment dates on the member-month's rows up to this day.

    Rows of the same day all count (a range frame). A member-month holds at most a month of days,
    so the running set stays small.
    """
    w = (Window.partitionBy("party_id", _member_month()).orderBy("dt")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.when(F.col("vtlt_age_eff_dt") != SENTINEL_DATE, F.col("vtlt_age_eff_dt"))
    return rows.withColumn("assessments", F.size(F.collect_set(known).over(w)).cast("int"))


def running_assessment_count(member_days: DataFrame) -> DataFrame:
    rows = member_days.where(F.col("party_id").isNotNull())
    return with_running_assessments(rows).select("party_id", "dt", "assessments")


def repair_signup(rows: DataFrame, min_valid_dates: int = 2) -> DataFrame:
    """Repair sentinel signups within each member-month, or drop member-months that cannot be repaired.

    A member-month with a ``99991231`` signup on any row takes its earliest valid signup on every
    row when it holds at least ``min_valid_dates`` distinct valid signups; otherwise it is dropped.
    Member-months without a sentinel are unchanged. ``mbr_scrb_dt`` keeps the integer form.
    """
    w = Window.partitionBy("party_id", _member_month())
    valid = F.when(F.col("mbr_scrb_dt") != SENTINEL_DATE, F.col("mbr_scrb_dt"))
    marked = (rows.withColumn("_has_sentinel", F.bool_or(F.col("mbr_scrb_dt") == SENTINEL_DATE).over(w))
              .withColumn("_earliest", F.min(valid).over(w))
              .withColumn("_n_valid", F.size(F.collect_set(valid).over(w))))
    kept = marked.where(~F.col("_has_sentinel") | (F.col("_n_valid") >= min_valid_dates))
    repaired = kept.withColumn(
        "mbr_scrb_dt", F.when(F.col("_has_sentinel"), F.col("_earliest")).otherwise(F.col("mbr_scrb_dt")))
    return repaired.drop("_has_sentinel", "_earliest", "_n_valid")


def repair_signup_date(member_days: DataFrame, min_valid_dates: int = 2) -> DataFrame:
    rows = member_days.where(F.col("party_id").isNotNull()).select("party_id", "dt", "mbr_scrb_dt")
    fixed = repair_signup(rows, min_valid_dates)
    return fixed.select("party_id", "dt", strict_yyyymmdd("mbr_scrb_dt", "mbr_scrb_dt").alias("signup"))


def member_day_features(member_days: DataFrame, min_valid_dates: int = 2, unknown_as_null: bool = False) -> DataFrame:
    """Clean member-day rows with their derived measures.

    Drops rows missing any column the features use, repairs sentinel signups per member-month,
    then derives health age and its gap to age, the running assessment count, goal rate,
    tenure in days and tier ordinal. Repeated rows stay. One window pass keyed by member-month.
    """
    rows = member_days.na.drop(how="any", subset=FEATURE_REQUIRED)
    fixed = with_running_assessments(repair_signup(rows, min_valid_dates))
    dt = strict_yyyymmdd("dt", "dt")
    ha = health_age("vtlt_age", unknown_as_null)
    return fixed.select(
        "party_id",
        dt.alias("dt"),
        "age",
        ha.alias("health_age"),
        (ha - F.col("age")).alias("age_gap"),
        "assessments",
        goal_rate().alias("goal_rate"),
        F.datediff(dt, strict_yyyymmdd("mbr_scrb_dt", "mbr_scrb_dt")).alias("tenure_days"),
        tier_ordinal().alias("tier"),
        "gender_cd",
        "push_alarm_yn",
    )


CODED_COLUMNS = ["gender_cd", "push_alarm_yn"]


def category_codes(rows: DataFrame, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """Code table: each column's distinct values numbered 0..k-1 in code-point order, null as -1.

    Fitted once over the rows given (one run), so codes do not drift between months.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    pairs = rows.select(*columns).distinct().select(values.alias("v")).select("v.*").distinct()  # one pass over the rows
    w = Window.partitionBy("column_name").orderBy("value")
    ranked = pairs.withColumn("_r", F.dense_rank().over(w))
    has_null = F.max(F.col("value").isNull().cast("int")).over(Window.partitionBy("column_name"))
    code = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(F.col("_r") - 1 - has_null)
    return ranked.select("column_name", "value", code.cast("int").alias("code"))


def apply_category_codes(rows: DataFrame, codes: DataFrame, column: str, out: str) -> DataFrame:
    """Replace a coded column's values by their codes; adaptive execution broadcasts the small code table."""
    table = codes.where(F.col("column_name") == column).select(F.col("value").alias("_code_value"), F.col("code").alias(out))
    joined = rows.join(table, rows[column].eqNullSafe(table["_code_value"]), "left").drop("_code_value")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(-1)))

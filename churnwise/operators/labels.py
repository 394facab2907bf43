"""Next-month churn labels and the views and reports built on them.

A member is *active* in a month with at least one valid view. The member-month is labelled
churned (class 1) when the member has no valid view in the next calendar month, retained
(class 0) otherwise; a return two months later still counts as churn. The last observed month
gets no label.

Views are first reduced to distinct member-months; each of these then speaks for its own month
(``active``) and for the month before (``returned``). Map-side partial aggregation collapses a
member's views to one row per key before the shuffle, so a heavy account costs no more shuffle
than any other member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import reward_expiry, reward_status
from churnwise.functions.dates import add_months, month_date, months_between
from churnwise.operators.events import views_in_months
from churnwise.operators.members import uninsured_members

LABEL_START = "2020-01"
LABEL_END = "2021-02"
SNAPSHOT_MONTH = "2021-03"


def activity(views: DataFrame, start: str, end: str) -> DataFrame:
    """party_id, month, active, returned for member-months of the range, from their distinct member-months."""
    rows = views_in_months(views, start, add_months(end, 1)).select("party_id", "month").distinct()
    keyed = rows.select(
        "party_id",
        F.explode(F.array(
            F.struct(F.col("month").alias("month"), F.lit(1).alias("active"), F.lit(0).alias("returned")),
            F.struct(F.add_months("month", -1).alias("month"), F.lit(0).alias("active"), F.lit(1).alias("returned")),
        )).alias("k"),
    ).select("party_id", "k.*")
    return keyed.groupBy("party_id", "month").agg(F.max("active").alias("active"), F.max("returned").alias("returned"))


def next_month_churn(views: DataFrame, start: str = LABEL_START, end: str = LABEL_END) -> DataFrame:
    """party_id, month, class for every member-month of the range with a valid view."""
    acts = activity(views, start, end)
    in_range = (F.col("active") == 1) & (F.col("month") >= F.lit(month_date(start))) & (F.col("month") <= F.lit(month_date(end)))
    return acts.where(in_range).select("party_id", "month", (1 - F.col("returned")).cast("int").alias("class"))


def monthly_churn_rate(views: DataFrame, start: str = LABEL_START, end: str = LABEL_END) -> DataFrame:
    """Per month: active members, how many do not return next month, and their share."""
    labels = next_month_churn(views, start, end)
    per_month = labels.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"), F.sum("class").cast("bigint").alias("churned"))
    return per_month.select("month", "active", "churned", (F.col("churned") / F.col("active")).alias("churn_share"))


def exclude_insured(views: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Views of members the snapshot marks uninsured; members missing from the snapshot are dropped too."""
    return views.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")


def churn_labels(views: DataFrame, snapshot: DataFrame, start: str = LABEL_START, end: str = LABEL_END) -> DataFrame:
    """Labels of uninsured members with their reward expiry date and reward status.

    The insured filter is a per-member condition, so it is applied after aggregating the views
    to member-months: the join then meets one row per member-month instead of every view.
    Reward expiry is the snapshot signup plus the reward period; the status is 'Y' before the
    expiry month, 'Y->N' in it and 'N' after.
    """
    labels = next_month_churn(views, start, end)
    joined = labels.join(uninsured_members(snapshot), "party_id", "inner")
    expiry = reward_expiry("signup")
    return joined.select(
        "party_id", "month", "class", expiry.alias("reward_expiry"),
        reward_status(F.col("month"), expiry).alias("reward_status"))


def labels_for_month(labels: DataFrame, month: str) -> DataFrame:
    """One month's labels keyed by member, without the month column."""
    return labels.where(F.col("month") == F.lit(month_date(month))).drop("month")


def reward_expiry_status(snapshot: DataFrame, start: str = LABEL_START, end: str = LABEL_END) -> DataFrame:
    """Per snapshot member and month of the range: reward expiry and status.

    The month list is generated by a Spark sequence per member, not on the driver.
    """
    months = F.sequence(F.lit(month_date(start)), F.lit(month_date(end)), F.expr("interval 1 month"))
    expiry = reward_expiry("signup")
    per_month = snapshot.select("party_id", expiry.alias("reward_expiry"), F.explode(months).alias("month"))
    return per_month.select("party_id", "month", "reward_expiry",
                            reward_status(F.col("month"), F.col("reward_expiry")).alias("reward_status"))


def restrict_to_labelled(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Views of labelled member-months, with the label's class; others are dropped."""
    return views.join(labels.select("party_id", "month", "class"), ["party_id", "month"], "inner")


def rows_with_missing_labels(views: DataFrame, snapshot: DataFrame, labels: DataFrame,
                             start: str = LABEL_START, end: str = SNAPSHOT_MONTH) -> DataFrame:
    """Active uninsured member-months of the range with no label, such as the last observed month."""
    active = views_in_months(views, start, end).select("party_id", "month").distinct()
    uninsured = active.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")
    return uninsured.join(labels.select("party_id", "month"), ["party_id", "month"], "left_anti")


def churn_by_reward_status(labels: DataFrame) -> DataFrame:
    """Churn share per month and reward status."""
    grouped = labels.groupBy("month", "reward_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("members"), F.sum("class").cast("bigint").alias("churned"))
    return grouped.select("month", "reward_status", "members", "churned",
                          (F.col("churned") / F.col("members")).alias("churn_share"))


def label_months(start: str = LABEL_START, end: str = LABEL_END) -> list[str]:
    return months_between(start, end)

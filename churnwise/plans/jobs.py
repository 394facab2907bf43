"""Jobs: each takes a Spark session and a data folder holding the raw inputs and returns a DataFrame.

The data folder holds ``app_log``, ``page_codes``, ``member_days`` and ``goal_missions`` as
Parquet. Parameters take the programme's defaults: labels for 2020-01 to 2021-02, the member
snapshot of 2021-03, the cohort range 2020-06 to 2020-08, a traffic threshold of 50 visitors.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import events, labels, members, pages
from churnwise.sources import tables

from churnwise.session import materialize, new_run_dir, work_dir
from churnwise.sources.sinks import path_exists
from churnwise.sources.sinks import write_monthly as write_months

SNAPSHOT_MONTH = labels.SNAPSHOT_MONTH
log = logging.getLogger(__name__)


# Shared inputs -------------------------------------------------------------------------------

def valid_views(spark: SparkSession, data_dir: str, fmt: str = "compact", months: tuple[str, str] | None = None) -> DataFrame:
    return events.clean_events(tables.read_app_log(spark, data_dir), fmt, months=months)


def monthly_output(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as one partition per month and return the dataset read back, columns in their order.

    In a lasting ``out_dir``, months that ``df`` holds are replaced and all others stay. Without one, the run gets a folder of its own.
    """
    path = out_dir or new_run_dir(df.sparkSession, name)
    write_months(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def snapshot(spark: SparkSession, data_dir: str, month: str = SNAPSHOT_MONTH) -> DataFrame:
    return members.member_snapshot(tables.read_member_days(spark, data_dir), month)


def churn_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.churn_labels(valid_views(spark, data_dir), snapshot(spark, data_dir))


# Views and labels ----------------------------------------------------------------------------

def clean_events(spark: SparkSession, data_dir: str, fmt: str = "compact") -> DataFrame:
    """Writes the valid views, logs how many rows were read and complete, and returns the written table."""
    report = events.RowCountReport()
    views = materialize(events.clean_events(tables.read_app_log(spark, data_dir), fmt, report), "valid-views")
    log.info("clean_events: %s", report.get())
    return views


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.monthly_churn_rate(valid_views(spark, data_dir))


def next_month_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.next_month_churn(valid_views(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str, start: str = "2020-01", end: str = "2021-03") -> DataFrame:
    from churnwise.operators.retention import signup_cohort_retention as retention

    return retention(valid_views(spark, data_dir, months=(start, end)), tables.read_member_days(spark, data_dir), start, end)


def churn_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return monthly_output(churn_label_table(spark, data_dir), "churn-labels", out_dir)


def labels_for_month(spark: SparkSession, data_dir: str, month: str = "2020-06") -> DataFrame:
    return labels.labels_for_month(churn_label_table(spark, data_dir), month)


def exclude_insured(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.exclude_insured(valid_views(spark, data_dir), snapshot(spark, data_dir))


def restrict_to_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    views = valid_views(spark, data_dir, "resplit")
    joined = labels.restrict_to_labelled(views, churn_label_table(spark, data_dir))
    return joined.select("party_id", "month", "session_id", "ts_full", "page_cd", "dwell", "class")


def rows_with_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.rows_with_missing_labels(valid_views(spark, data_dir), snapshot(spark, data_dir),
                                           churn_label_table(spark, data_dir))


def churn_by_reward_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.churn_by_reward_status(churn_label_table(spark, data_dir))


def reward_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.reward_expiry_status(snapshot(spark, data_dir))


def drop_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.drop_invalid_events(tables.read_app_log(spark, data_dir))


def attach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.attach_categories(valid_views(spark, data_dir), tables.read_page_codes(spark, data_dir))


def drop_widget_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.drop_widget_events(valid_views(spark, data_dir, "resplit"), tables.read_page_codes(spark, data_dir))


def exit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.exit_flag(valid_views(spark, data_dir))


def ordered_timeline(spark: SparkSession, data_dir: str, party_id: int = 6709966592) -> DataFrame:
    return events.ordered_timeline(valid_views(spark, data_dir), party_id)


def resessionise_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.resessionise_events(tables.read_app_log(spark, data_dir))


def reward_window_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.functions.columns import reward_window_flag as flag

    views = valid_views(spark, data_dir)
    snap = snapshot(spark, data_dir).select("party_id", "signup")
    joined = views.join(snap, "party_id", "left")
    return joined.select("party_id", "session_id", "ts_full", "page_cd", flag(F.col("dt"), F.col("signup")).alias("in_window"))


# Page catalogue ------------------------------------------------------------------------------

def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.clean_pages(tables.read_page_codes(spark, data_dir))


def page_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_display_names(tables.read_page_codes(spark, data_dir))


def shared_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.shared_category_names(pages.clean_pages(tables.read_page_codes(spark, data_dir)))


# Member snapshots ----------------------------------------------------------------------------

def member_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir)


def keep_last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.keep_last_per_key(tables.read_member_days(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.parse_dates(tables.read_member_days(spark, data_dir))


def health_age_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.health_age_gap(tables.read_member_days(spark, data_dir))


def goal_achievement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.goal_achievement_rate(tables.read_member_days(spark, data_dir))


def membership_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.membership_tenure(tables.read_member_days(spark, data_dir))


def tier_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.tier_ordinals(tables.read_member_days(spark, data_dir))


def running_assessment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.running_assessment_count(tables.read_member_days(spark, data_dir))


def repair_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.repair_signup_date(tables.read_member_days(spark, data_dir))


def member_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_day_features(tables.read_member_days(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.category_codes(members.member_day_features(tables.read_member_days(spark, data_dir)))


# Missions ------------------------------------------------------------------------------------

def missions(spark: SparkSession, data_dir: str, require_device: bool = False) -> DataFrame:
    from churnwise.operators.missions import clean_missions as clean

    return clean(tables.read_goal_missions(spark, data_dir), require_device)


def clean_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return missions(spark, data_dir)


def mission_posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.missions import mission_posting_lag as lag

    return lag(missions(spark, data_dir))


def late_mission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.missions import late_mission_audit as audit

    return audit(missions(spark, data_dir))


def member_drilldown(spark: SparkSession, data_dir: str, party_id: int = 6709966592) -> DataFrame:
    from churnwise.operators.missions import member_drilldown as drill

    return drill(missions(spark, data_dir), party_id)


def daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.missions import daily_points as points

    return points(missions(spark, data_dir))


def mission_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.missions import mission_gap_days as gaps

    return gaps(missions(spark, data_dir))


# Sessions ------------------------------------------------------------------------------------

def _clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.clean_pages(tables.read_page_codes(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.session_summary(valid_views(spark, data_dir, "resplit"))


def session_category_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.session_category_visits(valid_views(spark, data_dir, "resplit"), _clean_pages(spark, data_dir))


def session_category_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.session_category_dwell(valid_views(spark, data_dir, "resplit"), _clean_pages(spark, data_dir))


def session_exit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.session_exit_category(valid_views(spark, data_dir, "resplit"), _clean_pages(spark, data_dir))


def drop_uncategorised_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.drop_uncategorised_sessions(valid_views(spark, data_dir, "resplit"), _clean_pages(spark, data_dir))


def uncategorised_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.uncategorised_session_keys(valid_views(spark, data_dir, "resplit"), _clean_pages(spark, data_dir))


def session_gap_days(spark: SparkSession, data_dir: str, span_months: bool = False) -> DataFrame:
    from churnwise.operators import sessions

    summary = sessions.session_summary(valid_views(spark, data_dir, "resplit"))
    return sessions.session_gap_days(summary, span_months).select(
        "party_id", "month", "session_id", "session_date", "gap_days")


def labelled_sessions(spark: SparkSession, data_dir: str, start: str = labels.LABEL_START,
                      end: str = labels.LABEL_END, label_table: DataFrame | None = None) -> DataFrame:
    from churnwise.operators import sessions
    from churnwise.operators.events import views_in_months

    views = views_in_months(valid_views(spark, data_dir, "resplit", (start, end)), start, end)
    label_table = churn_label_table(spark, data_dir) if label_table is None else label_table
    return sessions.labelled_sessions(views, _clean_pages(spark, data_dir), label_table)


def with_category_blocks(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.with_category_blocks(table, *pages.category_vocabularies(_clean_pages(spark, data_dir)))


def session_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_category_blocks(spark, data_dir, labelled_sessions(spark, data_dir)).drop("class")


def session_feature_table(spark: SparkSession, data_dir: str, start: str = labels.LABEL_START,
                          end: str = labels.LABEL_END, codes: DataFrame | None = None) -> DataFrame:
    from churnwise.operators import sessions
    from churnwise.operators.missions import daily_points as points

    features = sessions.session_features(
        materialize(labelled_sessions(spark, data_dir, start, end), "sessions"),
        members.member_day_features(tables.read_member_days(spark, data_dir)),
        points(missions(spark, data_dir)), codes)
    # Sorted while they are narrow; a write by month would otherwise sort them with their category blocks.
    return with_category_blocks(spark, data_dir, features.sortWithinPartitions("month"))


def session_features(spark: SparkSession, data_dir: str, start: str = labels.LABEL_START,
                     end: str = labels.LABEL_END, out_dir: str | None = None) -> DataFrame:
    """Build the session table of a range of months and put it into the dataset at ``out_dir``, replacing only these months.

    Returns the dataset with all its months. It keeps the demographic codes of its first run, so later months are
    coded alike; values that the first run did not meet are coded -1.
    """
    if out_dir is None:
        return monthly_output(session_feature_table(spark, data_dir, start, end), "session-features")
    codes = f"{out_dir}/_codes"
    if not path_exists(spark, codes):
        days = members.member_day_features(tables.read_member_days(spark, data_dir))
        members.category_codes(days).write.mode("overwrite").parquet(codes)
    table = session_feature_table(spark, data_dir, start, end, spark.read.parquet(codes))
    return monthly_output(table, "session-features", f"{out_dir}/months")


def attach_member_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    joined = sessions.attach_member_day(session_behaviour(spark, data_dir),
                                        members.member_day_features(tables.read_member_days(spark, data_dir)))
    return joined.select("party_id", "month", "session_id", "session_date", *sessions.MEMBER_DAY_COLUMNS,
                         "gender_cd", "push_alarm_yn")


def attach_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions
    from churnwise.operators.missions import daily_points as points

    with_day = sessions.attach_member_day(session_behaviour(spark, data_dir),
                                          members.member_day_features(tables.read_member_days(spark, data_dir)))
    joined = sessions.attach_daily_points(with_day, points(missions(spark, data_dir)))
    return joined.select("party_id", "month", "session_id", "session_date", "goal_rate", "points")


def session_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators import sessions

    return sessions.session_frequency(session_behaviour(spark, data_dir))


# Members over time and paths through the app --------------------------------------------------

def member_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.history import member_state_history as history

    return history(tables.read_member_days(spark, data_dir))


def session_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.history import session_state_as_of as as_of

    return as_of(materialize(session_behaviour(spark, data_dir).select("party_id", "month", "session_id", "session_date"), "session-dates"),
                 members.member_day_features(tables.read_member_days(spark, data_dir)))


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.history import churn_survival as survival

    return survival(churn_label_table(spark, data_dir), snapshot(spark, data_dir), member_state_history(spark, data_dir))


def _category_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.paths import category_steps

    return category_steps(valid_views(spark, data_dir, months=(labels.LABEL_START, labels.LABEL_END)), tables.read_page_codes(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.paths import category_transitions as transitions

    return transitions(_category_steps(spark, data_dir), churn_label_table(spark, data_dir))


def frequent_category_paths(spark: SparkSession, data_dir: str, min_share: float = 5.0, min_sessions: int = 10) -> DataFrame:
    from churnwise.operators.paths import frequent_category_paths as paths

    return paths(_category_steps(spark, data_dir), churn_label_table(spark, data_dir), min_share, min_sessions)


def page_audience_overlap(spark: SparkSession, data_dir: str, start: str = "2020-01", end: str = "2021-03") -> DataFrame:
    """Stores a summary per page and month, then answers the range from the stored summaries."""
    from churnwise.operators.audience import page_audience_overlap as overlap
    from churnwise.operators.audience import page_month_summaries

    summaries = materialize(page_month_summaries(valid_views(spark, data_dir, months=(start, end)), tables.read_page_codes(spark, data_dir)), "page-audiences")
    return overlap(summaries, start, end)


# User-month features and cohorts -------------------------------------------------------------

def pages_per_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.user_features import pages_per_session as pps

    return pps(valid_views(spark, data_dir), snapshot(spark, data_dir), churn_label_table(spark, data_dir))


def pages_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_per_session_table(spark, data_dir)


def user_month_features(spark: SparkSession, data_dir: str, depth: int = 1) -> DataFrame:
    return monthly_output(user_month_feature_table(spark, data_dir, depth), f"user-month-features-{depth}")


def visited_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages of every member-month with a label, and of the month after, from which labels are made."""
    from churnwise.operators.user_features import visited_pages

    views = events.views_in_months(valid_views(spark, data_dir), labels.LABEL_START, SNAPSHOT_MONTH)
    return materialize(visited_pages(views), "visited-pages")


def user_month_feature_table(spark: SparkSession, data_dir: str, depth: int = 1) -> DataFrame:
    from churnwise.operators.user_features import user_month_features as umf

    visited, snap = visited_page_table(spark, data_dir), snapshot(spark, data_dir)
    return umf(visited, tables.read_page_codes(spark, data_dir), snap, labels.churn_labels(visited, snap), depth)


def page_monthly_uv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.user_features import page_monthly_uv as uv

    return uv(valid_views(spark, data_dir), snapshot(spark, data_dir), tables.read_page_codes(spark, data_dir))


def page_monthly_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_monthly_uv_table(spark, data_dir)


def approx_page_monthly_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.user_features import approx_page_monthly_uv as approx

    return approx(valid_views(spark, data_dir), snapshot(spark, data_dir), tables.read_page_codes(spark, data_dir))


def drop_low_traffic_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.events import views_in_months
    from churnwise.operators.user_features import COHORT_END, COHORT_START, uninsured_views
    from churnwise.operators.user_features import drop_low_traffic_pages as drop

    views = uninsured_views(views_in_months(valid_views(spark, data_dir, months=(COHORT_START, COHORT_END)), COHORT_START, COHORT_END), snapshot(spark, data_dir))
    with_cats = views.join(pages.page_lookup(tables.read_page_codes(spark, data_dir)), "page_cd", "left")
    kept = drop(with_cats, page_monthly_uv_table(spark, data_dir))
    return kept.select("party_id", "month", "session_id", "ts_full", "page_cd", "dwell", "cat1", "cat2")


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import cohort_views

    return cohort_views(valid_views(spark, data_dir), snapshot(spark, data_dir), tables.read_page_codes(spark, data_dir),
                        churn_label_table(spark, data_dir))


def category_mean_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import category_mean_page_uv as cmpu

    return cmpu(valid_views(spark, data_dir), snapshot(spark, data_dir), tables.read_page_codes(spark, data_dir))


def page_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import page_filter_report as report

    return report(page_monthly_uv_table(spark, data_dir), tables.read_page_codes(spark, data_dir))


def page_uv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import page_uv_histogram as hist

    return hist(page_monthly_uv_table(spark, data_dir))


def class_category_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_category_uv as ccu

    return ccu(_cohort(spark, data_dir))


def class_uv_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_uv_normalise as norm

    return norm(class_category_uv(spark, data_dir))


def class_exit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_exit_share as ces

    return ces(_cohort(spark, data_dir))


def class_category_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_category_dwell as ccd

    return ccd(_cohort(spark, data_dir), page_monthly_uv_table(spark, data_dir))


def class_session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_session_length_stats as stats

    return stats(pages_per_session_table(spark, data_dir))


def approx_session_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import approx_session_length_quartiles as approx

    return approx(pages_per_session_table(spark, data_dir))


def class_session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import class_session_length_histogram as hist

    return hist(pages_per_session_table(spark, data_dir))


def histogram_row_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.cohorts import histogram_row_zscore as z

    return z(class_session_length_histogram(spark, data_dir))


def _metric_table(spark: SparkSession, data_dir: str, metric: str, for_contrast: bool):
    if metric == "uv":
        return (class_uv_normalise(spark, data_dir), "z") if for_contrast else (class_category_uv(spark, data_dir), "uv")
    if metric == "exit":
        return class_exit_share(spark, data_dir), "share"
    if metric == "dwell":
        return class_category_dwell(spark, data_dir), "dwell"
    raise ValueError("metric is uv, exit or dwell")


def class_top_categories(spark: SparkSession, data_dir: str, metric: str = "uv", k: int = 10) -> DataFrame:
    from churnwise.operators.cohorts import class_top_categories as top

    table, column = _metric_table(spark, data_dir, metric, False)
    return top(table, metric, column, k)


def class_contrast(spark: SparkSession, data_dir: str, metric: str = "uv") -> DataFrame:
    from churnwise.operators.cohorts import class_contrast as contrast

    table, column = _metric_table(spark, data_dir, metric, True)
    return contrast(table, metric, column)


def cohort_report(spark: SparkSession, data_dir: str, start: str = "2020-06", end: str = "2020-08") -> DataFrame:
    """All cohort tables of the range stacked in long form: table, class, category, key, value."""
    from churnwise.operators.cohorts import cohort_tables

    from churnwise.plans.report import stack_tables

    from churnwise.operators.events import views_in_months

    views = materialize(views_in_months(valid_views(spark, data_dir, months=(start, end)), start, end), "cohort-views")
    snap = materialize(snapshot(spark, data_dir), "cohort-snapshot")
    label_table = materialize(labels.churn_labels(valid_views(spark, data_dir), snap), "cohort-labels")
    from churnwise.operators.user_features import pages_per_session as pps

    lengths = pps(views, snap, label_table, start, end)
    tables_ = cohort_tables(views, snap, tables.read_page_codes(spark, data_dir), label_table, lengths, start, end)
    return stack_tables(tables_)


# Checks, catalogue and model inputs ----------------------------------------------------------

def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.quality import join_cardinality_check as check

    return check(valid_views(spark, data_dir), tables.read_page_codes(spark, data_dir), snapshot(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str, table: str = "app_log") -> DataFrame:
    from churnwise.operators.quality import profile_columns as profile

    return profile(tables.read_table(spark, data_dir, table))


def round_and_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.functions.columns import ceil_bin, round_half_even

    values = tables.read_app_log(spark, data_dir).where(F.col("sty_tms").isNotNull()).select("sty_tms").distinct()
    return values.select("sty_tms", round_half_even("sty_tms", 1).alias("round1"), round_half_even("sty_tms", 2).alias("round2"),
                         ceil_bin("sty_tms").alias("bin"))


def feature_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.features import feature_catalogue as catalogue

    return catalogue(_clean_pages(spark, data_dir))


def _sequence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table of the months that sequences cover; a session's row depends on no other month's sessions."""
    from churnwise.functions.dates import add_months
    from churnwise.operators.features import SEQUENCE_END, SEQUENCE_MONTHS

    return session_feature_table(spark, data_dir, add_months(SEQUENCE_END, 1 - SEQUENCE_MONTHS), SEQUENCE_END)


def session_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.features import session_sequences as seqs

    return seqs(_sequence_sessions(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str, mode: str = "standard") -> DataFrame:
    from churnwise.operators.features import scale_features as scale

    return scale(session_feature_table(spark, data_dir), mode)


def chronological_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.features import chronological_folds as folds

    return folds(churn_label_table(spark, data_dir))


# Files, monthly outputs and the model --------------------------------------------------------

def scan_month_range(spark: SparkSession, data_dir: str, start: str = "2020-06", end: str = "2020-08") -> DataFrame:
    from churnwise.sources.scans import scan_month_range as scan

    return scan(tables.read_app_log(spark, data_dir), start, end)


def scan_lookback(spark: SparkSession, data_dir: str, current: str = "2020-12", count: int = 4,
                  floor: str = "2020-01") -> DataFrame:
    from churnwise.sources.scans import scan_lookback as scan

    return scan(tables.read_app_log(spark, data_dir), current, count, floor)


def scan_missions_with_previous(spark: SparkSession, data_dir: str, month: str = "2020-06",
                                first_month: str = "2020-01") -> DataFrame:
    from churnwise.sources.scans import scan_missions_with_previous as scan

    return scan(tables.read_goal_missions(spark, data_dir), month, first_month)


def month_bundle(spark: SparkSession, data_dir: str, start: str = "2020-06", end: str = "2020-08", first_month: str = "2020-01"):
    """The three inputs of a monthly feature run, limited to its months."""
    from churnwise.sources.scans import scan_month_bundle as scan

    return scan(*[tables.read_table(spark, data_dir, n) for n in ("app_log", "member_days", "goal_missions")], start, end, first_month)


def scan_month_bundle(spark: SparkSession, data_dir: str, start: str = "2020-06", end: str = "2020-08",
                      first_month: str = "2020-01") -> DataFrame:
    """Control totals of the inputs of a monthly feature run."""
    from churnwise.sources.scans import bundle_totals

    return bundle_totals(month_bundle(spark, data_dir, start, end, first_month))


def _ingest(spark: SparkSession, data_dir: str, name: str):
    from churnwise.sources import ingest

    steps = {
        "app_log": (ingest.ingest_app_log, ingest.APP_LOG_TYPED),
        "member_days": (ingest.ingest_member_days, ingest.MEMBER_DAYS_TYPED),
        "goal_missions": (ingest.ingest_goal_missions, ingest.GOAL_MISSIONS_TYPED),
    }
    run, schema = steps[name]
    result = run(tables.read_table(spark, data_dir, name), new_run_dir(spark, f"ingest-{name}"))
    log.info("ingest %s: %s", name, result.report())
    return ingest.read_ingested(spark, result, schema)


def ingest_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "app_log")


def ingest_member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "member_days")


def ingest_goal_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "goal_missions")


def write_monthly(spark: SparkSession, data_dir: str, rewrite_month: str = "2020-06") -> DataFrame:
    """Writes all label months, then rewrites one month alone, and reads the dataset back."""
    from churnwise.functions.dates import month_date
    from churnwise.sources.sinks import read_monthly
    from churnwise.sources.sinks import write_monthly as write

    path = new_run_dir(spark, "labels-monthly")
    label_table = churn_label_table(spark, data_dir)
    write(label_table, path)
    write(label_table.where(F.col("month") == F.lit(month_date(rewrite_month))), path)
    schema = "party_id bigint, class int, reward_expiry date, reward_status string, month date"
    return read_monthly(spark, path, schema).select("party_id", "month", "class", "reward_expiry", "reward_status")


def consolidate_months(spark: SparkSession, data_dir: str, start: str = "2020-01", end: str = "2021-02") -> DataFrame:
    """Writes each month's wide user-month features with only that month's visited categories, then merges them."""
    from churnwise.functions.dates import month_date, months_between
    from churnwise.operators.user_features import user_month_features_wide
    from churnwise.sources.sinks import consolidate_paths

    long_form = user_month_features(spark, data_dir)
    visited = long_form.where("visited = 1").groupBy("month").agg(F.sort_array(F.collect_set("category")).alias("seen"))
    seen_in = {r["month"]: r["seen"] for r in visited.collect()}
    run = new_run_dir(spark, "monthly-wide")
    paths = []
    for month in months_between(start, end):
        if seen := seen_in.get(month_date(month)):
            rows = long_form.where((F.col("month") == F.lit(month_date(month))) & F.col("category").isin(seen))
            path = f"{run}/month={month}"
            user_month_features_wide(rows, seen).write.parquet(path)
            paths.append(path)
    return consolidate_paths(spark, paths)


def align_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table spread to one column per catalogue feature, padded and ordered by the catalogue."""
    from churnwise.operators.features import align_feature_schema as align
    from churnwise.operators.features import feature_catalogue as catalogue
    from churnwise.operators.features import widen_sessions

    cat = catalogue(_clean_pages(spark, data_dir)).orderBy("position").collect()
    entries = [(r["block"], r["depth"], r["category"]) for r in cat]
    wide = widen_sessions(session_feature_table(spark, data_dir), entries)
    return align(wide, [r["name"] for r in cat])


def resume_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continues the backfill of the same input files where an earlier run stopped, or starts it."""
    from churnwise.plans.backfill import backfill_session_features

    files = None
    for name in ("app_log", "page_codes", "member_days", "goal_missions"):
        own = tables.read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = own if files is None else files.union(own)
    version = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return backfill_session_features(spark, data_dir, f"{work_dir(spark)}/session-backfill-{version}")


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.model import churn_classifier as classify

    vocab = pages.category_vocabulary(tables.read_page_codes(spark, data_dir), 1)
    return classify(user_month_features(spark, data_dir), vocab,
                    members.member_day_features(tables.read_member_days(spark, data_dir)))


def churn_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test scores of every chronological fold: fold, test_month, party_id, class, churn_probability."""
    from churnwise.operators.features import chronological_folds as folds
    from churnwise.operators.model import feature_rows, score_folds
    from churnwise.operators.user_features import user_month_features as features

    pages_ = tables.read_page_codes(spark, data_dir)
    visited, snap = visited_page_table(spark, data_dir), snapshot(spark, data_dir)
    label_table = materialize(labels.churn_labels(visited, snap), "churn-labels")
    long_form = features(visited, pages_, snap, label_table)
    rows, names = feature_rows(long_form, pages.category_vocabulary(pages_, 1),
                               members.member_day_features(tables.read_member_days(spark, data_dir)))
    return materialize(score_folds(materialize(rows, "churn-features"), names, folds(label_table)), "churn-fold-scores")


def churn_classifier_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.model import area_under_curve

    return area_under_curve(churn_fold_scores(spark, data_dir), ["fold", "test_month"])


def session_sequences_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.features import session_sequences as sequences

    return sequences(_sequence_sessions(spark, data_dir), extra=("visits_d1", "visits_d2"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnwise.operators.features import feature_drift as drift

    return drift(session_feature_table(spark, data_dir))


def daily_active_members(spark: SparkSession, data_dir: str, first: str = "2020-01-01", last: str = "2021-03-31") -> DataFrame:
    from churnwise.operators.retention import daily_active_members as active

    views = valid_views(spark, data_dir, months=(first[:7], last[:7]))
    return active(views, datetime.date.fromisoformat(first), datetime.date.fromisoformat(last))


def user_month_features_wide(spark: SparkSession, data_dir: str, depth: int = 1) -> DataFrame:
    """User-month features with one column per metric and category, stored by month."""
    from churnwise.operators.user_features import user_month_features_wide as widen

    vocab = pages.category_vocabulary(tables.read_page_codes(spark, data_dir), depth)
    return monthly_output(widen(user_month_feature_table(spark, data_dir, depth), vocab, depth), "user-month-wide")

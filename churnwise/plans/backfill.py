"""Resumable month-by-month backfill of the session training table.

Each month is written as one partition with dynamic overwrite, then a completion marker for the
month is written. A rerun skips months with a marker and rebuilds every other month, so a month
left half-written by a stop is redone and replaced whole. The demographic code table is fitted
once over the whole range and stored with the output, as the churn labels and the range's sessions are, so
every month uses the same coding, no view is read twice and the final table equals an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.dates import month_date, month_int_bounds, months_between
from churnwise.sources.sinks import path_exists, write_monthly


class StopRequested(RuntimeError):
    """Raised by a backfill told to stop after a number of months (used to exercise restarts)."""


def completed_months(spark: SparkSession, out_dir: str) -> set[str]:
    markers = f"{out_dir}/_progress"
    if not path_exists(spark, markers):
        return set()
    return {r["month"] for r in spark.read.json(markers).select("month").distinct().collect()}


def _mark_complete(spark: SparkSession, out_dir: str, month: str) -> None:
    marker = spark.createDataFrame([(month,)], "month string")
    marker.coalesce(1).write.mode("overwrite").json(f"{out_dir}/_progress/month={month}")


def backfill_session_features(spark: SparkSession, data_dir: str, out_dir: str, start: str = "2020-01",
                              end: str = "2021-02", stop_after: int | None = None) -> DataFrame:
    """Build session_features for each month of the range into ``out_dir/table``; return rows per month."""
    from churnwise.operators import members, pages, sessions
    from churnwise.operators.missions import daily_points
    from churnwise.plans import jobs
    from churnwise.sources import tables

    sessions_path = f"{out_dir}/_sessions-{start}-{end}"
    labels_path, codes_path = f"{out_dir}/_labels", f"{out_dir}/_codes"
    if not path_exists(spark, labels_path):
        jobs.churn_label_table(spark, data_dir).write.mode("overwrite").parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    if not path_exists(spark, f"{sessions_path}/_SUCCESS"):
        jobs.labelled_sessions(spark, data_dir, start, end, labels).write.mode("overwrite").partitionBy("month").parquet(sessions_path)
    behaviour = spark.read.parquet(sessions_path)
    member_days, points = tables.read_member_days(spark, data_dir), daily_points(jobs.missions(spark, data_dir))
    if not path_exists(spark, codes_path):
        with_day = sessions.attach_member_day(behaviour, members.member_day_features(member_days))
        codes = members.category_codes(sessions.attach_daily_points(with_day, points))
        codes.write.mode("overwrite").parquet(codes_path)
    codes = spark.read.parquet(codes_path)
    vocabularies = pages.category_vocabularies(pages.clean_pages(tables.read_page_codes(spark, data_dir)))
    done = completed_months(spark, out_dir)
    built = 0
    for month in months_between(start, end):
        if month in done:
            continue
        if stop_after is not None and built >= stop_after:
            raise StopRequested(f"stopped before {month}")
        # Features of a member's day depend on no other month, so a month's run reads only its own days and points.
        days = members.member_day_features(member_days.where(F.col("dt").between(*month_int_bounds(month))))
        rows = sessions.session_features(behaviour.where(F.col("month") == month_date(month)), days,
                                         points.where(F.trunc("applied", "month") == month_date(month)), codes)
        write_monthly(sessions.with_category_blocks(rows, *vocabularies), f"{out_dir}/table")
        _mark_complete(spark, out_dir, month)
        built += 1
    table = spark.read.parquet(f"{out_dir}/table")
    counts = table.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    wanted = spark.createDataFrame([(month_date(m),) for m in months_between(start, end)], "month date")
    return wanted.join(counts, "month", "left").select("month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

"""Page-view cleaning and per-view operators.

``clean_events`` turns the raw log into *valid views*: typed rows with a visit time, its month
and date, the session id and dwell of the chosen log format, minus incomplete rows, 1970 times
and the untracked session ``#``. Every other job starts from valid views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions.columns import yes_no_int
from churnwise.functions.dates import add_compact_millis, compact_date, compact_timestamp, month_date, month_prefix_range, months_between, strict_compact_date
from churnwise.operators.pages import attach_page_categories

UNTRACKED_SESSION = "#"
SESSION_BREAK_MINUTES = 30

FORMATS = {
    # format: (columns that must be non-null, session column, dwell column)
    "compact": (schemas.APP_LOG_COMPACT_COLUMNS, "sesn_id", "sty_tms"),
    "resplit": (schemas.APP_LOG_ALL_COLUMNS, "new_sesn_id", "new_sty_tms"),
}

VIEW_COLUMNS = ["party_id", "ts", "ts_full", "page_cd", "dwell", "session_id", "login_yn", "new_visit",
                "tlcom_co_cd", "bounce_yn", "month", "dt"]


class RowCountReport:
    """Row counts before and after dropping incomplete rows, filled in when the plan runs."""

    def __init__(self) -> None:
        self.before = Observation()
        self.after = Observation()

    def get(self) -> dict[str, int]:
        return {"rows_read": self.before.get["rows"], "rows_complete": self.after.get["rows"]}


def clean_events(app_log: DataFrame, fmt: str = "compact", report: RowCountReport | None = None,
                 months: tuple[str, str] | None = None) -> DataFrame:
    """Valid views of the raw log in the compact (``sesn_id``/``sty_tms``) or re-split format.

    Drops rows with a null in any column the format uses, then 1970 visit times and the
    untracked session. A ``vst_dtm`` that is not a valid 17-digit time fails the job. Repeated
    rows stay repeated. ``ts`` has second precision; ``ts_full`` adds the milliseconds and is the
    ordering time of the session operators. ``months`` reads an inclusive ``yyyy-MM`` range only; it
    reaches the scan as a range of the stored text, so files and row groups of other months are skipped.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}")
    required, session_col, dwell_col = FORMATS[fmt]
    raw = app_log if months is None else app_log.where(month_prefix_range("vst_dtm", *months))
    if report is not None:
        raw = raw.observe(report.before, F.count(F.lit(1)).alias("rows"))
    complete = raw.na.drop(how="any", subset=required)
    if report is not None:
        complete = complete.observe(report.after, F.count(F.lit(1)).alias("rows"))
    # One condition that Spark can't split, so that no row is dropped before its time has been checked.
    checked = F.year(strict_compact_date("vst_dtm"))
    kept = complete.where(~F.greatest(checked == 1970, F.col(session_col) == UNTRACKED_SESSION))
    return kept.select(
        "party_id",
        compact_timestamp("vst_dtm").alias("ts"),
        compact_timestamp("vst_dtm", millis=True).alias("ts_full"),
        "page_cd",
        F.col(dwell_col).alias("dwell"),
        F.col(session_col).alias("session_id"),
        "login_yn",
        yes_no_int("new_vst_yn").alias("new_visit"),
        "tlcom_co_cd",
        "bounce_yn",
        F.trunc(compact_date("vst_dtm"), "month").alias("month"),
        compact_date("vst_dtm").alias("dt"),
    )


def drop_invalid_events(app_log: DataFrame, session_col: str = "sesn_id") -> DataFrame:
    """Raw rows minus 1970 visit times and the untracked session; a null session is kept."""
    if session_col not in ("sesn_id", "new_sesn_id"):
        raise ValueError("session column is sesn_id or new_sesn_id")
    in_1970 = F.col("vst_dtm").startswith("1970")
    untracked = F.col(session_col).eqNullSafe(UNTRACKED_SESSION)
    return app_log.where(~in_1970 & ~untracked)


def views_in_months(views: DataFrame, start: str, end: str) -> DataFrame:
    """Views whose visit month lies in the inclusive ``yyyy-MM`` range; give ``clean_events`` the range too to skip reading others."""
    # A list, unlike two bounds, has each view's month worked out only once.
    return views.where(F.col("month").isin([month_date(m) for m in months_between(start, end)]))


def attach_categories(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Views with cat1 and cat2 of their page (exact code match); unknown pages get nulls."""
    return attach_page_categories(views, pages).select(
        "party_id", "session_id", "ts_full", "page_cd", "dwell", "month", "cat1", "cat2")


def drop_widget_events(views: DataFrame, page_codes: DataFrame) -> DataFrame:
    """Drop views whose page is a depth-1 widget; unknown pages and null categories stay."""
    from churnwise.operators.pages import WIDGET

    with_cats = attach_categories(views, page_codes)
    return with_cats.where(~F.col("cat1").eqNullSafe(WIDGET))


def exit_flag(views: DataFrame) -> DataFrame:
    """1 on the last view of each (party_id, month, session_id) by ts_full then page_cd, 0 elsewhere.

    Exactly one view per session is the exit; among fully tied last views one is picked.
    """
    w = Window.partitionBy("party_id", "month", "session_id").orderBy(F.col("ts_full").desc(), F.col("page_cd").desc())
    return views.select(
        "party_id", "month", "session_id", "ts_full", "page_cd",
        F.when(F.row_number().over(w) == 1, F.lit(1)).otherwise(F.lit(0)).alias("exit"))


def ordered_timeline(views: DataFrame, party_id: int) -> DataFrame:
    """One member's views numbered from 1 by ts_full, page_cd, session_id.

    Positions are computed per visit day and offset by the counts of earlier days, so even the
    heaviest member's timeline is numbered in parallel, one day per task, rather than in one task.
    """
    mine = views.where(F.col("party_id") == F.lit(party_id)).select("dt", "ts_full", "session_id", "page_cd", "dwell")
    per_day = mine.groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("dt", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset"))
    within = Window.partitionBy("dt").orderBy("ts_full", "page_cd", "session_id")
    numbered = mine.withColumn("rank_in_day", F.row_number().over(within))
    return (numbered.join(offsets, "dt")
            .select((F.col("offset") + F.col("rank_in_day")).cast("bigint").alias("position"),
                    "ts_full", "session_id", "page_cd", "dwell"))


def resessionise_events(app_log: DataFrame, break_minutes: int = SESSION_BREAK_MINUTES) -> DataFrame:
    """Re-split app sessions at breaks of ``break_minutes`` or more.

    Within each (party_id, sesn_id), views ordered by visit time form segments; a new segment
    starts after a gap of at least the break. ``new_sesn_id`` is ``sesn_id``, a dash and the
    segment number from 1; the untracked ``#`` and null sessions stay as they are. ``new_sty_tms``
    is the dwell, but 0 on a view followed by a break, since its dwell measured the break.
    Rows with an invalid or a 1970 visit time keep their session id; they open no segment and
    count as part of the first.
    """
    from churnwise.functions.dates import try_compact_timestamp

    ts = try_compact_timestamp("vst_dtm")
    base = app_log.drop("new_sesn_id", "new_sty_tms").withColumn("_t", add_compact_millis(ts, "vst_dtm"))
    tracked = F.coalesce(F.col("sesn_id") != UNTRACKED_SESSION, F.lit(False))
    splittable = tracked & F.coalesce(F.year("_t") != 1970, F.lit(False))
    # Untracked rows have one session id for all, so they stay out of the window.
    others = base.where(~splittable).withColumn("new_sesn_id", F.when(tracked & F.col("_t").isNotNull(), F.concat(
        "sesn_id", F.lit("-1"))).otherwise(F.col("sesn_id"))).withColumn("new_sty_tms", F.col("sty_tms"))
    base = base.where(splittable)
    w = Window.partitionBy("party_id", "sesn_id").orderBy("_t", "page_cd")
    prev_gap = F.timestamp_diff("MILLISECOND", F.lag("_t").over(w), F.col("_t"))
    next_gap = F.timestamp_diff("MILLISECOND", F.col("_t"), F.lead("_t").over(w))
    limit = break_minutes * 60 * 1000
    marked = base.withColumn("_break", F.when(prev_gap >= limit, 1).otherwise(0)).withColumn(
        "_before_break", F.coalesce(next_gap >= limit, F.lit(False)))
    seg = F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1
    out = marked.withColumn(
        "new_sesn_id",
        F.concat(F.col("sesn_id"), F.lit("-"), seg.cast("string")),
    ).withColumn(
        "new_sty_tms",
        F.when(F.col("_before_break"), F.lit(0.0)).otherwise(F.col("sty_tms")),
    )
    return out.select(*schemas.APP_LOG_ALL_COLUMNS).union(others.select(*schemas.APP_LOG_ALL_COLUMNS))

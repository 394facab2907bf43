"""User-month features and page traffic.

Everything here aggregates views before joining anything that grows with the member base:
views are first reduced to one row per (member, month, page), and the insured filter,
the page catalogue, the traffic threshold and the labels meet those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import round_half_even
from churnwise.operators.events import views_in_months
from churnwise.operators.members import uninsured_members
from churnwise.operators.pages import category_column, category_vocabulary, page_lookup
from churnwise.session import materialize

TRAFFIC_THRESHOLD = 50.0
COHORT_START = "2020-06"
COHORT_END = "2020-08"


def uninsured_views(views: DataFrame, snapshot: DataFrame) -> DataFrame:
    return views.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")


def page_month_visitors(views: DataFrame, snapshot: DataFrame, pages: DataFrame) -> DataFrame:
    """cat1, page_cd, month, uv: distinct uninsured visitors per categorised page and month.

    Views collapse to distinct (member, month, page) before the insured filter, so the join meets
    at most one row per member, month and page.
    """
    visits = views.select("party_id", "month", "page_cd").distinct()
    visits = visits.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")
    with_cat = visits.join(page_lookup(pages), "page_cd", "inner").where(F.col("cat1").isNotNull())
    return with_cat.groupBy("cat1", "page_cd", "month").agg(F.count(F.lit(1)).alias("uv"))


def page_monthly_uv(views: DataFrame, snapshot: DataFrame, pages: DataFrame,
                    start: str = COHORT_START, end: str = COHORT_END, rounded: bool = True) -> DataFrame:
    """Per categorised page: monthly distinct visitors averaged over the months it was visited."""
    pm = page_month_visitors(views_in_months(views, start, end), snapshot, pages)
    mean = F.avg("uv")
    return pm.groupBy("cat1", "page_cd").agg((round_half_even(mean, 1) if rounded else mean).alias("mean_uv"))


def approx_page_monthly_uv(views: DataFrame, snapshot: DataFrame, pages: DataFrame,
                           start: str = COHORT_START, end: str = COHORT_END, rsd: float = 0.01) -> DataFrame:
    """As page_monthly_uv, unrounded, with HyperLogLog++ distinct counts (``rsd`` relative error).

    For long ranges: the sketch keeps the state per page and month fixed in size, and the insured
    filter runs on distinct (member, month) keys instead of on views.
    """
    scoped = views_in_months(views, start, end)
    member_months = scoped.select("party_id", "month").distinct()
    allowed = member_months.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")
    kept = scoped.select("party_id", "month", "page_cd").join(allowed, ["party_id", "month"], "left_semi")
    with_cat = kept.join(page_lookup(pages), "page_cd", "inner").where(F.col("cat1").isNotNull())
    pm = with_cat.groupBy("cat1", "page_cd", "month").agg(F.approx_count_distinct("party_id", rsd).alias("uv"))
    return pm.groupBy("cat1", "page_cd").agg(F.avg("uv").alias("mean_uv"))


def low_traffic_pages(page_uv: DataFrame, threshold: float = TRAFFIC_THRESHOLD) -> DataFrame:
    """page_cd of pages whose rounded mean UV is below the threshold."""
    return page_uv.where(F.col("mean_uv") < F.lit(threshold)).select("page_cd")


def drop_low_traffic_pages(views_with_cats: DataFrame, page_uv: DataFrame, threshold: float = TRAFFIC_THRESHOLD) -> DataFrame:
    """Drop views on low-traffic pages; pages without cat1 never have a UV, so they are always kept."""
    return views_with_cats.join(low_traffic_pages(page_uv, threshold), "page_cd", "left_anti")


def member_month_sessions(views: DataFrame) -> DataFrame:
    """party_id, month, views, sessions from per-session partial counts."""
    per_session = views.groupBy("party_id", "month", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("party_id", "month").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("sessions"))


def pages_per_session(views: DataFrame, snapshot: DataFrame, labels: DataFrame,
                      start: str = "2020-01", end: str = "2021-02") -> DataFrame:
    """Per uninsured member-month: class (null when unlabelled) and views per session, one place half-even."""
    mm = member_month_sessions(views_in_months(views, start, end))
    mm = mm.join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")
    joined = mm.join(labels.select("party_id", "month", "class"), ["party_id", "month"], "left")
    return joined.select("party_id", "month", "class",
                         round_half_even(F.col("views") / F.col("sessions"), 1).alias("pages_per_session"))


def visited_pages(views: DataFrame) -> DataFrame:
    """party_id, month, page_cd, views, dwell, timed, exits: a member-month's views of each page and its sessions that ended there.

    A session ends at its last view by ts_full, then page_cd, so a member-month has as many exits as sessions.
    Views move once, to the task of their session.
    """
    session = ["party_id", "month", "session_id"]
    per_page = views.repartition(*session).groupBy(*session, "page_cd").agg(
        F.count(F.lit(1)).alias("views"), F.sum("dwell").alias("dwell"), F.count("dwell").alias("timed"), F.max("ts_full").alias("last_ts"))
    latest_first = Window.partitionBy(*session).orderBy(F.desc("last_ts"), F.desc("page_cd"))
    ended = per_page.withColumn("exits", (F.row_number().over(latest_first) == 1).cast("int"))
    return ended.groupBy("party_id", "month", "page_cd").agg(*[F.sum(c).alias(c) for c in ("views", "dwell", "timed", "exits")])


def user_month_features(views: DataFrame, page_codes: DataFrame, snapshot: DataFrame, labels: DataFrame,
                        depth: int = 1, start: str = "2020-01", end: str = "2021-02",
                        threshold: float = TRAFFIC_THRESHOLD) -> DataFrame:
    """Long-form user-month features: one row per labelled member-month and catalogue category.

    visited is a 0/1 flag; exit_share the percent of the member-month's categorised session exits
    in the category (two places); dwell the mean dwell of the category's views after dropping the
    month's low-traffic pages (two places, 0 without views). Each is null on every row of a
    member-month with nothing categorised to count. Exits are taken before the traffic filter.
    The views' sums per member-month and page are stored once. ``views`` may also be such a stored table
    of ``visited_pages``, so that labels can be made from it too.
    """
    vocab = category_vocabulary(page_codes, depth)
    by_page = views_in_months(views, start, end)
    if "exits" not in views.columns:
        by_page = materialize(visited_pages(by_page), "visited-pages")
    lookup = page_lookup(page_codes).select("page_cd", "cat1", F.col("cat1" if depth == 1 else "cat2").alias("cat"))

    # Traffic of each page in each month, among uninsured members: a page-month table.
    visits = by_page.select("party_id", "month", "page_cd").join(uninsured_members(snapshot).select("party_id"), "party_id", "left_semi")
    uv = visits.groupBy("page_cd", "month").agg(F.count(F.lit(1)).alias("uv")).join(lookup.where(F.col("cat1").isNotNull()), "page_cd", "left_semi")
    low = uv.where(round_half_even(F.col("uv").cast("double"), 1) < F.lit(threshold)).select("page_cd", "month", F.lit(True).alias("low"))
    low = materialize(low, "low-traffic-pages")  # stored, its size is known and it is broadcast

    # Joined by member-month, rows stay in their task for both sums.
    labelled = by_page.join(labels.select("party_id", "month", "class"), ["party_id", "month"], "inner")
    per_page = labelled.join(lookup, "page_cd", "left").join(low, ["page_cd", "month"], "left")
    kept = F.col("low").isNull()
    cats = per_page.groupBy("party_id", "month", "class", "cat").agg(
        F.sum("views").alias("views"), F.sum("exits").alias("exits"),
        F.sum(F.when(kept, F.col("dwell"))).alias("dsum"), F.sum(F.when(kept, F.col("timed"))).alias("dcnt"))
    categorised = F.col("cat").isNotNull()
    mean_dwell = F.coalesce(round_half_even(F.col("dsum") / F.col("dcnt"), 2), F.lit(0.0)).alias("dwell")
    mm = cats.groupBy("party_id", "month", "class").agg(
        F.sum("views").alias("views"), F.sum("exits").alias("sessions"),
        F.sum(F.when(categorised, F.col("exits"))).alias("exits_total"), F.sum(F.when(categorised, F.col("dcnt"))).alias("kept_views"),
        F.map_from_entries(F.collect_list(F.when(categorised, F.struct("cat", F.struct("exits", mean_dwell))))).alias("cat_map"))
    vocab_array = F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>")
    rows = mm.select(
        "party_id", "month", "class", round_half_even(F.col("views") / F.col("sessions"), 1).alias("pages_per_session"),
        "exits_total", "kept_views", "cat_map", F.explode(vocab_array).alias("category"))
    entry = F.element_at(F.col("cat_map"), F.col("category"))
    visited = F.when(F.size("cat_map") > 0, entry.isNotNull().cast("int"))
    exit_share = F.when(F.col("exits_total") > 0, round_half_even(
        F.lit(100.0) * F.coalesce(entry["exits"], F.lit(0)) / F.col("exits_total"), 2))
    dwell = F.when(F.col("kept_views") > 0, F.coalesce(entry["dwell"], F.lit(0.0)))
    return rows.select("party_id", "month", "category", "class", "pages_per_session",
                       visited.alias("visited"), exit_share.alias("exit_share"), dwell.alias("dwell"))


def user_month_features_wide(long_form: DataFrame, vocab: list[str], depth: int = 1) -> DataFrame:
    """The long form pivoted to one row per member-month with ``<metric>_d<depth>_<category>`` columns."""
    pivoted = long_form.groupBy("party_id", "month", "class", "pages_per_session").pivot("category", vocab).agg(
        F.first("visited").alias("visited"), F.first("exit_share").alias("exit_share"), F.first("dwell").alias("dwell"))
    renamed = pivoted
    for v in vocab:
        for metric in ("visited", "exit_share", "dwell"):
            renamed = renamed.withColumnRenamed(f"{v}_{metric}", f"{metric}_d{depth}_{v}")
    return renamed

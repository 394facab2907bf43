"""Cohort comparison of retained (class 0) and churned (class 1) members over a range of months.

*Cohort views* are valid views of uninsured members in the range, with cat1 from the page
catalogue and the member-month's class. Result tables are small (classes by categories), but
every input is reduced by a partially aggregated shuffle before anything is ordered: quartiles,
for example, come from a frequency table of the one-decimal session lengths instead of from
sorting all member-months of a class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import round_half_even
from churnwise.operators.events import views_in_months
from churnwise.operators.pages import page_lookup
from churnwise.operators.user_features import (
    COHORT_END,
    COHORT_START,
    TRAFFIC_THRESHOLD,
    low_traffic_pages,
    page_month_visitors,
    page_monthly_uv,
    uninsured_views,
)

HISTOGRAM_CAP = 30.0
TOP_K = 10
UV_BIN_WIDTH = 10.0
CLASSES = [0, 1]


def cohort_views(views: DataFrame, snapshot: DataFrame, pages: DataFrame, labels: DataFrame,
                 start: str = COHORT_START, end: str = COHORT_END) -> DataFrame:
    """Uninsured views of the range with cat1, cat2 and the member-month's class (null if unlabelled)."""
    scoped = uninsured_views(views_in_months(views, start, end), snapshot)
    with_cats = scoped.join(page_lookup(pages), "page_cd", "left")
    return with_cats.join(labels.select("party_id", "month", "class"), ["party_id", "month"], "left")


def category_mean_page_uv(views: DataFrame, snapshot: DataFrame, pages: DataFrame,
                          start: str = COHORT_START, end: str = COHORT_END) -> DataFrame:
    """Per cat1: mean distinct visitors over all its (page, month) pairs; not a mean of page means."""
    pm = page_month_visitors(views_in_months(views, start, end), snapshot, pages)
    return pm.groupBy("cat1").agg(F.avg("uv").alias("mean_page_uv"))


def page_filter_report(page_uv: DataFrame, pages: DataFrame, threshold: float = TRAFFIC_THRESHOLD) -> DataFrame:
    """Per catalogue cat1 (zeros included) and a total row (cat1 null): pages seen, dropped and kept."""
    counted = page_uv.groupBy("cat1").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("mean_uv") < F.lit(threshold)).alias("dropped"))
    categories = pages.where(F.col("menu_nm_1").isNotNull()).select(F.col("menu_nm_1").alias("cat1")).distinct()
    per_cat = categories.join(counted, "cat1", "left").select(
        "cat1", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))
    total = page_uv.agg(F.count(F.lit(1)).cast("bigint").alias("pages"),
                        F.count_if(F.col("mean_uv") < F.lit(threshold)).cast("bigint").alias("dropped"))
    total = total.select(F.lit(None).cast("string").alias("cat1"), "pages", "dropped")
    both = per_cat.unionByName(total)
    return both.select("cat1", "pages", "dropped", (F.col("pages") - F.col("dropped")).alias("kept"))


def class_category_uv(cohort: DataFrame) -> DataFrame:
    """Per (cat1, class): distinct visitors per month averaged over the months with views, one place."""
    labelled = cohort.where(F.col("class").isNotNull() & F.col("cat1").isNotNull())
    visits = labelled.select("cat1", "class", "month", "party_id").distinct()
    monthly = visits.groupBy("cat1", "class", "month").agg(F.count(F.lit(1)).alias("uv"))
    return monthly.groupBy("cat1", "class").agg(round_half_even(F.avg("uv"), 1).alias("uv"))


def _class_category_grid(categories: DataFrame) -> DataFrame:
    """Every category paired with both classes, by exploding a two-element array (no join)."""
    return categories.select("cat1", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))


def class_exit_share(cohort: DataFrame) -> DataFrame:
    """Per class and exit category: categorised session exits and their percent of the class's exits.

    Sessions of labelled cohort views exit on their last view (ts_full, then page_cd); exits
    without cat1 are left out. Categories that are some exit's category in either class appear
    for both classes, zero-filled; the share is null in a class without exits.
    """
    labelled = cohort.where(F.col("class").isNotNull())
    sessions = labelled.groupBy("party_id", "month", "session_id").agg(
        F.max_by(F.struct("cat1", "class"), F.struct("ts_full", "page_cd")).alias("e"))
    exits = sessions.where(F.col("e.cat1").isNotNull()).groupBy(F.col("e.class").alias("class"), F.col("e.cat1").alias("cat1")).agg(
        F.count(F.lit(1)).alias("exits"))
    grid = _class_category_grid(exits.select("cat1").distinct())
    filled = grid.join(exits, ["class", "cat1"], "left").withColumn("exits", F.coalesce("exits", F.lit(0)).cast("bigint"))
    total = F.sum("exits").over(Window.partitionBy("class"))
    return filled.select("class", "cat1", "exits", F.try_divide(F.lit(100.0) * F.col("exits"), total).alias("share"))


def class_category_dwell(cohort: DataFrame, page_uv: DataFrame, threshold: float = TRAFFIC_THRESHOLD) -> DataFrame:
    """Per (class, cat1): mean dwell per view after dropping low-traffic pages; unrounded."""
    kept = cohort.join(low_traffic_pages(page_uv, threshold), "page_cd", "left_anti")
    labelled = kept.where(F.col("class").isNotNull() & F.col("cat1").isNotNull())
    return labelled.groupBy("class", "cat1").agg(F.avg("dwell").alias("dwell"))


def _scoped_lengths(pages_per_session: DataFrame, start: str, end: str) -> DataFrame:
    from churnwise.functions.dates import month_date

    in_scope = (F.col("month") >= F.lit(month_date(start))) & (F.col("month") <= F.lit(month_date(end)))
    return pages_per_session.where(in_scope & F.col("class").isNotNull())


def exact_quantiles(values: DataFrame, group: str, value: str, probabilities: list[float]) -> DataFrame:
    """Exact linearly interpolated quantiles at position p*(n-1), from a frequency table.

    The values are counted per (group, value) first; the cumulative counts are then ordered per
    group over distinct values only. Suited to values with a bounded number of distinct values,
    such as one-decimal session lengths.
    """
    freq = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    hi = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    cum = freq.select(group, value, (hi - F.col("_c")).alias("_lo"), hi.alias("_hi"),
                      F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    quantiles = []
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(pos)
        at_k = F.min(F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value)))
        at_next = F.min(F.when((F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi")), F.col(value)))
        frac = F.max(pos - k)
        quantiles.append((at_k + (F.coalesce(at_next, at_k) - at_k) * frac).alias(f"q{i}"))
    return cum.groupBy(group).agg(*quantiles)


def class_session_length_stats(pages_per_session: DataFrame, start: str = COHORT_START, end: str = COHORT_END) -> DataFrame:
    """Per class: n, mean, sample deviation, min, exact quartiles and max of pages per session."""
    rows = _scoped_lengths(pages_per_session, start, end)
    basic = rows.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pages_per_session").alias("mean"),
        F.stddev_samp("pages_per_session").alias("std"), F.min("pages_per_session").alias("min"),
        F.max("pages_per_session").alias("max"))
    quartiles = exact_quantiles(rows, "class", "pages_per_session", [0.25, 0.5, 0.75])
    joined = basic.join(quartiles, "class")
    return joined.select("class", F.col("n").cast("bigint"), "mean", "std", "min",
                         F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max")


def approx_session_length_quartiles(pages_per_session: DataFrame, start: str = COHORT_START, end: str = COHORT_END,
                                    accuracy: int = 10_000) -> DataFrame:
    """Per class: exact n and approximate quartiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    rows = _scoped_lengths(pages_per_session, start, end)
    agg = rows.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("pages_per_session", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("class", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def class_session_length_histogram(pages_per_session: DataFrame, start: str = COHORT_START, end: str = COHORT_END,
                                   cap: float = HISTOGRAM_CAP) -> DataFrame:
    """Per class and observed bin (ceiling of pages per session, below the cap): member-months, zero-filled."""
    rows = _scoped_lengths(pages_per_session, start, end).where(F.col("pages_per_session") < F.lit(cap))
    counts = rows.groupBy("class", F.ceil("pages_per_session").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    bins = counts.select("bin").distinct()
    grid = bins.select("bin", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    filled = grid.join(counts, ["class", "bin"], "left")
    return filled.select("class", "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def histogram_row_zscore(histogram: DataFrame) -> DataFrame:
    """Counts standardised within each class with the sample deviation; null when it is 0 or undefined."""
    w = Window.partitionBy("class")
    std = F.stddev_samp("count").over(w)
    z = F.when(std > 0, (F.col("count") - F.avg("count").over(w)) / std)
    return histogram.select("class", "bin", "count", z.alias("z"))


def class_uv_normalise(class_uv: DataFrame) -> DataFrame:
    """Within each class: z-score with the population deviation, and min-max; null on a zero denominator."""
    w = Window.partitionBy("class")
    std = F.stddev_pop("uv").over(w)
    span = F.max("uv").over(w) - F.min("uv").over(w)
    z = F.when(std > 0, (F.col("uv") - F.avg("uv").over(w)) / std)
    mm = F.when(span > 0, (F.col("uv") - F.min("uv").over(w)) / span)
    return class_uv.select("cat1", "class", "uv", z.alias("z"), mm.alias("min_max"))


def page_uv_histogram(page_uv: DataFrame, width: float = UV_BIN_WIDTH) -> DataFrame:
    """Per cat1 and bin of ``width`` visitors: how many pages have a mean monthly UV in the bin."""
    bin_start = (F.floor(F.col("mean_uv") / F.lit(width)) * F.lit(width)).cast("double")
    return page_uv.groupBy("cat1", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).cast("bigint").alias("pages"))


def class_top_categories(metric_table: DataFrame, metric: str, value_col: str, k: int = TOP_K) -> DataFrame:
    """Per class, the k highest-valued categories; ties broken by cat1 in code-point order."""
    w = Window.partitionBy("class").orderBy(F.col(value_col).desc(), F.col("cat1").asc())
    ranked = metric_table.where(F.col(value_col).isNotNull()).select(
        "class", "cat1", F.col(value_col).cast("double").alias("value"), F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(F.lit(metric).alias("metric"), "class", F.col("rank").cast("int"), "cat1", "value")


def class_contrast(metric_table: DataFrame, metric: str, value_col: str) -> DataFrame:
    """Categories where retained members exceed churned ones and the reverse, ranked by the gap.

    Classes are matched by category, not by position: a category without a value in one class has no gap.
    """
    pivoted = metric_table.where(F.col(value_col).isNotNull()).groupBy("cat1").pivot("class", CLASSES).agg(
        F.first(value_col))
    both = pivoted.where(F.col("0").isNotNull() & F.col("1").isNotNull()).select(
        "cat1", (F.col("0") - F.col("1")).cast("double").alias("gap"))
    directed = both.where(F.col("gap") != 0).select(
        "cat1",
        F.when(F.col("gap") > 0, F.lit("retained")).otherwise(F.lit("churned")).alias("direction"),
        F.abs("gap").alias("value"))
    w = Window.partitionBy("direction").orderBy(F.col("value").desc(), F.col("cat1").asc())
    return directed.select(F.lit(metric).alias("metric"), "direction", F.row_number().over(w).cast("int").alias("rank"),
                           "cat1", "value")


def cohort_tables(views: DataFrame, snapshot: DataFrame, pages: DataFrame, labels: DataFrame,
                  pages_per_session: DataFrame, start: str = COHORT_START, end: str = COHORT_END,
                  threshold: float = TRAFFIC_THRESHOLD) -> dict[str, DataFrame]:
    """Every table of the cohort comparison over one range, as named DataFrames."""
    cohort = cohort_views(views, snapshot, pages, labels, start, end)
    page_uv = page_monthly_uv(views, snapshot, pages, start, end)
    uv = class_category_uv(cohort)
    exit_share = class_exit_share(cohort)
    dwell = class_category_dwell(cohort, page_uv, threshold)
    normalised = class_uv_normalise(uv)
    histogram = class_session_length_histogram(pages_per_session, start, end)
    return {
        "page_monthly_uv": page_uv,
        "category_mean_page_uv": category_mean_page_uv(views, snapshot, pages, start, end),
        "page_filter_report": page_filter_report(page_uv, pages, threshold),
        "page_uv_histogram": page_uv_histogram(page_uv),
        "class_category_uv": uv,
        "class_uv_normalise": normalised,
        "class_exit_share": exit_share,
        "class_category_dwell": dwell,
        "class_session_length_stats": class_session_length_stats(pages_per_session, start, end),
        "class_session_length_histogram": histogram,
        "histogram_row_zscore": histogram_row_zscore(histogram),
        "top_uv": class_top_categories(uv, "uv", "uv"),
        "top_exit": class_top_categories(exit_share, "exit", "share"),
        "top_dwell": class_top_categories(dwell, "dwell", "dwell"),
        "contrast_uv": class_contrast(normalised, "uv", "z"),
        "contrast_exit": class_contrast(exit_share, "exit", "share"),
        "contrast_dwell": class_contrast(dwell, "dwell", "dwell"),
    }

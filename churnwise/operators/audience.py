"""Audiences of pages, from stored summaries of fixed size.

A summary keeps the smallest hashes of a page's members in one month. Summaries of months unite into those of
any range, and two of them tell how many members both pages share, without a look at the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import month_date

SUMMARY_BITS = 13  # 2**13 hashes in a summary: standard error about 1.1 percent


def page_month_summaries(views: DataFrame, page_codes: DataFrame) -> DataFrame:
    """``page_cd``, ``month`` and ``audience``, a mergeable summary of the members who viewed a catalogue page in that month."""
    pages = page_codes.select("page_cd").distinct()
    return views.select("party_id", "month", "page_cd").join(pages, "page_cd", "left_semi").groupBy("page_cd", "month").agg(
        F.theta_sketch_agg("party_id", SUMMARY_BITS).alias("audience"))


def page_audience_overlap(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated audiences of every two pages viewed in the range of months, and how many members they share.

    Pages are those of the catalogue, a fixed number however many members there are, so all pairs of them are listed.
    """
    months = F.col("month").between(F.lit(month_date(start)), F.lit(month_date(end)))
    pages = summaries.where(months).groupBy("page_cd").agg(F.theta_union_agg("audience", SUMMARY_BITS).alias("audience"))
    a, b = (pages.select(F.col("page_cd").alias(f"page_{s}"), F.col("audience").alias(f"audience_{s}"),
                         F.theta_sketch_estimate("audience").alias(f"members_{s}")) for s in "ab")
    shared = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return a.join(b, F.col("page_a") < F.col("page_b")).select("page_a", "page_b", "members_a", "members_b", shared.alias("shared"))

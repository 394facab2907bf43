"""The page catalogue: cleaning, display names, category vocabularies and the page lookup.

The catalogue is a small dimension (about a thousand pages), so views look it up through a
broadcast join; ``page_lookup`` checks its size first and falls back to a shuffled join if a
catalogue ever grows past the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import display_name

WIDGET = "위젯"  # the catalogue's "widget" category name, at depth 1 or 2
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def clean_pages(page_codes: DataFrame) -> DataFrame:
    """Drop widget pages (widget at either depth, exact match) and the row number.

    A null category is kept: the comparison is null-safe, so only a stored widget name removes a page.
    Views of removed pages then count as uncategorised.
    """
    keep = ~F.col("menu_nm_1").eqNullSafe(WIDGET) & ~F.col("menu_nm_2").eqNullSafe(WIDGET)
    return page_codes.where(keep).select("menu_nm_1", "menu_nm_2", "page_nm", "page_cd")


def page_display_names(page_codes: DataFrame) -> DataFrame:
    """Every catalogue page with its name, or its code when the name is missing."""
    return page_codes.select("page_cd", display_name().alias("display_name"))


def shared_category_names(pages: DataFrame) -> DataFrame:
    """Names used both as a depth-1 and as a depth-2 category (exact text)."""
    depth1 = pages.where(F.col("menu_nm_1").isNotNull()).select(F.col("menu_nm_1").alias("name"))
    depth2 = pages.where(F.col("menu_nm_2").isNotNull()).select(F.col("menu_nm_2").alias("name"))
    return depth1.intersect(depth2)


def category_column(depth: int) -> str:
    if depth not in (1, 2):
        raise ValueError("depth is 1 or 2")
    return f"menu_nm_{depth}"


def category_vocabulary(pages: DataFrame, depth: int) -> list[str]:
    """Distinct non-null categories at a depth, in code-point order.

    The vocabulary is the only catalogue data that reaches the driver; it names the columns and
    keys of the feature tables.
    """
    column = category_column(depth)
    rows = (pages.where(F.col(column).isNotNull()).select(column).distinct().collect())
    return sorted(r[0] for r in rows)


def category_vocabularies(pages: DataFrame) -> tuple[list[str], list[str]]:
    """Both depths' vocabularies from one small job."""
    both = pages.select(F.explode(F.array(
        F.struct(F.lit(1).alias("depth"), F.col("menu_nm_1").alias("category")),
        F.struct(F.lit(2).alias("depth"), F.col("menu_nm_2").alias("category")))).alias("c")).select("c.*")
    rows = both.where(F.col("category").isNotNull()).distinct().collect()
    found = {1: [], 2: []}
    for r in rows:
        found[r["depth"]].append(r["category"])
    return sorted(found[1]), sorted(found[2])


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (file sizes for a scan), read without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def page_lookup(pages: DataFrame) -> DataFrame:
    """page_cd, cat1, cat2 for joining to views; broadcast when the catalogue's estimated size is within the limit.

    A code listed twice keeps one row (its smallest category pair), so a lookup never multiplies views.
    """
    pair = F.min(F.struct(F.col("menu_nm_1").alias("cat1"), F.col("menu_nm_2").alias("cat2"))).alias("pair")
    lookup = pages.groupBy("page_cd").agg(pair).select("page_cd", "pair.cat1", "pair.cat2")
    if estimated_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return F.broadcast(lookup)
    return lookup


def attach_page_categories(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join cat1 and cat2 by exact page code; unknown pages get nulls and the row count is unchanged."""
    return views.join(page_lookup(pages), "page_cd", "left")

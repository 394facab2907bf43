"""How members move between page categories within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.pages import page_lookup
from churnwise.operators.sessions import SESSION_KEY
from churnwise.session import materialize

MIN_SHARE = 5.0
MIN_SESSIONS = 10


def category_steps(views: DataFrame, page_codes: DataFrame) -> DataFrame:
    """The session's categories in order, successive views of one category as one step: ``category``, and ``previous`` (null at first).

    Views on pages without a depth-1 category are left out. Repeated views change nothing.
    """
    lookup = page_lookup(page_codes).where("cat1 is not null")
    categorised = views.select(*SESSION_KEY, "ts_full", "page_cd").join(lookup, "page_cd").select(
        *SESSION_KEY, "ts_full", "page_cd", F.col("cat1").alias("category"))
    session = Window.partitionBy(*SESSION_KEY).orderBy("ts_full", "page_cd")
    return categorised.withColumn("previous", F.lag("category").over(session)).where("not category <=> previous")


def category_transitions(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Moves from one category to another by churn class, and their share of all moves out of that category.

    Moves are counted per member and month before the class is joined. The shares of a class and origin sum to 100.
    """
    moves = steps.where("previous is not null").groupBy("party_id", "month", F.col("previous").alias("from_category"),
                                                        F.col("category").alias("to_category")).agg(F.count("*").alias("n"))
    classed = moves.join(labels.select("party_id", "month", "class"), ["party_id", "month"])
    table = classed.groupBy("class", "from_category", "to_category").agg(F.sum("n").alias("moves"))
    out = F.sum("moves").over(Window.partitionBy("class", "from_category"))
    return table.withColumn("share", 100.0 * F.col("moves") / out)


def frequent_category_paths(steps: DataFrame, labels: DataFrame, min_share: float = MIN_SHARE, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Lists of two or more categories that many of a class's sessions visit in that order, with or without others between.

    The patterns grow by prefix: only sessions that contain a frequent path are searched for longer ones, each from where
    the path ends. ``share`` is the percentage of the class's sessions with a categorised view.
    """
    sessions = steps.groupBy(*SESSION_KEY).agg(F.sort_array(F.collect_list(F.struct("ts_full", "page_cd", "category"))).alias("steps"))
    sequence = F.transform("steps", lambda s: F.array(s["category"])).alias("sequence")
    classed = materialize(sessions.join(labels.select("party_id", "month", "class"), ["party_id", "month"]).select("class", sequence), "session-paths")
    found = steps.sparkSession.createDataFrame([], "class int, path array<string>, sessions bigint, share double")
    for churned, total in classed.groupBy("class").count().collect():
        least = max(min_sessions, min_share * total / 100)
        # Mined a little below the bound, which is then applied exactly.
        mining = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2**31 - 1)
        patterns = mining.findFrequentSequentialPatterns(classed.where(F.col("class") == churned).select("sequence"))
        found = found.union(patterns.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
            F.lit(churned).alias("class"), F.flatten("sequence").alias("path"), "freq", 100.0 * F.col("freq") / total))
    return found

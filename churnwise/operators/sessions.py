"""Session operators: per-session summaries, category blocks, exits, gaps and the session tables.

A session is a (party_id, month, session_id): a session id shared by two members is two
sessions, and a session crossing a month end gives one row per month. Views are shuffled by session, so
that a heavy account's are spread over many tasks, and summed per pair of categories.
Category blocks are maps keyed by every category of the cleaned catalogue, zero-filled. They make a
session many times wider, so they are built last: until then a session carries the few ``pairs`` of categories that it visited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.members import apply_category_codes, category_codes
from churnwise.operators.missions import previous_day_gaps
from churnwise.operators.pages import attach_page_categories, category_vocabularies
from churnwise.session import materialize

SESSION_KEY = ["party_id", "month", "session_id"]


def with_clean_categories(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    """Views with cat1 and cat2 from the cleaned catalogue; removed or unknown pages get nulls."""
    return attach_page_categories(views, clean_pages)


def _last_key():
    return F.struct("ts_full", "page_cd")


def _visited(cat: str):
    """The categories in a session's ``pairs``, each with its view count and mean dwell."""
    def total(category, measure: str, zero):
        return F.aggregate("pairs", zero, lambda so_far, pair: so_far + F.when(
            pair[cat] == category, F.coalesce(pair[measure], zero)).otherwise(zero))

    def measures(category):
        dwell, timed = total(category, "dwell", F.lit(0.0)), total(category, "timed", F.lit(0).cast("bigint"))
        return F.struct(total(category, "views", F.lit(0).cast("bigint")).alias("visits"), F.try_divide(dwell, timed).alias("dwell"))

    found = F.array_compact(F.array_distinct(f"pairs.{cat}"))
    return F.map_from_arrays(found, F.transform(found, measures))


def _block_map(vocab: list[str], visited: str, measure: str, zero):
    """A measure of every category of the vocabulary, 0 where the session has none."""
    empty = F.map_from_arrays(F.array(*[F.lit(v) for v in vocab]).cast("array<string>"), F.array_repeat(zero, len(vocab)))
    # In an array of one, ``visited`` is worked out once for a session and not once for each category.
    return F.transform(F.array(visited), lambda found: F.transform_values(
        empty, lambda category, none: F.coalesce(F.element_at(found, category)[measure], none)))[0]


def session_totals(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    """One row per session with its measures, and its views and dwell by pair of categories as ``pairs``.

    session_date is the date of the latest view by ts_full; page_count counts all views; exit_d1 is the cat1 of the
    last view having one (ts_full, then page_cd); has_cat1/has_cat2 tell whether any view is categorised.

    Views move once, to the task of their session, before they get their categories. There they are summed per pair of
    categories first, so that a session gathers the few categories that it visited, not its views.
    """
    pairs = with_clean_categories(views.repartition(*SESSION_KEY), clean_pages).groupBy(*SESSION_KEY, "cat1", "cat2").agg(
        F.count(F.lit(1)).alias("views"), F.sum("dwell").alias("dwell"), F.count("dwell").alias("timed"), F.max(_last_key()).alias("last"))
    return pairs.groupBy(*SESSION_KEY).agg(
        F.to_date(F.max("last.ts_full")).alias("session_date"),
        F.sum("views").alias("page_count"),
        F.max_by("cat1", F.when(F.col("cat1").isNotNull(), F.col("last"))).alias("exit_d1"),
        (F.count("cat1") > 0).alias("has_cat1"),
        (F.count("cat2") > 0).alias("has_cat2"),
        F.collect_list(F.struct("cat1", "cat2", "views", "dwell", "timed")).alias("pairs"),
    )


def with_category_blocks(sessions: DataFrame, vocab1: list[str], vocab2: list[str]) -> DataFrame:
    """Sessions with ``pairs`` spread into view counts and mean dwell of every category, at both depths, after ``page_count``."""
    blocks = [_block_map(vocab, f"_visited{depth}", measure, zero).alias(f"{measure}_d{depth}")
              for measure, zero in (("visits", F.lit(0).cast("bigint")), ("dwell", F.lit(0.0))) for depth, vocab in ((1, vocab1), (2, vocab2))]
    columns = [c for c in sessions.columns if c != "pairs"]
    place = columns.index("page_count") + 1
    return sessions.select(*columns, _visited("cat1").alias("_visited1"), _visited("cat2").alias("_visited2")).select(
        *columns[:place], *blocks, *columns[place:])


def session_summary(views: DataFrame) -> DataFrame:
    """Per session: date of its latest view and its number of views."""
    return views.groupBy(*SESSION_KEY).agg(
        F.to_date(F.max("ts_full")).alias("session_date"), F.count(F.lit(1)).cast("bigint").alias("page_count"))


def session_category_visits(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    return _blocks(views, clean_pages).select(*SESSION_KEY, "visits_d1", "visits_d2")


def session_category_dwell(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    return _blocks(views, clean_pages).select(*SESSION_KEY, "dwell_d1", "dwell_d2")


def _blocks(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    return with_category_blocks(session_totals(views, clean_pages), *category_vocabularies(clean_pages))


def session_exit_category(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    """Per session: depth-1 category of its last view that has one; null if none has."""
    cats = with_clean_categories(views, clean_pages)
    categorised = F.when(F.col("cat1").isNotNull(), _last_key())
    return cats.groupBy(*SESSION_KEY).agg(F.max_by("cat1", categorised).alias("exit_d1"))


def categorised_session_keys(views_with_cats: DataFrame) -> DataFrame:
    """Sessions with a non-null cat1 on some view and a non-null cat2 on some (possibly other) view."""
    keys = views_with_cats.groupBy(*SESSION_KEY).agg(F.count("cat1").alias("n1"), F.count("cat2").alias("n2"))
    return keys.where((F.col("n1") > 0) & (F.col("n2") > 0)).select(*SESSION_KEY)


def drop_uncategorised_sessions(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    """Views of sessions that are categorised at both depths, member and session matched together."""
    cats = with_clean_categories(views, clean_pages)
    kept = cats.join(categorised_session_keys(cats), SESSION_KEY, "left_semi")
    return kept.select(*SESSION_KEY, "ts_full", "page_cd", "dwell", "cat1", "cat2")


def uncategorised_session_keys(views: DataFrame, clean_pages: DataFrame) -> DataFrame:
    """All sessions minus the categorised ones: the sessions the filter removes."""
    cats = with_clean_categories(views, clean_pages)
    keys = cats.groupBy(*SESSION_KEY).agg(F.count("cat1").alias("n1"), F.count("cat2").alias("n2"))
    return keys.where((F.col("n1") == 0) | (F.col("n2") == 0)).select(*SESSION_KEY)


def session_gap_days(sessions: DataFrame, span_months: bool = False) -> DataFrame:
    """Adds gap_days: days since the member's previous session (within the month unless ``span_months``).

    Sessions are ordered by session_date then session_id; the first session gets 0. A member's month is ordered as a
    whole, in one pass over the sessions; a whole history is not.
    """
    if span_months:
        return previous_day_gaps(sessions, ["party_id"], "session_date", ["session_id", "month"])
    in_order = Window.partitionBy("party_id", "month").orderBy("session_date", "session_id")
    return sessions.withColumn("gap_days", F.coalesce(F.datediff("session_date", F.lag("session_date").over(in_order)), F.lit(0)))


def labelled_sessions(views: DataFrame, clean_pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled, categorised sessions with their gaps, ``pairs`` of categories and the member-month's class.

    Sessions are aggregated first; the label join and the categorised filter then meet one row
    per session instead of every view.
    """
    sessions = session_totals(views, clean_pages)
    kept = sessions.where(F.col("has_cat1") & F.col("has_cat2")).drop("has_cat1", "has_cat2")
    labelled = kept.join(labels.select("party_id", "month", "class"), ["party_id", "month"], "inner")
    return session_gap_days(labelled).select(*SESSION_KEY, "session_date", "gap_days", "page_count", "pairs", "exit_d1", "class")


def session_behaviour_with_class(views: DataFrame, clean_pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled, categorised sessions with every behaviour column and the member-month's class."""
    return with_category_blocks(labelled_sessions(views, clean_pages, labels), *category_vocabularies(clean_pages))


MEMBER_DAY_COLUMNS = ["age", "health_age", "age_gap", "assessments", "goal_rate", "tenure_days", "tier"]


def attach_member_day(sessions: DataFrame, member_day_features: DataFrame) -> DataFrame:
    """Sessions joined to the member's feature rows of exactly the session date (inner; repeats repeat)."""
    day = member_day_features.withColumnRenamed("dt", "session_date")
    return sessions.join(day, ["party_id", "session_date"], "inner")


def attach_daily_points(sessions: DataFrame, points: DataFrame) -> DataFrame:
    """Each session gets the member's points applied on its date (0 if none); goal_rate nulls become 0."""
    day_points = points.withColumnRenamed("applied", "session_date")
    joined = sessions.join(day_points, ["party_id", "session_date"], "left")
    return joined.withColumn("points", F.coalesce(F.col("points"), F.lit(0.0))).withColumn(
        "goal_rate", F.coalesce(F.col("goal_rate"), F.lit(0.0)))


def session_features(behaviour_with_class: DataFrame, member_day_features: DataFrame, points: DataFrame,
                     codes: DataFrame | None = None) -> DataFrame:
    """The monthly session training table: behaviour, that day's member state, points, coded demographics, class.

    Gender and push-consent codes are fitted once over all output rows of the run, or taken from
    ``codes`` (a ``category_codes`` table) so that month-by-month runs share one coding. Sessions may come with their
    category blocks or, to keep the joined rows small, with ``pairs`` that are spread afterwards.
    """
    with_day = attach_member_day(behaviour_with_class, member_day_features)
    with_points = attach_daily_points(with_day, points)
    if codes is None:
        with_points = materialize(with_points, "sessions-with-days")  # read twice: for the codes and for the rows
        codes = materialize(category_codes(with_points), "codes")  # a few rows; stored, their size is known and they are broadcast
    coded = apply_category_codes(with_points, codes, "gender_cd", "gender_code")
    coded = apply_category_codes(coded, codes, "push_alarm_yn", "push_code")
    behaviour = [c for c in behaviour_with_class.columns if c != "class"]
    return coded.select(*behaviour, *MEMBER_DAY_COLUMNS, "points", "gender_code", "push_code", "class")


def session_frequency(behaviour: DataFrame) -> DataFrame:
    """Per month: sessions per member and sessions per active member-day."""
    per_month = behaviour.groupBy("month").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_distinct("party_id").alias("_members"),
        F.count_distinct("party_id", "session_date").alias("_member_days"),
    )
    return per_month.select(
        "month",
        (F.col("_sessions") / F.col("_members")).alias("sessions_per_member"),
        (F.col("_sessions") / F.col("_member_days")).alias("sessions_per_member_day"),
    )

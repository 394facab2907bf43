"""Feature schema, sequences, scaling and folds for churn models built on the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import month_date
from churnwise.session import materialize

BLOCKS = [("visits", 1), ("visits", 2), ("dwell", 1), ("dwell", 2), ("exit", 1)]
SCALED_FEATURES = ["page_count", "gap_days", "age", "age_gap", "assessments", "goal_rate", "tenure_days", "tier", "points"]
MAX_SESSIONS = 30
SEQUENCE_END = "2020-12"
SEQUENCE_MONTHS = 2


def feature_catalogue(clean_pages: DataFrame) -> DataFrame:
    """Ordered session feature names: visits d1, visits d2, dwell d1, dwell d2, exit d1; categories in code-point order."""
    parts = None
    for index, (block, depth) in enumerate(BLOCKS):
        column = f"menu_nm_{depth}"
        cats = clean_pages.where(F.col(column).isNotNull()).select(F.col(column).alias("category")).distinct()
        part = cats.select(F.lit(index).alias("_b"), F.lit(block).alias("block"), F.lit(depth).alias("depth"), "category")
        parts = part if parts is None else parts.unionByName(part)
    # The catalogue holds a few features per category, so ordering it as one list is bounded.
    w = Window.orderBy("_b", "category")
    name = F.concat(F.col("block"), F.lit("_d"), F.col("depth").cast("string"), F.lit("_"), F.col("category"))
    return parts.select(F.row_number().over(w).cast("int").alias("position"), "block",
                        F.col("depth").cast("int"), "category", name.alias("name"))


def widen_sessions(sessions: DataFrame, catalogue_names: list[tuple[str, int, str]]) -> DataFrame:
    """Session table with the map blocks and the exit category spread into one column per feature name."""
    cols = []
    for block, depth, category in catalogue_names:
        name = f"{block}_d{depth}_{category}"
        if block == "exit":
            value = (F.col("exit_d1") == F.lit(category)).cast("double")
            value = F.coalesce(value, F.lit(0.0))
        else:
            value = F.element_at(F.col(f"{block}_d{depth}"), F.lit(category)).cast("double")
        cols.append(value.alias(name))
    base = [c for c in sessions.columns if c not in ("visits_d1", "visits_d2", "dwell_d1", "dwell_d2", "exit_d1")]
    return sessions.select(*[F.col(f"`{c}`") for c in base], *cols)


def align_feature_schema(wide: DataFrame, feature_names: list[str]) -> DataFrame:
    """Pad a wide table with absent feature columns as 0.0 and put features last, in catalogue order.

    Columns named ``Unnamed...`` (saved indexes) are dropped; other non-feature columns keep their order.
    """
    present = set(wide.columns)
    features = set(feature_names)
    base = [c for c in wide.columns if c not in features and not c.startswith("Unnamed")]
    padded = [F.col(f"`{n}`").cast("double").alias(n) if n in present else F.lit(0.0).alias(n) for n in feature_names]
    return wide.select(*[F.col(f"`{c}`") for c in base], *padded)


def session_sequences(sessions: DataFrame, end_month: str = SEQUENCE_END, window_months: int = SEQUENCE_MONTHS,
                      max_sessions: int = MAX_SESSIONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each member's last ``max_sessions`` sessions of the trailing window, as one ordered list.

    Each session has its id, date, page count, gap and points, and the columns ``extra``, such as the visits per category.

    To keep the per-member work bounded, the member's active days are counted first and only the
    latest days that can hold the last ``max_sessions`` sessions are kept; the list is then built
    from at most that many sessions plus one day's worth.
    """
    end = month_date(end_month)
    start = F.add_months(F.lit(end), 1 - window_months)
    scoped = sessions.where((F.col("month") >= start) & (F.col("month") <= F.lit(end)))
    days = scoped.groupBy("party_id", "session_date").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("party_id").orderBy(F.col("session_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_after", F.coalesce(F.sum("_n").over(later), F.lit(0)))
    needed = days.where(F.col("_after") < max_sessions).select("party_id", "session_date")
    candidates = scoped.join(needed, ["party_id", "session_date"], "left_semi")
    w = Window.partitionBy("party_id").orderBy(F.col("session_date").desc(), F.col("session_id").desc())
    last = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_sessions)
    order = F.struct("session_date", "session_id", "page_count", "gap_days", "points").alias("order")
    item = F.struct("session_id", "session_date", "page_count", "gap_days", "points", *extra).alias("session")
    earlier = lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    lists = last.groupBy("party_id").agg(F.array_sort(F.collect_list(F.struct(order, item)), earlier).alias("_items"))
    ordered = F.transform("_items", lambda s: s["session"])
    return lists.select("party_id", F.lit(end).alias("end_month"), F.size("_items").cast("int").alias("n_sessions"),
                        ordered.alias("sessions"))


def scale_features(sessions: DataFrame, mode: str = "standard", train_start: str = "2020-01",
                   train_end: str = "2020-09", features: list[str] = SCALED_FEATURES) -> DataFrame:
    """Long-form scaled features, with statistics fitted on the training months only.

    standard: (x - mean) / population deviation; minmax: (x - min) / (max - min); raw: x. A zero
    denominator gives 0. The statistics table has one row per feature, so joining it is bounded.
    """
    if mode not in ("raw", "minmax", "standard"):
        raise ValueError("mode is raw, minmax or standard")
    long = sessions.select("party_id", "month", "session_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("raw")) for f in features])).alias("f")).select(
        "party_id", "month", "session_id", "f.feature", "f.raw")
    in_train = (F.col("month") >= F.lit(month_date(train_start))) & (F.col("month") <= F.lit(month_date(train_end)))
    stats = long.where(in_train).groupBy("feature").agg(
        F.avg("raw").alias("_mean"), F.stddev_pop("raw").alias("_std"), F.min("raw").alias("_min"), F.max("raw").alias("_max"))
    joined = long.join(F.broadcast(stats), "feature", "left")
    if mode == "raw":
        scaled = F.col("raw")
    elif mode == "minmax":
        span = F.col("_max") - F.col("_min")
        scaled = F.when(span != 0, (F.col("raw") - F.col("_min")) / span).otherwise(F.lit(0.0))
    else:
        scaled = F.when(F.col("_std") != 0, (F.col("raw") - F.col("_mean")) / F.col("_std")).otherwise(F.lit(0.0))
    return joined.select("party_id", "month", "session_id", "feature", "raw", scaled.alias("scaled"))


def chronological_folds(labels: DataFrame, min_train: int = 5, gap: int = 1) -> DataFrame:
    """Expanding-window folds over the label months: train on L1..L(min_train+k-1), test gap+1 months later."""
    months = labels.select("month").distinct()
    # One row per label month: ordering the month list as a whole is bounded by the calendar.
    indexed = months.select("month", F.row_number().over(Window.orderBy("month")).alias("i"))
    n = F.max("i").over(Window.partitionBy(F.lit(1)))
    with_n = indexed.withColumn("n", n)
    folds = F.col("n") - F.lit(min_train + gap)
    first = F.greatest(F.lit(1), F.col("i") - min_train + 1)
    train_folds = F.when(first <= folds, F.sequence(first, folds)).otherwise(F.array().cast("array<int>"))
    train = with_n.select("month", F.explode(train_folds).alias("fold"), F.lit("train").alias("role"))
    test_fold = F.col("i") - F.lit(min_train + gap)
    test = with_n.where((test_fold >= 1) & (test_fold <= folds)).select("month", test_fold.alias("fold"), F.lit("test").alias("role"))
    both = train.unionByName(test)
    return both.select(F.col("fold").cast("int"), "month", "role")


def feature_drift(sessions: DataFrame, train_start: str = "2020-01", train_end: str = "2020-09",
                  features: list[str] = SCALED_FEATURES) -> DataFrame:
    """How far each month's values of a feature have moved from those of the training months: 0 is not at all, 1 is no overlap.

    The measure is the largest gap between the two cumulative distributions. Depth-1 category visits count as features too.
    Equal values are counted first; each month then adds its shares to the negated training shares in order of value.
    """
    numbers = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    visits = F.transform(F.map_entries("visits_d1"), lambda e: F.struct(
        F.concat(F.lit("visits_d1_"), e["key"]).alias("feature"), e["value"].cast("double").alias("value")))
    counts = materialize(sessions.select("month", F.explode(F.concat(numbers, visits)).alias("f")).groupBy("month", "f.feature", "f.value").agg(
        F.count("*").alias("n")), "feature-counts")
    shares = lambda table, *keys: table.where("value is not null").withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*keys)))
    in_train = F.col("month").between(F.lit(month_date(train_start)), F.lit(month_date(train_end)))
    train = shares(counts.where(in_train).groupBy("feature", "value").agg(F.sum("n").alias("n")), "feature")
    months = counts.groupBy("month", "feature").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("rows"))
    own = shares(counts, "month", "feature").select("month", "feature", "value", "share")
    against = months.where("rows > 0").join(train, "feature").select("month", "feature", "value", (-F.col("share")).alias("share"))
    gaps = own.join(train.select("feature").distinct(), "feature", "left_semi").unionByName(against).groupBy("month", "feature", "value").agg(F.sum("share").alias("share"))
    up_to = Window.partitionBy("month", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drift = gaps.withColumn("gap", F.abs(F.sum("share").over(up_to))).groupBy("month", "feature").agg(F.least(F.max("gap"), F.lit(1.0)).alias("drift"))
    return months.join(drift, ["month", "feature"], "left").select("month", "feature", "rows", "drift")

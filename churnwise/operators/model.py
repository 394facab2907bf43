"""Churn classifier: a Spark ML model trained on earlier months' user-month features.

Features of a member-month are its depth-1 user-month features (pages per session, and per
category the visit flag, exit share and dwell, zero where null, plus a flag for having anything
categorised) and the member's last member-day features within that month. The model is a
standardised logistic regression fitted by Spark ML, so training data never leaves the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import month_date
from churnwise.session import materialize

MEMBER_FEATURES = ["age", "age_gap", "assessments", "goal_rate", "tenure_days", "tier"]


def member_month_state(member_day_features: DataFrame) -> DataFrame:
    """The member's latest feature row within each calendar month (bounded per member-month)."""
    latest = F.max_by(F.struct(*MEMBER_FEATURES), "dt")
    return member_day_features.groupBy("party_id", F.trunc("dt", "month").alias("month")).agg(latest.alias("s")).select(
        "party_id", "month", *[F.col(f"s.{c}").cast("double").alias(c) for c in MEMBER_FEATURES])


def feature_rows(user_month_long: DataFrame, vocab: list[str], member_day_features: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per member-month with numeric feature columns; returns the frame and the feature names."""
    measures = []
    names = ["pages_per_session", "any_categorised"]
    for i, v in enumerate(vocab):
        for metric in ("visited", "exit_share", "dwell"):
            name = f"{metric}_{i}"
            measures.append(F.max(F.when(F.col("category") == F.lit(v), F.coalesce(F.col(metric).cast("double"), F.lit(0.0)))).alias(name))
            names.append(name)
    wide = user_month_long.groupBy("party_id", "month", "class").agg(
        F.first("pages_per_session").alias("pages_per_session"),
        F.max(F.col("visited").isNotNull().cast("double")).alias("any_categorised"),
        *measures)
    state = member_month_state(member_day_features)
    joined = wide.join(state, ["party_id", "month"], "left")
    filled = joined.na.fill(0.0, subset=MEMBER_FEATURES)
    return filled, names + MEMBER_FEATURES


def fit(train: DataFrame, names: list[str]) -> Column:
    """Fit a standardised logistic regression on rows with a ``class`` and return the churn probability as a column.

    The column is an ordinary expression over the features, so scoring needs neither the model object nor a UDF.
    """
    labelled = train.where("class is not null").withColumn("label", F.col("class").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    _, scaler, regression = pipeline.fit(labelled).stages
    linear = F.lit(float(regression.intercept))
    for name, weight, mean, deviation in zip(names, regression.coefficients, scaler.mean, scaler.std):
        if deviation > 0:
            linear = linear + (F.col(name) - float(mean)) * float(weight / deviation)
    return 1 / (1 + F.exp(-linear))


def churn_classifier(user_month_long: DataFrame, vocab: list[str], member_day_features: DataFrame,
                     train_start: str = "2020-01", train_end: str = "2020-11", test_month: str = "2021-01") -> DataFrame:
    """Fit on the training label months and score every labelled member of the test month."""
    rows, names = feature_rows(user_month_long, vocab, member_day_features)
    rows = materialize(rows, "churn-features")
    train = rows.where(F.col("month").between(F.lit(month_date(train_start)), F.lit(month_date(train_end))))
    test = rows.where(F.col("month") == F.lit(month_date(test_month)))
    return test.select("party_id", "month", fit(train, names).alias("churn_probability"))


def score_folds(rows: DataFrame, names: list[str], folds: DataFrame) -> DataFrame:
    """Train a model on each fold's training months and score its test month: fold, test_month, party_id, class, churn_probability.

    ``folds`` has fold, month and role, and at most a row per fold and month. Features of a month use nothing dated after it.
    """
    months: dict[int, dict[str, list]] = {}
    for r in folds.collect():
        months.setdefault(r["fold"], {"train": [], "test": []})[r["role"]].append(r["month"])
    scored = [rows.where(F.col("month").isin(m["test"])).select(
        F.lit(fold).alias("fold"), F.col("month").alias("test_month"), "party_id", "class",
        fit(rows.where(F.col("month").isin(m["train"])), names).alias("churn_probability")) for fold, m in sorted(months.items())]
    empty = rows.sparkSession.createDataFrame([], "fold int, test_month date, party_id bigint, class int, churn_probability double")
    return reduce(DataFrame.union, scored, empty)


def area_under_curve(scores: DataFrame, keys: list[str], score: str = "churn_probability", parts: int = 1000) -> DataFrame:
    """Per ``keys``: members, churned, and the share of pairs of a churned and a retained member that the score ranks rightly.

    Ties count half. Equal scores are counted first. Counts are then ranked within ``parts`` ranges of the score
    (0 to 1), and only the ranges' totals are added up in order, so no task sorts all scores of a key.
    """
    counts = scores.groupBy(*keys, F.col(score).alias("s")).agg(
        F.sum("class").cast("bigint").alias("churned"), F.sum(1 - F.col("class")).cast("bigint").alias("stayed"))
    counts = counts.withColumn("part", F.floor(F.col("s") * parts))
    before = lambda by, order: F.coalesce(F.sum("stayed").over(
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = counts.withColumn("lower", before([*keys, "part"], "s"))
    parts_ = within.groupBy(*keys, "part").agg(
        F.sum("churned").alias("churned"), F.sum("stayed").alias("stayed"),
        F.sum(F.col("churned") * (F.col("lower") + F.col("stayed") / 2.0)).alias("right"))
    total = parts_.withColumn("lower", before(keys, "part")).groupBy(*keys).agg(
        F.sum("churned").alias("churned"), F.sum("stayed").alias("stayed"),
        F.sum(F.col("right") + F.col("churned") * F.col("lower")).alias("right"))
    return total.select(*keys, (F.col("churned") + F.col("stayed")).alias("members"), "churned",
                        F.try_divide(F.col("right"), F.col("churned") * F.col("stayed")).alias("auc"))

"""Scores texts for toxicity with two language models, one of toxic and one of ordinary texts.

Terms are whole lower-cased words. As in Kneser-Ney smoothing, the models count in how many contexts a
term appears (here: texts), not how often, so one text that repeats itself can't shape a model, and each
count is discounted in favour of a backoff distribution. That distribution is shared: the contexts of a
term in both classes together. The discount grows with the sampling error of the count, so rare
expressions have the same probability in both models, and only terms that one class truly prefers move
the score, which is the difference of the two log-likelihoods per term.

The vocabulary is a table that grows with the labelled texts; the terms that a class prefers are joined
to the words of each text. Counts of two halves of the texts are kept apart: each half is scored
by the other's models to fit the logistic curve that turns differences into probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.passages import keyed_texts
from churnwise.session import materialize

WORD = r"[^\x00-@\[-`\x7B-\x7F]+"  # all but letters separates words in ASCII
DISCOUNT = 3.0  # standard errors
CURVE_SAMPLE = 50_000
THRESHOLD = 0.7
MODELS = {"full": (0, 1), "by_0": (0,), "by_1": (1,)}  # the halves that each model learns from


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def preference(toxic: Column, ordinary: Column, all_toxic: int, all_ordinary: int) -> Column:
    """A term's log probability in toxic texts minus that in ordinary ones, from its texts and those of all terms."""
    backoff = (toxic + ordinary) / float(max(all_toxic + all_ordinary, 1))
    logs = []
    for own, total in ((toxic, float(max(all_toxic, 1))), (ordinary, float(max(all_ordinary, 1)))):
        expected = backoff * total
        beyond = own - expected
        beyond = F.signum(beyond) * F.greatest(F.abs(beyond) - DISCOUNT * F.sqrt(expected + 0.25), F.lit(0.0))
        logs.append(F.log((1.001 * expected + beyond) / total))
    return F.when(toxic + ordinary > 0, logs[0] - logs[1]).otherwise(0.0)


def term_weights(labelled: DataFrame) -> DataFrame:
    """``term`` and its preference by each model, for terms that have any, from ``terms`` (each once), ``label`` and ``half`` (0 or 1)."""
    cells = [(half, label) for half in (0, 1) for label in (0, 1)]
    counts = materialize(labelled.select("label", "half", F.explode(F.split("terms", " ")).alias("term")).where("term != ''").groupBy("term").agg(
        *[F.count_if((F.col("half") == h) & (F.col("label") == c)).alias(f"n{h}{c}") for h, c in cells]), "term-counts")
    total = counts.agg(*[F.coalesce(F.sum(f"n{h}{c}"), F.lit(0)).alias(f"n{h}{c}") for h, c in cells]).first()
    weights = counts.select("term", *[preference(
        sum(F.col(f"n{h}1") for h in halves), sum(F.col(f"n{h}0") for h in halves),
        sum(total[f"n{h}1"] for h in halves), sum(total[f"n{h}0"] for h in halves)).alias(name) for name, halves in MODELS.items()])
    return materialize(weights.where(F.greatest(*[F.abs(name) for name in MODELS]) > 1e-9), "term-weights")


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull towards a slope of 0."""
    scale = float(x.std()) or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.array([0.0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * weights * [1, 0]
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag([0.1, 1e-6])
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """Probability that each text of ``docs`` is toxic, learned from ``labels`` (identity, ``toxic`` 0 or 1).

    All labelled texts give counts; the curve is fitted on at most ``CURVE_SAMPLE`` of them, drawn by
    hash. Returns ``row`` (a struct of the columns of ``docs`` but ``text``), ``score`` and ``predicted``
    (1 at ``threshold`` or more). Null, empty and wordless texts get the score of a text without any
    preference. Labels other than 0 and 1, null ones included, are ignored; without labels of both
    kinds, every score is near the share of toxic labels.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(
        F.col(identity).alias("labelled"), F.col("toxic").cast("int").alias("label"))
    half = F.pmod(F.xxhash64("labelled"), F.lit(2)).cast("int").alias("half")
    # Texts meet their labels with each term once. Both sides are sorted at every size, so that the work grows with the input.
    once = docs.select(identity, F.array_join(F.array_distinct(terms(F.col("text"))), " ").alias("terms"))
    weights = term_weights(once.join(labels.hint("merge"), F.col(identity) == F.col("labelled")).select("terms", "label", half))
    rows = keyed_texts(docs)
    # Rows that repeat exactly share a key, which leaves their mean as it is.
    means = rows.select("row_key", F.explode(terms(F.col("text"))).alias("term")).join(weights, "term", "left").groupBy("row_key").agg(
        *[F.avg(F.coalesce(name, F.lit(0.0))).alias(name) for name in MODELS])
    scored = materialize(rows.select("row", "row_key").join(means, "row_key", "left").select(
        "row", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in MODELS]), "toxicity")
    other = F.when(half == 0, F.col("by_1")).otherwise(F.col("by_0"))
    sample = scored.join(labels, F.col(f"row.{identity}") == F.col("labelled")).orderBy(F.xxhash64("labelled")).limit(
        CURVE_SAMPLE).select(other.alias("x"), "label").toPandas()
    slope, offset = fit_curve(sample["x"].to_numpy(float), sample["label"].to_numpy(float)) if len(sample) else (0.0, 0.0)
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("full") + F.lit(offset))))
    return scored.select("row", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(identity: str, folds: int, fold: int) -> Column:
    """Whether a row is kept for testing, by a checksum of its identity."""
    return F.crc32(F.col(identity).cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id", 3, 1))
    return score_toxicity(docs, labels).select(
        "row.doc_id", held_out("row.doc_id", 3, 1).alias("held_out"), "score", "predicted")

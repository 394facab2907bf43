"""Mixes sources to target weights: how often, or how much of, each document enters a training mix.

Documents are ordered by a hash, so that any threshold on it draws an even sample of a source, and a
rerun draws the same one. Which threshold meets a source's target is found from histograms: sizes
summed by source and hash bucket tell the bucket in which the target falls, and only that bucket is
summed again in finer buckets. Nothing is sorted, and no more than one row per bucket is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
SHARE = 1.5
WEIGHTS = (5, 2, 1)
MOST_COPIES = 2
LEVELS = 4
BUCKET_BITS = 12


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def measure(docs: DataFrame, *identity: str) -> DataFrame:
    """Add ``size`` in words and ``draw``, a hash of the identity columns in which documents are drawn."""
    draw = F.shiftrightunsigned(F.xxhash64(*identity), 64 - LEVELS * BUCKET_BITS)
    return docs.withColumns({"size": text_size(F.col("text")), "draw": draw})


def source_targets(sized: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that the mix should take from each source.

    Targets share ``share`` times all words by weight; the weights repeat over the sources in code-point
    order, null last. No target exceeds ``most`` times its source: what is above goes to the others by
    weight. Sources are filled in order of how soon they are full; the level of those that never are
    is the highest that any prefix of full sources leaves.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth.cast("int") + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("cap", F.col("source_size") * float(most))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.sum("cap").over(soonest) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(soonest) + F.col("weight")
    sources = sources.withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max("level").over(everything)
    return sources.withColumn("target", F.least("cap", F.col("weight") * level)).select("source", "source_size", "target")


def draw_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies to take, and the hash up to which documents are taken once more.

    ``edge`` is the finest bucket in which the target falls; its documents share what is left, ``rest``.
    """
    words = F.round("target").cast("long")  # copies and rest both follow from whole words, so the rest is below one copy
    copies = F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)).cast("long")
    plan = targets.withColumn("copies", copies)
    plan = plan.withColumn("rest", words - F.col("copies") * F.col("source_size"))
    found = plan.select(F.col("source").alias("s"), "rest", F.lit(0).cast("long").alias("edge"))
    for level in range(1, LEVELS + 1):
        bits = (LEVELS - level) * BUCKET_BITS
        inside = (F.col("source").eqNullSafe(F.col("s"))) & (F.shiftright("draw", bits + BUCKET_BITS) == F.col("edge"))
        buckets = sized.join(found, inside).groupBy("s", "rest", F.shiftright("draw", bits).alias("bucket")).agg(
            F.sum("size").alias("bucket_size"))
        before = F.sum("bucket_size").over(Window.partitionBy("s").orderBy("bucket")) - F.col("bucket_size")
        found = buckets.withColumn("before", before).where(
            (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("bucket_size") > F.col("rest"))).select(
            "s", (F.col("rest") - F.col("before")).alias("rest"), F.col("bucket").alias("edge"), "bucket_size")
        found = materialize(found, "mix-edges")
    return plan.drop("rest").join(found, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: the words the mix takes of a document, repeats counted."""
    once_more = F.when(F.col("draw") < F.col("edge"), F.col("size")).when(
        F.col("draw") == F.col("edge"), F.floor(F.col("rest") * F.col("size") / F.col("bucket_size"))).otherwise(0)
    plan = plan.withColumnRenamed("source", "s")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "taken", (F.col("copies") * F.col("size") + once_more).cast("long")).select(
        *sized.drop("draw").columns, "source_size", "target", "taken")


def mix_sources(docs: DataFrame, identity: str = "doc_id", share: float = SHARE, weights: tuple = WEIGHTS,
                most: int = MOST_COPIES) -> DataFrame:
    """Take from each source, as evenly as its documents allow, the words that its weight earns.

    ``docs`` needs ``identity``, ``source`` and ``text``; other columns are dropped. Returns identity,
    ``source``, ``size``, ``source_size``, ``target`` and ``taken``. A document is taken once or several
    times whole; one document per source is taken in part, so that the source meets its target to the
    word. Null and empty texts have size 0 and are taken 0 times; a null source is a source of its own;
    rows that repeat exactly are drawn together. An empty table gives an empty result.
    """
    sized = materialize(measure(docs.select(identity, "source", "text"), identity, "text").drop("text"), "mix-sizes")
    return take(sized, draw_plan(sized, source_targets(sized, share, weights, most)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a training mix of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")

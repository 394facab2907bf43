"""Prepares a text corpus for training: toxic texts, near copies, shared passages and benchmark leaks go, the rest is mixed.

Each stage takes (spark, docs, data folder) and returns a table that is written and read again as the
next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import remove_contaminated
from churnwise.llm.mixing import draw_plan, measure, source_targets, take
from churnwise.llm.passages import keyed_texts
from churnwise.llm.similar_texts import link_similar_texts
from churnwise.llm.toxicity import score_toxicity
from churnwise.llm.word_repeats import remove_repeated_words
from churnwise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models reject go; all labels teach the models."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxic = score_toxicity(docs, labels).where("predicted = 1").select(F.col("row.doc_id").alias("toxic")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("toxic"), "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 80 percent in five-word shingles, one row stays: that with the smallest id.

    Ids may repeat or be null: a null id comes last, the content decides between equal ids, and rows that
    repeat exactly stay once.
    """
    groups = link_similar_texts(docs, words=5, percent=80)
    alone = F.when(F.col("group").isNull(), F.col("row_key"))
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row_key")).alias("first")
    kept = groups.groupBy("group", alone.alias("alone")).agg(first).select("first.row_key")
    rows = keyed_texts(docs).dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi")
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 35 and more words that documents share are cut out; the documents stay."""
    cut = remove_repeated_words(docs)
    columns = {c: F.col(f"row.{c}") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark go."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a mix to target weights takes, each once, with ``taken``, the words it takes of them.

    A document enters the mix ``taken // size`` times whole, and once more with its first ``taken % size``
    words if that is above 0. Documents of which nothing is taken go.
    """
    measured = measure(docs, "doc_id", "text")
    sized = materialize(measured.select("source", "size", "draw"), "mix-sizes")
    return take(measured, draw_plan(sized, source_targets(sized))).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", keep_one_of_similar),
    ("shared passages", cut_shared_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

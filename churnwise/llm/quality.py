"""Scores the quality of texts by attention over their passages (multiple-instance learning).

Only whole texts are labelled, though often one passage decides. Every passage of ``PASSAGE_WORDS`` words is
encoded: shares of letter case, digits, spaces, punctuation marks and bytes beyond ASCII, lengths of
words, and how often words repeat in the passage and in the text. A small network then learns, from the
labels of texts alone, which passages count: gated attention weighs the encoded passages, and a logistic
unit scores their weighted mean. Long texts are encoded and weighted passage by passage, to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import chunks, word_bounds, word_units
from churnwise.llm.toxicity import held_out
from churnwise.session import materialize

PASSAGE_WORDS = 128
TRAINING_TEXTS = 4_000
TRAINING_PASSAGES = 100_000  # of all texts together
HIDDEN = 16
THRESHOLD = 0.3

# Kinds of bytes: lower case, upper case, digits, line breaks, other spaces, beyond ASCII, then each mark.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
BYTE_KIND = np.full(256, 5, np.int64)
BYTE_KIND[:128] = 4
for _i, _c in enumerate(_MARKS):
    BYTE_KIND[_c] = 6 + _i
BYTE_KIND[97:123], BYTE_KIND[65:91], BYTE_KIND[48:58], BYTE_KIND[10] = 0, 1, 2, 3
KINDS = 6 + len(_MARKS)
FEATURES = KINDS + 5


def encode(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of the first text of a chunk, a row of features per passage, and the offsets of each text's passages."""
    for first, data, offsets in chunks(column):
        starts, ends, at = word_bounds(data, offsets)
        sizes = np.diff(at)
        passages = np.maximum(-(-sizes // PASSAGE_WORDS), 1)  # a text without words is one empty passage
        own = np.concatenate([[0], np.cumsum(passages)])
        text = np.repeat(np.arange(len(sizes)), sizes)
        passage = own[text] + (np.arange(len(starts)) - at[text]) // PASSAGE_WORDS
        total = int(own[-1])

        per_byte = np.zeros(len(data) + 1, np.int64)  # a passage reaches to the start of the next one
        opening = np.flatnonzero(np.diff(passage, prepend=-1))
        opens = np.where((opening == at[text[opening]]), offsets[text[opening]], starts[opening]) if len(starts) else opening
        per_byte[opens] = np.diff(passage[opening], prepend=0) if len(starts) else 0
        of_byte = np.cumsum(per_byte[:-1])
        kinds = np.bincount(of_byte * KINDS + BYTE_KIND[data], minlength=total * KINDS).reshape(total, KINDS).astype(float)
        shares = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))

        words = np.maximum(np.bincount(passage, minlength=total), 1)
        long = np.minimum(ends - starts, 40).astype(float)
        mean = np.bincount(passage, long, total) / words
        spread = np.sqrt(np.maximum(np.bincount(passage, long**2, total) / words - mean**2, 0))
        units = word_units(data, starts, ends) >> np.uint64(24)
        different = np.unique((passage.astype(np.uint64) << np.uint64(40)) | units)
        fresh = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=total) / words
        once = np.unique((text.astype(np.uint64) << np.uint64(40)) | units)
        in_text = np.bincount((once >> np.uint64(40)).astype(np.int64), minlength=len(sizes)) / np.maximum(sizes, 1) ** 0.8
        yield first, np.column_stack([shares, mean / 10, spread / 10, fresh, np.repeat(in_text, passages),
                                      np.log1p(np.repeat(sizes, passages)) / 10]), own


def forward(model: dict, x: np.ndarray, own: np.ndarray) -> dict:
    """Scores of texts whose passages are rows ``own[i]`` to ``own[i + 1]`` of ``x``, with what training needs."""
    x = (x - model["mean"]) / model["scale"]
    seen, gate = np.tanh(x @ model["see"]), 1 / (1 + np.exp(-np.clip(x @ model["gate"], -30, 30)))
    raw = np.clip((seen * gate) @ model["weigh"], -30, 30)
    weight = np.exp(raw)
    text = np.repeat(np.arange(len(own) - 1), np.diff(own))
    weight /= np.bincount(text, weight)[text]
    pooled = np.add.reduceat(x * weight[:, None], own[:-1])
    hidden = np.tanh(pooled @ model["mix"] + model["shift"])
    score = 1 / (1 + np.exp(-np.clip(hidden @ model["out"] + model["bias"], -30, 30)))
    return {"x": x, "seen": seen, "gated": gate, "weight": weight, "text": text, "pooled": pooled, "hidden": hidden, "score": score}


def train(x: np.ndarray, own: np.ndarray, y: np.ndarray, steps: int = 300, seed: int = 7) -> dict:
    """Fit the attention network by Adam on all given texts at once."""
    rng = np.random.default_rng(seed)
    n = x.shape[1]
    model = {"see": rng.normal(0, n**-0.5, (n, HIDDEN)), "gate": rng.normal(0, n**-0.5, (n, HIDDEN)),
             "weigh": rng.normal(0, 0.1, HIDDEN), "mix": rng.normal(0, n**-0.5, (n, HIDDEN)), "shift": np.zeros(HIDDEN),
             "out": rng.normal(0, 0.1, HIDDEN), "bias": np.zeros(1)}
    fixed = {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 0.02}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for step in range(1, steps + 1):
        r = forward(model | fixed, x, own)
        wrong = (r["score"] - y) / len(y)
        grad = {"out": r["hidden"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        inner = np.outer(wrong, model["out"]) * (1 - r["hidden"] ** 2)
        grad |= {"mix": r["pooled"].T @ inner, "shift": inner.sum(axis=0)}
        to_pooled = (inner @ model["mix"].T)[r["text"]]
        along = (r["x"] * to_pooled).sum(axis=1)
        raw = r["weight"] * (along - np.bincount(r["text"], r["weight"] * along)[r["text"]])
        both = np.outer(raw, model["weigh"])
        grad |= {"weigh": (r["seen"] * r["gated"]).T @ raw, "see": r["x"].T @ (both * r["gated"] * (1 - r["seen"] ** 2)),
                 "gate": r["x"].T @ (both * r["seen"] * r["gated"] * (1 - r["gated"]))}
        for k, g in grad.items():
            g = g + 1e-4 * model[k]
            a, b = moments[k]
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            model[k] = model[k] - 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model | fixed


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of the labelled texts, as one value for each text."""
    for batch in batches:
        for first, x, own in encode(batch.column("text")):
            here = pa.array(range(first, first + len(own) - 1))
            passages = pa.array([x[a:b].astype(np.float32).tobytes() for a, b in zip(own, own[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("drawn").take(here), batch.column("label").take(here), pa.array(np.diff(own)), passages],
                ["drawn", "label", "size", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, identity: str = "doc_id") -> dict | float:
    """Train on every passage of at most ``TRAINING_TEXTS`` labelled texts, drawn by hash.

    Where long texts would bring more than ``TRAINING_PASSAGES``, fewer texts are read, each of them whole.
    Returns the network, or the share of good texts where the labels are not of both kinds.
    """
    drawn = labels.where(F.col("quality").isin(0, 1)).select(
        F.col(identity).alias("labelled"), F.col("quality").cast("int").alias("label"), F.xxhash64(identity).alias("drawn")
    ).orderBy("drawn", "label").limit(TRAINING_TEXTS)
    encoded = materialize(docs.select(identity, "text").join(F.broadcast(drawn), F.col(identity) == F.col("labelled")).select(
        "text", "label", "drawn").mapInArrow(_encoded, "drawn bigint, label int, size bigint, passages binary"), "encoded-texts")
    sizes = encoded.groupBy("drawn").agg(F.sum("size").alias("size")).toPandas().sort_values("drawn")
    within = sizes["drawn"][sizes["size"].cumsum() - sizes["size"] < TRAINING_PASSAGES]
    rows = encoded.where(F.col("drawn") <= int(within.max())).collect() if len(within) else []
    rows.sort(key=lambda r: (r["drawn"], r["label"], bytes(r["passages"])))
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        return float(y.mean()) if len(y) else 0.5
    x = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    return train(np.concatenate(x).astype(float), np.concatenate([[0], np.cumsum([len(p) for p in x])]), y)


def _score(model: dict | float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(batch.num_rows, model if isinstance(model, float) else 0.0)
            if isinstance(model, dict):
                for first, x, own in encode(batch.column("text")):
                    score[first: first + len(own) - 1] = forward(model, x, own)["score"]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """Probability that each text of ``docs`` is of good quality, learned from ``labels`` (identity, ``quality`` 0 or 1).

    Returns ``row`` (a struct of the columns of ``docs`` but ``text``), ``score`` and ``predicted`` (1 at
    ``threshold`` or more). Null, empty and wordless texts are scored as one empty passage. Labels other
    than 0 and 1 are ignored; without labels of both kinds every text gets the same score.
    """
    model = fit_quality(docs, labels, identity)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    scored = rows.mapInArrow(_score(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id", 5, 0))
    return score_quality(docs, labels).select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "score", "predicted")

"""Classifiers on held-out rows, vector search against brute force, and chat rendering as an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from churnwise.llm import nearest, quality
from churnwise.llm.chat import CONTROLS, conversation_digests, escape, format_conversations, read_message, render, unescape
from churnwise.llm.quality import document_quality, score_quality
from churnwise.llm.toxicity import document_toxicity, score_toxicity


def area_under_curve(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return (np.greater.outer(good, bad) + 0.5 * np.equal.outer(good, bad)).mean()


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.85)])
def test_held_out_texts_are_ranked_well(spark, sf001, job, label, least):
    scored = job(spark, sf001).toPandas()
    assert scored["score"].between(0, 1).all()
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).toPandas()
    held = scored[scored["held_out"]].merge(labels, on="doc_id")
    assert area_under_curve(held["score"].to_numpy(), held[label].to_numpy()) >= least


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_of_odd_texts_and_labels(spark, score, label):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (3, "!!! 12", 3.0), (4, "word " * 9000, 4.0), (4, "again", 5.0)],
                                 "doc_id long, text string, score double")
    for labels in ([], [(1, None), (2, 7)], [(4, 1)], [(4, 1), (3, 0), (9, 1)]):
        found = score(docs, spark.createDataFrame(labels, f"doc_id long, {label} int")).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in found)
    assert score(docs.limit(0), spark.createDataFrame([], f"doc_id long, {label} int")).count() == 0


def test_training_reads_every_passage_of_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda x, own, y: seen.append((len(x), len(y))) or 0.5)
    docs = spark.createDataFrame([(i, "word " * 128 * 60) for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    quality.fit_quality(docs, labels)
    monkeypatch.setattr(quality, "TRAINING_PASSAGES", 290)
    quality.fit_quality(docs, labels)
    assert seen == [(480, 8), (300, 5)]


def test_words_that_begin_alike_are_told_apart(spark):
    """The made-up words differ only after their first letters, in Latin and in Chinese script."""
    for toxic, ordinary in (("grumbleworth", "grumblebee"), ("中恶语", "中好话")):
        rows = [(i, f"some text {i} has {toxic if i % 2 else ordinary} in it") for i in range(400)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
        found = score_toxicity(docs, labels).where("row.doc_id >= 300").collect()
        assert len(found) == 100 and all(r.predicted == r.row.doc_id % 2 for r in found)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 40)
    monkeypatch.setattr(nearest, "BLOCK", 100)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 12)) + rng.normal(size=(9, 12))[np.arange(900) % 9] * 2
    vectors[300:520] = vectors[300]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [1.0]), (1100, []), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = nearest.nearest_vectors(table, every=20, most=10).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 900, 20))
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        assert np.allclose(rows["score"], scores[rows["vec_id"]]) and list(rows["rank"]) == list(range(1, 11))
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10]) & set(rows["vec_id"]))
    assert hits >= 0.9 * 10 * 45
    assert nearest.nearest_vectors(table.limit(0)).count() == 0


def test_thousands_of_lists_keep_recall(spark, monkeypatch):
    """Lengths differ, and the few longest vectors, most queries' best matches, are hardly in the sample."""
    monkeypatch.setattr(nearest, "LIST_SIZE", 4)
    monkeypatch.setattr(nearest, "SAMPLE", 4000)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(10_000, 24)) * rng.uniform(0.8, 1.2, (10_000, 1))
    vectors[rng.choice(10_000, 40, replace=False)] *= 2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, every=50, most=20).toPandas()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(200), np.arange(0, 10_000, 50)] = -np.inf
    true = {(50 * q, v) for q, row in enumerate(scores) for v in np.argsort(-row)[:20]}
    assert len(true & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(true)


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(4)
    parts = [*CONTROLS, "\\", "\n", "n", "<", "|", "/s>", "日"]
    for _ in range(2000):  # made-up texts full of control strings
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)
        assert read_message(render(text, text)[0]) == (text, text)


def test_events_fold_into_messages(spark):
    # Made-up events, out of order.
    events = [(1, 1, 5, "delta", "assistant", "fin"), (1, 1, 6, "delta", "assistant", "al"), (1, 1, 3, "delta", "assistant", "draft"),
              (1, 1, 4, "regenerate", None, None), (1, 0, 1, "delta", "user", "helo"), (1, 0, 2, "edit", "user", "hello"),
              (2, 0, 1, "delta", None, None), (2, 0, 2, "unknown", "user", "x")]
    log = spark.createDataFrame(events, "conversation long, message long, sequence long, kind string, role string, text string")
    formatted = format_conversations(log)
    rows = {(r.conversation, r.message): r for r in formatted.collect()}
    assert {k: read_message(r.formatted) for k, r in rows.items()} == {
        (1, 0): ("user", "hello"), (1, 1): ("assistant", "final"), (2, 0): ("", "")}
    answer = rows[1, 1]
    assert answer.formatted[answer.loss_start: answer.loss_end] == "final" and rows[1, 0].loss_start == rows[1, 0].loss_end
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()} == {1: (2, 5), 2: (1, 0)}
    assert format_conversations(log.limit(0)).count() == 0

"""The language model against counts and a mixture computed in plain Python, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.llm import language_model
from churnwise.llm.language_model import score_texts


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*words, ("end",)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    following = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    out = [(1000, None, 1), (1001, "", 2), (1002, " \n", 3), (1003, "new words", 4), (1003, "new words", 4), (None, "A b É", 5)]
    for i in range(900):
        word, text = rng.choice("abcdefghijklmnop"), []
        for _ in range(rng.randint(1, 60)):
            text.append(word.upper() if rng.random() < 0.1 else word)
            word = rng.choice(following[word]) if rng.random() < 0.9 else f"w{rng.randrange(200)}"[: rng.choice([1, 4])]
            word = word if word in following else rng.choice("abcdefghijklmnop")
        out.append((i, " ".join(text), i))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_from_counts(spark, monkeypatch, rows, order):
    """Small pieces, blocks and buckets: counts of one n-gram come from many tasks."""
    monkeypatch.setattr(language_model, "PIECE_BYTES", 700)
    monkeypatch.setattr(language_model, "BLOCK_BITS", 5)
    monkeypatch.setattr(language_model, "BUCKETS", 7)
    learned, used = {}, language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: learned.setdefault("weights", used(*a)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long").repartition(3)
    found = score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()
    assert len(found) == len(rows)

    counts = Counter()
    for doc_id, text, _ in rows:
        if doc_id is not None and doc_id % 3:
            units = [("start",), *tokens(text)]
            counts.update(tuple(units[i: i + k]) for k in range(1, order + 1) for i in range(len(units) - k + 1))
    words = {u[0]: c for u, c in counts.items() if len(u) == 1 and u[0] != ("start",)}
    total = sum(words.values())
    expected = []
    for doc_id, text, clash in rows:
        units, score = [("start",), *tokens(text)], 0.0
        for i in range(1, len(units)):
            parts, kind = [1 / (len(words) + 1), words.get(units[i], 0) / total], 0
            for k in range(1, order):
                context = counts[tuple(units[max(i - k, 0): i])] if i >= k else 0
                parts.append(counts[tuple(units[i - k: i + 1])] / context if context else 0)
                kind = 64 * k + context.bit_length() if context else kind
            weights = learned["weights"].get(kind, learned["weights"][kind // 64 * 64])
            score += math.log10(sum(w * p for w, p in zip(weights, parts)))
        base = sum(math.log10((words.get(u, 0) + 1) / (total + len(words) + 1)) for u in units[1:])
        expected.append((str(doc_id), clash, len(units) - 1, sum(u in words for u in units[1:]), total, base, score))
    got = [(str(r.row.doc_id), r.row.score, *r[1:]) for r in found]
    for a, b in zip(sorted(got), sorted(expected)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_contexts_help_on_held_out_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    perplexity = {}
    for order in (1, 2):
        held = [r for r in score_texts(docs, F.col("doc_id") % 3 != 0, order).collect() if r.row.doc_id is not None and r.row.doc_id % 3 == 0]
        perplexity[order] = 10 ** (-sum(r.score for r in held) / sum(r.n_tokens for r in held))
    assert perplexity[2] < 0.6 * perplexity[1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for r in score_texts(docs, F.lit(False)).collect():
        assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) and r.score == pytest.approx(0)
    assert score_texts(docs.limit(0)).count() == 0

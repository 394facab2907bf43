"""The dataset manifest against a tree built in plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from churnwise.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves, run):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i: i + run]) for i in range(0, len(levels[-1]), run)])
    return levels


def beside(levels, i, run):
    for level in levels[:-1]:
        first = i // run * run
        yield "".join(level[first: i] + level[i + 1: first + run])
        i //= run


@pytest.mark.parametrize("size", [1, 2, 16, 17, 255, 257, 4096])
def test_positions_follow_from_subtree_sizes(size):
    levels = min(merkle.height(size), merkle.LEVELS)
    nodes = levels_of([digest(str(i)) for i in range(size)], merkle.RUN)
    log = merkle.write_log([n.encode() for n in nodes[0]], levels).decode()
    for level in range(levels + 1):
        for i, node in enumerate(nodes[level]):
            at = merkle.HEX * merkle.position(level, i, size, levels)
            assert log[at: at + merkle.HEX] == node
    assert len(log) == merkle.HEX * sum(map(len, nodes))


@pytest.mark.parametrize("run, levels, sources", [(16, 3, 3), (2, 2, 9), (3, 1, 1)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, run, levels, sources):
    """Small blocks: the trees need several tiers. Names clash with those of the manifest's own columns."""
    for name, value in (("RUN", run), ("LEVELS", levels), ("BLOCK", run**levels)):
        monkeypatch.setattr(merkle, name, value)
    rng = random.Random(run)
    names = [None, "", "é", *"abcdefgh"][:sources]
    rows = [(i, rng.choice(names[: 1 + i % sources]), rng.choice([None, "", "Text", "x:1"]), i) for i in rng.sample(range(500), 150)]
    rows += [(None, names[0], "no id", 1), (None, names[0], None, 2), (600, names[-1], "twice", 3), (600, names[-1], "twice", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf long").repartition(5)
    fields = [F.col("doc_id"), F.col("text")]
    claimed = merkle.row_digest(fields[0], F.when(F.col("leaf") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.prove(merkle.build_manifest(docs, merkle.row_digest(*fields), claimed, carry=("source", "leaf"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r: digest(field(r[0]), field(r[2])) for r in rows}
    held = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf[r])) for s in {r[1] for r in rows}}
    ordered = sorted(held, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf[r] for r in held[s]], run) for s in ordered}
    top = levels_of([trees[s][-1][0] for s in ordered], run)
    expected = []
    for k, s in enumerate(ordered):
        for i, r in enumerate(held[s]):
            siblings = [*beside(trees[s], i, run), *beside(top, k, run)]
            changed = r[3] % 7 == 0 and r[2] == "Text"
            expected.append((r[0], s, r[3], leaf[r], trees[s][-1][0], top[-1][0], siblings, not changed))
    key = lambda t: (str(t[0]), str(t[1]), t[2], t[3], t[6])
    got = [(r.row.doc_id, r.row.source, r.row.leaf, r.leaf, r.subroot, r.root, r.siblings, r.verified) for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    manifest = merkle.build_manifest(docs, merkle.row_digest(F.col("doc_id")))
    assert manifest.root is None and merkle.prove(manifest).count() == 0

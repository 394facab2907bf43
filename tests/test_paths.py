"""Moves and paths through categories, and audiences of pages, against brute force on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from churnwise.operators.audience import page_audience_overlap, page_month_summaries
from churnwise.operators.events import clean_events
from churnwise.operators.model import area_under_curve
from churnwise.operators.paths import category_steps, category_transitions, frequent_category_paths
from tests import rows

PAGES = {"P1": "home", "P2": "home ", "P3": "shop", "P4": None, "P5": "home"}


@pytest.fixture(scope="module")
def sessions():
    rng = random.Random(9)
    return {(m, f"s{i}"): [rng.choice(["P1", "P2", "P3", "P4", "P5", "p1", "P1"]) for _ in range(rng.randint(1, 7))] for m in range(1, 9) for i in range(9)}


@pytest.fixture(scope="module")
def steps(spark, sessions):
    views = [(m, f"2020-01-05 10:00:{k:02d}", page, 1, s) for (m, s), pages in sessions.items() for k, page in enumerate(pages)]
    codes = rows.page_codes(spark, [(p, c, None) for p, c in PAGES.items()])
    return category_steps(clean_events(rows.app_log(spark, views + views[::3])), codes)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.sql("select id party_id, date'2020-01-01' month, cast(id % 2 as int) class from range(1, 8)")


def walked(sessions):
    """Class and categories of each labelled session, successive equal ones once."""
    for (member, _), pages in sessions.items():
        if member < 8:
            yield member % 2, [c for c, _ in itertools.groupby(PAGES[p] for p in pages if PAGES.get(p))]


def test_moves_between_categories(steps, labels, sessions):
    moves = Counter((c, a, b) for c, path in walked(sessions) for a, b in zip(path, path[1:]))
    out = Counter()
    for (c, a, _), n in moves.items():
        out[c, a] += n
    found = {tuple(r)[:4]: r.share for r in category_transitions(steps, labels).collect()}
    assert found == {(*k, n): pytest.approx(100 * n / out[k[:2]]) for k, n in moves.items()}


def test_frequent_paths_are_all_found(steps, labels, sessions):
    held, total = Counter(), Counter()
    for c, path in walked(sessions):
        total[c] += bool(path)
        held.update({(c, p) for k in range(2, len(path) + 1) for p in itertools.combinations(path, k)})
    found = {(r["class"], tuple(r.path), r.sessions): r.share for r in frequent_category_paths(steps, labels, 10.0, 3).collect()}
    assert found == {(c, p, n): pytest.approx(100 * n / total[c]) for (c, p), n in held.items() if n >= 3 and 10 * n >= total[c]}
    assert any(len(p) > 2 for _, p, _ in found)
    assert frequent_category_paths(steps.limit(0), labels).count() == 0


def test_audiences_are_estimated_from_monthly_summaries(spark):
    rng = random.Random(3)
    seen = {(p, m): {rng.randrange(60_000) for _ in range(n)} for p, n in (("A", 30_000), ("B", 9_000), ("C", 50)) for m in (1, 2, 3)}
    views = spark.createDataFrame([(v, f"2020-0{m}-01", p) for (p, m), who in seen.items() for v in who] + [(1, "2020-01-01", "unknown")],
                                  "party_id long, month string, page_cd string").selectExpr("party_id", "cast(month as date) month", "page_cd")
    summaries = page_month_summaries(views, rows.page_codes(spark, [(p, None, None) for p in "ABCD"]))
    found = page_audience_overlap(summaries, "2020-01", "2020-02").collect()
    assert [(r.page_a, r.page_b) for r in sorted(found)] == [("A", "B"), ("A", "C"), ("B", "C")]
    for r in found:
        a, b = (seen[p, 1] | seen[p, 2] for p in (r.page_a, r.page_b))
        assert r.members_a == pytest.approx(len(a), rel=0.05) and r.members_b == pytest.approx(len(b), rel=0.05)
        assert abs(r.shared - len(a & b)) <= 0.05 * len(a | b)


def test_area_under_curve_counts_all_pairs(spark):
    rng = random.Random(2)
    scores = [(f, rng.randrange(2), rng.choice([0.0, 0.5, 1.0, rng.random(), 0.5 + rng.random() / 5000])) for f in (1, 2) for _ in range(300)] + [(3, 1, 0.5)]
    table = spark.createDataFrame(scores, "fold int, class int, churn_probability double")
    for r in area_under_curve(table, ["fold"]).collect():
        churned, stayed = (np.array([s for f, c, s in scores if f == r.fold and c == k]) for k in (1, 0))
        assert (r.members, r.churned) == (len(churned) + len(stayed), len(churned))
        if r.fold == 3:
            assert r.auc is None
        else:
            right = np.greater.outer(churned, stayed) + 0.5 * np.equal.outer(churned, stayed)
            assert r.auc == pytest.approx(right.mean())

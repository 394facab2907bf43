"""Repairs of conversations against a search over all edits, on conversations made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from churnwise.llm.repair import apply_repairs, find_repairs, repaired_digests

SCHEMA = "conversation long, turn int, role string, text string, cost string"
GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Cost, audit and lines of the cheapest repair, by trying edits in order of cost and audit."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, done, letters, lines = heapq.heappop(waiting)
        if done == len(rows) and GOOD.fullmatch(letters):
            return cost, audit, list(lines)
        key = (done, letters[-2:] if len(letters) > 1 else letters)
        if (key, letters[:1] == "s") in seen or len(letters) > 2 * len(rows) + 2:
            continue
        seen.add((key, letters[:1] == "s"))
        for letter, role in (("u", "user"), ("a", "assistant")):
            if re.fullmatch(r"s?(ua)*u?", letters + letter):
                heapq.heappush(waiting, (cost + 5, audit + "I", done, letters + letter, (*lines, f"{role}:")))
                if done < len(rows) and rows[done][2] not in ("blank", "duplicate"):
                    more = 5 * (rows[done][2] == "truncated")
                    heapq.heappush(waiting, (cost + more + 1, audit + "R", done + 1, letters + letter, (*lines, f"{role}:{rows[done][1]}")))
        if done < len(rows):
            role, text, fault = rows[done]
            heapq.heappush(waiting, (cost + 2, audit + "D", done + 1, letters, lines))
            if fault not in ("blank", "duplicate") and role and re.fullmatch(r"s?(ua)*u?", letters + role[0]):
                heapq.heappush(waiting, (cost + 5 * (fault == "truncated"), audit + "K", done + 1, letters + role[0], (*lines, f"{role}:{text}")))


def faulty(turns):
    seen = set()
    for role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        yield role, text, fault


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "other", ""], ["Hi.", "Yes!", "So?", "cut", " ", "Long. \n", "é…", "Z. 1"]
    out = []
    for c in range(300):
        for t in range(rng.randint(1, 7)):
            role = rng.choice(roles) if rng.random() < 0.4 else ("user", "assistant")[t % 2]
            out.append((c, t + (t > 3), role, rng.choice(texts) if rng.random() < 0.5 else f"Text {t}.", "clash"))
    return out


def test_repairs_are_the_cheapest(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    repairs = find_repairs(table)
    found = {r.conversation: r for r in repairs.collect()}
    lines = {}
    for r in apply_repairs(table, repairs).collect():
        lines.setdefault(r.conversation, []).append(f"{r.role}:{r.text}")
    for c in range(300):
        turns = list(faulty([r[2:4] for r in rows if r[0] == c]))
        cost, audit, repaired = cheapest(turns)
        assert (found[c].cost, found[c].audit, lines.get(c, [])) == (cost, audit, repaired), turns
        for fault in ("blank", "duplicate", "truncated"):
            assert found[c][fault] == sum(t[2] == fault for t in turns)
        assert found[c].gaps == (len(turns) > 4)
        assert found[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_odd_conversations(spark):
    long = [(9, t, ("user", "assistant")[t % 2], f"Turn {t}." if t != 5000 else "cut", None) for t in range(20_000)]
    rows = [(1, None, None, None, None), (2, 3, "user", "Same.", None), (2, 3, "user", "Same.", None), (2, None, "assistant", "First.", None), *long]
    table = spark.createDataFrame(rows, SCHEMA)
    repairs = find_repairs(table)
    found = {r.conversation: r for r in repairs.collect()}
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].blank) == (2, "D", 0, 1)
    assert (found[2].audit, found[2].duplicate, found[2].gaps) == ("RRD", 1, 0)
    # The row that is cut off goes with its neighbour, for less than it would cost to keep it.
    assert (found[9].cost, len(found[9].audit), found[9].audit.count("D")) == (4, 20_000, 2)
    digests = {r.conversation for r in repaired_digests(apply_repairs(table, repairs)).collect()}
    assert digests == {2, 9}
    assert find_repairs(table.limit(0)).count() == apply_repairs(table.limit(0), find_repairs(table.limit(0))).count() == 0

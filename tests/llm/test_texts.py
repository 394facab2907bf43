"""Text operations against brute force on small rows that the tests make up, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from churnwise.llm import passages, similar_texts
from churnwise.llm.byte_repeats import remove_repeated_bytes
from churnwise.llm.byte_repeats import repeated_windows as byte_windows
from churnwise.llm.decontamination import find_passages, remove_contaminated
from churnwise.llm.fm_index import repeated_windows as word_windows
from churnwise.llm.mixing import mix_sources
from churnwise.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, source string, size long, row_key string"


@pytest.fixture(scope="module")
def rows():
    """Texts with shared passages, copies, a null, an empty one, one long word and one repeated row."""
    rng = random.Random(1)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(5)]
    out = []
    for i in range(90):
        words = [rng.choice(["x", "y", "é", " \tq", "日本", *"abcdefgh"]) for _ in range(rng.randint(0, 50))]
        if i % 3 == 0:
            words.insert(len(words) // 2, rng.choice(passages)[: rng.randint(0, 60)])
        out.append((i, " ".join(words)))
    out += [(200, None), (201, ""), (202, "a " * 80), (203, out[3][1]), (204, "b" * 70), out[1]]
    return [(i, t, rng.choice(["s", "t", "", None]), 1, "clash") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(texts, length):
    uses = Counter(bytes(t[i: i + length]) if isinstance(t, bytes) else tuple(t[i: i + length])
                   for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        marks = [False] * len(t)
        for i in range(len(t) - length + 1):
            if uses[bytes(t[i: i + length]) if isinstance(t, bytes) else tuple(t[i: i + length])] > 1:
                marks[i: i + length] = [True] * length
        yield marks


@pytest.mark.parametrize("length", [4, 11])
def test_repeated_words_go(docs, rows, length):
    texts = [(r[1] or "").encode().split() for r in rows]
    expected = Counter()
    for r, t, marks in zip(rows, texts, covered(texts, length)):
        kept = b" ".join(w for w, m in zip(t, marks) if not m)
        expected[r[0], len(t), sum(marks), kept.decode() if any(marks) else r[1]] += 1
    found = remove_repeated_words(docs, length).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("length", [12, 33])
def test_repeated_bytes_go(docs, rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    expected = Counter()
    for r, t, marks in zip(rows, texts, covered(texts, length)):
        kept = bytes(c for c, m in zip(t, marks) if not m)
        runs = sum(m and not before for before, m in zip([False, *marks], marks))
        expected[r[0], len(t), sum(marks), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = remove_repeated_bytes(docs, length).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("unit, length, phrase", [("word", 10, 2), ("word", 10, 7), ("word", 10, 9), ("byte", 40, 30)])
def test_common_phrases_fill_no_shard(spark, monkeypatch, unit, length, phrase):
    """A phrase that all texts hold amid different words is found where more repeats, in shards of bounded size."""
    monkeypatch.setattr(passages, "SHARD_UNITS", 1500)
    search = word_windows if unit == "word" else byte_windows

    def index(texts, asked, length):
        assert sum(map(len, texts)) <= 2 * 1500
        return search(texts, asked, length)

    rng = random.Random(8)
    common = [f"p{i}" for i in range(phrase)] if unit == "word" else ["p" * phrase]
    rows = []
    for i in range(400):
        before, after = ([f"{rng.randrange(10**6)}" for _ in range(12)] for _ in "ab")
        if i % 40 == 1:
            after = rows[-1][1].split()[12 + len(common):]  # with the phrase, a longer passage of the text before
        rows.append((i, " ".join(before + common + after)))
    texts = passages.keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    ranges = passages.repeated_passages(texts, unit, length, index)
    found = {}
    for r in ranges.join(texts.select("row_key", "row.doc_id").distinct(), "row_key").collect():
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    units = [t.split() if unit == "word" else t.encode() for _, t in rows]
    assert found == {i: {k for k, m in enumerate(marks) if m} for i, marks in enumerate(covered(units, length)) if any(marks)}


def groups(rows, words, percent):
    """Smallest id of each text's group, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i: i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    return {(r[0], len(s), min(rows[k][0] for k in g)) for r, s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("words, percent, block", [(1, 90, 1000), (2, 80, 7)])
def test_similar_texts_are_linked(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(similar_texts, "BLOCK", block)  # small blocks: groups are compared in several tasks
    rng = random.Random(3)
    base = [[rng.choice("abcdefghijkl") + rng.choice("ABCDEFGHIJKLMNOP") for _ in range(rng.randint(1, 60))] for _ in range(25)]
    rows = [(900, None), (901, ""), (902, " \n ")]
    for i in range(350):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = f"x{rng.randint(0, 9)}"
        rows.append((i, " ".join(text)))
    found = similar_texts.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=words, percent=percent)
    assert {tuple(r) for r in found.select("row.doc_id", "n_shingles", "component_id").collect()} == groups(rows, words, percent)


def test_shared_passages_do_not_hide_or_make_links(spark):
    """Texts of all sizes share one passage; some have a partner that is only just similar, others none."""
    rng = random.Random(5)
    passage, rows = [f"p{i}" for i in range(40)], []
    for i in range(0, 400, 2):
        own = [f"w{i}x{k}" for k in range(rng.randint(8, 400))]
        swapped = (len(own) + len(passage)) // 9 + (i % 4 == 0)  # one word more is too many
        rows.append((i, " ".join(own + passage)))
        rows.append((i + 1, " ".join([f"v{i}x{k}" for k in range(swapped)] + own[swapped:] + passage)))
    found = similar_texts.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    assert {tuple(r) for r in found.select("row.doc_id", "n_shingles", "component_id").collect()} == groups(rows, 1, 80)


def test_one_copy_survives_whatever_its_id(spark):
    """Copies with repeated or null ids leave one text, which the cut of shared passages then finds only once."""
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(1, text["a"], "s"), (1, text["a"], "s"), (None, text["b"], "s"), (None, text["b"], "s"), (None, text["c"], "s"),
            (7, text["c"], "s"), (8, text["c"], "s"), (5, text["d"], "s"), (5, text["d"], "t"), (5, text["e"], "s"), (None, None, "s"), (9, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    cut = corpus_pipeline.cut_shared_passages(spark, kept, "")
    assert kept.columns == cut.columns == docs.columns
    for found in (kept, cut):
        assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
            [(1, text["a"]), (None, text["b"]), (7, text["c"]), (5, text["d"]), (5, text["e"]), (None, None), (9, "")])


def test_mix_meets_targets(docs, rows):
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), stated=("source_size", "first"),
                                                          target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["stated"]).all() and (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * found["size"].sum())
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 2  # a repeated row shares its draw


@pytest.mark.parametrize("share, words", [(0.996, 100), (1.996, 200), (0.994, 99), (1.004, 100)])
def test_targets_just_below_whole_copies_are_met(spark, share, words):
    docs = spark.createDataFrame([(i, "a b c d e", "s") for i in range(20)], "doc_id long, text string, source string")
    assert sum(r.taken for r in mix_sources(docs, share=share).collect()) == words


def test_mixed_corpus_holds_only_what_is_taken(spark):
    rows = [(i, "a b c d", "stu"[i % 3]) for i in range(90)] + [(100, "", "s"), (101, None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id for r in mix_sources(docs).collect() if r.taken}
    found = corpus_pipeline.mix(spark, docs, "").collect()
    assert len(taken) < 90 and {r.doc_id for r in found} == taken and len(found) == len(taken)


def test_benchmark_passages_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    passages = [[word() for _ in range(n)] for n in (12, 25, 40)]
    rows, leaks = [(90, None), (91, ""), (92, " ".join(passages[1][:9]))], set()
    for i in range(30):
        text = [word() for _ in range(60)]
        if i % 2:
            item = i % 3
            copy = [word() if k % 6 == 5 else w.upper() + "," for k, w in enumerate(passages[item])]
            text[20:20] = copy
            leaks.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)] + [(7, None), (8, ""), (9, "a b")],
                                      "item_id long, text string")
    for block_chars in (10**6, 150):
        found = find_passages(docs, benchmark, block_chars).select("row.doc_id", "item_id").distinct()
        assert {tuple(r) for r in found.collect()} == leaks
    kept = {r[0] for r in remove_contaminated(docs, benchmark).select("doc_id").collect()}
    assert kept == {r[0] for r in rows} - {d for d, _ in leaks}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(docs).count() == remove_repeated_bytes(docs).count() == 0
    assert similar_texts.link_similar_texts(docs).count() == mix_sources(docs).count() == 0
    assert find_passages(docs, docs.selectExpr("doc_id as item_id", "text")).count() == 0

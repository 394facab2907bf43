"""Finds texts that contain benchmark passages, also with some words replaced.

Spaced seeds look at words through fixed masks: a mask hashes a few of the next words and ignores
those at its gaps, so a replaced word hides from at least one mask. Seeds of all benchmark words are
joined with seeds of all text words. Each hit lines a passage up with a text, and the words around it
are compared one by one: a benchmark passage is found where enough of a long enough stretch agrees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import LOWER, chunks, mix, word_bounds, word_units

MASKS = ("1111", "110101", "1010011", "1001011")
STRETCH = 20
AGREEMENT = 0.8
BLOCK_CHARS = 20_000_000
FILTER_BITS = 24
# Words are runs of letters, digits and bytes beyond ASCII.
NOT_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that ``mask`` looks at, from every start."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), sum(ord(c) << i for i, c in enumerate(mask)), np.uint64)
    for i, c in enumerate(mask):
        if c == "1" and n > 0:
            total += words[i: i + n] * np.uint64((2 * i + 1) * 0x2545F4914F6CDD1D % 2**64)
    return mix(total)


def normal_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in chunks(column):
        data = LOWER[data]
        starts, ends, at = word_bounds(data, offsets, NOT_WORD)
        yield first, word_units(data, starts, ends), at


class PassageIndex:
    """Seeds of some passages, and their words to compare."""

    def __init__(self, ids: list, texts: list):
        parts, sizes = [], []
        for _, words, at in normal_words(pa.array(texts, pa.string())):
            parts.append(words)
            sizes.extend(np.diff(at))
        self.ids, self.words = ids, np.concatenate(parts)
        self.at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        passage = np.repeat(np.arange(len(sizes)), sizes)
        found, where = [], []
        for mask in MASKS:
            hashes = seeds(self.words, mask)
            start = np.arange(len(hashes))
            inside = passage[start] == passage[start + len(mask) - 1] if len(start) else start.astype(bool)
            found.append(hashes[inside])
            where.append(start[inside])
        # Passages shorter than a mask have no seed; texts are searched for longer ones only.
        seed, at = np.concatenate(found), np.concatenate(where)
        order = np.argsort(seed, kind="stable")
        self.seeds, self.starts = seed[order], at[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds & np.uint64((1 << FILTER_BITS) - 1)] = True

    def search(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, first word in the text, words compared, words that agree) of the best stretches found."""
        lines = []
        for mask in MASKS:
            hashes = seeds(words, mask)
            place = np.flatnonzero(self.filter[hashes & np.uint64((1 << FILTER_BITS) - 1)])
            low, high = np.searchsorted(self.seeds, hashes[place]), np.searchsorted(self.seeds, hashes[place], "right")
            times = high - low
            own = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            start, place = self.starts[own], np.repeat(place, times)
            text = np.searchsorted(at, place, "right") - 1
            passage = np.searchsorted(self.at, start, "right") - 1
            lines.append(np.column_stack([text, passage, place - start]))
        for text, passage, shift in np.unique(np.concatenate(lines), axis=0):
            low = max(self.at[passage], at[text] - shift)
            high = min(self.at[passage + 1], at[text + 1] - shift)
            same = np.cumsum(np.concatenate([[0], self.words[low:high] == words[low + shift: high + shift]]))
            size = min(STRETCH, int(self.at[passage + 1] - self.at[passage]))
            if high - low >= size:
                agree = same[size:] - same[:-size]
                best = int(agree.argmax())
                if agree[best] >= AGREEMENT * size:
                    yield int(text), int(passage), int(low + best + shift - at[text]), size, int(agree[best])


def _search(index: PassageIndex) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, at in normal_words(batch.column("text")):
                found = list(index.search(words, at))
                if found:
                    text, passage, start, size, agree = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").take(pa.array(np.array(text) + first)), pa.array([index.ids[p] for p in passage], pa.int64()),
                         pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(agree, pa.int64())],
                        ["row", "item_id", "start", "compared", "agreeing"])

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every place in ``docs`` where a passage of ``benchmark`` (``item_id``, ``text``) stands.

    A passage is found where, in a stretch of ``STRETCH`` words of it (or all of it, if shorter), at least
    ``AGREEMENT`` of the words agree in place; case and marks don't count. Returns ``row`` (a struct of
    the columns of ``docs`` but ``text``), ``item_id``, ``start`` (word in the text), ``compared`` and
    ``agreeing``, one row per alignment. The benchmark goes to the executors in blocks of at most about
    ``block_chars`` characters, each searched in all texts, so it may be of any size. Null and empty texts
    and passages of under four words match nothing; repeated rows are reported each.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, item_id bigint, start bigint, compared bigint, agreeing bigint"
    passages = benchmark.where(F.length("text") > 0).select("item_id", "text")
    size = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    found = []
    for block in range(blocks):
        items = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if items:
            index = PassageIndex([i["item_id"] for i in items], [i["text"] for i in items])
            found.append(rows.mapInArrow(_search(index), schema))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, identity: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that contain a benchmark passage; rows without identity stay."""
    hit = find_passages(docs.select(identity, "text"), benchmark).select(F.col(f"row.{identity}").alias("hit")).distinct()
    return docs.join(hit, F.col(identity) == F.col("hit"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the place and how well it agrees."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(docs, benchmark).select("row.doc_id", "item_id", "start", "compared", "agreeing")

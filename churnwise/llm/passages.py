"""Finds windows of consecutive units (words or bytes) that start at more than one place of a corpus.

Comparing every window with every other would move the whole text many times over. Instead:

1. Each window is filed under its *anchor*, the run of units inside it whose fingerprint is smallest.
   Equal windows have equal anchors at equal distances, wherever they stand. Neighbouring windows
   mostly share an anchor and form one *span*.
2. Spans whose anchor occurs once in the corpus hold no repeated window and are dropped.
3. Equal spans are counted with map-side combining, so thousands of copies of a document shrink to
   one span each. All windows of a span that occurs twice are repeated.
4. A window that two different spans share also gives them a longer run in common, at the same distance
   from the anchor. Each span carries the fingerprints of the few runs that can be that one, its *marks*.
   Spans that share no mark with another are dropped before any text moves.
5. The others go to one shard for each anchor, where an index of their text (an FM-index or a suffix
   array, given by the caller) finds the windows that they share in part.
6. Where a phrase stands amid very much different text, its anchor has more spans than a shard should
   hold. Their windows are filed again, under anchors twice as long, until no shard is too large.
   Anchors end up as long as the window, and then equal anchors are equal windows.

Every window start belongs to one span, and equal windows meet in one shard, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import BYTE_UNITS, CHUNK_BYTES, Names, chunks, sliding_min, word_chunks
from churnwise.session import materialize

ROW_KEY = "struct<a:bigint,b:int>"
SHARD_UNITS = 1_000_000
MARKS = 4
_POSITION_BITS = np.uint64(30)
_POSITION = np.uint64((1 << 30) - 1)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``text``, a struct ``row`` of the other columns, and ``row_key``, which identifies a row by its content.

    Rows that repeat exactly share a key, and so share their result.
    """
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    return texts.withColumn("row_key", F.struct(F.xxhash64("text", "row").alias("a"), F.hash("text", "row").alias("b")))


def unit_chunks(column: pa.Array, unit: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as 64-bit words, or as plain bytes that are widened block by block; binary columns hold such units already."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        kind = np.dtype(np.uint64 if unit == "word" else np.uint8)
        return ((first, data.view(kind), offsets // kind.itemsize) for first, data, offsets in chunks(column))
    return word_chunks(column) if unit == "word" else chunks(column)


def widen(units: np.ndarray) -> np.ndarray:
    return units if units.dtype == np.uint64 else BYTE_UNITS[units]


def marks_of(names: Names, at: np.ndarray, low: np.ndarray, end: np.ndarray, length: int, core: int) -> pa.Array:
    """For each span, short names of the runs that a window shared with another span must contain, null outside the span.

    A window that starts ``a`` units before its anchor contains the run from ``i * step`` units before the
    anchor, ``length - step`` units long, where ``i`` is ``a // step``. A chance match costs work, not correctness.
    """
    step = max(1, -(-(length - core) // MARKS))
    marks = np.zeros((len(at), MARKS), np.int32)
    outside = np.ones((len(at), MARKS), bool)
    for i in range(MARKS):
        start = at - i * step
        inside = (start >= low) & (start + length - step <= end)
        outside[:, i] = ~inside
        marks[inside, i] = names.of(start[inside], start[inside] + length - step).astype(np.uint32).view(np.int32)
    return pa.FixedSizeListArray.from_arrays(pa.array(marks.ravel(), mask=outside.ravel()), MARKS).cast(pa.list_(pa.int32()))


def spans_of(units: np.ndarray, offsets: np.ndarray, length: int, core: int) -> Iterator[tuple]:
    """(text, first window start in it, number of windows, anchor name, span name, marks) of all spans of some texts."""
    for base in range(0, len(units) - length + 1, CHUNK_BYTES // 2):
        block = widen(units[base: base + CHUNK_BYTES // 2 + length - 1])
        windows = len(block) - length + 1
        names = Names(block)
        cores = names.all_of(core)
        ranked = (cores >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(cores), dtype=np.uint64)
        anchor = (sliding_min(ranked, length - core + 1) & _POSITION).astype(np.int64)
        cuts = offsets[(offsets > base) & (offsets < base + len(block))] - base
        across = np.zeros(windows + 1, np.int64)  # windows that would run over the end of a text
        np.add.at(across, np.maximum(cuts - length + 1, 0), 1)
        np.add.at(across, np.minimum(cuts, windows), -1)
        inside = np.cumsum(across[:-1]) == 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        low = np.flatnonzero(new)
        if not len(low):
            continue
        stop = np.zeros(windows, bool)
        stop[:-1] = inside[:-1] & (~inside[1:] | (anchor[1:] != anchor[:-1]))
        stop[-1] = inside[-1]
        high = np.flatnonzero(stop)
        at = anchor[low]
        count = high - low + 1
        name = names.of(low, high + length) ^ (at - low).astype(np.uint64) ^ (count.astype(np.uint64) << np.uint64(32))
        text = np.searchsorted(offsets, low + base, "right") - 1
        yield text, low + base - offsets[text], count, cores[at], name, marks_of(names, at, low, high + length, length, core)


def _emit_spans(unit: str, length: int, core: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, units, offsets in unit_chunks(batch.column("text"), unit):
                for text, low, count, anchor, name, marks in spans_of(units, offsets, length, core):
                    yield pa.RecordBatch.from_arrays([
                        batch.column("row_key").take(pa.array(text + first)), pa.array(low), pa.array(count, pa.int32()),
                        pa.array(anchor.view(np.int64)), pa.array(name.view(np.int64)), marks],
                        ["row_key", "low", "count", "anchor", "span", "marks"])

    return run


def _cut_segments(unit: str, length: int) -> Callable:
    """The text of the listed spans, as units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted").to_pylist()
            for first, units, offsets in unit_chunks(batch.column("text"), unit):
                rows, cut = [], []
                for i in range(len(offsets) - 1):
                    for w in wanted[first + i]:
                        start = offsets[i] + w["low"]
                        rows.append((first + i, w["anchor"], w["copies"], w["low"]))
                        cut.append(units[start: start + w["count"] + length - 1].tobytes())
                if rows:
                    text, anchor, copies, low = map(np.array, zip(*rows))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor), pa.array(copies), batch.column("row_key").take(pa.array(text)), pa.array(low),
                        pa.array(cut, pa.binary())], ["anchor", "copies", "row_key", "low", "units"])

    return run


def _search_shards(index: Callable, unit: str, length: int, most: int) -> Callable:
    """Run ``index`` over groups of whole anchors, about ``most`` units at a time."""
    kind = np.uint64 if unit == "word" else np.uint8

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(r["units"].as_py(), kind) for r in rows]
        asked = np.array([r["copies"].as_py() == 1 for r in rows])
        repeated = index(texts, asked, length)  # for each text: which of its windows occur twice or more
        keys, start, end = [], [], []
        for row, hit in zip(rows, repeated):
            if hit is not None and hit.any():
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                for a, b in zip(edge[::2], edge[1::2]):
                    keys.append(row["row_key"].as_py())
                    start.append(row["low"].as_py() + int(a))
                    end.append(row["low"].as_py() + int(b) - 1 + length)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.struct([("a", pa.int64()), ("b", pa.int32())])), pa.array(start, pa.int64()),
             pa.array(end, pa.int64())], ["row_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                row = {name: column[i] for name, column in columns.items()}
                if size >= most and row["anchor"].as_py() != anchor:
                    yield answer(held)
                    held, size = [], 0
                anchor = row["anchor"].as_py()
                held.append(row)
                size += len(row["units"].as_buffer()) // np.dtype(kind).itemsize
        if held:
            yield answer(held)

    return run


def _alike(different: DataFrame) -> DataFrame:
    """The spans that share a mark with another span of their anchor; no other span can share a window."""
    marked = different.select("anchor", "span", F.posexplode("one.marks").alias("place", "mark")).where("mark IS NOT NULL").select(
        F.xxhash64("anchor", "place", "mark").alias("mark"), "anchor", "span")
    common = marked.groupBy("mark").agg(F.count("*").alias("spans")).where("spans > 1").select("mark")
    return different.join(marked.join(common, "mark").select("anchor", "span").distinct(), ["anchor", "span"])


def repeated_passages(texts: DataFrame, unit: str, length: int, index: Callable, core: int | None = None) -> DataFrame:
    """Unit ranges covered by windows of ``length`` units that start at two or more places.

    ``texts`` comes from ``keyed_texts``. Returns ``row_key``,
    ``start``, ``end``, in units from the start of the row's text; ranges may overlap. Anchors have
    ``core`` units, at first a fifth of the window.
    """
    core = core or max(1, length // 5)
    spans = materialize(
        texts.select("row_key", "text").mapInArrow(
            _emit_spans(unit, length, core), f"row_key {ROW_KEY}, low bigint, count int, anchor bigint, span bigint, marks array<int>"),
        "spans")
    # Counts are stored before they are joined back, so that Spark can split a frequent anchor over tasks.
    frequent = materialize(
        spans.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor"), "frequent-anchors")
    shared = materialize(spans.join(frequent, "anchor"), "shared-spans")
    different = materialize(shared.groupBy("anchor", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "low", "count", "marks")).alias("one")), "different-spans")
    copied = shared.join(different.where("copies > 1").select("anchor", "span"), ["anchor", "span"]).select(
        "row_key", F.col("low").alias("start"), (F.col("low") + F.col("count") - 1 + length).alias("end"))
    alike = materialize(_alike(different), "alike-spans")
    mixed = materialize(alike.groupBy("anchor").agg(F.sum(F.col("one.count") + length - 1).alias("units")), "mixed-anchors")

    def segments(anchors: DataFrame) -> DataFrame:
        wanted = alike.join(anchors.select("anchor"), "anchor").groupBy("one.row_key").agg(
            F.collect_list(F.struct("one.low", "one.count", "anchor", "copies")).alias("wanted"))
        # Sorted like the callers' join of texts and ranges, so that both read one shuffle of the texts.
        return texts.join(wanted.hint("merge"), "row_key").mapInArrow(
            _cut_segments(unit, length), f"anchor bigint, copies bigint, row_key {ROW_KEY}, low bigint, units binary")

    small = segments(mixed.where(F.col("units") <= SHARD_UNITS))
    partly = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search_shards(index, unit, length, SHARD_UNITS), f"row_key {ROW_KEY}, start bigint, end bigint")
    found = copied.unionByName(partly)
    large = mixed.where(F.col("units") > SHARD_UNITS)
    if large.isEmpty():
        return found
    piece = F.struct(F.xxhash64("row_key", "low").alias("a"), F.hash("row_key", "low").alias("b")).alias("piece")
    pieces = materialize(segments(large).select(piece, "row_key", "low", F.col("units").alias("text")), "large-anchors")
    again = repeated_passages(pieces.select(F.col("piece").alias("row_key"), "text"), unit, length, index, min(length, 2 * core))
    origin = pieces.select("piece", F.col("row_key").alias("of"), "low").distinct()
    return found.unionByName(again.join(origin, again["row_key"] == origin["piece"]).select(
        F.col("of").alias("row_key"), (F.col("start") + F.col("low")).alias("start"), (F.col("end") + F.col("low")).alias("end")))


def covered(ranges: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Maximal runs covered by overlapping or touching ranges, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], min(r["end"], size)) for r in ranges or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out

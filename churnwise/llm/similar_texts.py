"""Links texts whose sets of word n-grams (shingles) have a Jaccard similarity above a threshold.

The join treats sets by size. A *small* set can miss at most one shingle of a partner, so all subsets that
leave out one shingle are enumerated; sets that meet in a subset share exactly that subset, and their
similarity follows from the sizes alone. A *large* set would have too many such subsets. Its shingles are
dealt by hash into more parts than two similar sets can differ in shingles, so at least one part
agrees in full; inverted lists over the parts bring possible partners together, and their sets are
compared. The boundary between the two is where lists become cheaper than subsets (``boundary``).

Similar large sets agree in many parts, while texts that merely share a passage agree in a few. So each
set leaves out its longest lists, as many as similar sets are sure to share beyond one (``spare_lists``):
as all sets rank lists alike, the rarest part that two similar sets share is left out by neither.

Equal sets are one node from the start, and lists and subsets give links to one member each, never all
pairs. Only sets within one candidate group are compared, in blocks, if the group is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.passages import ROW_KEY, keyed_texts
from churnwise.llm.text import Names, mix, word_chunks
from churnwise.session import materialize

LIST_COST = 10  # an entry of an inverted list costs as much as so many subsets, as its sets are compared
RETRIES, RETRY_BELOW = 3, 200  # smaller sets are dealt several times, for a part that agrees may be empty
BLOCK = 1_000
PACKED_AT_ONCE = 1_000_000  # entries that a task holds before it packs them
BAND_BITS = np.uint64(12)  # the last bits of a part's name tell its size band


def part_count(size: int, percent: int) -> int:
    """One part more than the shingles in which a set of up to ``size`` and a larger similar one can differ."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent) + 1


def deals(low: int) -> int:
    """How often the sets of the size band that starts at ``low`` are dealt."""
    return RETRIES if low < RETRY_BELOW else 1


def spare_lists(low: int, high: int, percent: int) -> int:
    """How many lists a set of the band can leave out. Similar sets share about 40 % of their parts, or more."""
    return max(0, part_count(high, percent) * deals(low) // 10 - 2)


def size_bands(percent: int, largest: int) -> list[int]:
    """Where bands of set sizes start, up to one above ``largest``; similar sets are in the same or in neighbouring bands."""
    lows = [(boundary(percent) + 1) * percent // 100]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
    return lows


def boundary(percent: int) -> int:
    """The size up to which sets are joined by subsets."""
    size = 1
    while (size + 1) * (100 - percent) < 200 and size + 2 <= LIST_COST * part_count(size + 1, percent):
        size += 1
    return size


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of the first text of a chunk, distinct shingles of all its texts, and the offsets of each text's set."""
    for first, units, at in word_chunks(column, lower=True):
        names, sizes = Names(units), np.diff(at)
        text = np.repeat(np.arange(len(sizes)), np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1)))
        starts = at[text] + np.arange(len(text)) - np.searchsorted(text, text)
        shingles = names.of(starts, np.minimum(starts + words, at[text + 1]))
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        yield first, shingles[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def totals(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return sums[at[1:]] - sums[at[:-1]]


def _describe(words: int, percent: int) -> Callable:
    """Per text: its set's size and name, and for small sets the names of the subsets to meet in."""
    small = boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column("text"), words):
                sizes, total = np.diff(at), totals(shingles, at)
                subsets = [None if not 0 < n <= small else [
                    int(x) for x in mix(np.append(total[i] - mix(shingles[at[i]: at[i + 1]]), total[i])).view(np.int64)]
                    for i, n in enumerate(sizes)]
                here = pa.array(range(first, first + len(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(here), batch.column("row_key").take(here), pa.array(sizes, pa.int64()),
                     pa.array(mix(total).view(np.int64)), pa.array(subsets, pa.list_(pa.int64()))],
                    ["row", "row_key", "n_shingles", "set", "subsets"])

    return run


def packed(parts: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of 64-bit values, each with a value that tells its bucket, as one binary for each bucket of many rows."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= PACKED_AT_ONCE:
            yield pack(held, buckets)
            held, count = [], 0
    if count:
        yield pack(held, buckets)


def pack(held: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    rows, by = (np.concatenate(column) for column in zip(*held))
    bucket = (by % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    which, start = np.unique(bucket[order], return_index=True)
    parts = np.split(rows[order], start[1:])
    return pa.RecordBatch.from_arrays([pa.array(which, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["bucket", "entries"])


def unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """All rows of a bucket, one bucket after the other."""
    held, current = [], None
    for batch in batches:
        for bucket, entries in zip(batch.column("bucket").to_pylist(), batch.column("entries")):
            if bucket != current and held:
                yield np.frombuffer(b"".join(held), np.uint64).reshape(-1, width)
                held = []
            current = bucket
            held.append(entries.as_buffer().to_pybytes())
    if held:
        yield np.frombuffer(b"".join(held), np.uint64).reshape(-1, width)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _deal(words: int, percent: int, buckets: int) -> Callable:
    """(part, set) for the parts of large sets, packed by part."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen = set()
        for batch in batches:
            for _, shingles, at in shingle_sets(batch.column("text"), words):
                sizes, names = np.diff(at), mix(totals(shingles, at))
                lows = np.array(size_bands(percent, sizes.max(initial=0)))
                group = np.searchsorted(lows, sizes, "right") - 1
                part_name, owner = [], []
                fresh = np.array([n not in seen for n in names.tolist()])  # copies within a task are dealt once
                seen.update(names.tolist())
                for step in (0, 1):  # as the smaller of two sets, and as the larger
                    for deal in range(RETRIES):
                        chosen = np.flatnonzero(fresh & (group >= step) & ((deal == 0) | (lows[group - step] < RETRY_BELOW)))
                        if not len(chosen):
                            continue
                        band = group[chosen] - step
                        parts = np.array([part_count(lows[g + 1] - 1, percent) for g in band])
                        offset = np.concatenate([[0], np.cumsum(parts)])
                        mine = np.repeat(np.arange(len(chosen)), sizes[chosen])
                        units = shingles[np.repeat(at[chosen], sizes[chosen]) + np.arange(len(mine)) - np.searchsorted(mine, mine)]
                        dealt = mix(units + np.uint64(deal + 1))
                        slot = offset[mine] + (dealt % parts[mine].astype(np.uint64)).astype(np.int64)
                        sums = np.zeros(offset[-1], np.uint64)
                        np.add.at(sums, slot, dealt)
                        place = np.arange(offset[-1]) - np.repeat(offset[:-1], parts)
                        full, band = sums != 0, np.repeat(band, parts).astype(np.uint64)
                        name = mix(sums + mix((place * RETRIES + deal).astype(np.uint64)))
                        part_name.append((name << BAND_BITS | band)[full])
                        owner.append(np.repeat(names[chosen], parts)[full])
                if part_name:
                    part = np.concatenate(part_name)
                    yield np.column_stack([part, np.concatenate(owner)]), part >> BAND_BITS

    return lambda batches: packed(entries(batches), buckets)


def _scan_lists(buckets: int) -> Callable:
    """(set, rank, first set of the list) for the lists of two and more sets, packed by set.

    A rank holds the band, then the list's length in steps of a quarter power of two, then the part's name.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for entries in unpacked(batches, 2):
            part, own = entries[np.lexsort((entries[:, 1], entries[:, 0]))].T
            new = changes(part, own)
            part, own = part[new], own[new]
            opens = np.flatnonzero(changes(part))
            length = np.diff(np.append(opens, len(part)))
            steps = np.repeat(np.minimum(4 * np.log2(length), 255).astype(np.uint64), length)
            band = part & ((np.uint64(1) << BAND_BITS) - np.uint64(1))
            rank = band << np.uint64(52) | steps << np.uint64(44) | part >> np.uint64(20)
            several = np.repeat(length > 1, length)
            yield np.column_stack([own, rank, np.repeat(own[opens], length)])[several], own[several]

    return lambda batches: packed(listed(batches), buckets)


def _link_lists(percent: int) -> Callable:
    """Links each set to the first set of its lists, without the longest lists that it can leave out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows = [*size_bands(percent, 0)]
        for entries in unpacked(batches, 3):
            own, rank, head = entries[np.lexsort((entries[:, 1], entries[:, 0]))].T
            band = (rank >> np.uint64(52)).astype(np.int64)
            while len(lows) < band.max() + 2:
                lows = size_bands(percent, lows[-1])
            spare = np.array([spare_lists(a, b - 1, percent) for a, b in zip(lows, lows[1:])])
            opens = np.flatnonzero(changes(own, band))
            ends = np.append(opens[1:], len(own))
            kept = (np.arange(len(own)) < np.repeat(ends - spare[band[opens]], ends - opens)) & (head != own)
            order = np.lexsort((head[kept], own[kept]))
            own, head = own[kept][order], head[kept][order]
            new = changes(own, head)
            yield pa.RecordBatch.from_arrays([pa.array(head[new].view(np.int64)), pa.array(own[new].view(np.int64))], ["a", "b"])

    return run


def _cut_sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, at in shingle_sets(batch.column("text"), words):
                here = pa.array(range(first, first + len(at) - 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("component").take(here), batch.column("blocks").take(here), batch.column("set").take(here),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                    ["component", "blocks", "set", "shingles"])

    return run


def links_between(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar, each to itself included."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = (uses == len(sets)).sum()  # shingles of all sets are counted at once, and those of one set never
    telling = (uses > 1) & (uses < len(sets))
    column = np.cumsum(telling) - 1
    kept = telling[shingle]
    rows, columns = owner[kept], column[shingle[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.full((len(sets), len(sets)), common, np.float32)
    width = 4096
    for low in range(0, int(telling.sum()), width):
        a, b = np.searchsorted(columns, [low, low + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[rows[a:b], columns[a:b] - low] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    return linked


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each set, the first set that it reaches over links."""
    first = np.arange(len(linked), dtype=np.int32)
    while True:
        lower = np.where(linked, first, np.int32(len(linked))).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _compare(percent: int) -> Callable:
    """Links within one block, or between two. What links sets of the same block is left to that block's own task."""

    def links(names: list[int], own: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        linked, own = links_between(sets, percent), np.array(own)
        first = first_reached(linked)
        told = first != np.arange(len(first))
        if own.min() != own.max():
            told &= first_reached(linked & (own[:, None] == own)) == np.arange(len(first))
        names = np.array(names)
        return pa.RecordBatch.from_arrays([pa.array(names[first[told]]), pa.array(names[told])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, sets, current = [], [], [], None
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("group", "set", "own"))
            for group, name, block, shingles in zip(*columns, batch.column("shingles")):
                if group != current and names:
                    yield links(names, own, sets)
                    names, own, sets = [], [], []
                current = group
                names.append(name)
                own.append(block)
                sets.append(np.frombuffer(shingles.as_buffer().to_pybytes(), np.uint64))
        if names:
            yield links(names, own, sets)

    return run


def subset_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets that meet in a subset; the smallest set of a subset links to all others, or none do."""
    entries = sets.where("subsets is not null").select("set", "n_shingles", F.posexplode("subsets").alias("i", "subset"))
    entries = entries.withColumn("shared", F.col("n_shingles") - (F.col("i") < F.col("n_shingles")).cast("int"))
    heads = entries.groupBy("subset").agg(F.min(F.struct("n_shingles", "set")).alias("head"))
    union = F.col("n_shingles") + F.col("head.n_shingles") - F.col("shared")
    return entries.join(heads, "subset").where(100 * F.col("shared") >= percent * union).select(
        F.col("head.set").alias("a"), F.col("set").alias("b"))


def list_links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between large sets that agree in a part and, compared in full, are similar."""
    spark = texts.sparkSession
    buckets = 4 * max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packs = "bucket bigint, entries binary"
    parts = texts.select("text").mapInArrow(_deal(words, percent, buckets), packs)
    # Most parts are in one set only, so what is left needs fewer buckets.
    lists = parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_scan_lists(buckets // 4), packs)
    possible = lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_link_lists(percent), "a bigint, b bigint")
    groups = connected_components(possible)
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    one = sets.groupBy(F.col("set").alias("node")).agg(F.min("row_key").alias("row_key"))
    members = groups.join(blocks, "component").join(one, "node").select("row_key", "component", "blocks", F.col("node").alias("set"))
    compared = texts.select("row_key", "text").join(members, "row_key").mapInArrow(
        _cut_sets(words), "component bigint, blocks int, set bigint, shingles binary")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = compared.dropDuplicates(["component", "set"]).withColumn("own", own).withColumn("other", other).withColumn(
        "group", F.concat_ws(" ", "component", F.least("own", "other"), F.greatest("own", "other")))
    return compared.select("group", "set", "own", "shingles").repartition("group").sortWithinPartitions("group", "set").mapInArrow(
        _compare(percent), "a bigint, b bigint")


def link_similar_texts(docs: DataFrame, identity: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that are linked, directly or over others, by a similarity of ``percent`` or more.

    A text's set holds its distinct runs of ``words`` words, A-Z folded; a shorter text is one shingle.
    Returns ``row`` (a struct of the columns of ``docs`` but ``text``), ``row_key`` (see ``keyed_texts``),
    ``n_shingles``, ``group``, which names the group whatever its identities, and ``component_id``, the
    smallest ``identity`` of the group. Null, empty and wordless texts have no shingles and no ``group``, and
    stay alone; rows that repeat exactly are one group. A null identity counts only where a group has no other.
    """
    texts = keyed_texts(docs)
    kind = texts.schema["row"].dataType.simpleString()
    sets = materialize(texts.mapInArrow(
        _describe(words, percent), f"row {kind}, row_key {ROW_KEY}, n_shingles bigint, set bigint, subsets array<bigint>"), "sets")
    components = connected_components(subset_links(sets, percent).union(list_links(texts, sets, words, percent)))
    grouped = sets.join(components, sets["set"] == components["node"], "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min(f"row.{identity}").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "row", "row_key", "n_shingles", "group", F.coalesce("smallest", f"row.{identity}").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 percent."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return link_similar_texts(docs, words=3, percent=90).select("row.doc_id", "n_shingles", "component_id")

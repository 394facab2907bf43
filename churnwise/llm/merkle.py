"""A Merkle manifest of a dataset: one root digest that commits to every row, and proofs for single rows.

The rows of a source are the leaves of its tree, in order of their identity. Every ``RUN`` consecutive
nodes have one parent, until one node is left: the source's root. The roots of all sources, in order of
source, form the last tree in the same way.

A tree may be far too large for one task. *Builders* therefore each take an aligned block of ``BLOCK``
leaves and append its nodes to a log in the order in which they are completed, a parent right after
its last child's subtree. The last node of each block is a leaf for the builders of the next tier. Because
blocks are aligned, the place of any node in its log follows from the sizes of the subtrees before it
(``position``), so proofs read siblings straight from the log, without a search or stored pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

RUN = 16
LEVELS = 3  # that one builder adds
BLOCK = RUN**LEVELS
HEX = 64  # characters of a digest
STEPS = "array<struct<place:int,run:binary>>"  # from a node up to the root: its place in its run, and the whole run
SEGMENT = "tree string, block bigint, size bigint, log binary"


class Manifest(NamedTuple):
    leaves: DataFrame  # row, tree, place, size, leaf, claimed
    sources: list[DataFrame]  # logs of the sources' trees, by tier
    top: list[DataFrame]  # logs of the tree above the sources' roots
    roots: DataFrame  # place, source, leaf: root of each source
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for null, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(children: bytes) -> bytes:
    return hashlib.sha256(children).hexdigest().encode()


def height(size: int) -> int:
    """Levels above the ``size`` leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def write_log(leaves: list[bytes], levels: int) -> bytes:
    """The nodes of a block in order of completion; a last run may be short."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(level: int, node: bytes) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == RUN and level < levels:
            complete(level)

    def complete(level: int) -> None:
        run = b"".join(waiting[level])
        waiting[level].clear()
        add(level + 1, node_digest(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            complete(level)
    return b"".join(log)


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of a block of ``leaves`` holds a node: behind all that was complete before it."""
    first, end = index * RUN**level, min((index + 1) * RUN**level, leaves)
    below = sum(-(-end // RUN**k) for k in range(level + 1))
    above = sum(first // RUN**k for k in range(level + 1, levels + 1))
    return below + above - 1


class Block:
    """Reads the way from each leaf of a block to its top out of the log."""

    def __init__(self, log: bytes, size: int, block: int, above: list[dict]):
        self.log, self.levels = log, min(height(size), LEVELS)
        self.leaves = min(BLOCK, size - block * BLOCK)
        self.above = [(s["place"], s["run"]) for s in above]
        self.read: dict[int, tuple[int, bytes]] = {}

    def run(self, level: int, number: int) -> bytes:
        """The ``number``-th run of a level; the last one read is kept, as neighbours share it."""
        if self.read.get(level, (-1,))[0] != number:
            last = min((number + 1) * RUN, -(-self.leaves // RUN**level))
            at = [HEX * position(level, i, self.leaves, self.levels) for i in range(number * RUN, last)]
            self.read[level] = number, b"".join(self.log[a: a + HEX] for a in at)
        return self.read[level][1]

    def steps(self, leaf: int) -> list[tuple[int, bytes]]:
        own = [(leaf // RUN**k % RUN, self.run(k, leaf // RUN ** (k + 1))) for k in range(self.levels)]
        return own + self.above


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("log", pa.binary())])
    current, leaves = None, []

    def segment() -> pa.RecordBatch:
        log = write_log(leaves, min(height(current[2]), LEVELS))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current, log)))], schema)

    for batch in batches:
        for tree, place, size, leaf in zip(*[c.to_pylist() for c in batch.columns]):
            if (key := (tree, place // BLOCK, size)) != current:
                if leaves:
                    yield segment()
                current, leaves = key, []
            leaves.append(leaf.encode())
    if leaves:
        yield segment()


def _steps_of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps from every leaf of the blocks."""
    step = pa.struct([("place", pa.int32()), ("run", pa.binary())])
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("above", pa.list_(step))])
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row["log"], row["size"], row["block"], row["above"])
            for first in range(0, block.leaves, 256):
                yield pa.RecordBatch.from_pylist([
                    {"tree": row["tree"], "block": row["block"] * BLOCK + i,
                     "above": [{"place": p, "run": run} for p, run in block.steps(i)]}
                    for i in range(first, min(first + 256, block.leaves))], schema)


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's log comes first, then its leaves."""
    block = None
    for batch in batches:
        place, size, claimed = (batch.column(c).to_pylist() for c in ("place", "size", "claimed"))
        keep, subroots, siblings, folded = [], [], [], []
        for i, at in enumerate(place):
            if batch.column("log")[i].is_valid:
                block = Block(batch.column("log")[i].as_py(), size[i], at // BLOCK, batch.column("above")[i].as_py())
                source_top = height(size[i])
                continue
            node, others = claimed[i].encode(), []
            steps = block.steps(at % BLOCK)
            if len(steps) > source_top:
                own, run = steps[source_top]
                subroots.append(run[HEX * own: HEX * (own + 1)].decode())
            else:
                subroots.append(None)  # there is no other source: the root itself
            for own, run in steps:
                before, after = run[: HEX * own], run[HEX * (own + 1):]
                others.append((before + after).decode())
                node = node_digest(before + node + after)
            keep.append(i)
            siblings.append(others)
            folded.append(node.decode())
        rows = batch.select(["row", "leaf"]).take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(subroots, pa.string()), pa.array(siblings, pa.list_(pa.string())), pa.array(folded, pa.string())],
                                         ["row", "leaf", "subroot", "siblings", "folded_root"])


def number_leaves(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the row's number from 0 within its ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted over all partitions and numbered within each; how many rows of a tree earlier
    partitions hold is added after. So a tree of any size is never in one task.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("at", 33)
    parts = numbered.groupBy(F.col("tree").alias("t"), part.alias("part")).agg(F.min("at").alias("low"), F.count("*").alias("n"))
    tree = Window.partitionBy("t")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("low")
    parts = parts.select("t", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    return numbered.join(parts, F.col("tree").eqNullSafe(F.col("t")) & (part == F.col("part"))).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def build_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all trees, by tier, and each tree's root, from ``tree``, ``place``, ``size`` and ``leaf``."""
    tiers, roots = [], []
    most = leaves.agg(F.max("size")).first()[0] or 1
    root = F.expr(f"cast(substring(log, -{HEX}, {HEX}) as string)").alias("leaf")
    while True:
        blocks = leaves.select("tree", "place", "size", "leaf").repartition("tree", F.floor(F.col("place") / BLOCK))
        tier = materialize(blocks.sortWithinPartitions("tree", "place").mapInArrow(_build, SEGMENT), "manifest-log")
        tiers.append(tier)
        roots.append(tier.where(F.col("size") <= BLOCK).select("tree", root))
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
        leaves = tier.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), root)
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return tiers, found


def steps_down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier's logs with ``above``, the steps from each block's top to the root.

    ``above`` gives the steps (``tree``, ``block`` 0, ``above``) that follow each tree's own root.
    """
    steps = None
    for tier in reversed(tiers):
        whole = tier.where(F.col("size") <= BLOCK).select("tree", "block").join(
            above.select(F.col("tree").alias("t"), "above"), F.col("tree").eqNullSafe(F.col("t"))).drop("t")
        steps = whole if steps is None else steps.union(whole)
        steps = steps.select(F.col("tree").alias("t"), F.col("block").alias("b"), "above")
        logs = tier.join(steps, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b"))).drop("t", "b")
        steps = logs.mapInArrow(_steps_of_all, f"tree string, block bigint, above {STEPS}")
    return logs


def build_manifest(docs: DataFrame, leaf: Column, claimed: Column | None = None, source: str = "source",
                   identity: str = "doc_id", carry: tuple[str, ...] = ()) -> Manifest:
    """Commit to the rows of ``docs``, whose digests are ``leaf``.

    ``claimed`` is the digest of the same row as someone else holds it, which ``prove`` checks; it is
    ``leaf`` unless given. The proofs keep ``identity`` and the columns ``carry``. Null sources are a source of their own and
    come first, as null identities do; rows of equal identity are ordered by digest. Any column may
    be null or empty and have any name. An empty table gives a manifest without roots.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([identity, *carry])]).alias("row")
    rows = docs.select(row, F.col(source).cast("string").alias("tree"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    # Stored first: sorting samples its input before it reads it, and the texts should be read once.
    digests = materialize(rows.withColumn("identity", F.col(f"row.`{identity}`")), "manifest-digests")
    leaves = number_leaves(digests, "identity", "leaf").drop("identity")
    sources, roots = build_trees(leaves)
    # All roots form one tree; their sources' names order them.
    roots = number_leaves(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "leaf"), "source")
    top, root = build_trees(roots)
    root = root.first()
    return Manifest(leaves, sources, top, roots, root.leaf if root else None)


def prove(manifest: Manifest) -> DataFrame:
    """Prove every row: ``row``, ``leaf``, its source's ``subroot``, the ``root``, the proof and its check.

    ``siblings`` holds a string for each level, from the leaf up: the digests beside the row's own, in order.
    ``folded_root`` is computed from them and the claimed digest alone; ``verified`` tells whether it is the root.
    """
    nothing = manifest.top[-1].where(F.col("size") <= BLOCK).select("tree", F.expr(f"cast(array() as {STEPS})").alias("above"))
    tops = steps_down(manifest.top, nothing).mapInArrow(_steps_of_all, f"tree string, block bigint, above {STEPS}")
    sources = materialize(manifest.roots.join(tops.select(F.col("block").alias("place"), "above"), "place").select(
        F.col("source").alias("tree"), "above"), "manifest-sources")
    block = F.floor(F.col("place") / BLOCK)
    heads = steps_down(manifest.sources, sources).select("tree", (F.col("block") * BLOCK).alias("place"), "size", "log", "above")
    rows = heads.unionByName(manifest.leaves, allowMissingColumns=True).repartition("tree", block)
    kept = manifest.leaves.schema["row"].dataType.simpleString()
    proven = rows.sortWithinPartitions("tree", block, F.col("log").isNull(), "place").select(
        "row", "leaf", "place", "size", "claimed", "log", "above").mapInArrow(
        _prove, f"row {kept}, leaf string, subroot string, siblings array<string>, folded_root string")
    root = F.lit(manifest.root)
    return proven.select("row", "leaf", F.coalesce("subroot", root).alias("subroot"), root.alias("root"), "siblings",
                         "folded_root", (F.col("folded_root") == root).alias("verified"))

"""Approximate search for the vectors with the largest inner product, over balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty on full clusters that keeps lists balanced.
Every vector joins the list of its nearest centroid and, near a boundary, those of others almost as
near. A small graph that links each centroid to its neighbours finds near centroids without comparing
all. A query reads the lists with the nearest centroids. How many it must read depends on the vectors and
grows with the number of lists, so it is measured: a few queries are compared with all vectors, and
enough lists are read to meet the share ``RECALL`` of their true neighbours.

Inner products become distances by one more component that brings all vectors to the same length
(queries have 0 there). Lists longer than ``BLOCK`` are split, so copies of one vector spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 4_096
COPIES, COPY_RATIO = 3, 1.15
RECALL, TRIALS = 0.97, 200
BLOCK = 4_000
DEGREE = 12


def usable(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and double-precision vectors that have finite components, are not zero and have ``width`` of them."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    if width is None:
        positive = sizes[sizes > 0]
        width = int(np.bincount(positive).argmax()) if len(positive) else 0
    rows = np.flatnonzero(sizes == width) if width else np.zeros(0, np.int64)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), width)
    good = np.isfinite(flat).all(axis=1) & (flat != 0).any(axis=1) if len(rows) else np.zeros(0, bool)
    return rows[good], flat[good]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(-1)[..., None] + (y**2).sum(-1) - 2 * x @ y.T, 0)


class Centroids:
    """Cluster centres and the graph that links them."""

    def __init__(self, sample: np.ndarray, lists: int, length: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.width = sample.shape[1]
        self.length = length  # the largest squared length of all vectors
        points = self.lift(sample)
        centres = points[rng.choice(len(points), lists, replace=False)]
        penalty = np.zeros(lists)
        for _ in range(10):
            own, least = np.zeros(len(points), np.int64), np.zeros(len(points))
            for low in range(0, len(points), 1_000):
                near = distances(points[low: low + 1_000], centres)
                own[low: low + 1_000], least[low: low + 1_000] = (near + penalty).argmin(axis=1), near.min(axis=1)
            size = np.bincount(own, minlength=lists)
            penalty += 0.05 * least.mean() * (size * lists / len(points) - 1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, points)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], points[rng.choice(len(points), lists)])
        self.centres = centres
        ranked = np.argsort(distances(centres, centres), axis=1)[:, 1: DEGREE + 1]
        far = rng.integers(0, lists, (lists, 4))  # a few long links keep the graph connected
        self.links = np.concatenate([np.arange(lists)[:, None], ranked, far], axis=1)
        self.entries = rng.choice(lists, min(lists, 32), replace=False)

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.length - (x**2).sum(axis=1), 0))])

    def search(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found by walking the graph, and their squared distances, nearest first."""
        most = min(most, len(self.centres))
        beam = np.broadcast_to(self.entries, (len(x), len(self.entries)))
        before = None
        while before is None or not np.array_equal(before, beam[:, :most]):
            before = beam[:, :most]
            wider = np.sort(np.concatenate([beam, self.links[before].reshape(len(x), -1)], axis=1), axis=1)
            apart = ((self.centres[wider] - x[:, None]) ** 2).sum(axis=2)
            apart[:, 1:][wider[:, 1:] == wider[:, :-1]] = np.inf
            order = np.argsort(apart, axis=1, kind="stable")[:, :most]
            beam, near = np.take_along_axis(wider, order, 1), np.take_along_axis(apart, order, 1)
        return beam, near

    def filed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of the nearest list of each vector, and of up to ``COPIES`` whose centres are nearly as near."""
        rows, lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low in range(0, len(x), 500):
            found, near = self.search(self.lift(x[low: low + 500]), COPIES)
            row, at = np.nonzero(np.isfinite(near) & ((near <= COPY_RATIO**2 * near[:, :1] + 1e-12) | (np.arange(near.shape[1]) < 1)))
            rows.append(row + low)
            lists.append(found[row, at])
        return np.concatenate(rows), np.concatenate(lists)

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """All lists for each query, in the order in which it reads them."""
        return np.argsort(distances(np.column_stack([queries, np.zeros(len(queries))]), self.centres), axis=1, kind="stable")

    def reads(self, queries: np.ndarray, of: np.ndarray, neighbours: np.ndarray) -> int:
        """How many lists queries must read to meet ``RECALL`` of the given neighbours; ``of`` tells each one's query."""
        if not len(neighbours):
            return 1
        place = np.argsort(self.ranked(queries), axis=1)
        row, lists = self.filed(neighbours)
        soonest = np.full(len(neighbours), len(self.centres))
        np.minimum.at(soonest, row, place[of[row], lists])
        return int(np.sort(soonest)[int(np.ceil(RECALL * len(soonest))) - 1]) + 1


def _longest(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = usable(batch.column("vector"), width)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([(x**2).sum(axis=1).max()])], ["vectors", "length"])

    return run


def _compare_all(names: np.ndarray, queries: np.ndarray, most: int) -> Callable:
    """A task's ``most`` best vectors for each query, without any lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, vectors = np.full((len(queries), most), -np.inf), np.zeros((len(queries), most, queries.shape[1]))
        for batch in batches:
            rows, x = usable(batch.column("vector"), queries.shape[1])
            if not len(x):
                continue
            own = queries @ x.T
            own[names[:, None] == batch.column("id").to_numpy(zero_copy_only=False)[rows]] = -np.inf
            both = np.concatenate([scores, own], axis=1)
            top = np.argpartition(-both, most - 1, axis=1)[:, :most]
            held = np.take_along_axis(vectors, np.minimum(top, most - 1)[..., None], 1)
            vectors = np.where((top < most)[..., None], held, x[np.maximum(top - most, 0)])
            scores = np.take_along_axis(both, top, 1)
        query, at = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(scores[query, at]), pa.array([v.tobytes() for v in vectors[query, at]], pa.binary())],
            ["query", "score", "vector"])

    return run


def lists_to_read(rows: DataFrame, centroids: Centroids, every: int, most: int) -> int:
    """Measure on ``TRIALS`` queries how many lists must be read."""
    drawn = rows.where(F.col("id") % every == 0).orderBy(F.xxhash64("id")).limit(TRIALS).toArrow().combine_chunks()
    at, queries = usable(drawn.column("vector").combine_chunks(), centroids.width)
    if not len(queries):
        return 1
    names = drawn.column("id").to_numpy()[at]
    found = rows.mapInArrow(_compare_all(names, queries, most), "query bigint, score double, vector binary")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = found.withColumn("nth", nth).where(F.col("nth") <= most).select("query", "vector").toArrow()
    neighbours = np.frombuffer(b"".join(true.column("vector").to_pylist())).reshape(-1, centroids.width)
    return centroids.reads(queries, true.column("query").to_numpy(), neighbours)


def _file(centroids: Centroids, every: int, probes: int, kind: type) -> Callable:
    """Posting-list entries of vectors (``asks`` 0) and of queries (``asks`` 1)."""

    def entries(asks: int, lists: np.ndarray, ids: np.ndarray, x: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
        packed = pa.array([v.tobytes() for v in x.astype(kind)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(lists.astype(np.int32)), pa.array(np.full(len(row), asks, np.int32)), pa.array(ids[row].astype(np.int64)),
             packed.take(pa.array(row))], ["list", "asks", "id", "vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = usable(batch.column("vector"), centroids.width)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[rows]
            row, lists = centroids.filed(x)
            yield entries(0, lists, ids, x, row)
            asking = np.flatnonzero(ids % every == 0)
            step = max(1, 20_000 // probes)
            for low in range(0, len(asking), step):
                some = asking[low: low + step]
                yield entries(1, centroids.ranked(x[some])[:, :probes].ravel(), ids[some], x[some], np.repeat(np.arange(len(some)), probes))

    return run


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the largest scores, ties to smaller ids, one for each id."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:most]]


def _scan(most: int, kind: type) -> Callable:
    """The nearest of one block for each query that reads it; vectors arrive before queries."""

    def answer(queries: list, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        asked = np.stack([q for _, q in queries])
        rough = asked @ vectors.T
        out = []
        for (query, vector), row in zip(queries, rough):
            cut = np.partition(row, -most - 1)[-most - 1] if len(row) > most + 1 else -np.inf
            near = np.flatnonzero((row >= cut - 1e-9 * max(1, abs(cut) if np.isfinite(cut) else 1)) & (ids != query))
            exact = (vectors[near] * vector).sum(axis=1)
            top = best(ids[near], exact, most)
            out.append((query, ids[near][top], exact[top]))
        return pa.RecordBatch.from_arrays(
            [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.list_(pa.int64())),
             pa.array([o[2] for o in out], pa.list_(pa.float64()))], ["query_id", "ids", "scores"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, stacked, queries = None, [], [], None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("list", "block", "asks", "id", "vector"))
            for part, block, asks, name, vector in zip(*columns):
                if (part, block) != current or len(queries) >= 500:
                    if queries and ids:
                        stacked = np.stack(vectors) if stacked is None else stacked
                        yield answer(queries, np.array(ids), stacked)
                    queries = []
                    if (part, block) != current:
                        current, ids, vectors, stacked = (part, block), [], [], None
                vector = np.frombuffer(vector, kind).astype(float)
                (queries.append((name, vector)) if asks else (ids.append(name), vectors.append(vector)))
        if queries and ids:
            yield answer(queries, np.array(ids), np.stack(vectors) if stacked is None else stacked)

    return run


def _merge(most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(query, ids, scores):
            ids, scores = np.concatenate(ids), np.concatenate(scores)
            top = best(ids, scores, most)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top), query)), pa.array(np.arange(1, len(top) + 1, dtype=np.int32)), pa.array(ids[top].astype(np.int64)), pa.array(scores[top])],
                ["query_id", "rank", "vec_id", "score"])

        current, ids, scores = None, [], []
        for batch in batches:
            for query, i, s in zip(batch.column("query_id").to_pylist(), batch.column("ids"), batch.column("scores")):
                if query != current and ids:
                    yield row(current, ids, scores)
                    ids, scores = [], []
                current = query
                ids.append(i.values.to_numpy())
                scores.append(s.values.to_numpy())
        if ids:
            yield row(current, ids, scores)

    return run


def nearest_vectors(table: DataFrame, identity: str = "vec_id", vector: str = "embedding", every: int = 20, most: int = 20) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each row whose identity is divisible by ``every``.

    All rows but the query's own are candidates. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product of the given vectors in double precision; ties go to the smaller id.
    Null and zero vectors, those with null or non-finite components or of another length than most,
    and rows without identity take no part. Rows that repeat an identity count once. An empty table
    gives no rows.
    """
    rows = table.where(F.col(identity).isNotNull()).select(F.col(identity).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    drawn = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    _, sample = usable(drawn.column("vector").combine_chunks())
    if not len(sample):
        return table.sparkSession.createDataFrame([], schema)
    total, length = rows.mapInArrow(_longest(sample.shape[1]), "vectors bigint, length double").agg(F.sum("vectors"), F.max("length")).first()
    centroids = Centroids(sample, min(MOST_LISTS, max(1, total // LIST_SIZE), len(sample)), length)
    probes = lists_to_read(rows, centroids, every, most)
    kind = np.float32 if rows.schema["vector"].dataType.elementType == FloatType() else np.float64  # as given, nothing is lost
    filed = rows.mapInArrow(_file(centroids, every, probes, kind), "list int, asks int, id bigint, vector binary")
    blocks = filed.where("asks = 0").groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.when(F.col("asks") == 0, F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))).otherwise(
        F.sequence(F.lit(0), F.col("blocks") - 1))
    found = filed.join(F.broadcast(blocks), "list").withColumn("block", F.explode(own)).repartition(
        "list", "block").sortWithinPartitions("list", "block", "asks").mapInArrow(
        _scan(most, kind), "query_id bigint, ids array<bigint>, scores array<double>")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(_merge(most), schema)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each twentieth embedding, the twenty others that are most alike."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

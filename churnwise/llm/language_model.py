"""Scores texts with an n-gram language model whose orders are mixed by deleted interpolation.

A word's probability is a mixture of its relative frequencies after ever longer contexts, down to all
words and to an even distribution. How far a context can be trusted depends on how often it was seen, so
there is one set of mixture weights for each length and frequency range of the longest known context.
The weights are learned by expectation maximisation: a tenth of the training texts is deleted from the
counts, and the weights are those that make these texts likeliest. Then the counts of all training texts are used.

Counts grow with the corpus, so they are neither collected nor broadcast. Texts are cut into pieces of some
megabytes. A piece asks for every n-gram it holds once, and states how often it holds it; each n-gram's
counts are summed where its fingerprint belongs, and sent back to the pieces that asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import chunks, mix, word_chunks
from churnwise.llm.toxicity import held_out
from churnwise.session import materialize

ORDER = 2
PIECE_BYTES = 6_000_000
BUCKET_BYTES = 10_000_000  # of text for which one bucket holds the n-grams
BUCKETS = 1000  # at least, so that no message between a piece and a bucket is large
BLOCK_BITS = 11  # binary digits of the number of rows that travel together at most
SHARE_DELETED = 10  # one in so many training texts is deleted to learn the weights
PARTS, SCORED, KEPT, DELETED = 3, 0, 1, 2  # texts that are only scored, that are counted, and that are deleted at first
START, END = np.uint64(0x53), np.uint64(0x45)
_SHIFT = np.uint64(8)  # fingerprints have 56 bits,
_TAG = np.uint64(7)  # the lowest of which are the n-gram's length, 0 for the start of a text
STEPS = 4.0  # steps of a doubling in which frequencies are told apart to learn the weights


def pack(values: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next: the high bytes of sorted or small numbers compress to little."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the n-grams that end at each token of some texts, by length - 1, and the tokens' offsets.

    Every text begins with a start, which is only a context, and closes with an end. Where an n-gram
    would reach beyond the start, its fingerprint is 0.
    """
    parts, lengths = [np.zeros(0, np.uint64)], []
    for _, words, at in word_chunks(texts, lower=True):
        parts.append(np.insert(np.insert(words, at[1:], END), at[:-1] + np.arange(len(at) - 1), START))
        lengths.append(np.diff(at) + 2)
    units = np.concatenate(parts)
    offsets = np.concatenate([[0], *lengths]).cumsum().astype(np.int64)
    first = np.zeros(len(units), bool)
    first[offsets[:-1]] = True
    place = np.arange(len(units)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = np.zeros((order, len(units)), np.uint64)
    grams[0] = (mix(units) >> _SHIFT & ~_TAG) | np.where(first, np.uint64(0), np.uint64(1))
    for k in range(1, order):
        longer = mix(grams[k - 1][:-1] * np.uint64(0x9E3779B97F4A7C15) + units[1:]) >> _SHIFT & ~_TAG
        grams[k][1:] = np.where(place[1:] >= k, longer | np.uint64(k + 1), np.uint64(0))
    return grams, offsets


def homes(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram, and the n-grams' order by bucket."""
    home = (keys % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint64)  # short numbers sort faster
    return home, np.argsort(home, kind="stable")


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, block by block, in pieces of about ``PIECE_BYTES`` of text."""
    blocks = batch.column("block").to_numpy(zero_copy_only=False)
    for block in np.unique(blocks):
        rows = batch.take(pa.array(np.flatnonzero(blocks == block)))
        for first, _, offsets in chunks(rows.column("text"), PIECE_BYTES):
            yield rows.slice(first, len(offsets) - 1)


def _ask(order: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                grams, offsets = ngrams(piece.column("text"), order)
                keys = np.sort(grams, axis=None)
                firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                part = piece.column("block")[0].as_py() % PARTS
                counts = [np.diff(firsts, append=len(keys)).astype(np.uint32) * np.uint32(part == p) for p in (KEPT, DELETED)]
                keys = keys[firsts]
                home, by_home = homes(keys, buckets)
                cuts = np.concatenate([[0], np.bincount(home, minlength=buckets).cumsum()])
                used = np.flatnonzero(np.diff(cuts))
                cells = [[pack(a[by_home[cuts[b]: cuts[b + 1]]]) for b in used] for a in (keys // np.uint64(buckets), *counts)]
                same = lambda value: pa.array(np.full(len(used), value))
                yield pa.RecordBatch.from_arrays(
                    [same(piece.column("block")[0].as_py()), same(piece.column("at")[0].as_py()), pa.array(used),
                     *[pa.array(c, pa.binary()) for c in cells]], ["block", "piece", "bucket", "keys", "kept", "deleted"])

    return run


def _answer(buckets: int) -> Callable:
    """Sum the counts of a bucket's n-grams over all pieces and give each piece those it asked for."""
    def answers(asked: list[dict]) -> pa.RecordBatch:
        keys, *counts = (np.concatenate([unpack(r[c]) for r in asked]) for c in ("keys", "kept", "deleted"))
        found, which = np.unique(keys, return_inverse=True)
        sums = [np.bincount(which, c, len(found)).astype(np.int64) for c in counts]
        words = (found * np.uint64(buckets) + np.uint64(asked[0]["bucket"])) & _TAG == 1
        ends = np.cumsum([len(r["keys"]) // 8 for r in asked])[:-1]
        columns = [[pack(a) for a in np.split(s[which], ends)] for s in sums]
        totals = [int(s[words].sum()) for s in sums] + [int((words & (sums[0] + sums[1] > 0)).sum())]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in asked], pa.int64()) for c in ("block", "piece", "bucket")]
            + [pa.array(c, pa.binary()) for c in columns] + [pa.array([t] + [0] * (len(asked) - 1), pa.int64()) for t in totals],
            ["block", "piece", "bucket", "kept", "deleted", "kept_words", "deleted_words", "vocabulary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            for row in batch.to_pylist():
                if asked and row["bucket"] != asked[0]["bucket"]:
                    yield answers(asked)
                    asked = []
                asked.append(row)
        if asked:
            yield answers(asked)

    return run


def frequencies(grams: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Relative frequency of each token after contexts of 0, 1, ... words, and the kind of its longest known context.

    The kind is the context's length and the number of binary digits of its count, or 0 if none is known.
    """
    found = np.zeros((len(grams), grams.shape[1]))
    found[0] = counts[0] / max(words, 1)
    kind = np.zeros(grams.shape[1], np.int64)
    for k in range(1, len(grams)):
        context = np.where(grams[k][1:] > 0, counts[k - 1][:-1], 0)
        found[k][1:] = counts[k][1:] / np.maximum(context, 1)
        known = context > 0
        kind[1:][known] = 64 * k + np.frexp(context[known].astype(float))[1]
    return found, kind


def _read_answers(use: Callable, order: int, buckets: int) -> Callable:
    """Call ``use(rows, grams, offsets, kept, deleted)`` for each piece; its answers come first, then its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers, rows, block = {}, [], None

        def pieces_of_block() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows).combine_chunks()
            at = table["at"].to_numpy()
            firsts = np.searchsorted(at, sorted(answers))
            for first, end in zip(firsts, [*firsts[1:], len(at)]):
                piece = table.slice(first, end - first)
                grams, offsets = ngrams(piece["text"].combine_chunks(), order)
                keys, which = np.unique(grams, return_inverse=True)
                counts = []
                for c in ("kept", "deleted"):
                    counts.append(np.zeros(len(keys), np.int64))
                    counts[-1][homes(keys, buckets)[1]] = np.concatenate([unpack(a[c]) for a in answers[at[first]]])
                    counts[-1][keys == 0] = 0
                yield use(piece, grams, offsets, *[c[which].reshape(grams.shape) for c in counts])

        for batch in batches:
            blocks = batch.column("block").to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
            for first, end in zip(cuts, cuts[1:]):
                if first == end:
                    continue
                part = batch.slice(first, end - first)
                if blocks[first] != block:
                    if rows:
                        yield from pieces_of_block()
                    answers, rows, block = {}, [], blocks[first]
                heads = part.column("bucket").is_valid()
                for head in part.filter(heads).select(["piece", "kept", "deleted"]).to_pylist():
                    answers.setdefault(head["piece"], []).append(head)
                texts = part.filter(pc.invert(heads))
                if len(texts):
                    rows.append(texts.select(["row", "text", "at"]))
        if rows:
            yield from pieces_of_block()

    return run


def _weigh(words: int) -> Callable:
    """Count how often each combination of frequencies occurs in the deleted texts."""
    def use(piece, grams, offsets, kept, deleted) -> pa.RecordBatch:
        found, kind = frequencies(grams, kept, words)
        tokens = (grams[0] & _TAG) == 1
        with np.errstate(divide="ignore"):
            steps = np.maximum(np.round(STEPS * np.log2(found[:, tokens])), -1000).astype(np.int64)
        cells, n = np.unique(np.vstack([kind[tokens], steps]), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(list(cells.T), pa.list_(pa.int64())), pa.array(n)], ["cell", "n"])

    return use


def learn_weights(cells: np.ndarray, n: np.ndarray, vocabulary: int, rounds: int = 60) -> dict[int, np.ndarray]:
    """Mixture weights for each kind of context, by expectation maximisation.

    Kinds that the deleted texts lack use the weights of their length, which stand under 64 times the length. Frequencies
    after contexts that are not known get no weight.
    """
    found = np.where(cells[:, 1:] > -1000, 2.0 ** (cells[:, 1:] / STEPS), 0.0)
    found = np.hstack([np.full((len(found), 1), 1 / (vocabulary + 1)), found])

    def fit(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(rounds):
            share = weights * found[rows]
            share *= (n[rows] / share.sum(axis=1))[:, None]
            weights = share.sum(axis=0) + start  # one token's worth of the start, so no usable one gets 0
            weights /= weights.sum()
        return weights

    weights, lengths = {}, cells[:, 0] // 64
    for length in range(found.shape[1] - 1):
        usable = np.arange(found.shape[1]) < (length + 2 if vocabulary else 1)
        weights[64 * length] = fit(np.flatnonzero(lengths == length), usable / usable.sum())
        for kind in np.unique(cells[lengths == length, 0]):
            weights[int(kind)] = fit(np.flatnonzero(cells[:, 0] == kind), weights[64 * length])
    return weights


def _score(weights: dict[int, np.ndarray], words: int, vocabulary: int) -> Callable:
    def use(piece, grams, offsets, kept, deleted) -> pa.RecordBatch:
        counts = kept + deleted
        found, kind = frequencies(grams, counts, words)
        kinds, which = np.unique(kind, return_inverse=True)
        mixture = np.array([weights.get(int(k), weights[int(k) // 64 * 64]) for k in kinds]).reshape(-1, len(grams) + 1)[which]
        tokens = (grams[0] & _TAG) == 1
        chance = mixture[:, 0] / (vocabulary + 1) + (mixture[:, 1:] * found.T).sum(axis=1)
        base = (counts[0] + 1) / (words + vocabulary + 1)
        totals = [np.add.reduceat(v, offsets[:-1]) for v in (
            tokens.astype(np.int64), (tokens & (counts[0] > 0)).astype(np.int64),
            np.where(tokens, np.log10(base), 0.0), np.where(tokens, np.log10(chance), 0.0))]
        return pa.RecordBatch.from_arrays([piece["row"].combine_chunks(), *map(pa.array, totals)],
                                          ["row", "n_tokens", "n_known", "base_score", "score"])

    return use


def score_texts(docs: DataFrame, learn: Column | None = None, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model of the rows for which ``learn`` holds (all, if not given).

    Words are lower-cased in A-Z; every text closes with an end, which counts as a token. Returns ``row`` (a struct
    of the columns of ``docs`` but ``text``), ``n_tokens``, ``n_known`` (those that the training texts hold), ``train_tokens``,
    ``base_score`` (by single words with one added to each count) and ``score``. Null and empty texts consist of their end.
    Repeated rows count, and are returned, as often as they occur. Without training texts, all words are equally likely.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    learned = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    deleted = F.pmod(F.xxhash64("text"), F.lit(SHARE_DELETED)) == 0
    part = F.when(~learned, SCORED).when(deleted, DELETED).otherwise(KEPT)
    texts = docs.select(others, "text", part.alias("part"), F.monotonically_increasing_id().alias("at"))
    block = F.shiftright("at", BLOCK_BITS) * PARTS + F.col("part")
    texts = materialize(texts.withColumn("block", block).drop("part"), "language-model-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, size // BUCKET_BYTES)

    asked = texts.select("text", "at", "block").mapInArrow(
        _ask(order, buckets), "block long, piece long, bucket long, keys binary, kept binary, deleted binary")
    answers = materialize(asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _answer(buckets), "block long, piece long, bucket long, kept binary, deleted binary, kept_words long, deleted_words long, vocabulary long"), "ngram-counts")
    kept_words, deleted_words, vocabulary = (v or 0 for v in answers.agg(*[F.sum(c) for c in ("kept_words", "deleted_words", "vocabulary")]).first())
    answers = answers.drop("kept_words", "deleted_words", "vocabulary")

    def with_answers(chosen: Column, use: Callable, schema: str) -> DataFrame:
        both = answers.where(chosen).unionByName(texts.where(chosen).select("row", "text", "at", "block"), allowMissingColumns=True)
        both = both.repartition("block").sortWithinPartitions("block", F.col("bucket").isNull(), "piece", "bucket", "at")
        return both.mapInArrow(_read_answers(use, order, buckets), schema)

    cells = with_answers(F.col("block") % PARTS == DELETED, _weigh(kept_words), "cell array<long>, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.array(cells["cell"].tolist(), np.int64).reshape(-1, order + 1)
    weights = learn_weights(table, cells["n"].to_numpy(float), vocabulary)
    words = kept_words + deleted_words
    kind = texts.schema["row"].dataType.simpleString()
    scored = with_answers(F.lit(True), _score(weights, words, vocabulary),
                          f"row {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("row", "n_tokens", "n_known", F.lit(words).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, ~held_out("doc_id", 7, 2)).select(
        "row.doc_id", held_out("row.doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Removes byte strings that a corpus repeats, found by suffix arrays over shards of the corpus.

Shards hold the different passages around each repeated anchor (see ``passages``). The suffixes of a
shard are sorted by the difference-cover method; neighbours in that order that agree in their first
``length`` bytes are occurrences of one repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.passages import covered, keyed_texts, repeated_passages
from churnwise.llm.suffixes import suffix_array
from churnwise.llm.text import BYTE_UNITS, Names

WINDOW_BYTES = 400


def repeated_windows(texts: list[np.ndarray], asked: np.ndarray, length: int) -> list[np.ndarray | None]:
    """For each asked text, which of its windows occur twice or more in all the texts."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    joined = np.concatenate(texts)
    order = suffix_array(joined.astype(np.int64) + 1)
    whole = np.repeat(starts + sizes, sizes) - np.arange(len(joined)) >= length  # windows inside one text
    order = order[whole[order]]
    prefix = Names(BYTE_UNITS[joined]).of(order, order + length)
    same = prefix[1:] == prefix[:-1]
    hit = np.zeros(len(joined), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    return [hit[a: a + n - length + 1] if q else None for a, n, q in zip(starts, sizes, asked)]


def _keep_rest(with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, spans, kept_all, digests = [], [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
                runs = covered(ranges, len(raw))
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                total.append(len(raw))
                removed.append(len(raw) - len(kept))
                spans.append(len(runs))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_all.append(kept if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept_all, pa.binary()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                ["row", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = WINDOW_BYTES, with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; a string may start or end inside a character, so ``kept`` is binary (null
    without ``with_text``). Returns ``row`` (a struct of the other columns of ``docs``), ``kept``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``. All occurrences
    go, judged on the input. Null texts count as empty; empty and short texts lose nothing. Rows that
    repeat exactly repeat each other's text.
    """
    texts = keyed_texts(docs)
    ranges = repeated_passages(texts, "byte", length, repeated_windows)
    ranges = ranges.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    row = texts.schema["row"].dataType.simpleString()
    return texts.join(ranges, "row_key", "left").mapInArrow(
        _keep_rest(with_text),
        f"row {row}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document's bytes without the strings that documents share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs, with_text=False).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

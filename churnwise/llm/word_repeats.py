"""Removes passages of words that a corpus repeats, found by full-text indexes over shards of the corpus.

Shards hold the different passages around each repeated anchor (see ``passages``). An FM-index per
shard, a wavelet matrix over the Burrows-Wheeler transform, is searched backwards from each word of
the passages. That gives matching statistics: how many words before this one also stand elsewhere.
Where they reach the threshold, the words are a repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.fm_index import repeated_windows
from churnwise.llm.passages import covered, keyed_texts, repeated_passages

WINDOW_WORDS = 35


def _keep_rest(with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts, digests = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = raw.split()
                total.append(len(words))
                runs = covered(ranges, len(words))
                for start, end in reversed(runs):
                    del words[start:end]
                kept = b" ".join(words)
                removed.append(total[-1] - len(words))
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    texts.append((kept if runs else raw).decode() if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts or [None] * len(total), pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["row", "text", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_repeated_words(docs: DataFrame, length: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start anywhere else.

    All occurrences go, the first included, and windows are judged on the input. Returns ``row`` (a
    struct of the other columns of ``docs``, whatever their names), ``text``, ``n_words``,
    ``n_removed`` and ``kept_sha256`` of the kept words joined by single spaces. ``text`` is unchanged
    where nothing was removed, else the kept words joined by spaces; it is null without ``with_text``.
    Null, empty and short texts have no windows and lose nothing. Rows that repeat exactly repeat
    each other's text.
    """
    texts = keyed_texts(docs)
    ranges = repeated_passages(texts, "word", length, repeated_windows)
    ranges = ranges.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    row = texts.schema["row"].dataType.simpleString()
    return texts.join(ranges, "row_key", "left").mapInArrow(
        _keep_rest(with_text), f"row {row}, text string, n_words bigint, n_removed bigint, kept_sha256 string")


def repeated_word_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that documents share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(docs, with_text=False).select("row.doc_id", "n_words", "n_removed", "kept_sha256")

"""Rebuilds chat conversations from an event log and renders them for training, with a loss mask.

Events are partitioned by conversation and sorted by message and sequence number. A fold over this
order holds one message at a time, so a conversation of any length needs little memory:

- ``delta`` appends streamed text to its message;
- ``edit`` replaces the text so far;
- ``regenerate`` discards the text so far, as a new answer follows.

Messages are rendered as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Control strings inside roles and texts are broken by a backslash after their first character, and
backslashes are doubled, so every rendering can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that tokenizers of common chat templates read as control tokens.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))
_INSERTED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _INSERTED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered message, and where its text starts and ends."""
    head = f"{START}{escape(role).replace(chr(10), chr(92) + 'n')}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_message(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, _, text = rendered[len(START): -len(END) - 1].partition("\n")
    role = re.sub(r"\\(\\|n|)", lambda m: {"n": "\n"}.get(m[1], m[1]), role)
    return role, unescape(text)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(done: list[tuple]) -> pa.RecordBatch:
        rows = []
        for conversation, message, role, parts in done:
            formatted, start, end = render(role, "".join(parts))
            trained = role == TRAINED_ROLE
            rows.append((conversation, message, formatted, start if trained else 0, end if trained else 0))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["conversation", "message", "formatted", "loss_start", "loss_end"])

    current: tuple | None = None
    for batch in batches:
        done = []
        for event in batch.to_pylist():
            key = (event["conversation"], event["message"])
            if current is None or current[:2] != key:
                if current:
                    done.append(current)
                current = (*key, event["role"] or "", [])
            if event["kind"] in ("edit", "regenerate"):
                current[3].clear()
            if event["kind"] in ("edit", "delta"):
                current[3].append(event["text"] or "")
        yield flush(done)
    if current:
        yield flush([current])


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages and render them.

    ``events`` has ``conversation``, ``message`` (its place in the conversation), ``sequence``, ``kind``,
    ``role`` and ``text``; other columns are ignored. Returns a row per message, in order within each
    partition: ``conversation``, ``message``, ``formatted``, and ``loss_start`` and ``loss_end``, the part of
    ``formatted`` that a model learns to write (empty unless an assistant speaks). The role of a message
    is that of its first event. Null roles and texts count as empty, unknown kinds change nothing, and
    equal sequence numbers are read in order of kind and text. No events give no rows.
    """
    ordered = events.select("conversation", "message", "sequence", "kind", "role", "text").repartition(
        "conversation").sortWithinPartitions("conversation", "message", "sequence", "kind", "role", "text")
    return ordered.mapInArrow(
        _fold, "conversation bigint, message bigint, formatted string, loss_start bigint, loss_end bigint")


class _Digest:
    def __init__(self, conversation):
        self.conversation = conversation
        self.turns, self.loss, self.n_turns, self.loss_chars, self.chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_message(formatted)
        self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conversation, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or current.conversation != row["conversation"]:
                if current:
                    done.append(current.row())
                current = _Digest(row["conversation"])
            current.add(row["formatted"], row["loss_start"], row["loss_end"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: digests of their turns and of what the loss mask covers.

    Takes the result of ``format_conversations`` itself, whose order within partitions it relies on.
    """
    return formatted.mapInArrow(_read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                            "loss_sha256 string, formatted_chars bigint")

"""Repairs the structure of conversations at the least cost: who speaks when, and rows that are blank, repeated or cut off.

A repaired conversation has an optional system message, then users and assistants in turn, user first and
assistant last; an empty one is right too. Rows may be kept, given to another speaker, deleted, or
inserted (``EDITS``). The cheapest edits of a row depend only on the rows after it, and on these only by
their *signs*: first letter of the role, and fault. Many conversations end in the same signs, so each
ending is solved once:

1. Each conversation becomes a word of signs.
2. Distinct words are sorted from their last sign. Words that share an ending then stand together, and the
   endings form an automaton of shared suffixes. Its nodes on the way to the current word are held as a stack;
   each holds, for every state of the grammar, the cost of the cheapest repair from there and its first edit.
3. A word's edits are read off by following these first edits from its start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

SPACE = " \t\n\x0b\x0c\r"
EDITS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, give to the other speaker, delete, insert: their costs
TRUNCATED = 5  # for a row that is cut off and stays
ROLES = {"u": "user", "a": "assistant"}

# The grammar: states, and where a role's first letter leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPEAKER = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # whom an edit can let speak
ENDS = (START, ASSISTANT)
ORDER = ("turn", "role", "tie")
DROP = "x"  # sign of a row that must go; upper case is the sign of a truncated row
NEVER = float("inf")


def _with_insertions(node: list[tuple]) -> list[tuple]:
    """Let a row be inserted first, where that is cheaper, or as cheap and first in order of the edits' letters."""
    out = list(node)
    for _ in range(2):  # two rows in a row are the most that ever help
        for state, speaker in SPEAKER.items():
            cost = out[NEXT[state, speaker]][0] + EDITS["I"]
            out[state] = min(out[state], (cost, "I"))
    return out


LAST = _with_insertions([(0 if state in ENDS else NEVER, "") for state in range(4)])


def solve(sign: str, after: list[tuple]) -> list[tuple]:
    """Cost and first edit for each state before a row of this sign, given those of the rows after it.

    The edits of equal cost differ in their first letter, so the least letter gives the least word.
    """
    node = []
    for state in range(4):
        options = [(after[state][0] + EDITS["D"], "D")]
        if sign != DROP:
            extra = TRUNCATED if sign.isupper() else 0
            if (state, sign.lower()) in NEXT:
                options.append((after[NEXT[state, sign.lower()]][0] + extra + EDITS["K"], "K"))
            options.append((after[NEXT[state, SPEAKER[state]]][0] + extra + EDITS["R"], "R"))
        node.append(min(options))
    return _with_insertions(node)


def read_edits(word: str, nodes: list[list[tuple]]) -> str:
    """The cheapest edits of a word; ``nodes`` are those of its endings, the empty one first."""
    state, left, edits = START, len(word), []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "K":
            state = NEXT[state, word[-left].lower()]
        elif edit in "RI":
            state = NEXT[state, SPEAKER[state]]
        left -= edit != "I"
    return "".join(edits)


def _solve_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words come sorted from their last sign, so a word shares the longest ending with its neighbour."""
    previous, nodes = "", [LAST]
    for batch in batches:
        words = batch.column("signs").to_pylist()
        costs, edits = [], []
        for word in words:
            shared = 0
            while shared < min(len(word), len(previous)) and word[-1 - shared] == previous[-1 - shared]:
                shared += 1
            del nodes[shared + 1:]
            for sign in reversed(word[: len(word) - shared]):
                nodes.append(solve(sign, nodes[-1]))
            costs.append(int(nodes[-1][START][0]))
            edits.append(read_edits(word, nodes))
            previous = word
        yield pa.RecordBatch.from_arrays([batch.column("signs"), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
                                         ["signs", "cost", "audit"])


def faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` to ``conversation``, ``turn``, ``role`` and ``text``: blank, duplicate, truncated or null, the first that holds."""
    # Digests stand for the texts, which may be long.
    content = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    nth = F.row_number().over(Window.partitionBy("conversation", "content").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    state = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    return turns.select("conversation", "turn", "role", "tie", content.alias("content"), state.alias("state")).withColumn(
        "fault", F.when(F.col("state").eqNullSafe("blank"), "blank").when(nth > 1, "duplicate").otherwise(F.col("state")))


def sign(role: Column, fault: Column) -> Column:
    letter = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), DROP).when(fault == "truncated", F.upper(letter)).otherwise(letter)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its rows in order: signs, counts of faults, gaps in the turns."""
    schema = pa.schema([("conversation", pa.int64()), ("signs", pa.string()), *[
        (c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")]])
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or row["conversation"] != current["conversation"]:
                if current:
                    done.append(current | {"signs": "".join(current["signs"])})
                current = {"conversation": row["conversation"], "signs": [], "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                turn = letter = None
            if row["turn"] is not None:
                current["gaps"] += max(row["turn"] - turn - 1, 0) if turn is not None else 0
                turn = row["turn"]
            if row["fault"]:
                current[row["fault"]] += 1
            current["illegal"] += letter is not None and letter + row["letter"] not in ("su", "ua", "au")
            letter = row["letter"]
            current["signs"].append(row["sign"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current | {"signs": "".join(current["signs"])}], schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (``conversation``, ``turn``, ``role``, ``text``).

    Returns ``conversation``, the numbers of ``gaps`` between turns, of ``blank``, ``duplicate`` and ``truncated`` rows and
    of ``illegal`` successions of speakers, and the repair's ``cost`` and ``audit``, the letters of its edits in order.
    Rows are read by turn, null turns first, and within one turn by role and text. Null roles and texts count as empty.
    Repeated rows are duplicates. Other columns are ignored. No rows give no conversations.
    """
    rows = faults(filled(turns)).withColumns({"letter": F.substring("role", 1, 1), "sign": sign(F.col("role"), F.col("fault"))})
    ordered = rows.drop("content", "state").repartition("conversation").sortWithinPartitions("conversation", *ORDER)
    counted = materialize(ordered.mapInArrow(
        _conversations, "conversation long, signs string, gaps long, blank long, duplicate long, truncated long, illegal long"), "conversations")
    endings = counted.select("signs").distinct().withColumn("ending", F.reverse("signs"))
    solved = endings.repartitionByRange("ending").sortWithinPartitions("ending").select("signs").mapInArrow(
        _solve_words, "signs string, cost long, audit string")
    return counted.join(solved, "signs").drop("signs")


def filled(turns: DataFrame) -> DataFrame:
    """The columns that count, nulls filled, with ``tie``, which settles the order of rows of equal turn and role."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select("conversation", F.col("turn").cast("long").alias("turn"), role, text, F.xxhash64(text).alias("tie"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit comes first, then its rows."""
    conversation = edits = state = None

    def until_row(role: str, text: str) -> Iterator[tuple[str, str]]:
        """The edits up to and including that of the next row."""
        nonlocal state
        for edit in edits:
            if edit == "D":
                return
            speaker = role[:1] if edit == "K" else SPEAKER[state]
            state = NEXT[state, speaker]
            yield (role if edit == "K" else ROLES[speaker]), ("" if edit == "I" else text)
            if edit != "I":
                return

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                out += [(conversation, *r) for r in until_row("", "")] if edits else []
                conversation, edits, state = row["conversation"], iter(row["audit"]), START
            else:
                out += [(conversation, *r) for r in until_row(row["role"], row["text"])]
        yield _repaired_rows(out)
    yield _repaired_rows([(conversation, *r) for r in until_row("", "")] if edits else [])


def _repaired_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                      ["conversation", "role", "text"])


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation``, ``role`` and ``text``, in order within each partition.

    ``repairs`` is the result of ``find_repairs`` for the same ``turns``. Inserted rows have an empty text.
    """
    rows = repairs.select("conversation", "audit").unionByName(filled(turns), allowMissingColumns=True)
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *ORDER)
    return rows.select("conversation", "role", "text", "audit").mapInArrow(_apply, "conversation long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conversation", "sha256"])

    conversation = digest = None
    for batch in batches:
        for number, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if digest is None or number != conversation:
                if digest:
                    yield row()
                conversation, digest = number, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if digest:
        yield row()


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and the SHA-256 of its lines ``role:text``, for the result of ``apply_repairs``, whose order it relies on."""
    return repaired.mapInArrow(_digest, "conversation long, sha256 string")

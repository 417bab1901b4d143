"""Repairing damaged conversations with the cheapest edits.

A sound conversation is an optional system message and then pairs of a user and an assistant message.  Rows may be
kept, given another role or deleted, and messages may be inserted.  Each edit has a cost.

The repair grammar is in Chomsky normal form.  Its nonterminals are pairs (p, q): "a span that leads from p to
q", where p and q say which message came last.  A pair derives a row with its edit, or two spans (p, r) and (r, q) side
by side, and insertions may stand before and behind every span (the insertion closure).  A cell holds, for each pair, the
minimum of cost and edits.  Spans are combined bottom-up by length: rows, then spans of 2, 4, 8 rows and so on.  As the
cell of a span does not depend on where it is split, one split per span is enough, and the work grows with
the number of rows.

Spans of 1,024 rows are parsed in tasks of their own before they meet, and texts take no part in it, so that a
conversation of any length is no more than a string of one letter per row to any single task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.places import placed
from revlens.llm.storage import stored

REROLE = INSERT = TRUNCATED = 3
DELETE = 4
SPAN_ROWS = 1024
SPACE = r"\x20\x09-\x0D"

# What came last: nothing, the system message, a user's or an assistant's message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (NOTHING, ASSISTANT)
# A row's letter: its role's initial (x for others), upper case if its text is truncated, a digit if it has to go.
ROLES, CUT_OFF, GONE = "suax", "SUAX", "1234"

Cell = dict[tuple[int, int], tuple[int, str]]
_EDITS = "conv_id long, place long, position long, role string"


class Repair(NamedTuple):
    conversations: DataFrame
    messages: DataFrame


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans side by side."""
    cell: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                both = cost + right[r, q][0], edits + right[r, q][1]
                if (p, q) not in cell or both < cell[p, q]:
                    cell[p, q] = both
    return cell


def _insertions() -> Cell:
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    once = {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role in "ua"}
    for _ in range(3):
        cell = joined(cell, {(p, p): (0, "") for p in range(4)} | once)
    return cell


@lru_cache(maxsize=16)
def row_cell(letter: str) -> Cell:
    """Every way to edit one row, with insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if letter not in GONE:
        more = TRUNCATED * (letter in CUT_OFF)
        for (p, role), q in STEPS.items():
            if role == letter.lower():
                cell[p, q] = (more, "K")
            elif role in "ua":
                cell[p, q] = (REROLE + more, "R")
    return joined(joined(_insertions(), cell), _insertions())


def combined(spans: list[Cell]) -> Cell:
    """The cell of neighbouring spans: those of one length are all joined before the next length."""
    spans = spans or [_insertions()]
    while len(spans) > 1:
        spans = [joined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=1 << 12)
def parse(letters: str) -> Cell:
    return combined([row_cell(x) for x in letters])


def best(cell: Cell) -> tuple[int, str]:
    """The cheapest edits that make a sound conversation; of equally cheap ones the first in ASCII order."""
    return min(cell[NOTHING, q] for q in ENDS if (NOTHING, q) in cell)


def illegal_pairs(letters: str) -> int:
    """Neighbours whose roles do not follow each other in a sound conversation."""
    roles = letters.translate(str.maketrans(CUT_OFF + GONE, ROLES * 2))
    return max(0, len(roles) - 1) - len(re.findall("(?=su|ua|au)", roles))


def _parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [parse(x) for x in batch.column("letters").to_pylist()]
        pairs = [(p, q) for p in range(4) for q in range(p and 1, 4)]
        for name, part, kind in (("costs", 0, pa.int64()), ("edits", 1, pa.string())):
            batch = batch.append_column(name, pa.array([[c[k][part] if k in c else None for k in pairs] for c in cells], pa.list_(kind)))
        yield batch


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [(p, q) for p in range(4) for q in range(p and 1, 4)]
    for batch in batches:
        found = []
        for spans in batch.column("spans"):
            spans = spans.as_py()
            cells = [{k: (c, e) for k, c, e in zip(pairs, s["costs"], s["edits"]) if c is not None} for s in spans]
            found.append((*best(combined(cells)), illegal_pairs("".join(s["letters"] for s in spans))))
        cost, audit, illegal = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(illegal, pa.int64())],
                                         names=["conv_id", "cost", "audit", "illegal"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per message of the repaired conversation: its former place (if any) and its new role (if any)."""
    for batch in batches:
        for conv_id, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist()):
            edit = np.frombuffer(audit.encode(), "S1")
            left = edit != b"D"
            place = (np.cumsum(edit != b"I") - 1)[left]
            edit = edit[left]
            position = np.arange(len(edit))
            role = np.array(["user", "assistant"], object)[(position - len(edit) % 2) % 2]       # an odd one out is the system's
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id] * len(edit), pa.int64()), pa.array(place, mask=edit == b"I"), pa.array(position),
                 pa.array(role, pa.string(), mask=edit == b"K")], names=[c.split()[0] for c in _EDITS.split(", ")])


def _faults(rows: DataFrame) -> DataFrame:
    """``rows`` with their first fault: blank, duplicate (role and text seen earlier), truncated or none."""
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    same = [F.xxhash64("role", "text"), F.xxhash64("text", "role")]
    rows = rows.withColumn("_a", F.when(~blank, same[0])).withColumn("_b", same[1])
    # Only what occurs more than once; stored, so that adaptive execution can split a text with very many copies.
    first = stored(rows.where("_a is not null").groupBy(F.col("conv_id").alias("_conv"), F.col("_a").alias("_a2"), F.col("_b").alias("_b2"))
                   .agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "repeated_messages")
    seen = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_a") == F.col("_a2")) & (F.col("_b") == F.col("_b2"))
    fault = (F.when(blank, "blank").when(F.col("place") > F.col("_first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return rows.join(first, seen, "left").select("conv_id", "place", "turn", "role", fault.alias("fault"))


def _letter(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(fault.isin("blank", "duplicate"), F.translate(initial, ROLES, GONE))
            .when(fault == "truncated", F.translate(initial, ROLES, CUT_OFF)).otherwise(initial))


def repair(rows: DataFrame) -> Repair:
    """Repair every conversation in ``rows`` (conv_id, turn, role and text; other columns are ignored).

    ``conversations`` has one row per conv_id: gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (rows with that first fault), illegal (neighbours with roles that do not follow each
    other), cost, and audit: the initials of the edits keep, rerole, delete and insert, in order.
    ``messages`` has the repaired conversations: conv_id, position (from 0), role and text.

    Messages are in the order of turn, nulls first, and of role and text within a turn.  A null role or text counts as one
    space, and rows with a null conv_id are one conversation.  Blank and duplicate rows are always deleted.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = stored(placed(rows, "conv_id", ["turn", "role", F.substring("text", 1, 32)], ["text"]), "messages")
    narrow = stored(_faults(rows).withColumn("letter", _letter(F.col("role"), F.col("fault"))).drop("role"), "faults")

    in_order = F.sort_array(F.collect_list(F.struct("place", "letter")))        # at most SPAN_ROWS
    spans = (narrow.groupBy("conv_id", F.floor(F.col("place") / SPAN_ROWS).alias("span"))
             .agg(F.array_join(F.transform(in_order, lambda m: m["letter"]), "").alias("letters"))
             .mapInArrow(_parse_spans, "conv_id long, span long, letters string, costs array<long>, edits array<string>"))
    audits = stored(spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("span", "letters", "costs", "edits"))).alias("spans"))
                    .mapInArrow(_join_spans, "conv_id long, cost long, audit string, illegal long"), "audits")

    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = narrow.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = (audits.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    edits = stored(audits.select("conv_id", "audit").mapInArrow(_edits, _EDITS), "edits")
    old = rows.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), F.col("role").alias("_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    messages = edits.join(old, same, "left").select(
        "conv_id", "position", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, messages)


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, current = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is not None and conv_id == current:
                state.update(b"\n")
            else:
                if state is not None:
                    yield row()
                state, current = hashlib.sha256(), conv_id
            state.update(f"{role}:{text}".encode())
    if state is not None:
        yield row()


def checksums(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation written as lines of role:text; a message at a time is in memory."""
    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInArrow(_checksum, "conv_id long, sha256 string")

"""Repair of broken conversations at the least cost.

A whole conversation is an optional system row and then one or more pairs of a
user's and an assistant's row.  Rows that break this, and blank, repeated or cut
off ones, are repaired by edits: keep (K, free), rerole to user or assistant (R, 1),
delete (D, 2) and insert an empty row (I, 5).  Blank and repeated rows must go; a cut
off row that stays costs 5 more.  Of equally cheap repairs the one whose letters come
first in ASCII order is taken.

The repair is a lightest derivation in a weighted hypergraph, found by Knuth's
generalisation of Dijkstra's algorithm.  An item says "the rows so far can end in this
state", or "this row can be read as this role"; a deduction joins one of each kind into
a new item.  Weights are pairs (cost, letters) that are added up and strung together,
which never makes a weight smaller, so an item is final when it leaves the agenda.

Conversations are read as a stream in blocks of rows.  What all repairs still open have
in common is settled and leaves memory, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
# States of a conversation read so far: nothing yet, a system row, a user's turn to be answered, whole pairs.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
NEXT = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
WHOLE = (EMPTY, ANSWERED)
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK_ROWS = 256


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Repaired(NamedTuple):
    """A row of the repaired conversation, or one that was deleted, with the edit that gave it."""

    edit: str
    turn: int | None
    role: str
    text: str
    old_role: str | None
    fault: str | None


def readings(row: Row) -> list[tuple[str, tuple[int, str]]]:
    """Roles that a row can be read as ('' for none), each with its weight."""
    if row.fault in (BLANK, DUPLICATE):
        return [("", (DELETE, "D"))]
    stays = CUT_OFF if row.fault == TRUNCATED else 0
    return [("", (DELETE, "D")), (row.role[:1], (KEEP + stays, "K")), ("u", (REROLE + stays, "R")), ("a", (REROLE + stays, "R"))]


def lightest(rows: list[Row], starts: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The lightest weight of each state after ``rows``, from the weights of the states before them.

    With ``last`` the search ends at the first state that leaves a whole conversation.
    """
    agenda = [(weight, "state", 0, state) for state, weight in starts.items()]
    agenda += [(weight, "row", i, role) for i, row in enumerate(rows) for role, weight in readings(row)]
    heapq.heapify(agenda)
    states: list[dict[int, tuple[int, str]]] = [{} for _ in range(len(rows) + 1)]
    roles: list[dict[tuple, tuple[int, str]]] = [{} for _ in range(len(rows) + 1)]

    def deduce(i: int, state: int, role: str, before: tuple[int, str], read: tuple[int, str], step: int) -> None:
        after = NEXT.get((state, role)) if role else state
        if after is not None and after not in states[i + step]:
            heapq.heappush(agenda, ((before[0] + read[0], before[1] + read[1]), "state", i + step, after))

    while agenda:
        weight, kind, i, value = heapq.heappop(agenda)
        if kind == "row":
            key = (value, weight[1])
            if key not in roles[i]:
                roles[i][key] = weight
                for state, before in states[i].items():
                    deduce(i, state, value, before, weight, 1)
        elif value not in states[i]:
            states[i][value] = weight
            if last and i == len(rows) and value in WHOLE:
                return {value: weight}
            for (role, _), read in roles[i].items():
                deduce(i, value, role, weight, read, 1)
            for role in ROLES:
                deduce(i, value, role, weight, (INSERT, "I"), 0)
    return states[-1]


def apply_edits(rows: list[Row], edits: str, state: int) -> tuple[list[Repaired], int, int]:
    """What ``edits`` make of the first rows, how many rows those are, and the state afterwards."""
    out, used = [], 0
    for edit in edits:
        expected = "a" if state == ASKED else "u"
        if edit == "I":
            out.append(Repaired(edit, None, ROLES[expected], "", None, None))
        else:
            row = rows[used]
            used += 1
            expected = row.role[:1] if edit == "K" else expected
            out.append(Repaired(edit, row.turn, ROLES[expected] if edit == "R" else row.role, row.text, row.role, row.fault))
        if edit != "D":
            state = NEXT[state, expected]
    return out, used, state


def repair(rows: Iterable[Row], block_rows: int = BLOCK_ROWS) -> Iterator[Repaired]:
    """The repaired rows of one conversation, in order, deleted ones included."""
    rows = iter(rows)
    open_rows: list[Row] = []  # rows since the last settled one, which the weights' letters speak of
    settled, weights = EMPTY, {EMPTY: (0, "")}
    block = [row for _, row in zip(range(block_rows), rows)]
    while True:
        following = [row for _, row in zip(range(block_rows), rows)]
        weights = lightest(block, weights, last=not following)
        open_rows += block
        common = os.path.commonprefix([letters for _, letters in weights.values()])
        done, used, settled = apply_edits(open_rows, common, settled)
        yield from done
        if not following:
            return
        open_rows = open_rows[used:]
        weights = {state: (cost, letters[len(common):]) for state, (cost, letters) in weights.items()}
        block = following


def row_cost(row: Repaired) -> int:
    """What the edit of a repaired row costs."""
    cut_off = CUT_OFF if row.fault == TRUNCATED and row.edit != "D" else 0
    return {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[row.edit] + cut_off


def report(rows: Iterable[Repaired]) -> tuple:
    """Faults of one conversation, its repair's cost and letters, and the SHA-256 of the repaired ``role:text`` lines."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    first = turn = role = None
    turns = illegal = cost = stay = 0
    edits, digest = [], hashlib.sha256()
    for row in rows:
        cost += row_cost(row)
        edits.append(row.edit)
        if row.edit != "I":
            if row.fault:
                faults[row.fault] += 1
            if row.turn is not None and row.turn != turn:
                first, turn, turns = row.turn if first is None else first, row.turn, turns + 1
            illegal += role is not None and role[:1] + row.old_role[:1] not in ("su", "ua", "au")
            role = row.old_role
        if row.edit != "D":
            digest.update(f"{chr(10) if stay else ''}{row.role}:{row.text}".encode())
            stay += 1
    gaps = turn - first + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, each conversation's rows adjacent and in order in one partition."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    return (rows.withColumn("fault", fault).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE))


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Repaired]]]:
    """Each conversation's id and repaired rows, from batches of rows in order."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conversation, members in groupby(rows, key=lambda row: row[0]):
        yield conversation, repair(Row(*member[1:]) for member in members)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while taken := [row for _, row in zip(range(size), rows)]:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*taken), schema)], schema=schema)


def _run(conversations: DataFrame, build, columns: str) -> DataFrame:
    rows = in_order(conversations)
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    arrow = rows.limit(0).select("conv_id").toArrow().schema.field(0)
    names = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}
    target = pa.schema([arrow, *(pa.field(f.name, names[f.dataType.simpleString()]) for f in schema.fields[1:])])
    return rows.mapInArrow(lambda batches: in_batches(build(streamed(batches)), target), schema)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation's rows after the repair: ``conv_id, place, edit, turn, role, text, old_role, fault``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    Rows are taken by turn, NULL first, and rows of one turn by role and text.  A NULL
    role or text counts as one space; rows without a ``conv_id`` make one conversation.
    Deleted rows are returned with edit ``D``.  An empty table gives an empty result.
    """
    def build(found):
        return ((conversation, place, row.edit, row.turn, row.role, row.text, row.old_role, row.fault)
                for conversation, rows in found for place, row in enumerate(rows))

    return _run(conversations, build, "place bigint, edit string, turn bigint, role string, text string, "
                                      "old_role string, fault string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest repair, and a digest of the repaired rows.

    ``gaps`` counts missing turns between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault; ``illegal`` counts
    neighbours whose roles can't follow one another; ``audit`` strings the edits'
    letters together.  Input as for ``repaired_conversations``.
    """
    return _run(conversations, lambda found: ((conversation, *report(rows)) for conversation, rows in found),
                "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
                "repaired_sha256 string")

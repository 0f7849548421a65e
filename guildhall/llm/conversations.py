"""Repair of conversations whose turns are lost, repeated, cut off or filed under a wrong role.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn,
or nothing at all.  The cheapest edits that lead there are found while the turns stream by, with one
surviving path for each state of the conversation.  Paths are branches of one
tree, and a node knows how many nodes and survivors rest on it.  As soon as all survivors
share an ancestor, the edits up to it are final: they are handed out and forgotten.  Memory thus holds
the unresolved turns alone, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Cost of leaving a turn in that breaks off in the middle of a sentence.
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

#: States of a conversation by the turn that it ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a further user or assistant turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
#: What closes a conversation in each state.
CLOSING = ("", INSERT * 2, INSERT, "")
#: From state p (row), the least extra cost that gives at least the continuations of state q (column).
#: A survivor that costs more than another one and this together cannot win.
DETOUR = ((0, 0, 3, 0), (10, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit; ``turn`` is None for an inserted turn, ``role`` is what the repaired turn has."""

    kind: str
    turn: Turn | None
    role: str | None


class Node:
    """The edits for one turn, at the end of a path; ``refs`` counts what rests on it."""

    __slots__ = ("parent", "edits", "state", "turn", "refs")

    def __init__(self, parent: Node | None, edits: str, state: int, turn: Turn | None):
        self.parent, self.edits, self.state, self.turn, self.refs = parent, edits, state, turn, 0
        if parent:
            parent.refs += 1


def _steps(state: int, turn: Turn) -> Iterator[tuple[str, int, int]]:
    """Ways on from a state over one turn: edits, their cost and the state after them.

    A turn is inserted right before one that stays, since an insertion before a deletion gives the same
    conversation later in order.
    """
    yield DELETE, COSTS[DELETE], state
    if turn.fault in (BLANK, DUPLICATE):
        return
    initial = turn.role[:1]
    extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    if state == NOTHING and initial == "s":
        yield KEEP, extra, SYSTEM
    for before in ("", INSERT):
        if before:
            state, extra = NEXT[state], extra + COSTS[INSERT]
        after = NEXT[state]
        kind = KEEP if initial == ROLES[after][0] else REROLE
        yield before + kind, extra + COSTS[kind], after


class Repair:
    """Feeds on the turns of one conversation and hands out its cheapest edits in order.

    Of equally cheap ways, the one whose edit letters come first in ASCII order wins.  Survivors stay
    ranked by all their letters: none begins with another one's, so the rank of their parents and then the
    newest letters compare the complete unresolved paths.
    """

    def __init__(self):
        self.root = Node(None, "", NOTHING, None)
        self.root.refs = 1
        self.paths = [(0, self.root)]  # cost and end of each survivor, in the order of their letters
        self.waiting, self.look_at = 0, 8
        self.cost = 0

    def add(self, turn: Turn) -> Iterator[Edit]:
        best = {}
        for rank, (cost, node) in enumerate(self.paths):
            for edits, more, state in _steps(node.state, turn):
                way = (cost + more, rank, edits)
                if state not in best or way < best[state][0]:
                    best[state] = way, node
        ways = [(way, state, node) for state, (way, node) in best.items()
                if not any(way[0] > other[0][0] + DETOUR[p][state] for p, other in best.items())]
        ways.sort(key=lambda w: w[0][1:])
        paths = [(way[0], Node(node, way[2], state, turn)) for way, state, node in ways]
        self._replace(paths)
        self.waiting += 1
        if self.waiting >= self.look_at:
            yield from self._resolved()
            self.look_at = max(8, 2 * self.waiting)  # so that looking takes a fixed time per turn

    def close(self) -> Iterator[Edit]:
        ends = [(cost + COSTS[INSERT] * len(CLOSING[node.state]), rank, node)
                for rank, (cost, node) in enumerate(self.paths)]
        self.cost, _, node = min(ends, key=lambda e: e[:2])
        self._replace([(self.cost, Node(node, CLOSING[node.state], ASSISTANT, None))])
        yield from self._resolved()

    def _replace(self, paths: list[tuple[int, Node]]) -> None:
        for _, node in paths:
            node.refs += 1
        for _, node in self.paths:
            node.refs -= 1
            while not node.refs and node.parent:
                node = node.parent
                node.refs -= 1
        self.paths = paths

    def _resolved(self) -> Iterator[Edit]:
        """The edits up to the last ancestor that all survivors share, which becomes the root."""
        path, node = [], self.paths[0][1]
        while node is not self.root:
            path.append(node)
            node = node.parent
        self.waiting = len(path)
        while path and self.root.refs == 1:
            state, self.root = self.root.state, path.pop()
            self.root.parent = None
            self.waiting -= 1
            turn = self.root.turn
            for kind in self.root.edits:
                if kind == DELETE:
                    yield Edit(kind, turn, None)
                elif kind == KEEP:
                    yield Edit(kind, turn, turn.role)
                else:
                    state = NEXT[state]
                    yield Edit(kind, turn if kind == REROLE else None, ROLES[state])


class Report:
    """Figures of one conversation, kept while its turns and edits stream by."""

    def __init__(self):
        self.counts = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0}
        self.first = self.last = self.role = None
        self.distinct = self.written = 0
        self.audit, self.digest = [], hashlib.sha256()

    def see(self, turn: Turn) -> None:
        if turn.fault:
            self.counts[turn.fault] += 1
        if self.role is not None and self.role[:1] + turn.role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = turn.role
        if turn.number is not None and turn.number != self.last:
            self.first = turn.number if self.first is None else self.first
            self.last = turn.number
            self.distinct += 1

    def edit(self, edit: Edit) -> None:
        self.audit.append(edit.kind)
        if edit.role is not None:
            text = edit.turn.text if edit.turn else ""
            line = f"{edit.role}:{text}" if not self.written else f"\n{edit.role}:{text}"
            self.digest.update(line.encode("utf-8", "surrogatepass"))
            self.written += 1

    def row(self, name, cost: int) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (name, gaps, *self.counts.values(), cost, "".join(self.audit), self.digest.hexdigest())


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Turn]]:
    """Conversation and turn of each row, with its first fault."""
    for batch in batches:
        for name, number, role, text, repeat in zip(*(column.to_pylist() for column in batch.columns[1:])):
            role, text = role or "", text or ""
            last = LAST_CHARACTER.search(text)
            fault = (BLANK if not last else DUPLICATE if repeat > 1 else
                     TRUNCATED if last.group() not in ".!?" else None)
            yield name, Turn(number, role, text, fault)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _by_conversation(turns: DataFrame, conversation: str, turn: str, role: str, text: str, rows,
                     columns: str) -> DataFrame:
    """Apply ``rows(conversation, its turns in order)`` in streams of whole conversations."""
    kind = turns.schema[conversation].dataType
    spark = turns.sparkSession
    streams = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = turns.select(F.pmod(F.xxhash64(conversation), F.lit(streams)).alias("_stream"),
                         F.col(conversation).alias("_conversation"), F.col(turn).cast("long").alias("_turn"),
                         F.col(role).alias("_role"), F.col(text).alias("_text"))
    same = (Window.partitionBy("_stream", "_conversation", "_role", F.sha2("_text", 256))
            .orderBy(F.col("_turn").asc_nulls_first()))
    ordered = (named.repartition("_stream").withColumn("_repeat", F.row_number().over(same))
               .sortWithinPartitions("_stream", "_conversation", F.col("_turn").asc_nulls_first(), "_role", "_text",
                                     "_repeat"))
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = f"`{conversation}` {kind.simpleString()}, {columns}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_name = groupby(_turns(batches), key=lambda row: row[0])
        return _in_batches((out for name, group in by_name for out in rows(name, (t for _, t in group))), arrow)

    run.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return ordered.groupBy("_stream").applyInArrow(run, schema)


def repair_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The edits of all conversations, one row each, with the repaired turns.

    Columns: the conversation, step (from 0, in order), edit (K keep, R give the other role, D delete,
    I insert), turn, fault (``blank``, ``duplicate``, ``truncated`` or null), and role and text of the repaired
    turn (null where it is deleted).

    Turns are taken by number, nulls first, then by role and text.  A null text is
    blank and a null role is none.  Blank turns and repetitions of an earlier role and
    text always go.  Other columns are ignored; an empty table gives no rows.  A conversation is one stream
    in one task, which holds its unresolved turns only.
    """
    def rows(name, group):
        repair, step = Repair(), 0

        def edits():
            for one in group:
                yield from repair.add(one)
            yield from repair.close()

        for step, edit in enumerate(edits()):
            was = edit.turn
            text = None if edit.role is None else was.text if was else ""
            yield name, step, edit.kind, was and was.number, was and was.fault, edit.role, text

    return _by_conversation(turns, conversation, turn, role, text, rows,
                            "step bigint, edit string, turn bigint, fault string, role string, text string")


def repair_reports(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation: its faults and what the repair of ``repair_turns`` does to it.

    Columns: the conversation, gaps (numbers missing between its first and last turn), blank, duplicate,
    truncated, illegal (neighbours whose roles cannot follow each other), cost, audit (the letters of
    all edits) and repaired_sha256 (of the repaired turns as ``role:text`` lines).
    """
    def rows(name, group):
        repair, report = Repair(), Report()
        for one in group:
            report.see(one)
            for edit in repair.add(one):
                report.edit(edit)
        for edit in repair.close():
            report.edit(edit)
        yield report.row(name, repair.cost)

    return _by_conversation(turns, conversation, turn, role, text, rows,
                            "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                            "cost bigint, audit string, repaired_sha256 string")

"""The cheapest edits that give damaged conversations their proper structure.

A proper conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns are dealt by conversation and sorted,
and a dynamic program runs over them as a stream: four states say what may
come next, and each turn adds one small backpointer per state. A conversation
may span any number of Arrow batches; what it has to keep until its end goes
to disk once it grows large.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.tables import SPACE

#: Turns of one conversation that are kept in memory; further ones wait on disk.
HELD_TURNS = 50_000
#: Edits that are handed on together.
FRAME_ROWS = 10_000

#: Cost of an inserted turn and of leaving a truncated one in place.
INSERT_COST, TRUNCATED_COST = 5, 5
EDIT_COST = {"keep": 0, "rerole": 1, "delete": 2, "insert": INSERT_COST}

# What has been read so far: nothing, a system turn, a user's turn, an assistant's turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_NOTHING, "s"): _SYSTEM} | {(s, "u"): _USER for s in (_NOTHING, _SYSTEM, _ASSISTANT)} | {(_USER, "a"): _ASSISTANT}
_COMPLETE = (_NOTHING, _ASSISTANT)
_FAR = 1 << 30

_EDITS = "conv_id long, step long, edit string, turn long, original_role string, fault string, role string, text string"
_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _missing(state: int) -> str:
    """The turn that may be inserted or given a new role in ``state``."""
    return "a" if state == _USER else "u"


@cache
def _after(costs: tuple, ranks: tuple, initial: str, fault: str) -> tuple:
    """Cost, rank and backpointer of every state after one more turn.

    Of equally cheap edits those win whose initials come first in the
    alphabet. ``ranks`` orders the edits that led to each state: none of them
    is the beginning of another, as each ends with the edit of the same turn,
    so what follows never changes their order. A backpointer is the state
    before, the number of turns inserted there, and the edit's initial.
    Costs are relative to the cheapest state, which keeps the number of
    different calls small.
    """
    best = {}
    for before in range(4):
        state, cost = before, costs[before]
        for inserts in range(3):
            moves = [("D", state, 2)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                moves.append(("R", _NEXT[state, _missing(state)], 1 + extra))
                if (state, initial) in _NEXT:
                    moves.append(("K", _NEXT[state, initial], extra))
            for edit, after, price in moves:
                option = (cost + price, ranks[before], "I" * inserts + edit, before)
                best[after] = min(best.get(after, option), option)
            state, cost = _NEXT[state, _missing(state)], cost + INSERT_COST
    order = sorted((option[1:3], state) for state, option in best.items())
    rank = {state: i for i, (_, state) in enumerate(order)}
    low = min(option[0] for option in best.values())
    pointer = lambda option: option[3] | len(option[2]) - 1 << 2 | "DRK".index(option[2][-1]) << 4
    return (
        tuple(min(best[s][0] - low, _FAR) if s in best else _FAR for s in range(4)),
        tuple(rank.get(s, 4) for s in range(4)),
        bytes(pointer(best[s]) if s in best else 0 for s in range(4)),
    )


class _Held:
    """Backpointers and turns of one conversation until its end is known."""

    def __init__(self):
        self.pointers, self.turns, self.rows, self.file = bytearray(), [], 0, None
        self.blocks: list[tuple[int, int]] = []  # place in the file and number of turns

    def add(self, turns: tuple, pointers: bytes) -> None:
        self.turns.append(turns)
        self.pointers += pointers
        self.rows += len(turns[0])
        if self.rows >= HELD_TURNS:
            self.file = self.file or tempfile.TemporaryFile()
            self.blocks.append((self.file.tell(), self.rows))
            pickle.dump(bytes(self.pointers), self.file)
            pickle.dump(self.turns, self.file)
            self.pointers, self.turns, self.rows = bytearray(), [], 0

    def _read(self, place: int) -> tuple[bytes, list]:
        self.file.seek(place)
        return pickle.load(self.file), pickle.load(self.file)

    def edits(self, state: int) -> bytearray:
        """One byte per turn, first turn first: inserted turns before it and its own edit."""
        found = bytearray()
        for pointers in [self.pointers, *(self._read(place)[0] for place, _ in reversed(self.blocks))]:
            for i in range(len(pointers) - 4, -1, -4):
                pointer = pointers[i + state]
                found.append(pointer >> 2)
                state = pointer & 3
        found.reverse()
        return found

    def all_turns(self) -> Iterator[tuple]:
        for place, _ in self.blocks:
            yield from self._read(place)[1]
        yield from self.turns


def _repaired(conv: int, held: _Held, costs: tuple, ranks: tuple) -> Iterator[tuple]:
    """The edits of a finished conversation."""
    ends = []
    for state in range(4):
        last, inserts = state, 0
        while last not in _COMPLETE:
            last, inserts = _NEXT[last, _missing(last)], inserts + 1
        ends.append((costs[state] + INSERT_COST * inserts, ranks[state], inserts, state))
    _, _, trailing, state = min(ends)
    edits, at, step, state = held.edits(state), 0, 0, _NOTHING

    def insert() -> tuple:
        role = "assistant" if _missing(state) == "a" else "user"
        return conv, step, "insert", None, None, None, role, ""

    for turns in held.all_turns():
        for turn, role, text, fault in zip(*turns):
            for _ in range(edits[at] & 3):
                yield insert()
                state, step = _NEXT[state, _missing(state)], step + 1
            edit = ("delete", "rerole", "keep")[edits[at] >> 2]
            new = role
            if edit == "rerole":
                new = "assistant" if _missing(state) == "a" else "user"
            if edit != "delete":
                state = _NEXT[state, new[0]]
            yield conv, step, edit, turn, role, fault or None, new, text
            at, step = at + 1, step + 1
    for _ in range(trailing):
        yield insert()
        state, step = _NEXT[state, _missing(state)], step + 1


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _EDITS.split(", ")], dtype=object)
    return frame.astype({"conv_id": "int64", "step": "int64", "turn": "Int64"})


def _runs(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal ids."""
    cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    start = (0, _FAR, _FAR, _FAR), (0, 4, 4, 4)
    conv, held, (costs, ranks) = None, _Held(), start
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        # Turn numbers as Python integers, so that null stays apart from 0.
        turns = [None if none else turn for turn, none in zip(batch["turn"].tolist(), batch["no_turn"].tolist())]
        roles, texts, faults = (batch[c].tolist() for c in ("role", "text", "fault"))
        for first, last in _runs(ids) if len(ids) else ():
            if ids[first] != conv:
                if conv is not None:
                    yield from _repaired(conv, held, costs, ranks)
                conv, held, (costs, ranks) = int(ids[first]), _Held(), start
            pointers = bytearray()
            for role, fault in zip(roles[first:last], faults[first:last]):
                costs, ranks, pointer = _after(costs, ranks, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
                pointers += pointer
            held.add((turns[first:last], roles[first:last], texts[first:last], faults[first:last]), pointers)
    if conv is not None:
        yield from _repaired(conv, held, costs, ranks)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edits = _edits(batches)
    while rows := list(islice(edits, FRAME_ROWS)):
        yield _frame(rows)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and the inserted turns.

    The result is grouped by conversation and ordered by ``step`` inside its
    partitions. ``edit`` is one of

    * ``keep``, free;
    * ``rerole``, cost 1: ``role`` becomes user or assistant;
    * ``delete``, cost 2: the repaired conversation lacks the turn;
    * ``insert``, cost 5: an empty turn is added, without ``turn`` and ``original_role``.

    ``fault`` is ``blank`` (only white space), ``duplicate`` (an earlier turn
    has the same role and text) or ``truncated`` (no full stop, exclamation or
    question mark at the end), the first that holds. Blank and duplicate turns
    are always deleted; a truncated turn that stays costs 5 more. The edits of
    a conversation are its cheapest ones, and of equally cheap ones those
    whose initials D, I, K, R come first in the alphabet.

    Roles count by their first letter. Turns without number come first, turns
    of one number are ordered by role and text, null roles and texts are
    empty, and rows without ``conv_id`` are left out. An empty table gives an
    empty one.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Both sorts below run within the conversation's partition: the turns are shuffled once.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    end = F.substring(F.regexp_replace("text", f"{SPACE}+$", ""), -1, 1)
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    dealt = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    ordered = dealt.select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnull("turn").alias("no_turn"), "role", "text", fault.alias("fault")
    ).sortWithinPartitions("conv_id", F.desc("no_turn"), "turn", "role", "text")
    return ordered.mapInPandas(_repair, _EDITS)


class _Report:
    """Figures of one conversation, added up edit by edit."""

    def __init__(self, conv: int):
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.last = self.before = None
        self.turns, self.audit, self.hash, self.empty = 0, [], hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, original: str | None, fault: str | None, role: str, text: str) -> None:
        self.audit.append(edit[0].upper())
        self.cost += EDIT_COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "delete" else 0)
        if edit != "insert":
            if fault:
                self.faults[fault] += 1
            if self.before is not None and self.before + original[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = original[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != "delete":
            self.hash.update((("" if self.empty else "\n") + role + ":" + text).encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, report = [c.split()[0] for c in _REPORT.split(", ")], None
    for batch in batches:
        rows = []
        # Turn numbers beyond 2 ** 53 would lose digits as floating-point numbers; they arrive as text.
        turns = [None if turn is None else int(turn) for turn in batch["turn"]]
        columns = (batch[c].tolist() for c in ("original_role", "fault", "role", "text"))
        for conv, edit, turn, *rest in zip(batch["conv_id"].tolist(), batch["edit"].tolist(), turns, *columns):
            if report is None or report.conv != conv:
                rows += [report.row()] if report else []
                report = _Report(conv)
            report.add(edit, turn, *rest)
        yield pd.DataFrame(rows, columns=names)
    if report:
        yield pd.DataFrame([report.row()], columns=names)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` its faults, the cost of its repair, and digests of the edits and the result.

    ``gaps`` is the number of missing turn numbers between the smallest and
    the largest, ``illegal`` that of neighbouring turns whose roles may not
    follow each other, ``audit`` the initials of all edits in order, and
    ``repaired_sha256`` the hash of the repaired turns as lines ``role:text``.
    Odd rows are treated as by ``repaired_turns``, whose edits are added up
    where they arise, without another shuffle.
    """
    edits = repaired_turns(turns).withColumn("turn", F.col("turn").cast("string"))
    return edits.mapInPandas(_report, _REPORT)


def with_all_conversations(reports: DataFrame, conversations: DataFrame) -> DataFrame:
    """``reports`` with a row also for those ``conv_id`` of ``conversations`` that have no turns left."""
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = {c: F.lit(0) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    none |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(reports, "conv_id", "left").select("conv_id", *[F.coalesce(c, v).alias(c) for c, v in none.items()])

"""Repairs the turns of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Blank and repeated turns must go; a turn that is cut off
costs extra to keep. Four edits lead there: Keep, Rerole a turn to the role
that may come next, Delete it, or Insert an empty one.

What the rest of a conversation costs depends only on which role came last, so
four numbers describe it. Up to a common offset these vectors take few values,
and so does a turn. The step over every vector and every block of
``BLOCK`` turns is worked out once; a conversation is then read from its end,
one lookup per block. To write down the edits, each block is expanded again
from the vector behind it, and the first of the equally cheap edits is taken.

A conversation is never held in memory. Its turns pass through a task twice in
order: first as one byte each, which decides the edits, then with their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys

BLOCK = 3
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing kept yet, then the role of the last turn kept.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
# The role that a new or changed turn takes in each state.
NEXT = (USER, USER, ASSISTANT, USER)
# A turn is 0 if it must go, else 1 + 2 * place in this string (3: none of them) + 1 if it is cut off.
INITIALS = "sua"
SYMBOLS = 9


def _kept(state: int, role: int) -> int | None:
    """The state after keeping a turn of this role, if it may stand there."""
    allowed = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
    return allowed.get((state, role))


class RepairTables:
    """Steps over single turns and over blocks, for every cost vector that can occur."""

    def __init__(self):
        end = self._with_inserts([0, np.inf, np.inf, 0])
        self.vectors = [end]
        numbers, steps = {end: 0}, []
        for vector in self.vectors:
            steps.append([])
            for symbol in range(SYMBOLS):
                before = self._before(vector, symbol)
                least = min(before)
                before = tuple(cost - least for cost in before)
                if before not in numbers:
                    numbers[before] = len(self.vectors)
                    self.vectors.append(before)
                steps[-1].append((numbers[before], least))
        self.step, self.added = np.array(steps).astype(int).transpose(2, 0, 1)
        self.edits = [[[self._first_edits(v, symbol, state) for state in range(4)] for symbol in range(SYMBOLS)] for v in self.vectors]
        # Blocks are numbers to base SYMBOLS, the first turn being the highest digit.
        codes = np.arange(SYMBOLS**BLOCK)
        self.block_step = np.repeat(np.arange(len(self.vectors))[:, None], len(codes), axis=1)
        self.block_added = np.zeros_like(self.block_step)
        for place in range(BLOCK):
            digit = codes // SYMBOLS**place % SYMBOLS
            self.block_added += self.added[self.block_step, digit]
            self.block_step = self.step[self.block_step, digit]

    @staticmethod
    def _with_inserts(costs: list[float]) -> tuple[int, ...]:
        for _ in range(3):
            costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        return tuple(int(cost) for cost in costs)

    @staticmethod
    def _options(after: tuple[int, ...], symbol: int, state: int) -> dict[str, tuple[int, int]]:
        """Cost of the rest and next state for each edit of one turn."""
        options = {"D": (DELETE + after[state], state)}
        if symbol:
            role, cut_off = divmod(symbol - 1, 2)
            extra, kept = CUT_OFF * cut_off, _kept(state, role)
            if kept is not None:
                options["K"] = (extra + after[kept], kept)
            options["R"] = (extra + RETYPE + after[NEXT[state]], NEXT[state])
        return options

    def _before(self, after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
        return self._with_inserts([min(self._options(after, symbol, state).values())[0] for state in range(4)])

    def _first_edits(self, after: tuple[int, ...], symbol: int, state: int) -> tuple[str, int]:
        """The cheapest edits up to and including this turn, and the state they lead to; of equally cheap ones the first in ASCII."""
        before, inserts = self._before(after, symbol), ""
        while True:
            options = self._options(after, symbol, state) | {"I": (INSERT + before[NEXT[state]], NEXT[state])}
            edit = min(e for e, (cost, _) in options.items() if cost == before[state])
            state = options[edit][1]
            if edit != "I":
                return inserts + edit, state
            inserts += edit

    def repair(self, turns: bytes) -> tuple[int, list[str]]:
        """Cost of the cheapest repair and the edits for each turn: inserts before it, then its own; the last entry is what follows them all."""
        symbols = np.frombuffer(turns, np.uint8)
        lead = len(symbols) % BLOCK
        blocks = symbols[lead:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
        vector, cost, behind = 0, 0, []
        for block in blocks[::-1].tolist():
            behind.append(vector)
            cost += self.block_added[vector, block]
            vector = self.block_step[vector, block]
        behind.append(vector)
        for symbol in symbols[:lead][::-1]:
            cost += self.added[vector, symbol]
            vector = self.step[vector, symbol]
        cost += self.vectors[vector][START]

        state, edits, start = START, [], 0
        for end, vector in zip(range(lead, len(symbols) + 1, BLOCK), reversed(behind)):
            afters = []
            for symbol in reversed(turns[start:end]):
                afters.append(vector)
                vector = self.step[vector, symbol]
            for symbol, after in zip(turns[start:end], reversed(afters)):
                text, state = self.edits[after][symbol][state]
                edits.append(text)
            start = end
        tail = ""
        while state in (SYSTEM, USER):
            tail, state = tail + "I", NEXT[state]
        return int(cost), [*edits, tail]


tables = cache(RepairTables)

_REPAIRED = ("turn", "fault", "old_role", "edit", "role", "text")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, each conversation first without and then with its texts, to repaired turns."""
    symbols, edits, at, state = bytearray(), [], 0, START
    for batch in batches:
        rows, origin = [], []

        def insert(row: int, text: str, state: int) -> int:
            for _ in text:
                state = NEXT[state]
                origin.append(row)
                rows.append((None, None, None, "I", ROLES[state], ""))
            return state

        columns = [batch.column(name).to_pylist() for name in ("with_text", "symbol", "turn", "fault", "role", "text")]
        for row, (with_text, symbol, turn, fault, role, text) in enumerate(zip(*columns)):
            if not with_text:
                symbols.append(symbol)
                continue
            if symbols:
                edits, at, state = tables().repair(bytes(symbols))[1], 0, START
                symbols = bytearray()
            *inserts, edit = edits[at]
            at += 1
            state = insert(row, inserts, state)
            if edit == "D":
                new = None
            elif edit == "R":
                state = NEXT[state]
                new = ROLES[state]
            else:
                state, new = _kept(state, (symbol - 1) // 2), role
            origin.append(row)
            rows.append((turn, fault, role, edit, new, text))
            if at == len(edits) - 1:
                insert(row, edits[at], state)
        if rows:
            values = [pa.array(column, batch.schema.field("turn").type if name == "turn" else pa.string()) for name, column in zip(_REPAIRED, zip(*rows))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(origin)), *values], ["conv_id", *_REPAIRED])


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``(conv_id, turn, role, text)`` with its fault and edit, and the turns inserted.

    ``fault`` is the first that applies: ``blank`` (nothing but white space),
    ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``), else NULL. ``edit``
    is K, R, D or I; ``role`` and ``text`` are those of the repaired
    conversation, with a NULL role for turns that go. ``old_role`` is NULL
    where a turn is inserted.

    Turns are ordered by number, those without one first; turns that share a
    number, by role and text. NULL roles and texts count as empty; rows
    without conv_id form one conversation; further columns are ignored. Rows
    come out with each conversation together and in order within a partition.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    told = F.rtrim("text", F.lit(WHITE_SPACE))
    # Copies of a turn are numbered apart from the rest of their conversation, so a long one is spread over tasks.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.withColumn("copy", copy).withColumn(
        "fault",
        F.when(told == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(told, F.lit(1)).isin(".", "!", "?"), "truncated"),
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    cut_off = F.coalesce((F.col("fault") == "truncated").cast("int"), F.lit(0))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * role + cut_off)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy"))
    rows = rows.withColumn("symbol", symbol).withColumn("place", place).withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    twice = rows.select(
        "conv_id", "with_text", "place", "symbol", "turn", *[F.when(F.col("with_text"), F.col(c)).alias(c) for c in ("fault", "role", "text")]
    ).sortWithinPartitions("conv_id", "with_text", "place")
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return twice.mapInArrow(
        _apply_edits, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, fault string, old_role string, edit string, role string, text string"
    )


class _Report:
    """Sums of one conversation while its turns pass by."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last = 0, None, None
        self.illegal, self.cost, self.role = 0, 0, None
        self.edits, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, turn: int | None, fault: str | None, old_role: str | None, edit: str, role: str | None, text: str) -> None:
        self.edits.append(edit)
        self.cost += {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
            self.cost += CUT_OFF * (fault == "truncated" and edit != "D")
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, report = None, _Report()

    def finished() -> pa.RecordBatch:
        row = report.row()
        return pa.RecordBatch.from_arrays([ids, *[pa.array([value]) for value in row.values()]], ["conv_id", *row])

    for batch in batches:
        done = []
        columns = [batch.column(name).to_pylist() for name in ("conv_id", *_REPAIRED)]
        for row, (conv_id, *values) in enumerate(zip(*columns)):
            if ids is None or ids[0].as_py() != conv_id:
                if ids is not None:
                    done.append(finished())
                ids, report = batch.column("conv_id").slice(row, 1), _Report()
            report.add(*values)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if ids is not None:
        yield finished()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, what ``repair_turns`` did and what that cost.

    ``gaps`` are turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` has the edits in
    order and ``repaired_sha256`` digests the repaired ``role:text`` lines.
    With ``conversations`` (a table with ``conv_id``), exactly those are
    reported; one without turns has zeros, no edits and the digest of nothing.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    report = repair_turns(turns).mapInArrow(_sum_up, f"conv_id {kind}, {_REPORT}")
    if conversations is None:
        return report
    nothing = _Report().row()
    every = join_keys(conversations.select("conv_id").distinct(), report, ["conv_id"], "left")
    return every.select("conv_id", *[F.coalesce(F.col(name), F.lit(value)).alias(name) for name, value in nothing.items()])

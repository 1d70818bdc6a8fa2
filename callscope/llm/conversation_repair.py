"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
pairs. There is exactly one such string of roles for each feasible length. The turns are aligned with
all of these target strings (Wagner-Fischer), and the cheapest alignment says which turns to keep,
relabel, delete or insert.

All targets end alike, so a cell of the table, the cheapest way to turn the last turns into the last
letters, holds for every length. A quick repair gives a cost that the best one can't exceed. Cells
whose surplus or lack of letters alone costs more are left out (Ukkonen's band), so sound
conversations take a table of a few columns. The audits of all lengths that cost the same are traced
side by side, and the least one in ASCII order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import map_rows

#: Costs of the edits; a turn that was cut off and stays costs ``CUT_OFF`` more.
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
SOUND_PAIRS = {"su", "ua", "au"}
#: Cost of what can't be done.
NEVER = 1 << 28

COLUMNS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def quick_cost(turns: str) -> int:
    """Cost of a simple repair: missing turns are inserted, other roles relabelled (see `best_edits`)."""
    live = turns.replace("x", "")
    cost, expected, system = 0, "u", live[:1] in ("s", "S")
    for turn in live[system:]:
        if turn in "uUaA":
            cost += INSERT * (turn.lower() != expected)
            expected = "a" if turn in "uU" else "u"
        else:
            cost += RELABEL
            expected = "a" if expected == "u" else "u"
    cost += INSERT * (expected == "a") + 2 * INSERT * (system and len(live) == 1)
    cost += CUT_OFF * sum(map(str.isupper, live))
    return min(cost, DELETE * len(live)) + DELETE * (len(turns) - len(live))


class _Table:
    """Cheapest costs from turn ``i`` on, for ``surplus`` = letters left - turns left that may stay.

    Row ``i`` holds two layers: the letters left are pairs of user and assistant only, or a system
    turn still comes before them. Every ``step``-th row is kept, the others are worked out again.
    """

    def __init__(self, turns: str):
        self.turns = turns
        slack = quick_cost(turns) - DELETE * turns.count("x")
        self.zero = slack // DELETE + 1
        self.surplus = np.arange(-self.zero, slack // INSERT + 1)
        self.live = [0] * (len(turns) + 1)
        for i in range(len(turns) - 1, -1, -1):
            self.live[i] = self.live[i + 1] + (turns[i] != "x")
        last = np.where(self.surplus < 0, NEVER, INSERT * self.surplus)
        self.step = isqrt(len(turns)) + 1
        self.kept = {len(turns): np.array([last, np.full_like(last, NEVER)])}
        self.block: dict[int, np.ndarray] = {}
        row = self.kept[len(turns)]
        for i in range(len(turns) - 1, -1, -1):
            row = self.before(i, row)
            if i % self.step == 0:
                self.kept[i] = row

    def costs(self, i: int, letters: np.ndarray | int):
        """What it costs to let turn ``i`` stand for the first of the last ``letters`` letters."""
        turn = self.turns[i]
        own = {"u": 0, "a": 1}.get(turn.lower(), 2)
        return CUT_OFF * turn.isupper() + RELABEL * (letters % 2 != own)

    def before(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row ``i`` from row ``i + 1``."""
        if self.turns[i] == "x":
            return below + DELETE
        letters = self.surplus + self.live[i]
        deleted = np.full_like(below, NEVER)
        deleted[:, :-1] = below[:, 1:]
        pairs = np.minimum(deleted[0] + DELETE, below[0] + self.costs(i, letters))
        pairs[letters < 0] = NEVER
        pairs = np.minimum.accumulate(pairs - INSERT * self.surplus) + INSERT * self.surplus
        system = deleted[1] + DELETE
        if self.turns[i] in "sS":
            system = np.minimum(system, deleted[0] + CUT_OFF * self.turns[i].isupper())
        return np.minimum([pairs, system], NEVER)

    def row(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        if i not in self.block:
            end = min(i - i % self.step + self.step, len(self.turns))
            self.block = {end: self.kept[end]}
            for k in range(end - 1, i - 1, -1):
                self.block[k] = self.before(k, self.block[k + 1])
        return self.block[i]

    def moves(self, i: int, layer: int, at: int) -> Iterator[tuple[str, int, int, int]]:
        """The edits that keep a cell's cost, with the cell that each leads to."""
        here = self.row(i)
        cost, letters = here[layer, at], at - self.zero + self.live[i]
        if layer == 0 and letters > 0 and at and here[0, at - 1] + INSERT == cost:
            yield "I", i, 0, at - 1
        if i == len(self.turns):
            return
        below, live = self.row(i + 1), self.turns[i] != "x"
        if at + live < len(self.surplus):
            if below[layer, at + live] + DELETE == cost:
                yield "D", i + 1, layer, at + live
            if layer and self.turns[i] in "sS" and below[0, at + 1] + CUT_OFF * self.turns[i].isupper() == cost:
                yield "K", i + 1, 0, at + 1
        if live and layer == 0 and letters > 0 and below[0, at] + self.costs(i, letters) == cost:
            yield "K" if "ua"[letters % 2] == self.turns[i].lower() else "R", i + 1, 0, at


@lru_cache(1 << 16)
def best_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equal ones the least audit in ASCII order.

    ``turns`` has a letter per turn: ``u``, ``a`` or ``s`` by its role, ``o`` for any other, in upper
    case if the turn was cut off, or ``x`` if it has to go. The audit holds ``K`` (keep), ``R``
    (relabel), ``D`` (delete) and ``I`` (insert) in order.
    """
    table = _Table(turns)
    letters = table.surplus + table.live[0]
    totals = np.where((letters % 2 == 0) & (letters >= [[0], [2]]), table.row(0), NEVER)
    cost = int(totals.min())
    cells = {(0, int(layer), int(at)) for layer, at in zip(*np.nonzero(totals == cost))}
    audit = []
    while not any(i == len(turns) and layer == 0 and at == table.zero for i, layer, at in cells):
        found = {move for cell in cells for move in table.moves(*cell)}
        edit = min(found)[0]
        audit.append(edit)
        cells = {move[1:] for move in found if move[0] == edit}
    return cost, "".join(audit)


def turn_letters(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """A letter per turn as `best_edits` takes them, and the blank, duplicate and truncated turns counted.

    A turn counts once, by the first of these faults that it has. It is a duplicate if its role and
    text came before, and truncated if its last character that isn't blank doesn't end a sentence.
    """
    seen, letters, faults = set(), [], [0, 0, 0]
    for role, text in turns:
        words = text.rstrip(BLANKS)
        fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("u", "a", "s") else "o"
        letters.append("x" if fault in (0, 1) else letter.upper() if fault == 2 else letter)
    return "".join(letters), faults


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; inserted ones are empty."""
    size = len(audit) - audit.count("D")
    names = ["assistant", "user"]
    rows, repaired = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            left = size - len(repaired)
            repaired.append((role if edit == "K" else names[left % 2 == 0], text))
    return repaired


def repair(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, the cheapest repair and the repaired turns (see ``COLUMNS``).

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken by number, those without one first, equal numbers by role and text. Null roles and texts
    count as empty, and rows without a ``conv_id`` as one conversation. ``gaps`` are the numbers
    missing between the first and last turn; ``illegal`` are the neighbours whose roles don't follow
    each other. An empty table gives none. A conversation is repaired in one task, which holds its turns.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )

    def convert(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            _, numbers, roles, texts = zip(*group)
            found = list(zip(roles, texts))
            known = {n for n in numbers if n is not None}
            letters, faults = turn_letters(found)
            illegal = sum(a[:1] + b[:1] not in SOUND_PAIRS for a, b in pairwise(roles))
            cost, audit = best_edits(letters)
            repaired = [{"role": role, "text": text} for role, text in apply_edits(found, audit)]
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            yield conv_id, gaps, *faults, illegal, cost, audit, repaired

    return map_rows(ordered, COLUMNS, convert, batch_rows=200)

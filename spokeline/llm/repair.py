"""Cheapest repairs of conversations with missing, repeated and broken turns.

A sound conversation is empty or an optional system turn and then pairs of a user's and an
assistant's turn. Repairs are found by weighted deduction: an item says that the first `at`
rows are dealt with and which turn was written last. From an item and an edit follows another
item, which is never lighter, so that an agenda which always takes the lightest item has
found its best derivation; it ends with the item that stands for the whole conversation.
Weights are (cost, audit): the edits' initials tell equal costs apart.

Spark sorts each conversation's rows; a task then reads them in blocks, so that only one block
and the undecided ends of a few audits are in memory, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLOCK = 5_000
SAID = re.compile(r"[^ \t-\r]")
ENDS = re.compile(r"[.!?][ \t-\r]*\Z")
#: What was written last (nothing, or the initial of a role), and what may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND = {"", "a"}
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def fault(text: str, seen: bool) -> str:
    """The first fault of a turn: blank, duplicate (`seen` before), truncated or none."""
    if not SAID.search(text):
        return "blank"
    return "duplicate" if seen else "" if ENDS.search(text) else "truncated"


def wanted_role(last: str) -> str:
    """The role of a turn that is written anew."""
    return "assistant" if last == "u" else "user"


def edits(role: str, wrong: str, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits of one row after `last`: their initial, cost and what is then written last."""
    yield DELETE, COST[DELETE], last
    if wrong not in ("blank", "duplicate"):
        more = TRUNCATED_COST if wrong else 0
        yield REROLE, COST[REROLE] + more, wanted_role(last)[0]
        if role[:1] and role[0] in FOLLOWS[last]:
            yield KEEP, COST[KEEP] + more, role[0]


@dataclass
class Derivation:
    """A way to deal with all rows so far; `audit` lacks the beginning that all ways share."""

    cost: int = 0
    audit: str = ""
    last: str = ""
    text: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    turns: int = 0

    def replay(self, rows: list[tuple[str, str, str]], audit: str) -> None:
        """Write what the edits `audit` leave of the rows."""
        rest = iter(rows)
        for edit in audit:
            role, text, _ = ("", "", "") if edit == INSERT else next(rest)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = wanted_role(self.last)
            self.text.update(("\n" if self.turns else "").encode() + f"{role}:{text}".encode("utf-8", "replace"))
            self.last, self.turns = role[0], self.turns + 1


def lightest(ways: list[Derivation], rows: list[tuple[str, str, str]], final: bool) -> list[Derivation]:
    """The lightest continuations of `ways` over rows (role, text, fault), one for each turn that
    can be last; if `final`, only the lightest sound one."""
    agenda = [(w.cost, w.audit, 0, w.last, i) for i, w in enumerate(ways)]
    heapq.heapify(agenda)
    done, goals = set(), []
    while agenda:
        cost, audit, at, last, way = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and (last in SOUND or not final):
            goals.append((cost, audit, way))
            if final:
                break
        new = wanted_role(last)[0]
        heapq.heappush(agenda, (cost + COST[INSERT], audit + INSERT, at, new, way))
        if at < len(rows):
            role, _, wrong = rows[at]
            for edit, more, then in edits(role, wrong, last):
                heapq.heappush(agenda, (cost + more, audit + edit, at + 1, then, way))
    found = []
    for cost, audit, way in goals:
        old = ways[way]
        new = Derivation(cost, audit, old.last, old.text.copy(), old.turns)
        new.replay(rows, audit[len(old.audit):])
        found.append(new)
    return found


class Conversation:
    """One conversation's rows, taken in order."""

    def __init__(self):
        self.rows: list[tuple[str, str, str]] = []
        self.ways, self.audit = [Derivation()], []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.first = self.turn = None
        self.turns = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        wrong = fault(text, seen)
        self.faults[wrong] += 1
        if turn is not None and turn != self.turn:
            self.turns += 1
            self.turn, self.first = turn, turn if self.first is None else self.first
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if len(self.rows) == BLOCK:
            self.ways = lightest(self.ways, self.rows, False)
            shared = len(os.path.commonprefix([w.audit for w in self.ways]))
            self.audit.append(self.ways[0].audit[:shared])
            for way in self.ways:
                way.audit = way.audit[shared:]
            self.rows = []
        self.rows.append((role, text, wrong))

    def result(self) -> tuple:
        best = lightest(self.ways, self.rows, True)[0]
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, best.cost,
                "".join(self.audit) + best.audit, best.text.hexdigest())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation: conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit, repaired_sha256.

    turns: conv_id, turn, role, text; other columns don't matter. Rows follow each other by turn,
    null ones first, then by role and text; a null role or text is an empty one. A null conv_id is
    a conversation too. A conversation without rows has no result.
    """
    rows = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    placed = (rows.repartition("conv_id").withColumn("seen", F.row_number().over(before) > 1)
              .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", *[c.split()[0] for c in RESULT.split(", ")]]
        each = (r for b in batches for r in zip(*[b[c].astype(object).where(b[c].notna(), None) for c in b.columns]))
        found = []
        for conv_id, own in groupby(each, key=lambda r: r[0]):
            conversation = Conversation()
            for _, turn, role, text, seen in own:
                conversation.add(None if turn is None else int(turn), role, text, seen)
            found.append((conv_id, *conversation.result()))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    return placed.mapInPandas(repair, f"conv_id string, {RESULT}").withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))

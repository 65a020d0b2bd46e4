"""Repairs compared with trying every series of edits. All turns are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np

from spokeline.llm import repair


def apply_edits(rows, audit):
    """Cost and written turns of a series of edits; none if it doesn't fit or isn't sound."""
    rest, cost, out, seen = list(rows), 0, [], []
    for edit in audit:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((due, ""))
            cost += 2
            continue
        if not rest:
            return None
        role, text = rest.pop(0)
        blank, again = not re.search(r"[^ \t-\r]", text), (role, text) in seen
        seen.append((role, text))
        if edit == "D":
            cost += 3
            continue
        if blank or again:
            return None
        cost += (edit == "R") * 2 + (not re.search(r"[.!?][ \t-\r]*\Z", text))
        out.append((due if edit == "R" else role, text))
    sound = re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out))
    return (cost, audit, out) if sound and not rest else None


def plain_repair(rows):
    longest = 2 * len(rows) + 2
    tries = (apply_edits(rows, "".join(a)) for n in range(longest + 1) for a in itertools.product("DIKR", repeat=n)
             if n - a.count("I") == len(rows))
    return min(t for t in tries if t)


TURNS = [(r, t) for r in ("system", "user", "assistant", "") for t in ("Yes.", "No?\n", "cut off", " \t")]


def test_repairs_are_the_cheapest_of_all(spark):
    rng = np.random.default_rng(0)
    cases = [[TURNS[i] for i in rng.integers(0, len(TURNS), n)] for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3)]
    table = [(c, i, *row, 0) for c, rows in enumerate(cases) for i, row in enumerate(rows)]
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(table, "conv_id long, turn long, role string, text string, cost int")).collect()}
    for c, rows in enumerate(cases):
        if rows:
            cost, audit, out = plain_repair(rows)
            said = "\n".join(f"{r}:{t}" for r, t in out)
            assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, audit, hashlib.sha256(said.encode()).hexdigest())
    assert 0 not in found


def test_faults_are_counted_in_order_of_turns(spark):
    rows = [(1, 7, "assistant", "Fine."), (1, 2, "user", "How are you?"), (1, 2, "user", "How are you?"), (1, None, "system", "Be kind"), (1, 4, None, None),
            (2, None, "user", "Hello."), (None, 1, "user", "Hello.")]
    found = {r.conv_id: tuple(r)[1:7] for r in repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: (3, 1, 1, 1, 3, 7), 2: (0, 0, 0, 0, 0, 2), None: (0, 0, 0, 0, 0, 2)}
    assert repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").limit(0)).collect() == []


def test_long_conversations_are_repaired_block_by_block(monkeypatch):
    rng = np.random.default_rng(2)
    for _ in range(30):
        rows = [TURNS[i] for i in rng.integers(0, len(TURNS), 60)]
        results = []
        for block in (5000, 7, 1):
            monkeypatch.setattr(repair, "BLOCK", block)
            whole = repair.Conversation()
            for i, (role, text) in enumerate(rows):
                whole.add(i, role, text, (role, text) in rows[:i])
            results.append(whole.result())
        assert results[0] == results[1] == results[2]

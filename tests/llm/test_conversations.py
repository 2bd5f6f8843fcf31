"""Repaired conversations against a search through all possible edits. All turns are made up."""

import hashlib
import random
import re
from itertools import product

from loomstat.llm.conversations import repair_reports, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        content = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not content else "duplicate" if (role, text) in seen
                     else "truncated" if content[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, letters, repaired lines) by trying every edit of every row."""
    faults, best = faults_of(rows), None
    moves = [[("I" * n + e) for n in range(3) for e in ("D" if f in ("blank", "duplicate") else "DKR")] for f in faults]
    for plan in product(*moves, ("", "I", "II")):
        letters = "".join(plan)
        options, row = [], 0
        cost = 0
        for e in letters:
            if e == "I":
                options.append([("user", ""), ("assistant", "")])
                cost += 3
                continue
            role, text = rows[row]
            cost += {"D": 4, "K": 0, "R": 3}[e] + 3 * (e != "D" and faults[row] == "truncated")
            options += [[(role, text)]] if e == "K" else [[("user", text), ("assistant", text)]] if e == "R" else []
            row += 1
        if best and (cost, letters) >= best[:2]:
            continue
        for turns in product(*options):
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
                best = cost, letters, [f"{role}:{text}" for role, text in turns]
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    talks = {n: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Hi.", "Why?", "and so", " ", "No! \n"]))
                 for _ in range(rng.randint(1, 4))] for n in range(60)}
    table = spark.createDataFrame([(n, i, role, text, "x") for n, rows in talks.items() for i, (role, text) in enumerate(rows)],
                                  "conv_id int, turn int, role string, text string, edits string")
    turns = {}
    for r in repair_turns(table.repartition(7)).collect():
        turns.setdefault(r.id, []).append(r)
    for r in repair_reports(table).collect():
        cost, letters, lines = cheapest(talks[r.conv_id])
        assert (r.cost, r.audit) == (cost, letters)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [f"{t.role}:{t.text}" for t in turns[r.conv_id] if t.edit != "D"] == lines
        faults = faults_of(talks[r.conv_id])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))


def test_long_and_odd_conversations(spark):
    long = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(60000) if n % 1000 != 7]
    odd = [(None, None, None, None), (None, 3, "user", "Who?"), (None, 3, "user", "Who?"), (None, 9, "assistant", "Me."),
           (2, None, "user", "Eh?"), (2, None, "assistant", "x" * 300000 + ".")]
    table = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_reports(table).collect()}
    assert (got[1].gaps, got[1].illegal, got[1].cost, got[1].audit.count("I")) == (60, 60, 180, 60)
    assert (got[None].gaps, got[None].blank, got[None].duplicate, got[None].audit) == (5, 1, 1, "DKDK")
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 6, "IKKI")  # equal turn numbers go by role
    assert repair_reports(table.limit(0)).collect() == repair_turns(table.limit(0)).collect() == []

"""Repairs of conversations against a search through all cheapest edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from settleflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, section string, head string"
BLANK = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Faults, least cost and edits, and repaired turns, from all edits of every length of the result."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(BLANK)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # best[roles so far, shortened to what matters] = (cost, edits, turns): a table over the turns read.
    ok = lambda s: re.fullmatch("(s?(ua)*u?)?", s) is not None
    state = lambda s: ("s" if s == "s" else s[-1:], len(s) > 0)

    def insert(table):
        for _ in range(3):
            for cost, edits, out in list(table.values()):
                for role in ("user", "assistant"):
                    add(table, (cost + 2, edits + "I", [*out, (role, "")]))

    def add(table, entry):
        roles = "".join(r[:1] or "?" for r, _ in entry[2])
        if ok(roles) and (state(roles) not in table or entry[:2] < table[state(roles)][:2]):
            table[state(roles)] = entry

    table = {}
    add(table, (0, "", []))
    insert(table)
    for (role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for cost, edits, out in table.values():
            add(after, (cost + 3, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                add(after, (cost + extra, edits + "K", [*out, (role, text)]))
                for new in ("user", "assistant"):
                    add(after, (cost + 2 + extra, edits + "R", [*out, (new, text)]))
        insert(after)
        table = after
    sound = [e for e in table.values() if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in e[2]))]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [illegal], min(sound, key=lambda e: e[:2])


@pytest.mark.parametrize("section", [3, repair.SECTION])
def test_equals_plain_repair(spark, monkeypatch, section):
    monkeypatch.setattr(repair, "SECTION", section)
    # Invented chat turns, damaged on purpose.
    rng = random.Random(section)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            for _ in range(rng.choice([1, 1, 1, 2])):
                role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
                rows.append((conv, turn * rng.choice([1, 1, 2]) if rng.random() < 0.97 else None, role, rng.choice(["Yes.", "No! \n", "a", "b", "ü?", f"{turn}.", " \x0b", None, "..."])))
    rows += [(500, None, "user", "long " * 100_000), (501, 3, "system", "Only this.")]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows] + [(None, 1, "user", "no id", "", "")], SCHEMA).repartition(5)
    audits, repaired = repair.repair_conversations(df)
    turns, result = defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for r in repaired.collect():
        result[r["conv_id"]].append((r["step"], r["role"], r["text"]))
    got = audits.collect()
    assert sorted(r["conv_id"] for r in got) == sorted(turns)
    for r in got:
        own = sorted(turns[r["conv_id"]])
        numbers = [n for known, n, _, _ in own if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        counts, (cost, edits, out) = plain_repair([t[2:] for t in own])
        assert list(r)[1:] == [gaps, *counts, cost, edits]
        assert [t[1:] for t in sorted(result[r["conv_id"]])] == out


def test_no_rows(spark):
    audits, repaired = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.collect() == repaired.collect() == []

"""The trie of conversations, and digests of spread texts, against plain loops."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from settleflow.llm import digests
from settleflow.llm.prefix_trie import NODE, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def plain_trie(rows, extra):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(turns[c])) for c in {*turns, *extra}}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), children, leaves, saved, sorted(c for c in convs if len(paths[c]) == len(node)))
    return out


def test_equals_plain_trie(spark):
    # Short invented turns; few different ones, so that conversations share prefixes.
    rng = random.Random(4)
    rows = []
    for conv in range(-20, 60):
        for turn in range(rng.choice([1, 3, 7, 8, 9, 16, 17, 40])):
            rows.append((conv, turn, rng.choice(["user", "user", "user", None]), "é" * (turn % 3) if rng.random() < 0.9 else rng.choice([None, "no", "long " * 5000])))
    rows += [(7, None, "system", "first"), (8, None, "system", "first"), *[(9, 99, "user", "again")] * 3]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows] + [(None, 1, "user", "no id", "", "")], SCHEMA)
    nodes, ends = prefix_trie(df, spark.createDataFrame([(1000,), (1001,), (3,), (None,)], "conv_id long"))
    want = plain_trie(rows, [1000, 1001])
    reached = defaultdict(list)
    for r in ends.collect():
        reached[tuple(r[c] for c in NODE)].append(r["conv_id"])
    got = nodes.collect()
    assert len(got) == len(want)
    for r in got:
        ended = sorted(reached[tuple(r[c] for c in NODE)])
        assert (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"], ended) == want[r["conv_id"], r["depth"]]


def test_no_rows(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_digests(spark, monkeypatch, size):
    monkeypatch.setattr(digests, "PIECE_BYTES", size)
    rng = random.Random(size)
    rows = [(rng.choice([1, 1, 1, 2, rng.randrange(40)]), -1, i - 50, rng.choice(["", "é", f"{i}"])) for i in range(1500)]
    groups = defaultdict(list)
    for key, _, _, text in rows:
        groups[key].append(text)
    rng.shuffle(rows)
    got = digests.joined_digests(spark.createDataFrame(rows, "k long, l long, place long, text string"), ["k", "l"], ", ").collect()
    assert {r["k"]: r["sha256"] for r in got} == {k: hashlib.sha256(", ".join(t).encode()).hexdigest() for k, t in groups.items()}
    assert len(got) == len(groups)

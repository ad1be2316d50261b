"""The near-document join finds exactly the links of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from settleflow.llm import near_documents as near
from settleflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_links string"


def shingles(text, words=5):
    found = [w.lower() for w in (text or "").split()]
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def brute_force(rows, percent=75):
    sets = {doc: shingles(text) for doc, text in rows if doc is not None}
    least = {doc: doc for doc in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    ids = sorted(sets)
    for i, x in enumerate(ids):
        for y in ids[i + 1 :]:
            both = len(sets[x] & sets[y])
            if both and 100 * both >= percent * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                least[b] = a
    return {(doc, len(sets[doc]), root(doc)) for doc in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    out = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "One word"), (1004, "one WORD"), (1005, "one"), (None, "no id")]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    for group in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 9, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 6])):
            out.append((len(out), edited(rng, base, rng.randrange(4))))
        out.append((len(out), " ".join(base + passage)))
    out += [(2000 + i, edited(rng, passage * 2, i % 5)) for i in range(40)]
    return out + out[-3:]


@pytest.mark.parametrize("rare", [near.RARE, -10])
def test_equals_comparison_of_all_pairs(spark, rows, monkeypatch, rare):
    monkeypatch.setattr(near, "RARE", rare)  # with -10, every shingle counts as frequent
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = near.near_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len({r[0] for r in rows if r[0] is not None})
    assert {tuple(r) for r in got} == brute_force(rows)


def test_prefix_of_long_sets_stays_linear():
    values = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    rare, pairs = near.prefix(values, np.ones(len(values), bool), 75)
    assert len(rare) == 0 and len(pairs) < 10 * len(values)


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in [*range(2, 60), 127, 128, 300, 396, 1000]:
        for _ in range(10):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 8).astype(np.uint64))
            frequent = rng.random(len(pool)) < rng.choice([0.5, 0.8, 1.0])
            order = rng.permutation(len(pool))
            left = order[:size]
            kept = int(rng.integers(-(-3 * size // 4), size + 1))
            added = int(rng.integers(0, kept * 4 // 3 - size + 1))  # so that the sets still link
            right = order[size - kept : size + added]
            assert 100 * kept >= 75 * (size + added)
            keys = []
            for members in (np.sort(left), np.sort(right)):
                rare, pairs = near.prefix(pool[members], frequent[members], 75)
                keys.append({*rare.tolist(), *pairs.tolist()})
            assert keys[0] & keys[1] or np.array_equal(np.sort(left), np.sort(right))


def test_empty_table(spark):
    assert near.near_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (3, 2)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def test_rows_that_share_an_id_are_linked_by_their_own_texts(spark):
    first, second = ([f"{kind}{i}" for i in range(60)] for kind in "ab")
    texts = [(1, first), (1, second), (2, first[:-1]), (3, second[:-1])]
    frame = spark.createDataFrame([(i, " ".join(words), "") for i, words in texts], SCHEMA)
    found = near.near_documents(frame).select("doc_id", "component_id").distinct().collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1)]

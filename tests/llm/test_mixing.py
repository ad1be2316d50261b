"""The mix meets its targets and repeats no document too often."""

from __future__ import annotations

import random

import pytest

from settleflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, n_chars long, size string"


def shared(totals, weights=(5, 2, 1), limit=3):
    """Targets by sharing again and again what is over a source's limit."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_sources = dict.fromkeys(names, 0.0), float(sum(totals.values())), set(names)
    while open_sources and left > 1e-6:
        unit = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in list(open_sources):
            target[s] += unit * weight[s]
            if target[s] >= limit * totals[s]:
                left += target[s] - limit * totals[s]
                target[s] = limit * totals[s]
                open_sources.remove(s)
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "d", None, "é"]) if i > 5 else "tiny"
        out.append((i, " ".join(["w"] * rng.choice([0, 1, 20, 20, 50, 400])) if i % 50 else None, source, 0, "clash"))
    return out


@pytest.mark.parametrize("group_rows", [500, 10])
def test_sources_meet_their_targets(spark, rows, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    totals, taken = {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        totals[r["source"]] = totals.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for source, target in shared(totals).items():
        row = next(r for r in got if r["source"] == source)
        assert row["source_size"] == totals[source]
        assert row["target"] == pytest.approx(target)
        assert taken[source] == pytest.approx(target, rel=0.03, abs=3)


def test_copies_are_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    want = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect() if r["taken"]}
    words = {}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    assert words == want


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 0, ""), (2, " ", "a", 0, "")], SCHEMA)
    assert {(r["doc_id"], r["target"], r["taken"]) for r in mixing.mix_sources(docs).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert mixing.mix_sources(docs.limit(0)).collect() == []

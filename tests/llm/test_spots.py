"""Fingerprints, their likeness, and edited texts against plain computations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from settleflow.llm import spots

SCHEMA = "doc_id long, text string, n_chars long, head string"


def chains(text):
    words, anchored = [], False
    for line in text.lower().split("\n"):
        anchored = True
        for word in "".join(c if c.isalnum() else " " for c in line).split():
            if word in spots.COMMON:
                anchored = True
            else:
                words.append((word, anchored))
                anchored = False
    return {tuple(w for w, _ in words[i : i + spots.CHAIN]) for i, (_, first) in enumerate(words) if first}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "of", "der", "and", "cat", "dog", "Sun.", "été", "rain,", "x1", "house", "tree", "\n"]
    out = [(i * 7 - 300, " ".join(rng.choice(words) for _ in range(rng.randrange(90)))) for i in range(90)]
    return out + [(5000, None), (5001, ""), (5002, "###"), (5003, "the of " * 50_000 + "end"), (2**62, "😀é the end")]


@pytest.mark.parametrize("block", [spots.BLOCK_ROWS, 4])
def test_equals_plain_computation(spark, rows, monkeypatch, block):
    monkeypatch.setattr(spots, "BLOCK_ROWS", block)
    docs = spark.createDataFrame([(*r, -1, "clash") for r in rows] + [(None, "no id", 0, "")], SCHEMA)
    got = {r["doc_id"]: r for r in spots.fingerprint_edits(docs).collect()}
    ordered = sorted(((d, t or "") for d, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        row = got[doc]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own = chains(text)
        assert len(row["fingerprint"]) == 8 * len(own)
        for name, other in (("near_edited", chains(edited)), ("near_next", chains(after))):
            assert row[name] == pytest.approx(len(own & other) / len(own | other) if own | other else 1)


def test_sizes_prune(spark):
    row = spark.sql("select array(1, 2, 3) a, array(2, 3, 4, 5) b, array(1) c, cast(array() as array<int>) d")
    a, b, c, d = (F.col(x) for x in "abcd")
    got = row.select(spots.likeness(a, b), spots.likeness(a, b, 0.5), spots.likeness(a, c, 0.5), spots.likeness(a, d), spots.likeness(d, d))
    assert list(got.first()) == [0.4, 0.0, 0.0, 0.0, 1.0]


def test_no_rows(spark):
    assert spots.fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []

"""Text scores against a plain computation, and against texts with and without known pairs."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from settleflow.llm import language_model as lm

SCHEMA = "doc_id long, text string, held_out string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    phrase = rng.sample(words, 30)
    out = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(200))) + " " + " ".join(phrase)) for i in range(60)]
    return out + [(100, None), (101, ""), (102, " ".join(phrase)), (103, " ".join(phrase[::-1])), (104, "Never\tseen\nÉ W1")]


@pytest.mark.parametrize("pass_bytes", [lm.PASS_BYTES, 1])
def test_counts_and_single_word_scores_are_exact(spark, rows, monkeypatch, pass_bytes):
    monkeypatch.setattr(lm, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {r["doc_id"]: r for r in lm.score_texts(docs, F.col("doc_id") >= 50).collect()}
    counts = Counter()
    for doc, text in rows:
        if doc < 50:
            counts.update([*(text or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    for doc, text in rows:
        tokens = [*(text or "").lower().split(), None]
        row = got[doc]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (doc >= 50, len(tokens), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens)
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] >= base - 0.31
    assert got[102]["score"] > got[102]["base_score"] + 20  # a known phrase
    assert got[102]["score"] > got[103]["score"] + 20  # the same words in another order


def test_shares_after_a_word_add_up_to_one_at_most(spark):
    docs = spark.createDataFrame([(i, "a b a c a b", "") for i in range(9)] + [(100 + i, f"a {w}", "") for i, w in enumerate("abcd")], SCHEMA)
    got = lm.score_texts(docs, F.col("doc_id") >= 50).where("doc_id >= 100")
    assert sum(10 ** r["score"] for r in got.collect()) < 1


def test_words_seen_once_are_contexts_in_any_number_of_passes(spark, monkeypatch):
    phrase = [f"rare{i}" for i in range(30)]
    texts = [" ".join(phrase), " ".join(f"w{i}" for i in range(5000)), " ".join(phrase), " ".join(phrase[::-1]), None]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = []
    for pass_bytes in (lm.PASS_BYTES, 1):
        monkeypatch.setattr(lm, "PASS_BYTES", pass_bytes)
        found.append({r["doc_id"]: r["score"] for r in lm.score_texts(docs, F.col("doc_id") >= 2).collect()})
    assert found[0][2] > found[0][3] + 60
    assert found[0] == pytest.approx(found[1])


def test_parts_and_pieces_of_the_model(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)

    def scores():
        return {r["doc_id"]: r for r in lm.score_texts(docs, F.col("doc_id") >= 50).collect()}

    whole = scores()
    monkeypatch.setattr(lm, "PIECE_BYTES", 1)
    assert scores() == whole
    monkeypatch.setattr(lm, "TEXT_BYTES", 3000)
    for doc, row in scores().items():  # other filters, so other chance hits in score
        assert row[:5] == whole[doc][:5] and row["base_score"] == pytest.approx(whole[doc]["base_score"])


def test_runs_of_parts_stay_below_a_size():
    assert lm._runs([5, 5, 9, 20, 1], range(5), 10) == [[0, 1], [2], [3], [4]]


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    row = lm.score_texts(docs, F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert lm.score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_a_task_counts_long_input_in_small_pieces():
    texts = [" ".join(f"w{i}" for i in range(n, n + 1000)) for n in range(0, 500_000, 1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        found = 0
        for part in lm._count(64, 4)(batch for _ in range(6)):
            found += sum(np.frombuffer(r, lm.COUNT)["count"].sum() for r in part["records"].to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2 * 6 * (500_000 + len(texts))
    assert peak < 100 << 20

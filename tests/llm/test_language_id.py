"""The chain's probabilities against all labellings, and its accuracy on held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settleflow.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "der", "ber"], "cc": ["eau", "çon", "qué", "oi"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_chain_equals_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language_id, "STEP", 3)
    rng = np.random.default_rng(0)
    steps, lengths = rng.normal(size=(2, 2)), [1, 8, 0, 3, 7]
    scores = rng.normal(size=(sum(lengths), 2)).astype(np.float32)
    got = language_id.chain_posterior(scores, np.cumsum(lengths), steps)
    at = 0
    for length in lengths:
        own, want = scores[at : at + length], np.zeros((length, 2))
        for labels in itertools.product(range(2), repeat=length):
            weight = np.exp(sum(own[i, x] for i, x in enumerate(labels)) + sum(steps[x, y] for x, y in itertools.pairwise(labels)))
            # The first word is reached by a step from either label.
            weight *= np.exp(steps[:, labels[0]]).sum() if labels else 1
            want[range(length), labels] += weight
        if length:
            assert got[at : at + length] == pytest.approx(want / want.sum(axis=1, keepdims=True), abs=1e-4)
        at += length


def test_held_out_and_mixed_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang, rng.choice([70, 200])), lang, "clash") for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000 + i, sentence(rng, lang, rng.choice([3, 40])), None, "") for i in range(90) for lang in [["aa", "bb", "cc"][i % 3]]]
    rows += [(2000, sentence(rng, "aa", 100) + "\n" + sentence(rng, "bb", 60), None, ""), (2001, None, None, ""), (2002, "12 ... 7", None, ""), (2003, "", None, "")]
    got = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 300).collect()}
    assert len(got) == len(rows)
    right = sum(got[1000 + i]["lang_pred"] == ["aa", "bb", "cc"][i % 3] for i in range(90))
    assert right >= 88
    spans = got[2000]["spans"]
    assert [s["lang"] for s in spans] == ["aa", "bb"] and abs(spans[0]["words"] - 100) <= 1
    assert all((got[i]["lang_pred"], got[i]["score"], got[i]["spans"]) == ("und", 0.0, []) for i in (2001, 2002, 2003))


@pytest.mark.parametrize("long", [(), ("aa", "bb")])
def test_short_texts_are_learned_and_kept(spark, long):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang, 150 if lang in long else rng.choice([5, 20])), lang, "") for i in range(150) for lang in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame([*rows, (999, "12 7", None, "")], SCHEMA)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, F.lit(True)).collect()}
    assert sum(got[r[0]] == r[2] for r in rows) >= 148
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() >= 148


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None, "")], SCHEMA)
    assert language_id.identify(docs, F.lit(True)).first()["lang_pred"] == "und"
    assert language_id.identify(docs.limit(0), F.lit(True)).collect() == []

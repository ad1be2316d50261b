"""Packed sequences hold every token once, and similar documents lie together."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from settleflow.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string"
ODD = ["It's 42!!  a b", "été, café.", "ΣΑΣ. σ", "<|endoftext|> x", "...", "a.b.c..,", "naïve\r\n\x0bI'M", "İstanbul.", "漢字かな。", "x" * 9000]


def test_words_are_encoded_as_whole_texts_are(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    words = packing.WordIds(tokenizer.to_str())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aZé.,'s 1\n#ßΣ") for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["sun", "moon", "tree", "rain."]) for _ in range(rng.choice([0, 5, 700]))) for _ in range(80)]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, *ODD, None, ""])]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), VOCABULARY, 2, 256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(VOCABULARY), {}, {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(pieces) == len(rows)
    for doc, text, _ in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 256 and at & (at - 1) == 0  # a power of two needs no padding


def test_hilbert_curve_visits_each_cell_once_by_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = packing.hilbert(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY, 2).collect() == []


@pytest.fixture(autouse=True)
def quiet(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")

"""Nearest vectors against a full comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from settleflow.llm import vector_search

SCHEMA = "id long, vector array<long>, rank string"


@pytest.mark.parametrize("rows_per_block", [16384, 37])
def test_equals_full_comparison(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", rows_per_block)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (900, 8))
    vectors[100:140] = vectors[3]  # ties
    rows = [(int(i), v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(2000, None, ""), (2001, [1, None, 3], ""), (2002, [1, 2], ""), (2010, [3, 4], ""), (None, [1] * 8, ""), (2003, [], "")]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    queries = frame.where("id % 10 = 0 or id is null")
    got = {}
    for r in vector_search.nearest(frame, queries.unionAll(queries), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    want = {2010: [(1, 2002, 11)]}
    for q in range(0, 900, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_components_of_any_size(spark):
    top = 2**63 - 1
    vectors = [[1, 1], [70_000, 1], [1 << 25, 3], [-(1 << 62), 1], [-top - 1, 1], [1 << 61, 5], [2, top], [-3, 2]] + [[i % 7, i % 5] for i in range(200)]
    frame = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    got = {}
    for r in vector_search.nearest(frame, frame.where("id < 8"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(8):
        scores = [(max(-top - 1, min(top, sum(a * b for a, b in zip(vectors[q], v, strict=True)))), i) for i, v in enumerate(vectors) if i != q]
        assert got[q] == [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:5]]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(empty, empty, 5).collect() == []


def test_a_task_returns_the_best_of_all_its_blocks():
    rng = np.random.default_rng(4)
    vectors, asked = rng.integers(-99, 99, (60, 4)), np.arange(3)

    def block(ids):
        low, width = vectors[ids].min(axis=0).astype(float), np.full(4, 200 / vector_search.CELLS)
        cells = ((vectors[ids] - low) / width).astype(np.uint8)
        parts = {"ids": ids, "vectors": vectors[ids].astype(np.int32), "cells": cells, "low": low, "width": width}
        parts |= {"query_ids": asked, "queries": vectors[asked].astype(np.int32)}
        return pa.RecordBatch.from_pylist([{"size": 4} | {name: part.tobytes() for name, part in parts.items()}])

    got = [r for b in vector_search._search(2)(map(block, np.split(np.arange(60), 4))) for r in b.to_pylist()]
    want = []
    for q in asked:
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:2]
        want += [{"query_id": q, "vec_id": i, "score": -s} for s, i in best]
    assert got == want

"""Revisits against a plain search through all earlier captures."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from settleflow.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string, outcome string"
START = datetime.datetime(2024, 1, 1)


def test_canonical_urls(spark):
    same = ["HTTP://www.Example.com:80/a/?b=2&a=1#top", "https://example.com/a?a=1&b=2", " example.com/a/?a=1&b=2 "]
    other = ["https://example.com/A?a=1&b=2", "https://example.com/a", None]
    rows = spark.createDataFrame([(u,) for u in same + other], "u string").select(revisits.canonical_url(F.col("u")))
    keys = [r[0] for r in rows.collect()]
    assert keys == ["example.com/a?a=1&b=2"] * 3 + ["example.com/A?a=1&b=2", "example.com/a", None]


@pytest.mark.parametrize("block", [revisits.BLOCK_SECONDS, 7])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(revisits, "BLOCK_SECONDS", block)
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        url = rng.choice(["http://hot.example/"] * 3 + [f"http://h{j}.example/" for j in range(40)])
        headers = {"etag": rng.choice(['"1"', 'W/"1"', '"2"'])} if rng.random() < 0.6 else {}
        headers |= {"date": str(i), "content-type": f"t{i}"}
        rows.append((i, url, START + datetime.timedelta(seconds=rng.randrange(400)), rng.choice([200, 304, 304, 404]), headers, f"d{i}", "clash"))
    rows += [(9000, None, START, 304, None, None, ""), (9001, "http://h1.example/", None, 304, None, None, "")]
    got = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    asked = [r for r in rows if r[3] == 304]
    assert set(got) == {r[0] for r in asked}
    for name, url, at, _, headers, _, _ in asked:
        before = [(r[2], r[0], r) for r in rows if r[3] == 200 and None not in (url, at) and r[1] == url and r[2] < at]
        row = got[name]
        if not before:
            assert (row["outcome"], row["source_id"], row["payload_digest"]) == ("missing", None, None)
            continue
        source = max(before)[2]
        tags = [h["etag"].removeprefix("W/") for h in (headers, source[4]) if "etag" in h]
        assert row["source_id"] == source[0]
        if len(tags) == 2 and tags[0] != tags[1]:
            assert (row["outcome"], row["payload_digest"], row["headers"]) == ("changed", None, headers)
        else:
            renewed = {k: v for k, v in headers.items() if k != "content-type"}
            assert (row["outcome"], row["payload_digest"], row["headers"]) == ("resolved", source[5], source[4] | renewed)


def test_no_rows(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []

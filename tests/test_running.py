"""Positions and running totals against plain loops, for groups that span many tasks."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from settleflow.operators.running import running


def test_matches_plain_loops(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None, rng.randrange(500)]), rng.choice([None, *range(300)]), rng.randrange(-9, 99)) for _ in range(6000)]
    df = spark.createDataFrame(rows, "k long, o long, v long").repartition(7)
    got = running(df, ["k"], ["o", "v"], {"total": F.col("v")}).collect()
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o is not None, o or 0, v))
    want = []
    for k, members in groups.items():
        total = 0
        for i, (known, o, v) in enumerate(sorted(members), 1):
            total += v
            want.append((k, o if known else None, v, i, total))
    key = lambda r: (r[0] is not None, r[0] or 0, r[3])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_equal_rows_and_no_rows(spark):
    same = spark.range(3000).select(F.lit(1).alias("k"), F.lit(2).alias("o"))
    found = running(same, ["k"], ["o"])
    assert sorted(r["position"] for r in found.collect()) == list(range(1, 3001))
    assert running(same.limit(0), ["k"], ["o"], {"n": F.lit(1)}).collect() == []

"""Lots, uncovered sales and statements against their result SQL, and lots share by share."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from settleflow.plans import lots


def test_lots_match_share_by_share(spark):
    # One account has most orders, so its line of shares spans several tasks.
    rng = random.Random(9)
    rows = [
        (rng.choice(["A", "A", "A", "B"]), rng.choice(["x", "x", "y"]), rng.choice(["0B", "0S", "0B", "0S", "??"]), f"2018-07-{rng.randrange(10, 30)}", i, rng.randrange(1, 9), 100)
        for i in range(1500)
    ]
    schema = "trdacct string, stk_code string, trd_id string, order_time string, rec_sn bigint, matched_qty bigint, matched_amt bigint"
    want = Counter()
    for holding in {r[:2] for r in rows}:
        line = {side: [r[4] for r in sorted(rows, key=lambda r: r[3:5]) if r[:2] == holding and r[2] == side for _ in range(r[5])] for side in ("0B", "0S")}
        want.update((*holding, b, s) for b, s in zip(line["0B"], line["0S"], strict=False))
    got = lots.match_lots(spark.createDataFrame(rows, schema).repartition(6)).collect()
    assert {tuple(r)[:4]: r.qty for r in got} == want
    assert len(got) == len(want)
    by_order = {r[4]: r for r in rows}
    assert all(r.buy_amt == pytest.approx(100 * r.qty / by_order[r.buy_rec_sn][5]) for r in got)

"""Trade files against a plain decoder: loads, corrections, and breaks against the ledger."""

from __future__ import annotations

import datetime
import os
import struct
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import types as T

from settleflow.plans import trades
from settleflow.sources import dbf
from tests import dbf_bytes
from tests.test_dbf import files_frame


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def copies(scale):
    """Live records of every sound copy: {path: [(landed, [values])]}, oldest copy first."""
    rows = duckdb.sql(f"SELECT DISTINCT path, modification_time, content FROM read_parquet('{folder(scale)}/trade_file.parquet') ORDER BY 1, 2").fetchall()
    out = defaultdict(list)
    for path, landed, content in rows:
        found = dbf_bytes.records(bytes(content)) if len(content) >= 12 else None
        out[path].append((landed, None if found is None else [v for _, deleted, v in found if not deleted]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_plain_decoder(spark, scale):
    rows = trades.trade_file_load(spark, folder(scale)).collect()
    got = {(r.path, r.record_no): r.asDict() for r in rows}
    want = {}
    for path, landed in copies(scale).items():
        for i, values in enumerate(landed[-1][1] or [], 1):
            want[path, i] = {"path": path, "record_no": i, **values}
    assert got == want and len(rows) == len(want) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_add_up_to_each_copy(spark, scale):
    got = defaultdict(Counter)
    for r in trades.trade_file_corrections(spark, folder(scale)).collect():
        got[r.path, r.landed][tuple(r)[3:]] += r.change
    want = {}
    for path, landed in copies(scale).items():
        before = Counter()
        for time, found in landed:
            if found is None:
                continue
            now = Counter(tuple(v[c] for c in trades.RECORD) for v in found)
            change = {k: now[k] - before[k] for k in now | before if now[k] != before[k]}
            if change:
                want[path, time] = change
            before = now
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_matches_plain_totals(spark, scale):
    none = lambda: [0, 0, Decimal(0), 0, 0, Decimal(0)]
    want = defaultdict(none)
    for landed in copies(scale).values():
        for v in landed[-1][1] or []:
            row = want[int(v["jyrq"].strftime("%Y%m%d")) if v["jyrq"] else None, v["htxh"]]
            row[3:] = row[3] + 1, row[4] + v["cjsl"], row[5] + v["cjje"]
    orders = duckdb.sql(f"""
        SELECT trd_date, rtrim(order_id, ' '), matched_qty, matched_amt FROM (
            SELECT * FROM read_parquet('{folder(scale)}/stk_order.parquet')
            QUALIFY row_number() OVER (PARTITION BY subsys_sn, trd_date, order_sn ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1)
        WHERE matched_qty <> 0""").fetchall()
    for day, contract, quantity, cents in orders:
        row = want[day, contract]
        row[:3] = row[0] + 1, row[1] + quantity, row[2] + Decimal(cents) / 100
    got = trades.trade_order_reconcile(spark, folder(scale))
    assert got.schema["order_amt"].dataType == got.schema["trade_amt"].dataType == T.DecimalType(29, 4)
    found = {(r.trade_date, r.contract_no): list(r)[2:] for r in got.collect()}
    assert found == {k: [*v, v[1] == v[4] and v[2] == v[5]] for k, v in want.items()}


def test_binary_fields(spark):
    # Made-up records with the smallest and largest values of each binary type.
    fields = [("QTY", "I", 4, 0), ("AMT", "Y", 8, 4), ("AT", "T", 8, 0), ("NOTE", "M", 4, 0)]
    rows = [
        (struct.pack("<i", -(2**31)), struct.pack("<q", -(2**63)), struct.pack("<ii", 2440588, 0), b"\1\0\0\0"),
        (struct.pack("<i", 2**31 - 1), struct.pack("<q", 2**63 - 1), struct.pack("<ii", 2458300, 86_399_999), bytes(4)),
        (bytes(4), bytes(8), bytes(8), bytes(4)),
        (b"    ", b"        ", b"        ", b"    "),
    ]
    files = files_frame(spark, {"/in/cjhz_1.dbf": dbf_bytes.build(fields, rows, padding=263)})
    inferred = dbf.scan(files).rows
    assert [f.dataType for f in inferred.schema][2:] == [T.IntegerType(), T.DecimalType(19, 4), T.TimestampNTZType(), T.StringType()]
    got = [tuple(r)[2:] for r in sorted(inferred.collect())]
    assert got == [
        (-(2**31), Decimal("-922337203685477.5808"), datetime.datetime(1970, 1, 1), None),
        (2**31 - 1, Decimal("922337203685477.5807"), datetime.datetime(2018, 6, 30, 23, 59, 59, 999000), None),
        (0, Decimal(0), None, None),
        (0x20202020, Decimal(0x2020202020202020).scaleb(-4), None, None),
    ]
    texts = dbf.scan(files, [dbf.DbfField(n, T.StringType()) for n in ("qty", "amt", "at")]).rows
    assert tuple(sorted(texts.collect())[1])[2:] == ("2147483647", "922337203685477.5807", "2018-06-30 23:59:59.999000")


def test_file_bytes_are_read_and_shuffled_once(spark, sf):
    scanned = dbf.scan(trades.read_table(spark, sf, "trade_file"), trades.TRADE_FIELDS).rows
    for rows in (scanned, dbf.record_numbers(trades.read_table(spark, sf, "trade_file"))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("content:binary") == 1
        assert plan.count("hashpartitioning(path") == 3  # chunks, the latest copies, and their numbers
        assert "Exchange hashpartitioning(path#" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_execution_quality_matches_a_search_of_all_trades(spark, scale):
    market = defaultdict(list)
    for landed in copies(scale).values():
        for v in landed[-1][1] or []:
            if v["cjsj"]:
                market[v["zqdm"]].append((v["cjsj"], v["cjsl"], v["cjje"]))
    orders = duckdb.sql(f"""
        SELECT subsys_sn, trd_date, order_sn, stk_code, trd_id, order_time, match_time, matched_qty, matched_amt
        FROM read_parquet('{folder(scale)}/stk_order.parquet')
        QUALIFY row_number() OVER (PARTITION BY subsys_sn, trd_date, order_sn ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1""").fetchall()
    want = {}
    for *key, security, side, start, end, quantity, cents in orders:
        if quantity <= 0:
            continue
        try:
            end = datetime.datetime.strptime(f"{key[1]} {end:09d}000", "%Y%m%d %H%M%S%f")
        except (ValueError, TypeError):
            end = datetime.datetime.min
        met = [t for t in market[security.rstrip(" ")] if start <= t[0] <= end]
        shares, amount = sum(t[1] for t in met), sum((t[2] for t in met), Decimal(0))
        ratio = pytest.approx(cents / 100 / quantity / (float(amount) / shares)) if shares > 0 and amount > 0 else None
        want[tuple(key)] = (security, side, len(met), shares, amount, ratio)
    rows = trades.execution_quality(spark, folder(scale)).collect()
    assert len(rows) == len(want) and any(r.n_trades > 1 for r in rows)
    for r in rows:
        assert tuple(r)[3:] == want[tuple(r)[:3]]


def test_clock(spark):
    times = [93000123, 0, 235959999, 240000000, 93060000, 96000000, -1, None]
    rows = spark.createDataFrame([(20180702, t) for t in times] + [(20180231, 1)], "d int, t int").selectExpr(trades._clock("d", "t")).collect()
    day = datetime.datetime(2018, 7, 2)
    assert [r[0] for r in rows] == [day.replace(hour=9, minute=30, microsecond=123000), day, day.replace(hour=23, minute=59, second=59, microsecond=999000), *[None] * 6]

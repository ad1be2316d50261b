"""Streaming jobs: same final rows as the batch jobs, and restarts repeat nothing."""

from __future__ import annotations

import os
import shutil

from settleflow.plans import orders, statements, streams
from settleflow.streaming.epochs import committed, read_committed, write_epoch
from settleflow.streaming.order_state import run_order_state
from settleflow.streaming.turnover import TURNOVER_SQL, run_turnover
from tests.oracle import assert_same_rows


def test_order_state_equals_keyed_load(spark, sf):
    assert_same_rows(streams.order_state_stream(spark, sf), orders.KEYED_ORDERS_SQL, sf, ["stk_order", "stk_old_order"])


def test_ingest_equals_batch_load(spark, sf):
    got = sorted(streams.dbf_incremental_ingest(spark, sf).collect())
    want = sorted(statements.load_statements(statements.read_table(spark, sf, "dbf_file")).rows.collect())
    assert got == want


def test_replayed_epoch_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "epochs")
    df = spark.range(3)
    assert write_epoch(spark, root, 0, {"x": df})
    assert not write_epoch(spark, root, 0, {"x": df})
    assert len(committed(spark, root)) == 1
    assert read_committed(spark, root, "x", df.schema).count() == 3


def test_stream_resumes_over_new_files(spark, sf, tmp_path):
    # The feed arrives in two drops; the second run sees only the new file.
    feed = tmp_path / "feed"
    feed.mkdir()
    raw = orders.read_table(spark, sf, "stk_order")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(tmp_path / "drop1"))
    second.write.parquet(str(tmp_path / "drop2"))
    for i, drop in enumerate(["drop1", "drop2"]):
        for name in os.listdir(tmp_path / drop):
            if name.endswith(".parquet"):
                shutil.copy(tmp_path / drop / name, feed / f"{i}-{name}")
        state = run_order_state(spark, str(feed), raw.schema, str(tmp_path / "state"))
    assert_same_rows(state.select(*orders.ORDER_COLUMNS), orders.KEYED_ORDERS_SQL, sf, ["stk_order", "stk_old_order"])


def test_streams_read_folders_and_replaced_files(spark, sf, tiny, tmp_path):
    # The table is first a folder of part files that grows, then one whose files are replaced.
    path = str(tmp_path / "stk_order.parquet")
    for mode, source in (("append", tiny), ("append", sf), ("overwrite", tiny)):
        orders.read_table(spark, source, "stk_order").repartition(3).write.mode(mode).parquet(path)
        got = sorted(streams.order_state_stream(spark, str(tmp_path)).collect(), key=str)
        want = orders.keyed_orders(spark, str(tmp_path)).select(*orders.ORDER_COLUMNS)
        assert got == sorted(want.collect(), key=str)


def test_turnover_takes_back_older_versions(spark, sf, tmp_path):
    # Rows arrive shuffled in three drops; each drop is cut into several micro-batches and followed by a restart.
    raw = orders.read_table(spark, sf, "stk_order")
    feed = str(tmp_path / "feed")
    seen = []
    for drop in raw.randomSplit([0.2, 0.5, 0.3], seed=3):
        drop.orderBy("cust_name", "order_qty").repartition(3).write.mode("append").parquet(feed)
        totals = run_turnover(spark, feed, raw.schema, str(tmp_path / "state"), bytes_per_batch=1)
        seen.append(totals.count())
    assert len(committed(spark, str(tmp_path / "state" / "totals"))) == 9
    assert_same_rows(totals, TURNOVER_SQL, sf, ["stk_order"])
    again = run_turnover(spark, feed, raw.schema, str(tmp_path / "state"))
    assert sorted(again.collect()) == sorted(totals.collect())


def test_turnover_follows_an_order_to_another_security(spark, tmp_path):
    # Made-up versions of two orders: one moves to another security, the other has a late older version.
    columns = "subsys_sn string, trd_date int, order_sn bigint, update_time timestamp_ntz, rec_sn bigint, stk_code string, trd_id string, matched_qty bigint, matched_amt bigint"
    day = "2018-07-02 10:00:00"
    drops = [
        [("1", 20180702, 1, None, 9, "x", "0B", 100, 1000), ("1", 20180702, 2, f"{day}.5", 2, "y", "0S", 50, 700)],
        [("1", 20180702, 1, day, 1, "y", "0B", 200, 2000), ("1", 20180702, 2, f"{day}.45", 3, "z", "0S", 60, 800)],
    ]
    feed = str(tmp_path / "feed")
    for drop in drops:
        text = columns.replace("timestamp_ntz", "string")
        rows = spark.createDataFrame(drop, text).selectExpr(*(f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in columns.split(", ")))
        rows.write.mode("append").parquet(feed)
        got = run_turnover(spark, feed, rows.schema, str(tmp_path / "state"))
    assert [tuple(r) for r in got.collect()] == [(20180702, "y", 2, 200, 50, 2700)]


def test_turnover_of_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(streams.security_turnover_stream(spark, odd), TURNOVER_SQL, odd, ["stk_order"])

"""Keyed tables: writes cost what they change, and versions stay as they were."""

from __future__ import annotations

import pytest

from settleflow.operators import keyed
from settleflow.plans import orders
from settleflow.sinks.keyed_table import KeyedTable
from settleflow.streaming.order_state import run_order_state, state_table

SCHEMA = "k bigint, part string, update_time timestamp_ntz, rec_sn bigint, v string"


def rows(spark, keys, value):
    return spark.createDataFrame([(k, "a", None, i, value) for i, k in enumerate(keys)], SCHEMA)


@pytest.fixture
def table(tmp_path):
    return KeyedTable(f"probe_{tmp_path.name}".replace("-", "_"), str(tmp_path / "t"), ("part", "k"), "k", 4)


def test_only_changed_buckets_are_written(spark, table):
    first = keyed.load(rows(spark, range(100), "old"), table)
    before = table.folders(spark)
    batch = rows(spark, [5, 5000], "new")
    touched = {r[0] for r in batch.select(table.bucket()).collect()}
    assert len(before) == 4 and len(touched) < 4
    second = keyed.upsert(batch, table)
    after = table.folders(spark)
    assert {b for b in after if after[b] != before[b]} == touched
    assert {r.k: r.v for r in second.collect()} == {k: "old" for k in range(100)} | {5: "new", 5000: "new"}
    assert first.count() == 100 and first.where("v = 'new'").isEmpty()  # opened before the upsert

    third = keyed.append_new_keys(rows(spark, [5, 6000], "appended"), table)
    assert third.count() == 102 and third.where("v = 'appended'").count() == 1
    grown = table.folders(spark)
    assert [len(grown[b]) - len(after[b]) for b in sorted(after)].count(1) == 1
    assert all(grown[b][: len(after[b])] == after[b] for b in after)


def test_start_from_copies_nothing_and_keeps_the_other_table(spark, table, tmp_path):
    keyed.load(rows(spark, range(20), "old"), table)
    other = KeyedTable(f"{table.name}_copy", str(tmp_path / "copy"), table.key, table.placement, table.buckets)
    assert other.start_from(spark, table).count() == 20
    assert other.folders(spark) == table.folders(spark)
    assert keyed.upsert(rows(spark, [1], "new"), other).where("v = 'new'").count() == 1
    assert table.open(spark).where("v = 'new'").isEmpty()
    with pytest.raises(ValueError, match="differ"):
        KeyedTable("third", str(tmp_path / "third"), table.key, table.placement, 5).start_from(spark, table)


def test_empty_table(spark, table):
    assert keyed.load(rows(spark, [], ""), table).collect() == []
    assert keyed.upsert(rows(spark, [1], "first"), table).count() == 1
    assert keyed.upsert(rows(spark, [], ""), table).count() == 1
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(table.name, table.root, table.key, table.placement, 5).open(spark)


def test_lookup_reads_one_bucket(spark, table):
    keyed.load(rows(spark, range(100), "old"), table)
    for key in (7, 8, 9):
        found = table.lookup(spark, key)
        assert [r.k for r in found.collect()] == [key]
        (folder,) = {f.rsplit("/", 1)[0] for f in found.inputFiles()}
        assert folder in [f for folders in table.folders(spark).values() for f in folders]
    assert table.lookup(spark, 1000).collect() == table.lookup(spark, None).collect() == []


def test_order_state_merges_only_new_epochs(spark, tiny, tmp_path):
    feed = orders.read_table(spark, tiny, "stk_order")
    path, root = str(tmp_path / "feed"), str(tmp_path / "state")
    feed.write.parquet(path)
    run_order_state(spark, path, feed.schema, root)
    table = state_table(spark, root)
    before, version = table.folders(spark), table.current_version(spark)
    run_order_state(spark, path, feed.schema, root)
    assert table.current_version(spark) == version
    newer = feed.limit(1).selectExpr("* except (rec_sn, update_time)", "9000000000000 as rec_sn", "timestamp_ntz'2030-01-01' as update_time")
    newer.select(*feed.columns).write.mode("append").parquet(path)
    state = run_order_state(spark, path, feed.schema, root)
    assert state.where("rec_sn = 9000000000000").count() == 1
    after = table.folders(spark)
    assert sum(after[b] != before[b] for b in after) == 1

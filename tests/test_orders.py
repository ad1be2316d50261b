"""Order ledger jobs against their result SQL, plus plan and property checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from settleflow.operators import keyed
from settleflow.plans import orders as o
from tests.oracle import assert_same_rows

TABLES = ["stk_order", "stk_old_order", "sett_record"]

CASES = [
    (o.order_keyed_load, o.KEYED_ORDERS_SQL),
    (o.keyed_table_scan, o.KEYED_ORDERS_SQL),
    (o.order_upsert, o.UPSERT_SQL),
    (o.keyed_table_append, o.APPEND_NEW_KEYS_SQL),
    (o.keyed_sql, o.KEYED_SQL_SQL),
    (o.order_colocated_join, o.PLACEMENT_JOIN_SQL),
    (o.join_colocated_composite, o.KEY_JOIN_SQL),
    (o.join_non_colocated, o.RAW_KEY_JOIN_SQL),
    (o.join_query_results, o.QUERY_RESULTS_JOIN_SQL),
    (o.join_self_non_key, o.BASKET_SELF_JOIN_SQL),
    (o.cogroup, o.COGROUP_SQL),
    (o.account_activity, o.ACCOUNT_LINES_SQL),
    (o.limit_rows, o.FIRST_ROWS_SQL),
    (o.derive_and_filter, o.SQUARE_ROOT_SQL),
    (o.filter_range, o.ODD_LOTS_SQL),
    (o.order_range_search, o.RANGE_SEARCH_SQL),
    (o.row_count, o.ROW_COUNT_SQL),
    (o.sql_per_partition, o.SHARD_LOCAL_TOTALS_SQL),
    (o.partition_profile, o.SHARD_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), sql, sf, TABLES)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows(spark, job, sql):
    from tests.conftest import data_dir
    import os

    odd = os.path.join(os.path.dirname(data_dir()), "odd")
    assert_same_rows(job(spark, odd), sql, odd, TABLES)


def test_colocated_joins_do_not_shuffle(spark, sf):
    for job in (o.order_colocated_join, o.join_colocated_composite):
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan


def test_keyed_tables_are_loaded_once_for_each_state_of_the_feed(spark, tiny, tmp_path):
    raw = o.read_table(spark, tiny, "stk_order")
    raw.limit(50).write.parquet(str(tmp_path / "stk_order.parquet"))
    table = o.order_table(spark, "orders", str(tmp_path), "stk_order")
    first = o.stored_orders(spark, str(tmp_path), "stk_order").count()
    version = table.current_version(spark)
    assert o.stored_orders(spark, str(tmp_path), "stk_order").count() == first
    assert table.current_version(spark) == version
    raw.write.mode("append").parquet(str(tmp_path / "stk_order.parquet"))
    assert o.stored_orders(spark, str(tmp_path), "stk_order").count() == keyed.keyed_form(raw).count()
    assert table.current_version(spark) != version


def test_keyed_load_is_unique_and_rerunnable(spark, sf):
    first = o.order_keyed_load(spark, sf)
    rows = sorted(first.collect())
    assert first.groupBy(*keyed.ORDER_KEY).count().where("count > 1").count() == 0
    again = o.order_keyed_load(spark, sf)
    assert sorted(again.collect()) == rows


def test_upsert_twice_is_idempotent(spark, sf):
    table = o.order_table(spark, "upsert_twice", sf, "orders")
    keyed.load(o.read_table(spark, sf, "stk_old_order"), table)
    batch = o.read_table(spark, sf, "stk_order")
    once = sorted(keyed.upsert(batch, table).collect())
    twice = sorted(keyed.upsert(batch, table).collect())
    assert once == twice


def test_append_twice_changes_nothing(spark, sf):
    table = o.order_table(spark, "append_twice", sf, "orders")
    keyed.load(o.read_table(spark, sf, "stk_old_order"), table)
    batch = o.read_table(spark, sf, "stk_order")
    once = sorted(keyed.append_new_keys(batch, table).collect())
    twice = sorted(keyed.append_new_keys(batch, table).collect())
    assert once == twice


def test_null_key_is_rejected(spark, tmp_path):
    from settleflow.sinks.keyed_table import KeyedTable

    rows = spark.createDataFrame(
        [("A", 1, 1, None, 1), (None, 1, 2, None, 2)],
        "subsys_sn string, trd_date int, order_sn bigint, update_time timestamp_ntz, rec_sn bigint",
    )
    table = KeyedTable("null_key_probe", str(tmp_path / "t"), keyed.ORDER_KEY, "order_sn", 2)
    with pytest.raises(Exception, match="NULL in key column"):
        keyed.load(rows, table)
    assert not table.exists(spark)


def test_placement_must_be_in_key(tmp_path):
    from settleflow.sinks.keyed_table import KeyedTable

    with pytest.raises(ValueError):
        KeyedTable("bad", str(tmp_path), ("a", "b"), "c", 4)


def test_latest_version_rules(spark):
    rows = spark.createDataFrame(
        [
            ("S", 1, 7, None, 9, "null time loses"),
            ("S", 1, 7, "2018-07-02 10:00:00", 1, "older"),
            ("S", 1, 7, "2018-07-03 10:00:00", 2, "tie, smaller serial"),
            ("S", 1, 7, "2018-07-03 10:00:00", 3, "winner"),
            ("S", 1, 8, None, 4, "only version"),
        ],
        "subsys_sn string, trd_date int, order_sn bigint, update_time string, rec_sn bigint, note string",
    ).withColumn("update_time", F.col("update_time").cast("timestamp_ntz"))
    got = {r.order_sn: r.note for r in keyed.keyed_form(rows).collect()}
    assert got == {7: "winner", 8: "only version"}


def test_self_join_counts_pairs(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "d")], "k int, v string")
    got = sorted(tuple(r) for r in o.self_join_on(df, "k").collect())
    want = sorted((a, x) for a, x in [(1, "a"), (1, "b"), (1, "c")] for _ in range(3)) + [(2, "d")]
    assert sorted((r[1], r[0]) for r in [(v, k) for k, v in got]) == sorted((k, v) for k, v in want)


def test_range_filter_reaches_the_parquet_scan(spark, sf):
    plan = o.filter_range(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_qty), GreaterThan(order_qty,9), LessThan(order_qty,100)]" in plan


def test_projection_reads_only_needed_columns(spark, sf):
    plan = o.row_count(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<stk_code:string>" in plan


def test_shard_local_counts_add_up(spark, sf):
    per_shard = o.sql_per_partition(spark, sf)
    merged = {r.stk_code: r.n for r in per_shard.groupBy("stk_code").agg(F.sum("n_orders").alias("n")).collect()}
    whole = {r.stk_code: r["count"] for r in keyed.keyed_form(o.read_table(spark, sf, "stk_order")).groupBy("stk_code").count().collect()}
    assert merged == whole
    profile = o.partition_profile(spark, sf).collect()
    assert [r.shard for r in sorted(profile)] == list(range(36))
    assert sum(r.rows for r in profile) == profile[0].total_rows == sum(whole.values())


def test_overloaded_values_are_found_within_the_error(spark, sf):
    from collections import Counter

    raw = o.read_table(spark, sf, "stk_order")
    got = o.placement_skew(spark, sf).collect()
    rows = raw.collect()
    wanted = [f.name for f in raw.schema if f.dataType.simpleString() in ("string", "int", "bigint")]
    assert len(wanted) == 58
    found = {(r.column_name, r.value): r.row_count for r in got}
    assert len(found) == len(got) and {r.total_rows for r in got} == {len(rows)}
    for name in wanted:
        counts = Counter(None if r[name] is None else str(r[name]) for r in rows)
        for value, n in counts.items():
            if n > len(rows) / 36:
                assert abs(found.pop((name, value)) - n) <= len(rows) / 1000
    assert not found
    assert ("stk_code", o.HOT_SECURITY) in {(r.column_name, r.value) for r in got}


def test_overloaded_values_of_many_distinct_ones(spark):
    # A hundred times more values than a sketch tracks, over many tasks.
    df = spark.range(400_000, numPartitions=50).selectExpr("if(id % 30 = 0, -1, id) AS k", "cast(if(id % 37 = 0, null, id) AS string) AS t", "id / 2 AS d")
    got = {(r.column_name, r.value): r.row_count for r in o.overloaded_values(df, 36).collect()}
    assert got.keys() == {("k", "-1")} and abs(got["k", "-1"] - 13_334) <= 400
    assert o.overloaded_values(df.limit(0), 36).collect() == []

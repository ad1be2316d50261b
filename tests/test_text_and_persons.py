"""GBK text export and reload, typed settlement fields, person pairs and shards."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from settleflow.functions.text import delimited_line, parse_integer
from settleflow.plans import generated, persons, settlement
from settleflow.sinks.text import read_lines, write_lines
from tests.oracle import assert_same_rows


def test_export_bytes_are_gbk_with_all_fields(spark, sf, tmp_path):
    records = settlement.read_table(spark, sf, "sett_record")
    out = str(tmp_path / "export")
    settlement.export_settlements(records, out)
    files = glob.glob(f"{out}/lines/sett_date=*/sett_file_no=*/*.txt")
    assert files
    lines = []
    for f in files:
        folder = f.split("/")
        data = open(f, "rb").read()
        assert data.endswith(b"\n")
        for raw in data.decode("gbk").split("\n")[:-1]:
            fields = raw.split("\t")
            assert len(fields) == 21
            assert f"sett_date={fields[0]}" in folder and f"sett_file_no={fields[2]}" in folder
            lines.append(raw)
    assert len(lines) == records.count()


def test_unencodable_rows_are_reported(spark, tmp_path):
    # Made-up rows: the second holds an emoji, which GBK cannot encode.
    df = spark.createDataFrame([("1", "张三", "北京"), ("2", "x\U0001F600", None)], "id string, name string, address string")
    export = write_lines(df, delimited_line(["id", "name", "address"]), str(tmp_path / "p"), rejected_path=str(tmp_path / "r"))
    assert [r.id for r in export.rejected.collect()] == ["2"]
    assert [r.line for r in read_lines(spark, str(tmp_path / "p")).collect()] == ["1\t张三\t北京"]


def test_reload_rejects_short_lines(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([("a\tb\tc",), ("a\tb",), ("\t\t",)], "line string").write.text(path)
    parsed = settlement.parse_lines(read_lines(spark, path, charset="UTF-8"), ["x", "y", "z"])
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [("", "", ""), ("a", "b", "c")]
    assert [r.line for r in parsed.rejected.collect()] == ["a\tb"]


def test_parse_integer_rules(spark):
    df = spark.createDataFrame([(" 12 ",), ("-7",), ("+5",), ("1.5",), ("",), (None,), ("99999999999",), ("x1",)], "s string")
    got = [r.v for r in df.select(parse_integer(F.col("s"), "int").alias("v")).collect()]
    assert got == [12, -7, 5, None, None, None, None, None]


@pytest.mark.parametrize(
    "job,sql",
    [
        (settlement.settlement_typed, settlement.SETTLEMENT_TYPED_SQL),
        (settlement.format_delimited, settlement.FORMAT_DELIMITED_SQL),
        (settlement.settlement_reload, settlement.SETTLEMENT_RELOAD_SQL),
        (settlement.settlement_export_gbk, settlement.SETTLEMENT_EXPORT_SQL),
        (settlement.text_write_encoded, settlement.PERSON_LINES_SQL),
        (persons.kv_pair_scan, persons.KV_PAIRS_SQL),
        (persons.kv_object_query, persons.KV_OBJECT_QUERY_SQL),
        (persons.key_lookup, persons.KEY_LOOKUP_SQL),
        (persons.sql_mod_sharded, persons.MOD_SHARDED_SQL),
        (persons.kv_save_pairs, persons.SAVED_PAIRS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, job, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, source), sql, source, ["sett_record", "person"])


def test_shards_are_disjoint_and_complete(spark, sf):
    sharded = persons.sql_mod_sharded(spark, sf)
    assert sharded.count() == persons.read_table(spark, sf, "person").count()
    assert sharded.select("id").distinct().count() == sharded.count()
    assert sharded.where((F.col("shard") < 0) | (F.col("shard") >= 36)).count() == 0


def test_saving_pairs_twice_keeps_one_row_per_key(spark, sf):
    first = sorted(map(repr, persons.kv_save_pairs(spark, sf).collect()))
    second = sorted(map(repr, persons.kv_save_pairs(spark, sf).collect()))
    assert first == second


def test_generated_persons(spark, tiny):
    df = generated.gen_keyed_records(spark, tiny, n=50)
    assert_same_rows(df, persons.GENERATED_PERSONS_SQL.replace("20001", "51"), tiny, ["person"])


def test_generated_orders_are_repeatable(spark, tiny):
    first = generated.gen_stock_orders(spark, tiny, n=200)
    assert_same_rows(first, generated.GENERATED_ORDERS_SQL.replace("1000001", "201"), tiny, ["stk_order"])
    from settleflow.sources import generate

    schema = settlement.read_table(spark, tiny, "stk_order").schema
    a = generate.stock_orders(spark, schema, 300, slices=3)
    b = generate.stock_orders(spark, schema, 300, slices=7)
    assert sorted(a.collect()) == sorted(b.collect())
    bounded = a.where((F.col("subsys") < 0) | (F.col("subsys") >= F.col("order_sn")))
    assert bounded.count() == 0
    assert len(a.columns) == 61


def test_generated_settlements(spark, tiny):
    df = generated.gen_settlement_records(spark, tiny, batches=3, batch_size=40)
    sql = generated.GENERATED_SETTLEMENTS_SQL.replace("1000000", "40").replace("5000000", "120")
    assert_same_rows(df, sql, tiny, ["sett_record"])


def test_saved_pairs_replace_the_table(spark, tmp_path):
    from settleflow.plans import persons

    for name in ("1", "2"):
        spark.createDataFrame([(name, "n", None)], "id string, name string, address string").write.mode("overwrite").parquet(
            str(tmp_path / "person.parquet")
        )
        assert [r["id"] for r in persons.kv_save_pairs(spark, str(tmp_path)).collect()] == [name]

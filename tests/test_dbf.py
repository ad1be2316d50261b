"""DBF scans against hand-built files and a plain-Python decoder."""

from __future__ import annotations

import datetime
import decimal
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.plans import statements
from settleflow.sources import dbf
from tests import dbf_bytes

RJB_FIELDS = [
    ("ITEM_LE000", "C", 40, 0),
    ("ASSET_D003", "N", 19, 2),
    ("ASSET_L001", "N", 19, 2),
    ("INCOMEPAY", "N", 19, 2),
    ("ITEM_DE002", "C", 40, 0),
    ("JZRQ", "D", 8, 0),
    ("YXBZ", "L", 1, 0),
]


def files_frame(spark, files):
    """A landing table from {path: bytes} (paths and contents made up for the test)."""
    rows = [(p, datetime.datetime(2018, 8, 8, 17, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(files.items())]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def rjb_record(i):
    return (f"项目{i}", f"{i}.50", "", f"-{i}.25", f"KM{i:04d}", "20180808", "T")


def test_ranges_and_numbers_do_not_depend_on_chunking(spark):
    content = dbf_bytes.build(RJB_FIELDS, [rjb_record(i) for i in range(10)], deleted={1, 3})
    files = files_frame(spark, {"/in/20180808/RJB_1.dbf": content})
    want = None
    for chunk_records in (1, 3, 4, 7, 100):
        for slices in (1, 3, 36):
            got = sorted(
                (r.record_no, r.item_le000)
                for r in dbf.scan(files, chunk_bytes=147 * chunk_records, slices=slices).rows.collect()
            )
            want = want or got
            assert got == want
    assert [n for n, _ in want] == list(range(1, 9))
    assert [t for _, t in want][:3] == ["项目0", "项目2", "项目4"]


def test_deleted_records_take_no_number(spark):
    recs = [rjb_record(i) for i in range(5)]
    files = files_frame(spark, {"/in/20180808/RJB_1.dbf": dbf_bytes.build(RJB_FIELDS, recs, deleted={1, 3})})
    live = sorted((r.record_no, r.item_de002) for r in dbf.scan(files).rows.collect())
    assert live == [(1, "KM0000"), (2, "KM0002"), (3, "KM0004")]
    shown = sorted((r.record_no, r.deleted) for r in dbf.scan(files, include_deleted=True).rows.collect())
    assert shown == [(1, False), (2, True), (3, False), (4, True), (5, False)]


def test_decoding_rules(spark):
    fields = [("NAME", "C", 4, 0), ("AMT", "N", 10, 2), ("DAY", "D", 8, 0), ("OK", "L", 1, 0)]
    recs = [("张三", "", "", "?"), ("ab", "12.5", "20180102", "y"), ("", "-0.01", "", "F")]
    content = dbf_bytes.build(fields, recs, padding=263, eof=False)
    assert content[32 * 5 + 1 + 263 + 1 : 32 * 5 + 1 + 263 + 5] == bytes.fromhex("D5C5C8FD")
    rows = sorted(dbf.scan(files_frame(spark, {"/in/x.dbf": content})).rows.collect(), key=lambda r: r.record_no)
    assert [tuple(r)[2:] for r in rows] == [
        ("张三", None, None, None),
        ("ab", decimal.Decimal("12.50"), datetime.date(2018, 1, 2), True),
        ("", decimal.Decimal("-0.01"), None, False),
    ]


def test_empty_and_damaged_files(spark):
    # Made-up files; RJB_cut.dbf is deliberately cut short to look damaged.
    recs = [rjb_record(i) for i in range(4)]
    files = files_frame(
        spark,
        {
            "/in/a/RJB_empty.dbf": dbf_bytes.build(RJB_FIELDS, []),
            "/in/a/RJB_cut.dbf": dbf_bytes.build(RJB_FIELDS, recs, truncate=5),
            "/in/a/RJB_ok.dbf": dbf_bytes.build(RJB_FIELDS, recs),
        },
    )
    scanned = dbf.scan(files)
    assert {r.path for r in scanned.rows.collect()} == {"/in/a/RJB_ok.dbf"}
    assert [(r.path, r.reason.split(":")[0]) for r in scanned.rejected.collect()] == [("/in/a/RJB_cut.dbf", "damaged")]


def test_width_override_lines_up_later_fields(spark):
    fields = [("ZQDM", "C", 6, 0), ("BY3", "C", 50, 0), ("BH", "C", 4, 0)]
    content = dbf_bytes.build(fields, [("X00001", "备注", "B001")], widths=[6, 20, 4])
    files = files_frame(spark, {"/in/jgmx_1.dbf": content})
    assert dbf.scan(files).rows.count() == 0
    assert dbf.scan(files).rejected.count() == 1
    row = dbf.scan(files, width_overrides={"by3": 50}).rows.collect()[0]
    assert (row.zqdm, row.by3, row.bh) == ("X00001", "备注", "B001")


def test_mapping_defaults_and_constants(spark):
    without_income = [f for f in RJB_FIELDS if f[0] != "INCOMEPAY"]
    recs = [tuple(v for j, v in enumerate(rjb_record(i)) if j != 3) for i in range(3)]
    files = files_frame(spark, {"/in/20180808/RJB_2.dbf": dbf_bytes.build(without_income, recs)})
    rows = statements.load_statements(files).rows.collect()
    assert {r.incomepay for r in rows} == {decimal.Decimal("0.00")}
    assert {(r.sett_date, r.sett_bat_no) for r in rows} == {(20180808, 1)}
    assert sorted(r.sn for r in rows) == [1, 2, 3]


def test_latest_copy_wins(spark):
    old = dbf_bytes.build(RJB_FIELDS, [rjb_record(1)])
    new = dbf_bytes.build(RJB_FIELDS, [rjb_record(2), rjb_record(3)])
    rows = [
        ("/in/RJB_1.dbf", datetime.datetime(2018, 8, 8, 17), len(old), bytearray(old)),
        ("/in/RJB_1.dbf", datetime.datetime(2018, 8, 8, 18), len(new), bytearray(new)),
    ]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    assert sorted(r.item_le000 for r in dbf.scan(files).rows.collect()) == ["项目2", "项目3"]


@settings(max_examples=15, deadline=None)
@given(
    flags=st.lists(st.booleans(), min_size=0, max_size=40),
    chunk_records=st.integers(min_value=1, max_value=9),
    slices=st.integers(min_value=1, max_value=7),
)
def test_record_numbers_match_a_running_count(spark, flags, chunk_records, slices):
    deleted = {i for i, f in enumerate(flags) if f}
    content = dbf_bytes.build(RJB_FIELDS, [rjb_record(i) for i in range(len(flags))], deleted=deleted)
    files = files_frame(spark, {"/in/RJB_p.dbf": content})
    got = sorted(
        (r.position, r.record_no) for r in dbf.record_numbers(files, chunk_bytes=147 * chunk_records, slices=slices).collect()
    )
    want, live = [], 0
    for i, f in enumerate(flags):
        if not f:
            live += 1
            want.append((i, live))
    assert got == want


def test_in_place_scan_equals_scan_of_whole_files(spark, tmp_path):
    # Made-up files; cut.dbf is deliberately cut short to look damaged.
    recs = [rjb_record(i) for i in range(500)]
    deleted = {i for i in range(500) if i % 7 == 0 or 100 < i < 160}
    contents = {
        "large.dbf": dbf_bytes.build(RJB_FIELDS, recs, deleted=deleted, padding=263),
        "small one.dbf": dbf_bytes.build(RJB_FIELDS[:3], [r[:3] for r in recs[:4]], eof=False),
        "empty.dbf": dbf_bytes.build(RJB_FIELDS, []),
        "cut.dbf": dbf_bytes.build(RJB_FIELDS, recs, truncate=5),
        "none.dbf": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    fields = [dbf.DbfField("item_le000", T.StringType()), dbf.DbfField("incomepay", T.DecimalType(19, 2), default=decimal.Decimal(7))]
    whole = dbf.scan(dbf.landed_files(spark, str(tmp_path)), fields)
    for chunk_bytes in (147 * 9, 1 << 20):
        found = dbf.scan_in_place(spark, str(tmp_path), fields, chunk_bytes=chunk_bytes)
        assert sorted(found.rows.collect()) == sorted(whole.rows.collect())
        assert sorted(found.rejected.collect()) == sorted(whole.rejected.collect())
    assert found.rows.count() == 500 - len(deleted) + 4


def test_in_place_scan_reads_files_beyond_2_gb(spark, tmp_path):
    # A sparse file: its records are zero bytes but for one near the end.
    fields = [("A", "C", 254, 0)] * 250 + [("KEY", "C", 10, 0)]
    width = 1 + 250 * 254 + 10
    count = (1 << 31) // width + 50
    head = dbf_bytes.build([(f"{n}{i}", *f) for i, (n, *f) in enumerate(fields[:-1])] + fields[-1:], [], eof=False, declared=count)
    with open(tmp_path / "huge.dbf", "wb") as f:
        f.write(head)
        f.seek(len(head) + (count - 1) * width)
        f.write(b" " * (width - 10) + b"last".ljust(10))
    rows = dbf.scan_in_place(spark, str(tmp_path), [dbf.DbfField("key", T.StringType())], chunk_bytes=64 << 20).rows
    got = rows.where("key = 'last'").select("record_no", F.spark_partition_id().alias("task")).collect()
    assert [r.record_no for r in got] == [count]
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


# -- the landed test table, against the plain decoder ------------------------------


def landed(sf):
    import duckdb

    rows = duckdb.sql(f"SELECT path, modification_time, content FROM '{sf}/dbf_file.parquet'").fetchall()
    latest = {}
    for path, mtime, content in rows:
        if path not in latest or mtime > latest[path][0]:
            latest[path] = (mtime, bytes(content))
    return {p: c for p, (_, c) in latest.items()}


def expected_rows(sf, prefix, widths=None, include_deleted=False):
    out = []
    for path, content in landed(sf).items():
        if not path.rsplit("/", 1)[-1].startswith(prefix):
            continue
        decoded = dbf_bytes.records(content, widths)
        if decoded is None:
            continue
        count, _, record_length, fields = dbf_bytes.header(content)
        if widths:
            fields = [(n, k, widths.get(n.upper(), w), d) for n, k, w, d in fields]
        if 1 + sum(f[2] for f in fields) != record_length:
            continue
        live = 0
        for pos, gone, values in decoded:
            if not gone:
                live += 1
            if gone and not include_deleted:
                continue
            number = pos + 1 if include_deleted else live
            out.append((path, number, values))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dbf_scan_matches_plain_decoder(spark, scale):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.path, r.record_no): r.asDict() for r in statements.dbf_scan(spark, sf).collect()}
    want = expected_rows(sf, "RJB_")
    assert len(got) == len(want)
    for path, number, values in want:
        row = got[(path, number)]
        for name, value in values.items():
            assert row[name] == value, (path, number, name)
        if "incomepay" not in values:
            assert row["incomepay"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_width_override_matches_plain_decoder(spark, scale):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.path, r.record_no): r.asDict() for r in statements.dbf_scan_width_override(spark, sf).collect()}
    want = expected_rows(sf, "jgmx_", widths={"BY3": 50})
    assert len(got) == len(want) and len(want) > 0
    for path, number, values in want:
        for name, value in values.items():
            assert got[(path, number)][name] == value


def test_with_deleted_matches_plain_decoder(spark, sf):
    got = {(r.path, r.record_no): r.deleted for r in statements.dbf_scan_with_deleted(spark, sf).collect()}
    want = expected_rows(sf, "RJB_", include_deleted=True)
    assert len(got) == len(want)
    assert sum(got.values()) > 0


def test_catalog_matches_plain_decoder(spark, sf):
    got = {r.path: r for r in statements.dbf_catalog_audit(spark, sf).collect()}
    files = landed(sf)
    assert set(got) == set(files)
    for path, content in files.items():
        count, header_length, record_length, fields = dbf_bytes.header(content)
        present = min(count, max(0, (len(content) - header_length) // record_length))
        flags = [content[header_length + i * record_length : header_length + i * record_length + 1] for i in range(present)]
        row = got[path]
        assert (row.header_records, row.header_length, row.record_length) == (count, header_length, record_length)
        assert row.field_names == [f[0] for f in fields]
        assert row.field_widths == [f[2] for f in fields]
        assert (row.present_records, row.deleted_records) == (present, flags.count(b"*"))
        assert row.damaged == (present < count)
        assert row.width_mismatch == (1 + sum(f[2] for f in fields) != record_length)


def test_statement_totals_add_up(spark, sf):
    totals = statements.margin_statement_totals(spark, sf)
    loaded = statements.margin_statement_load(spark, sf)
    assert totals.agg(F.sum("n_records")).collect()[0][0] == loaded.count()
    want = loaded.agg(F.sum("asset_d003")).collect()[0][0]
    assert totals.agg(F.sum("sum_d003")).collect()[0][0] == want


def test_positional_constants_order(spark, sf):
    df = statements.add_positional_constants(spark, sf)
    assert df.columns[:4] == ["record_no", "const_1", "const_2", "item_le000"]
    assert df.columns[-1] == "path"
    assert {(r.const_1, r.const_2) for r in df.select("const_1", "const_2").distinct().collect()} == {(20180808, 1)}


def test_row_transform_runs_on_workers(spark, sf):
    df = statements.row_transform(spark, sf)
    loaded = statements.margin_statement_load(spark, sf)
    assert df.count() == loaded.count()
    assert df.schema["net_assets"].dataType == T.DecimalType(19, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statement_load_and_totals_match_plain_decoder(spark, scale):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want_rows = {}
    totals = {}
    for path, number, values in expected_rows(sf, "RJB_"):
        income = values.get("incomepay", decimal.Decimal("0.00")) if "incomepay" in values else decimal.Decimal("0.00")
        row = (values["item_le000"], values["asset_d003"], values["asset_l001"], income, values["item_de002"])
        want_rows[(path, number)] = row
        key = (int(path.split("/")[-2]), values["item_le000"])
        n, d, l, i = totals.get(key, (0, None, None, None))
        add = lambda acc, v: v if acc is None else (acc if v is None else acc + v)
        totals[key] = (n + 1, add(d, values["asset_d003"]), add(l, values["asset_l001"]), add(i, income))
    got = {
        (r.path, r.sn): (r.item_le000, r.asset_d003, r.asset_l001, r.incomepay, r.item_de002)
        for r in statements.margin_statement_load(spark, sf).collect()
    }
    assert got == want_rows
    got_totals = {
        (r.stmt_date, r.item_le000): (r.n_records, r.sum_d003, r.sum_l001, r.sum_incomepay)
        for r in statements.margin_statement_totals(spark, sf).collect()
    }
    assert got_totals == totals

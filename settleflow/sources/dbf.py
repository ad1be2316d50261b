"""dBASE III and Visual FoxPro (DBF) files as DataFrames.

Input is a DataFrame with one row per landed file in Spark's ``binaryFile``
layout: ``path``, ``modification_time`` (``modificationTime`` is accepted),
``length`` and ``content``.  :func:`landed_files` reads such a frame from
storage; a table of landed files works the same way.

A scan reads the bytes of each file once and shuffles them once:

1. An Arrow pass over the files parses each header, checks the file, and cuts its
   records into chunks of about ``chunk_bytes``.  It has the whole file at hand, so
   every chunk knows how many live records precede it.  This keeps record numbers
   gap-free whatever the parallelism.
2. Chunks are spread by (path, modification_time, chunk), so a large file is
   decoded by many tasks.  The same shuffle drops the chunks of copies that a later
   one replaced: it joins them to the latest copies, of which it reads no bytes.
3. A second Arrow pass cuts the wanted fields out of all records of a chunk
   together.  Binary types are decoded there, texts by built-in expressions.

Decoding rules: C is text in the file's charset with trailing spaces removed
(blank gives ''); N and F are numbers (blank gives NULL); D is ``yyyyMMdd``
(blank gives NULL); L is true for T/Y, false for F/N and NULL otherwise; I is a
32-bit integer, Y an amount in ten-thousandths and T a time (zeros give NULL),
all little-endian; M (memo) has no memo file to read and gives NULL.  Field names
match ignoring case and come out in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators.running import running
from settleflow.session import configure
from settleflow.sources import dbf_layout as layout

# Aim for chunks of this many bytes: big enough to amortise the per-chunk cost,
# small enough that one chunk never strains a task.
DEFAULT_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class DbfField:
    """One output column of a DBF scan.

    ``source`` names the file field (any case) and defaults to ``name``.
    ``default`` is used when a file lacks the field; a blank value in a file
    that has it still decodes to NULL.  ``required`` fields with no default
    reject files that lack them.
    """

    name: str
    dtype: T.DataType
    source: str | None = None
    default: Any = None
    required: bool = False

    @property
    def source_key(self) -> str:
        return (self.source or self.name).lower()


@dataclass
class DbfScan:
    """Rows of a scan, and the files it rejected with the reason."""

    rows: DataFrame
    rejected: DataFrame


def landed_files(spark: SparkSession, path: str, glob: str = "*.dbf") -> DataFrame:
    """DBF files under ``path`` as one row per file, in the layout scans take."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def _normalise(files: DataFrame) -> DataFrame:
    if "modificationTime" in files.columns and "modification_time" not in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files


def file_name_starts(prefix: str) -> Column:
    """True for rows whose file name (last path segment) starts with ``prefix``."""
    return F.substring_index(F.col("path"), "/", -1).startswith(prefix)


ARROW = {
    T.StringType(): pa.string(),
    T.IntegerType(): pa.int32(),
    T.LongType(): pa.int64(),
    T.BooleanType(): pa.bool_(),
    T.BinaryType(): pa.binary(),
    T.TimestampNTZType(): pa.timestamp("us"),
    T.DecimalType(19, 4): pa.decimal128(19, 4),
    T.ArrayType(T.IntegerType()): pa.list_(pa.int32()),
    T.ArrayType(T.StringType()): pa.list_(pa.string()),
}


def _per_file(
    files: DataFrame, carried: Sequence[str], schema: str, rows: Callable[[pa.Buffer | None], Iterator[tuple]]
) -> DataFrame:
    """Rows that ``rows`` makes of each file's content, after the ``carried`` columns of the file."""
    made = T.StructType.fromDDL(schema) if schema else T.StructType()
    kinds = [ARROW[f.dataType] for f in made]
    whole = T.StructType([files.schema[c] for c in carried] + list(made))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, owners, size = [], [], 0
            known = batch.select(list(carried))

            def flush():
                columns = [pa.array(c, k) for c, k in zip(zip(*waiting, strict=True), kinds, strict=True)]
                return pa.RecordBatch.from_arrays([*known.take(pa.array(owners)).columns, *columns], names=whole.names)

            for i, content in enumerate(batch["content"]):
                for row in rows(content.as_buffer() or pa.py_buffer(b"")):
                    waiting.append(row)
                    owners.append(i)
                    size += sum(len(v) for v in row if isinstance(v, pa.Buffer | bytes))
                    if size >= DEFAULT_CHUNK_BYTES:
                        yield flush()
                        waiting, owners, size = [], [], 0
            if waiting:
                yield flush()

    return files.select(*carried, "content").mapInArrow(run, whole)


def _latest(files: DataFrame) -> DataFrame:
    """(path, modification_time, length) of the latest copy of each path; contents are not read."""
    return files.groupBy("path").agg(F.max_by("length", "modification_time").alias("length"), F.max("modification_time").alias("modification_time"))


def _of_latest(rows: DataFrame, files: DataFrame) -> DataFrame:
    return rows.join(_latest(files), ["path", "modification_time"], "left_semi")


def _field_type(letter: str, width: int, decimals: int) -> T.DataType:
    """Spark type of a DBF field, for scans that take the schema from headers."""
    if letter in ("N", "F"):
        precision = max(1, min(width, 38))
        return T.DecimalType(precision, min(decimals, precision))
    known = {"D": T.DateType(), "L": T.BooleanType(), "I": T.IntegerType(), "Y": T.DecimalType(19, 4), "T": T.TimestampNTZType()}
    return known.get(letter, T.StringType())


def infer_fields(files: DataFrame, width_overrides: Mapping[str, int] | None = None) -> list[DbfField]:
    """Output fields for a header-typed scan: every field of every file.

    Collects only the distinct field layouts, which are few, and merges them
    in header order.  A field that differs in width between files takes the
    widest numeric type.
    """
    overrides = {k.lower(): v for k, v in (width_overrides or {}).items()}

    def fields(content: pa.Buffer) -> Iterator[tuple]:
        header = layout.read_header(content)
        if header:
            yield header.names, header.types, header.real_widths(overrides), header.decimals

    schema = "names array<string>, types array<string>, widths array<int>, decimals array<int>"
    found = _of_latest(_per_file(files, ["path", "modification_time"], schema, fields), files)
    layouts = found.select("names", "types", "widths", "decimals").distinct().collect()
    order: list[str] = []
    kinds: dict[str, tuple[str, int, int]] = {}
    for row in sorted(layouts, key=lambda r: (-len(r.names), r.names)):
        prev = None
        for name, letter, width, dec in zip(row.names, row.types, row.widths, row.decimals, strict=True):
            key = name.lower()
            if key not in kinds:
                order.insert(order.index(prev) + 1 if prev is not None else 0, key)
                kinds[key] = (letter.upper(), width, dec)
            else:
                old = kinds[key]
                kinds[key] = (old[0], max(old[1], width), max(old[2], dec))
            prev = key
    return [DbfField(key, _field_type(*kinds[key])) for key in order]


def _fault(header: layout.Header | None, size: int, fields: Sequence[DbfField] | None, widths: list[int]) -> str | None:
    """Why a file gives no rows, if it does not; without ``fields``, only its size counts."""
    if header is None or size < header.header_length + header.records * header.record_length:
        return "damaged: fewer bytes than the header declares"
    if fields is None:
        return None
    if 1 + sum(widths) != header.record_length:
        return "field widths disagree with the record length"
    names = {n.lower() for n in header.names}
    lacking = [f.source_key for f in fields if f.required and f.default is None and f.source_key not in names]
    return f"missing field {lacking[0]}" if lacking else None


def _places(header: layout.Header, widths: list[int], fields: Sequence[DbfField]) -> list[list]:
    """Start, width and type of each wanted field in the records of a file; start 0 where it lacks the field."""
    starts = np.cumsum([1, *widths]).tolist()
    places = {n.lower(): p for n, *p in reversed(list(zip(header.names, starts, widths, header.types, strict=False)))}
    wanted = [places.get(f.source_key, (0, 0, "")) for f in fields]
    return [list(c) for c in zip(*wanted, strict=True)] or [[], [], []]


CHUNKS = "chunk int, first bigint, live_before bigint, record_length int, starts array<int>, widths array<int>, kinds array<string>, records binary"


def _chunks(files: DataFrame, carried: Sequence[str], fields: Sequence[DbfField] | None, overrides: Mapping[str, int], chunk_bytes: int) -> DataFrame:
    """Chunks of the records of all sound files, and where each wanted field lies in them (start 0: nowhere)."""

    def cut(content: pa.Buffer) -> Iterator[tuple]:
        header = layout.read_header(content)
        widths = header.real_widths(overrides) if header else []
        if _fault(header, len(content), fields, widths) or not header.record_length:
            return
        at = _places(header, widths, fields or ())
        found = layout.records(content, header.header_length, header.records, header.record_length)
        per = max(1, chunk_bytes // header.record_length)
        live = 0
        for chunk, first in enumerate(range(0, header.records, per)):
            part = found[first : first + per]
            cut_out = content.slice(header.header_length + first * header.record_length, part.size)
            yield chunk, first, live, header.record_length, *at, cut_out.to_pybytes()
            live += np.count_nonzero(part[:, 0] != layout.DELETED)

    return _per_file(files, carried, CHUNKS, cut)


def _decoder(
    carried: Sequence[str],
    fields: Sequence[DbfField],
    schema: T.StructType,
    include_deleted: bool,
    content_of: Callable[[pa.RecordBatch, int], pa.Buffer] = lambda batch, i: batch["records"][i].as_buffer(),
):
    """An Arrow function from chunks to records: carried columns, position, deleted, record_no and raw fields."""
    columns = [(i, name[:2], ARROW[schema[name].dataType]) for i in range(len(fields)) for name in (f"_t{i}", f"_n{i}", f"_a{i}") if name in schema.names]

    def value(raw, kind, part, arrow):
        if part == "_a":
            return pa.array(np.full(len(raw), not raw.shape[1]))
        typed = layout.binary_values(raw, kind) if kind else None
        if part == "_n":
            return typed if typed is not None and typed.type == arrow else pa.nulls(len(raw), arrow)
        if not kind or kind in layout.MEMOS:
            return pa.nulls(len(raw), arrow)
        if typed is None:
            return layout.texts(raw)
        return (typed.cast(pa.int64()) if kind == "I" else typed).cast(pa.string()).cast(arrow)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.select(list(carried))
            for i, row in enumerate(batch.select(["first", "live_before", "record_length", "starts", "widths", "kinds"]).to_pylist()):
                content = content_of(batch, i)
                width = row["record_length"]
                found = layout.records(content, 0, len(content) // width, width)
                deleted = found[:, 0] == layout.DELETED
                place = np.arange(row["first"], row["first"] + len(found))
                number = place + 1 if include_deleted else np.cumsum(~deleted) + row["live_before"]
                if not include_deleted and deleted.any():
                    found, place, number, deleted = (a[~deleted] for a in (found, place, number, deleted))
                fields_of = list(zip(row["starts"], row["widths"], row["kinds"], strict=True))
                cut = lambda k: (found[:, fields_of[k][0] : sum(fields_of[k][:2])], fields_of[k][2].upper())
                rows = known.take(pa.array(np.full(len(found), i)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(place), pa.array(deleted), pa.array(number), *(value(*cut(k), part, arrow) for k, part, arrow in columns)],
                    names=schema.names,
                )

    return decode


def _decoded(field: DbfField, i: int, encoding: str) -> Column:
    """The value of field ``i`` from its raw columns: bytes of text ``_t``, binary values ``_n``, absence ``_a``."""
    dtype, raw = field.dtype, f"_t{i}"
    kind, text = dtype.simpleString(), f"trim(decode({raw}, 'ISO-8859-1'))"
    if isinstance(dtype, T.StringType):
        value = f"rtrim(decode({raw}, '{encoding}'))"
    elif isinstance(dtype, T.BooleanType):
        value = f"CASE WHEN upper({text}) IN ('T', 'Y') THEN true WHEN upper({text}) IN ('F', 'N') THEN false END"
    elif isinstance(dtype, T.DateType):
        value = f"try_to_date(nullif({text}, ''), 'yyyyMMdd')"
    elif isinstance(dtype, T.IntegralType):
        # Integer targets drop any fraction the file writes.
        value = f"coalesce(try_cast(_n{i} AS {kind}), try_cast(try_cast({text} AS decimal(38, 10)) AS {kind}))"
    elif _binary_type(dtype):
        value = f"coalesce(try_cast(_n{i} AS {kind}), try_cast({text} AS {kind}))"
    else:
        value = f"try_cast({text} AS {kind})"
    column = F.expr(value)
    if field.default is not None:
        column = F.when(F.col(f"_a{i}"), F.lit(field.default).cast(dtype)).otherwise(column)
    return column.cast(dtype).alias(field.name)


def _binary_type(dtype: T.DataType) -> T.DataType | None:
    """Type in which binary values of a field reach the JVM, if it can have any besides texts."""
    if isinstance(dtype, T.NumericType):
        return T.DecimalType(19, 4)
    return T.TimestampNTZType() if isinstance(dtype, T.TimestampType | T.TimestampNTZType) else None


def scan(
    files: DataFrame,
    fields: Sequence[DbfField] | None = None,
    *,
    encoding: str = "GBK",
    include_deleted: bool = False,
    width_overrides: Mapping[str, int] | None = None,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    slices: int | None = None,
    file_columns: Sequence[str] = (),
    every_copy: bool = False,
) -> DbfScan:
    """Decode DBF files into rows, each path from its latest copy, or from ``every_copy``.

    Output columns: ``deleted`` (only with ``include_deleted``), ``path``,
    ``record_no``, then one column per field.  ``record_no`` counts live
    records in file order from 1; with ``include_deleted`` it is the record's
    position plus one.  ``fields`` defaults to every field of the headers.

    Files that are damaged, whose widths disagree with their record length,
    or that lack a required field give no rows and are listed in
    ``rejected`` with ``path``, ``modification_time`` and ``reason``.
    ``slices`` sets how many partitions the chunks are spread over (default:
    ``spark.sql.shuffle.partitions``).  ``file_columns`` (such as
    ``modification_time``) are carried onto every row after ``path``.
    """
    configure(files.sparkSession)
    files = _normalise(files)
    fields = infer_fields(files, width_overrides) if fields is None else list(fields)
    overrides = {k.lower(): v for k, v in (width_overrides or {}).items()}

    def faults(content: pa.Buffer) -> Iterator[tuple]:
        header = layout.read_header(content)
        reason = _fault(header, len(content), fields, header.real_widths(overrides) if header else [])
        if reason:
            yield (reason,)

    rejected = _per_file(files, ["path", "modification_time"], "reason string", faults)
    rejected = rejected if every_copy else _of_latest(rejected, files)
    records = _records(files, fields, overrides, chunk_bytes, slices, file_columns, include_deleted, every_copy)
    first = ["deleted"] if include_deleted else []
    return DbfScan(records.select(*first, "path", *file_columns, "record_no", *(_decoded(f, i, encoding) for i, f in enumerate(fields))), rejected)


def _raw_schema(chunks: DataFrame, carried: Sequence[str], fields: Sequence[DbfField]) -> T.StructType:
    """Columns of raw records: what is carried, position, deleted, record_no, and up to three for each field."""
    schema = T.StructType([chunks.schema[c] for c in carried])
    schema = schema.add("position", T.LongType()).add("deleted", T.BooleanType()).add("record_no", T.LongType())
    for i, field in enumerate(fields):
        schema = schema.add(f"_t{i}", T.BinaryType())
        if _binary_type(field.dtype):
            schema = schema.add(f"_n{i}", _binary_type(field.dtype))
        if field.default is not None:
            schema = schema.add(f"_a{i}", T.BooleanType())
    return schema


def _records(
    files: DataFrame,
    fields: Sequence[DbfField] | None,
    overrides: Mapping[str, int],
    chunk_bytes: int,
    slices: int | None,
    file_columns: Sequence[str],
    include_deleted: bool,
    every_copy: bool,
) -> DataFrame:
    """Raw records of the copies that count, from one read and one shuffle of their bytes."""
    carried = list(dict.fromkeys(["path", "modification_time", *file_columns]))
    chunks = _chunks(files, carried, fields, overrides, chunk_bytes)
    keys = ["path", "modification_time", "chunk"]
    parts = slices or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, *keys)
    if not every_copy:
        # A chunk fills over half of chunk_bytes, unless it is one longer record: this covers all chunk numbers of a file.
        numbers = F.sequence(F.lit(0), (F.coalesce("length", F.lit(0)) * 2 / max(1, chunk_bytes)).cast("int") + 1)
        latest = _latest(files).select("path", "modification_time", F.explode(numbers).alias("chunk"))
        # An inner join, as an optimiser would move the repartition behind a semi-join and shuffle whole files by path first.
        spread = spread.join(latest.repartition(parts, *keys).hint("shuffle_hash"), keys)

    schema = _raw_schema(spread, carried, fields or ())
    needed = [*carried, *(f.name for f in T.StructType.fromDDL(CHUNKS) if f.name != "chunk")]
    return spread.select(*needed).mapInArrow(_decoder(carried, fields or (), schema, include_deleted), schema)


RANGES = "reason string, chunk int, first bigint, offset bigint, record_length int, n_records int, starts array<int>, widths array<int>, kinds array<string>"


def scan_in_place(
    spark: SparkSession, path: str, fields: Sequence[DbfField], *, glob: str = "*.dbf", encoding: str = "GBK", chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DbfScan:
    """Decode the DBF files under ``path`` where they lie, without reading any of them whole.

    For stores that :func:`dbf_layout.open_file` reaches from every executor.
    Files may be larger than the 2 GB that fit a row, and only record ranges move
    between tasks: each task reads the bytes of its own ranges, once to count live
    records and once to decode them.  Rows are the same as those of :func:`scan`.
    """
    configure(spark)
    fields, made = list(fields), T.StructType.fromDDL(RANGES)

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (name, size) in enumerate(zip(batch["path"].to_pylist(), batch["length"].to_pylist(), strict=True)):
                with layout.open_file(name) as file:
                    header = layout.read_header(file.read_buffer(layout.LONGEST_HEADER))
                widths = header.widths if header else []
                reason = _fault(header, size, fields, widths)
                if reason:
                    rows = [(reason, *[None] * 8)]
                else:
                    per, at = max(1, chunk_bytes // header.record_length), _places(header, widths, fields)
                    start = lambda first: header.header_length + first * header.record_length
                    rows = [
                        (None, chunk, first, start(first), header.record_length, min(per, header.records - first), *at)
                        for chunk, first in enumerate(range(0, header.records, per))
                    ]
                if rows:
                    columns = [pa.array(c, ARROW[f.dataType]) for c, f in zip(zip(*rows, strict=True), made, strict=True)]
                    known = batch.select(["path", "modification_time"]).take(pa.array([i] * len(rows)))
                    yield pa.RecordBatch.from_arrays([*known.columns, *columns], names=[*known.schema.names, *made.names])

    def live(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["record_length"].to_pylist()
            flags = [layout.records(b := _range(batch, i), 0, len(b) // w, w)[:, 0] for i, w in enumerate(widths)]
            yield batch.append_column("live", pa.array([np.count_nonzero(f != layout.DELETED) for f in flags], pa.int64()))

    files = landed_files(spark, path, glob).select("path", "modification_time", "length")
    kept = T.StructType([files.schema["path"], files.schema["modification_time"]])
    found = files.mapInArrow(ranges, T.StructType([*kept, *made]))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = found.where("reason IS NULL").drop("reason").repartition(parts, "path", "chunk")
    counted = chunks.mapInArrow(live, T.StructType([*chunks.schema, T.StructField("live", T.LongType())]))
    numbered = running(counted, ["path"], ["chunk"], {"live_through": F.col("live")}).withColumn("live_before", F.col("live_through") - F.col("live"))
    carried = ["path"]
    schema = _raw_schema(numbered, carried, fields)
    records = numbered.repartition(parts, "path", "chunk").mapInArrow(_decoder(carried, fields, schema, False, _range), schema)
    rows = records.select("path", "record_no", *(_decoded(f, i, encoding) for i, f in enumerate(fields)))
    return DbfScan(rows, found.where("reason IS NOT NULL").select("path", "modification_time", "reason"))


def _range(batch: pa.RecordBatch, i: int) -> pa.Buffer:
    """The bytes of the ``i``-th record range of a batch, read from its file."""
    with layout.open_file(batch["path"][i].as_py()) as file:
        file.seek(batch["offset"][i].as_py())
        return file.read_buffer(batch["n_records"][i].as_py() * batch["record_length"][i].as_py())


def record_numbers(files: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES, slices: int | None = None) -> DataFrame:
    """``path``, ``position`` and ``record_no`` of every live record of every file.

    ``record_no`` is the count of live records up to and including the
    position, the same for any number of slices.  Damaged files give no rows.
    """
    configure(files.sparkSession)
    records = _records(_normalise(files), None, {}, chunk_bytes, slices, [], False, False)
    return records.select("path", "position", "record_no")


AUDIT = (
    "header_length int, record_length int, header_records bigint, field_names array<string>, field_types array<string>,"
    " field_widths array<int>, field_decimals array<int>, present_records bigint, live_records bigint, deleted_records bigint,"
    " width_mismatch boolean, damaged boolean"
)


def catalog(files: DataFrame) -> DataFrame:
    """One audit row per path, from its latest copy.

    Header layout as declared, records present against declared, live and
    deleted records among those present, and the width and damage checks.
    Only the flag byte of each record is read; no record is decoded, and no
    content leaves its task.  A file too short to state its header counts as
    damaged and has no layout.
    """
    configure(files.sparkSession)
    files = _normalise(files)

    def audit(content: pa.Buffer) -> Iterator[tuple]:
        header = layout.read_header(content)
        if header is None:
            yield *[None] * 7, 0, 0, 0, None, True
            return
        present = header.present(len(content))
        deleted = 0
        if present:
            flags = layout.records(content, header.header_length, present, header.record_length)[:, 0]
            deleted = int(np.count_nonzero(flags == layout.DELETED))
        fields = (header.names, header.types, header.widths, header.decimals)
        mismatch = 1 + sum(header.widths) != header.record_length
        yield header.header_length, header.record_length, header.records, *fields, present, present - deleted, deleted, mismatch, present < header.records

    return _of_latest(_per_file(files, ["path", "modification_time", "length"], AUDIT, audit), files)


def scan_files(files: DataFrame, name_prefix: str | None = None, **kwargs) -> DbfScan:
    """:func:`scan` restricted to files whose name starts with ``name_prefix``."""
    if name_prefix:
        files = files.where(file_name_starts(name_prefix))
    return scan(files, **kwargs)

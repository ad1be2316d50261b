"""Write a DataFrame as dBASE III (DBF) files, one file per partition.

Records are encoded in the JVM with built-in expressions: text in the file's
charset padded with spaces, numbers right-aligned, dates as ``yyyyMMdd``,
logicals as T/F/?, and a leading flag byte (space, or ``*`` for a deleted
record).  An Arrow function then writes each partition's records behind a
header that states their count.  A partition is written to a temporary
name and renamed when complete, so a retried task replaces its own output
and readers never see half a file.
"""

from __future__ import annotations

import datetime
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.functions.text import encodable
from settleflow.session import configure, qualified

# Code page byte written for a charset (dBASE language driver ids).
CODE_PAGES = {"GBK": 0x7A, "CP936": 0x7A, "ISO-8859-1": 0x57, "US-ASCII": 0x00}


@dataclass(frozen=True)
class DbfColumn:
    """One field of the written files: name (10 bytes at most), type, width, decimals, value."""

    name: str
    kind: str
    width: int
    decimals: int
    value: Column

    def __post_init__(self):
        if len(self.name.encode("ascii")) > 10:
            raise ValueError(f"DBF field names hold at most 10 bytes: {self.name}")
        if self.kind not in "CNFDL" or len(self.kind) != 1:
            raise ValueError(f"unsupported DBF field type {self.kind}")


def _fitting(padded: Column, raw: Column, column: DbfColumn, problem: Column | None = None) -> Column:
    """``padded``, but the job fails where ``raw`` is wider than the field or has another ``problem``."""
    wide = F.when(F.length(raw) > column.width, F.lit(f"is wider than {column.width} bytes"))
    problem = wide if problem is None else F.coalesce(problem, wide)
    return F.when(problem.isNotNull(), F.raise_error(F.concat(F.lit(f"a value of {column.name} "), problem)).cast("binary")).otherwise(padded)


def _encoded(column: DbfColumn, charset: str) -> Column:
    width = column.width
    spaces = F.lit(b" " * width)
    if column.kind == "C":
        text = F.coalesce(column.value.cast("string"), F.lit(""))
        raw = F.encode(text, charset)
        bad = F.when(~encodable(text, charset), F.lit(f"cannot be written in {charset}"))
        return _fitting(F.rpad(raw, width, F.lit(b" ")), raw, column, bad)
    if column.kind in "NF":
        text = column.value.cast(f"decimal(38,{column.decimals})").cast("string")
        raw = F.encode(text, "US-ASCII")
        return F.coalesce(_fitting(F.lpad(raw, width, F.lit(b" ")), raw, column), spaces)
    if column.kind == "D":
        return F.coalesce(F.encode(F.date_format(column.value, "yyyyMMdd"), "US-ASCII"), spaces)
    flag = F.when(column.value, F.lit("T")).when(~column.value, F.lit("F")).otherwise(F.lit("?"))
    return F.encode(flag, "US-ASCII")


def header_bytes(columns: list[DbfColumn], records: int, code_page: int, day: datetime.date) -> bytes:
    """The 32-byte file header, the field descriptors and the terminator."""
    record_length = 1 + sum(c.width for c in columns)
    header_length = 32 + 32 * len(columns) + 1
    head = struct.pack(
        "<BBBBIHH20x", 0x03, day.year - 1900, day.month, day.day, records, header_length, record_length
    )
    head = head[:29] + bytes([code_page]) + head[30:]
    for c in columns:
        head += struct.pack("<11sc4xBB14x", c.name.encode("ascii"), c.kind.encode("ascii"), c.width, c.decimals)
    return head + b"\x0d"


def _file_writer(path: str, header_parts: tuple, name_prefix: str):
    """An Arrow function that writes each partition's records as one DBF file."""

    def write(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.fs as pafs
        from pyspark import TaskContext

        head_fixed, descriptors = header_parts
        # Keep the partition's record batches; their value buffers are the
        # encoded records back to back, written without touching rows.
        kept = []
        count = 0
        for batch in batches:
            column = batch.column("record")
            count += len(column)
            kept.append(column)
        context = TaskContext.get()
        part = context.partitionId()
        fs, root = pafs.FileSystem.from_uri(path)
        fs.create_dir(root, recursive=True)
        final = f"{root}/{name_prefix}{part:05d}.dbf"
        temp = f"{final}.tmp-{context.attemptNumber()}-{context.taskAttemptId()}"
        head = bytearray(head_fixed)
        head[4:8] = count.to_bytes(4, "little")
        with fs.open_output_stream(temp) as out:
            out.write(bytes(head) + descriptors)
            for column in kept:
                if len(column) == 0:
                    continue
                offsets = column.buffers()[1]
                width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
                bounds = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1]
                out.write(column.buffers()[2][int(bounds[0]) : int(bounds[-1])])
            out.write(b"\x1a")
        fs.move(temp, final)
        yield pa.RecordBatch.from_arrays(
            [pa.array([final]), pa.array([count], pa.int64())], names=["path", "records"]
        )

    return write


def write_dbf(
    df: DataFrame,
    columns: list[DbfColumn],
    path: str,
    *,
    files: int,
    order_by: list[str],
    deleted: Column | None = None,
    charset: str = "GBK",
    day: datetime.date = datetime.date(2018, 8, 8),
    name_prefix: str = "part-",
) -> DataFrame:
    """Write ``df`` as ``files`` DBF files under ``path``, each sorted by ``order_by``.

    The job fails on a value that does not fit its field or its charset.

    Rows are range-partitioned on ``order_by``, so every file holds a key
    range in order.  ``deleted`` marks records written with the ``*`` flag.
    Returns one row per written file: ``path`` and ``records``.
    """
    configure(df.sparkSession)
    flag = F.lit(b" ") if deleted is None else F.when(deleted, F.lit(b"*")).otherwise(F.lit(b" "))
    record = F.concat(flag, *[_encoded(c, charset) for c in columns]).alias("record")
    rows = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by).select(record)
    full = header_bytes(columns, 0, CODE_PAGES.get(charset.upper(), 0x00), day)
    parts = (full[:32], full[32:])
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("records", T.LongType())])
    written = rows.mapInArrow(_file_writer(qualified(df.sparkSession, path), parts, name_prefix), schema)
    return written

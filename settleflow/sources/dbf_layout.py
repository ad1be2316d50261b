"""Bytes of DBF files: the header, and fields cut out of many records at once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

DELETED = 0x2A  # '*', the first byte of a deleted record
TERMINATOR = 0x0D  # ends the field descriptors
DESCRIPTOR = 32  # bytes of the fixed header part, and of each field descriptor
LONGEST_HEADER = 1 << 16
MEMOS = "MGP"  # pointers into files that do not land
EPOCH_DAY = 2_440_588  # Julian day number of 1970-01-01
LAST_DAY = 5_373_484  # Julian day number of 9999-12-31


@dataclass(frozen=True)
class Header:
    records: int
    header_length: int
    record_length: int
    names: list[str]
    types: list[str]
    widths: list[int]
    decimals: list[int]

    def present(self, size: int) -> int:
        """Complete records, up to the declared count, in a file of ``size`` bytes."""
        return max(0, min(self.records, (size - self.header_length) // self.record_length)) if self.record_length else 0

    def real_widths(self, overrides: Mapping[str, int]) -> list[int]:
        return [overrides.get(n.lower(), w) for n, w in zip(self.names, self.widths, strict=True)]


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset, on local or shared disks or in a store that Arrow supports."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def read_header(content: pa.Buffer) -> Header | None:
    """The header of a file, or None if the file is too short to state it."""
    head = content.slice(0, min(len(content), LONGEST_HEADER)).to_pybytes()
    if len(head) < 12:
        return None
    number = lambda at, size: int.from_bytes(head[at : at + size], "little")
    fields, at, end = [], DESCRIPTOR, min(number(8, 2), len(head))
    while at + DESCRIPTOR <= end and head[at] != TERMINATOR:
        name = head[at : at + 11].split(b"\0")[0].decode("latin-1")
        fields.append((name, chr(head[at + 11]), head[at + 16], head[at + 17]))
        at += DESCRIPTOR
    names, types, widths, decimals = map(list, zip(*fields, strict=True)) if fields else ([], [], [], [])
    return Header(number(4, 4), number(8, 2), number(10, 2), names, types, widths, decimals)


def records(content: pa.Buffer, offset: int, count: int, width: int) -> np.ndarray:
    """``count`` records as rows of bytes, without copying them."""
    return np.frombuffer(content, np.uint8, count * width, offset).reshape(count, width)


def texts(raw: np.ndarray) -> pa.Array:
    """One field of many records as binary values."""
    count, width = raw.shape
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), count, [None, pa.py_buffer(np.ascontiguousarray(raw))]).cast(pa.binary())


def _little_endian(raw: np.ndarray, dtype: str) -> np.ndarray:
    return np.ascontiguousarray(raw).view(dtype)


def _ten_thousandths(values: np.ndarray) -> pa.Array:
    """64-bit counts of ten-thousandths as exact decimals."""
    words = np.stack([values, values >> 63], axis=1)  # 128-bit little-endian, sign extended
    return pa.Array.from_buffers(pa.decimal128(19, 4), len(values), [None, pa.py_buffer(words)])


def binary_values(raw: np.ndarray, kind: str) -> pa.Array | None:
    """Values of a field that is stored in binary; None for types stored as text.

    I is a 32-bit integer and Y a 64-bit count of ten-thousandths: both give
    decimal(19,4).  T is a Julian day number and milliseconds since midnight; zeros,
    blanks and days beyond the year 9999 give NULL.
    """
    if kind == "I" and raw.shape[1] == 4:
        return _ten_thousandths(_little_endian(raw, "<i4")[:, 0].astype(np.int64) * 10_000)
    if kind == "Y" and raw.shape[1] == 8:
        return _ten_thousandths(_little_endian(raw, "<i8")[:, 0])
    if kind in "T@" and raw.shape[1] == 8:
        day, milliseconds = _little_endian(raw, "<i4").astype(np.int64).T
        unknown = (day <= 0) | (day > LAST_DAY)
        micros = (np.where(unknown, EPOCH_DAY, day) - EPOCH_DAY) * 86_400_000_000 + milliseconds * 1000
        return pa.array(micros, mask=unknown).cast(pa.timestamp("us"))
    return None

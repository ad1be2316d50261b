"""Hand-built DBF files and a plain-Python decoder, independent of the library.

The builder follows the published dBASE III layout byte by byte; the decoder
walks records one at a time.  Tests compare the Spark scans with both.
"""

from __future__ import annotations

import datetime
import decimal
import struct


def build(fields, records, *, deleted=(), padding=0, eof=True, truncate=0, declared=None, widths=None):
    """DBF bytes for ``fields`` [(name, type, width, decimals)] and ``records`` [tuple of str].

    ``deleted``: record indexes flagged '*'.  ``padding``: bytes after the
    header terminator.  ``truncate``: bytes cut from the end of the records.
    ``declared``: record count written in the header (default: the true one).
    ``widths``: widths written in the descriptors (default: the real ones).
    """
    record_length = 1 + sum(f[2] for f in fields)
    header_length = 32 + 32 * len(fields) + 1 + padding
    count = len(records) if declared is None else declared
    head = struct.pack("<BBBBIHH", 3, 118, 8, 8, count, header_length, record_length) + bytes(17) + b"\x7a" + bytes(2)
    for i, (name, kind, width, dec) in enumerate(fields):
        shown = width if widths is None else widths[i]
        head += name.encode("ascii").ljust(11, b"\0") + kind.encode("ascii") + bytes(4) + bytes([shown, dec]) + bytes(14)
    head += b"\x0d" + bytes(padding)
    body = b""
    for i, values in enumerate(records):
        body += b"*" if i in deleted else b" "
        for (name, kind, width, dec), value in zip(fields, values):
            raw = value.encode("gbk") if isinstance(value, str) else value
            if kind in "NF":
                body += raw.rjust(width, b" ")
            else:
                body += raw.ljust(width, b" ")
    if truncate:
        body = body[:-truncate]
    return head + body + (b"\x1a" if eof and not truncate else b"")


def header(content: bytes):
    count, header_length, record_length = struct.unpack("<IHH", content[4:12])
    fields = []
    pos = 32
    while pos + 32 <= header_length and content[pos] != 0x0D:
        d = content[pos : pos + 32]
        fields.append((d[:11].split(b"\0")[0].decode("latin-1"), chr(d[11]), d[16], d[17]))
        pos += 32
    return count, header_length, record_length, fields


def decode_value(raw: bytes, kind: str, dec: int):
    if kind == "C":
        return raw.decode("gbk", errors="replace").rstrip(" ")
    if kind == "I":
        return int.from_bytes(raw, "little", signed=True)
    if kind == "Y":
        return decimal.Decimal(int.from_bytes(raw, "little", signed=True)).scaleb(-4)
    if kind == "T":
        day, ms = struct.unpack("<ii", raw)
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(days=day - 2440588, milliseconds=ms) if day else None
    if kind == "M":
        return None
    text = raw.decode("latin-1").strip()
    if kind in "NF":
        if not text:
            return None
        try:
            return decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-dec))
        except decimal.InvalidOperation:
            return None
    if kind == "D":
        try:
            return datetime.datetime.strptime(text, "%Y%m%d").date() if text else None
        except ValueError:
            return None
    if kind == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
    return None


def records(content: bytes, widths: dict | None = None):
    """(position, deleted, {lower name: value}) for every complete record; [] when damaged."""
    count, header_length, record_length, fields = header(content)
    if widths:
        fields = [(n, k, widths.get(n.upper(), w), d) for n, k, w, d in fields]
    if len(content) < header_length + count * record_length:
        return None
    out = []
    for i in range(count):
        rec = content[header_length + i * record_length : header_length + (i + 1) * record_length]
        values, at = {}, 1
        for name, kind, width, dec in fields:
            values[name.lower()] = decode_value(rec[at : at + width], kind, dec)
            at += width
        out.append((i, rec[:1] == b"*", values))
    return out

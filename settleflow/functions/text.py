"""Column functions for delimited text and GBK encoding.

Everything here is a built-in expression, evaluated in the JVM inside
whole-stage code generation.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """The columns joined by ``sep`` with NULL written as an empty field.

    A bare ``concat_ws`` skips NULLs, which would shift later fields; here
    every line has exactly ``len(columns) - 1`` separators.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts)


def encodable(text: Column, charset: str = "GBK") -> Column:
    """True when ``text`` survives a round trip through ``charset``.

    Needs ``spark.sql.legacy.javaCharsets`` and
    ``spark.sql.legacy.codingErrorAction`` (see :mod:`settleflow.session`):
    characters the charset lacks become '?', so the round trip differs.
    """
    return F.decode(F.encode(text, charset), charset) == text


def split_fields(line: Column, sep: str = "\t") -> Column:
    """``line`` split on every ``sep``, keeping empty fields (no limit)."""
    pattern = "\\Q" + sep + "\\E"
    return F.split(line, pattern, -1)


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Text read as a signed decimal integer of ``dtype``.

    Surrounding spaces are ignored.  NULL, empty or non-numeric text, and a
    value out of range for ``dtype``, give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(dtype))

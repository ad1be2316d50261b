"""Map scanned records onto a declared record type.

A target is a list of fields, each with a Spark type, an optional source
column (matched ignoring case) and a default for sources that lack it.
Constants can be stamped by name (overriding any file value) or inserted
by position between the record number and the file's fields.
"""

from __future__ import annotations

from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_constants(df: DataFrame, constants: Mapping[str, tuple[Any, T.DataType]]) -> DataFrame:
    """Set each named column to a constant of its type, replacing any existing value."""
    return df.withColumns({name: F.lit(value).cast(dtype) for name, (value, dtype) in constants.items()})


def positional_constants(
    df: DataFrame,
    constants: Sequence[tuple[int, Any]],
    *,
    after: str,
    prefix: str = "const_",
    dtype: T.DataType = T.IntegerType(),
) -> DataFrame:
    """Insert constants right after column ``after``, ordered by their order number.

    ``constants`` are ``(order number, value)`` pairs; the sort is stable, and
    the columns are named ``const_1``, ``const_2``, ... in that order.  File
    columns are never replaced.
    """
    ordered = sorted(enumerate(constants), key=lambda item: (item[1][0], item[0]))
    literals = [F.lit(value).cast(dtype).alias(f"{prefix}{i + 1}") for i, (_, (_, value)) in enumerate(ordered)]
    cols = df.columns
    at = cols.index(after) + 1
    return df.select(*[F.col(c) for c in cols[:at]], *literals, *[F.col(c) for c in cols[at:]])


def coerce(column: Column, dtype: T.DataType, *, strict: bool = False) -> Column:
    """Convert a column to ``dtype``: exact decimals, integers without fraction, first character.

    ``CharType``-like targets are not Spark types; ask for a one-character
    string with :func:`first_character`.  Values that do not fit give NULL,
    or fail the task with ``strict``.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        through = column.try_cast("decimal(38,10)") if not strict else column.cast("decimal(38,10)")
        return through.cast(dtype) if strict else through.try_cast(dtype)
    return column.cast(dtype) if strict else column.try_cast(dtype)


def first_character(column: Column) -> Column:
    """The first character of a text column; NULL for NULL or empty text."""
    return F.when(F.length(column) > 0, F.substring(column, 1, 1))


def transform_records(df: DataFrame, fn, schema: T.StructType | str) -> DataFrame:
    """Apply a caller's pandas function to every record batch, on the executors.

    ``fn`` takes and returns a ``pandas.DataFrame``; batches move through
    Arrow.  Prefer Column expressions (``df.transform``) when they can say
    the same thing: they stay in the JVM.
    """

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)

"""Key-value views of a table: (key struct, value struct) pairs and back."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_pairs(df: DataFrame, key: Sequence[str], value: Sequence[str]) -> DataFrame:
    """``df`` as ``key`` and ``value`` struct columns; key fields may repeat in the value."""
    return df.select(
        F.struct(*[F.col(c) for c in key]).alias("key"),
        F.struct(*[F.col(c) for c in value]).alias("value"),
    )


def matching_pairs(pairs: DataFrame, predicate: Column) -> DataFrame:
    """Whole (key, value) entries whose fields satisfy ``predicate``."""
    return pairs.where(predicate)


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Key and value fields as plain columns: value fields first, then key-only fields.

    A field present in both the key and the value appears once.
    """
    value_fields = [f.name for f in pairs.schema["value"].dataType.fields]
    key_fields = [f.name for f in pairs.schema["key"].dataType.fields if f.name not in value_fields]
    return pairs.select(*[F.col(f"value.{c}").alias(c) for c in value_fields], *[F.col(f"key.{c}").alias(c) for c in key_fields])

"""Delimited text in a legacy charset (GBK by default): write and read back.

Lines are encoded by the built-in ``encode`` in the JVM and handed to the
plain ``text`` writer as raw bytes (a binary cast to string keeps the bytes
as they are), so files hold exactly the charset's bytes: no header, no
quoting, no trimming, one ``\\n`` per line.  Reading reverses it: the ``text``
reader's raw bytes are decoded with ``decode``.  GBK's trail bytes never equal
``\\n`` or ``\\r``, so splitting lines on bytes is safe.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.functions.text import encodable, split_fields
from settleflow.session import configure


@dataclass
class TextExport:
    """Where the lines went, and the rows that could not be encoded."""

    path: str
    rejected: DataFrame


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    charset: str = "GBK",
    rejected_path: str | None = None,
) -> TextExport:
    """Write ``line`` of every row of ``df`` as one text line in ``charset``.

    Rows whose line holds a character the charset cannot encode are not
    written; they are returned (and saved as Parquet to ``rejected_path`` when
    given).  ``partition_by`` columns become ``name=value`` folders; copy a
    column first if the line must also contain it.  ``path`` must not exist.

    Lines are first brought together by folder, and adaptive execution splits
    large folders and merges small ones by their bytes, so files have about the
    advisory partition size whatever the size of a folder.
    """
    configure(df.sparkSession)
    rows = df.withColumn("_line", line).withColumn("_ok", encodable(F.col("_line"), charset))
    good = rows.where(F.col("_ok")).select(
        F.encode("_line", charset).cast("string").alias("value"), *[F.col(c) for c in partition_by]
    )
    if partition_by:
        good = df.sparkSession.sql(f"SELECT /*+ REBALANCE({', '.join(partition_by)}) */ * FROM {{lines}}", lines=good)
    good.write.mode("errorifexists").partitionBy(*partition_by).text(path)
    rejected = rows.where(~F.col("_ok")).drop("_ok", "_line")
    if rejected_path:
        rejected.write.mode("errorifexists").parquet(rejected_path)
        rejected = df.sparkSession.read.parquet(rejected_path)
    return TextExport(path, rejected)


def read_lines(
    spark: SparkSession, path: str, *, partition_columns: Sequence[str] = (), charset: str = "GBK"
) -> DataFrame:
    """Lines of the text files under ``path``, decoded from ``charset``.

    Returns ``line`` plus any ``partition_columns`` (read from ``name=value``
    folders, kept as text).
    """
    configure(spark)
    schema = T.StructType(
        [T.StructField("value", T.StringType())] + [T.StructField(c, T.StringType()) for c in partition_columns]
    )
    raw = spark.read.schema(schema).option("lineSep", "\n").text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), charset).alias("line"), *partition_columns)


@dataclass
class ParsedLines:
    """Records split from lines, and the lines with the wrong field count."""

    rows: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame, names: Sequence[str], sep: str = "\t", keep: Sequence[str] = ()) -> ParsedLines:
    """Split every ``line`` on every ``sep`` into exactly ``len(names)`` string fields.

    No trimming; an empty field is ''.  Lines with another field count go to
    ``rejected`` with their text.
    """
    parts = lines.withColumn("_parts", split_fields(F.col("line"), sep))
    ok = F.size("_parts") == len(names)
    rows = parts.where(ok).select(*keep, *[F.col("_parts")[i].alias(n) for i, n in enumerate(names)])
    rejected = parts.where(~ok).select(*keep, "line", F.size("_parts").alias("fields"))
    return ParsedLines(rows, rejected)

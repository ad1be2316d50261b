"""Relational databases through Spark's built-in ``jdbc`` source.

These helpers only set the built-in options; Spark generates the remote SQL,
pushes filters and column lists into it, splits range reads and batches
writes.  They need a database that every executor can reach.

* :func:`read_table`: a whole table, schema from the database.
* :func:`read_ranges`: parallel strides of an integer column.  The bounds
  only cut the strides: the first and last are open and NULLs go to the
  first, so every row is read exactly once whatever the bounds.
* :func:`read_query`: the user's own SELECT run remotely, split the same way
  (wrapped as a subquery, so it may have its own WHERE).
* :func:`write`: append, overwrite (truncating when asked), error-if-exists
  or ignore; each partition is one transaction of ``batchsize`` batches.
* :func:`register` / :func:`insert`: a table as a SQL relation for
  ``INSERT INTO`` and ``INSERT OVERWRITE``.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, extra: Mapping[str, object] | None) -> dict[str, str]:
    opts = {"url": url}
    for key, value in (extra or {}).items():
        opts[key] = str(value)
    return opts


def read_table(spark: SparkSession, url: str, table: str, *, fetchsize: int = 1000, options=None) -> DataFrame:
    """Every row of ``table``, fetched ``fetchsize`` rows per round trip."""
    return spark.read.format("jdbc").options(**_options(url, options)).option("dbtable", table).option(
        "fetchsize", fetchsize
    ).load()


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    *,
    fetchsize: int = 1000,
    options=None,
) -> DataFrame:
    """``table`` read in ``partitions`` parallel strides of the integer ``column``."""
    if lower > upper:
        raise ValueError(f"lower bound {lower} exceeds upper bound {upper}")
    return (
        spark.read.format("jdbc")
        .options(**_options(url, options))
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", max(1, partitions))
        .option("fetchsize", fetchsize)
        .load()
    )


def read_query(
    spark: SparkSession,
    url: str,
    select: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    *,
    fetchsize: int = 1000,
    options=None,
) -> DataFrame:
    """The result of ``select``, run remotely in parallel strides of ``column``.

    ``column`` must be among the query's output columns.
    """
    return read_ranges(spark, url, f"({select}) q", column, lower, upper, partitions, fetchsize=fetchsize, options=options)


def write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    *,
    batchsize: int = 1000,
    isolation: str = "READ_COMMITTED",
    truncate: bool = False,
    create_table_options: str | None = None,
    options=None,
) -> None:
    """Write ``df`` to ``table`` in ``mode`` (append, overwrite, errorifexists, ignore).

    A missing table is created from the DataFrame's schema; non-nullable
    columns become NOT NULL.  With ``truncate``, overwrite keeps the table
    definition when the dialect can truncate without cascading.
    """
    writer = (
        df.write.format("jdbc")
        .options(**_options(url, options))
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .option("isolationLevel", isolation)
        .option("truncate", str(truncate).lower())
        .mode(mode)
    )
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.save()


def register(spark: SparkSession, name: str, url: str, table: str, options=None) -> None:
    """Register ``table`` as the temporary SQL relation ``name``."""
    opts = _options(url, options)
    opts["dbtable"] = table
    body = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING jdbc OPTIONS ({body})")


def insert(spark: SparkSession, name: str, rows: DataFrame, *, overwrite: bool = False) -> None:
    """``INSERT INTO`` (or ``INSERT OVERWRITE``) the registered relation ``name``."""
    staged = f"{name}__rows"
    rows.createOrReplaceTempView(staged)
    spark.sql(f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {name} SELECT * FROM {staged}")

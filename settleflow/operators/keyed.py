"""Keyed loads: one row per primary key, placed by an affinity column.

The order feed delivers several versions of an order, late and out of order,
with exact duplicates.  The *keyed form* keeps, per key, the version with the
latest ``update_time`` (NULL counts earliest), ties going to the larger
``rec_sn``.  Loads shuffle once, by the placement column into as many
partitions as the table has buckets: the per-key window then needs no second
shuffle (hashing on a subset of the key keeps each key in one partition) and
every task writes exactly one bucket file.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.sinks.keyed_table import KeyedTable

ORDER_KEY = ("subsys_sn", "trd_date", "order_sn")
ORDER_PLACEMENT = "order_sn"


def newest_first(time_col: str = "update_time", serial_col: str = "rec_sn") -> list[Column]:
    """Ordering of versions, newest first: latest time (NULL earliest), then larger serial."""
    return [F.col(time_col).desc_nulls_last(), F.col(serial_col).desc_nulls_last()]


def latest_versions(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order``.

    Identical copies tie and either one is kept, which is the same row.
    """
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def keyed_form(df: DataFrame, key: Sequence[str] = ORDER_KEY, order: Sequence[Column] | None = None) -> DataFrame:
    """The keyed form of an order feed (see module docs)."""
    return latest_versions(df, key, order if order is not None else newest_first())


def reject_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job on a row with a NULL key column instead of loading it."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    message = F.lit(f"NULL in key column of ({', '.join(key)})")
    return df.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def _same_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Null-safe equality of ``key`` between two frames."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def without_keys_of(df: DataFrame, other: DataFrame, key: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``.

    Plain key equality keeps the join on the key columns themselves, so two
    sides placed alike by a key column join without a shuffle.  With
    ``null_safe`` NULL key parts compare equal, at the price of a shuffle.
    """
    keys = other.select(*key)
    if null_safe:
        return df.join(keys, _same_key(df, keys, key), "left_anti")
    return df.join(keys, list(key), "left_anti")


def placed(df: DataFrame, table: KeyedTable) -> DataFrame:
    """``df`` hash-partitioned like the table's buckets."""
    return df.repartition(table.buckets, table.placement)


def load(
    df: DataFrame, table: KeyedTable, order: Sequence[Column] | None = None, null_keys: bool = False, source: str | None = None
) -> DataFrame:
    """Replace ``table`` with the newest row per key of ``df``.

    Rows with a NULL key column fail the load, unless ``null_keys`` makes NULL a
    value like any other.  ``source`` is noted in the table's commit.  ``order`` ranks versions of a
    key, newest first (default :func:`newest_first`).  Returns the table.
    """
    rows = placed(df if null_keys else reject_null_keys(df, table.key), table)
    rows = latest_versions(rows, table.key, order if order is not None else newest_first())
    return table.replace(rows, source)


def append_new_keys(
    batch: DataFrame, table: KeyedTable, order: Sequence[Column] | None = None, null_keys: bool = False
) -> DataFrame:
    """Add the batch rows whose key the table lacks; existing keys keep their row.

    The batch is reduced to its newest row per key first.  Appending the same
    batch twice changes nothing.  Only the batch is written: the table's rows
    stay where they are.  With ``null_keys`` a NULL key column is a value like
    any other instead of failing the load.
    """
    spark = batch.sparkSession
    rows = placed(batch if null_keys else reject_null_keys(batch, table.key), table)
    rows = latest_versions(rows, table.key, order if order is not None else newest_first())
    if not table.exists(spark):
        return table.replace(rows)
    fresh = without_keys_of(rows, table.open(spark), table.key, null_safe=null_keys)
    return table.append(fresh)


def upsert(batch: DataFrame, table: KeyedTable, order: Sequence[Column] | None = None, source: str | None = None) -> DataFrame:
    """Replace the rows of keys present in ``batch`` and add the new keys.

    A batch row replaces the stored row of its key whatever their times.  Only
    the buckets that the batch falls in are read and written anew.  They are staged
    and then committed together with ``source``, so a stop part-way leaves the old
    table, and applying a batch again is idempotent.
    """
    spark = batch.sparkSession
    rows = placed(reject_null_keys(batch, table.key), table)
    rows = latest_versions(rows, table.key, order if order is not None else newest_first())
    if not table.exists(spark):
        return table.replace(rows, source)
    touched = [r[0] for r in batch.select(table.bucket()).distinct().collect()]  # one number per bucket at most
    if not touched:
        return table.open(spark)
    existing = table.open(spark, touched)
    kept = without_keys_of(existing, rows, table.key)
    # Both sides are already placed by the bucket column: the stored rows by
    # their buckets, the batch by its shuffle.  Writing the union needs no
    # further shuffle; each bucket gets one file from each side.
    return table.replace_buckets(kept.unionByName(rows.select(*existing.columns)), touched, source)

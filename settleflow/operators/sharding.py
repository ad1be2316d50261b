"""Sharded queries over one table: a shard column instead of N separate queries.

A sharded query runs a template once per shard and concatenates the results.
On a Spark table that is one scan with a ``shard`` column: row-wise templates
become a projection, and shard-local aggregates group by ``shard`` too.
Residues are non-negative; a NULL (or non-integer) key goes to shard 0, so
shards are disjoint and together complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``: its non-negative residue modulo ``shards``; 0 for NULL."""
    if shards < 1:
        raise ValueError("shards must be positive")
    return F.coalesce(F.pmod(key, F.lit(shards)), F.lit(0)).cast("int")


def integer_key(text: Column) -> Column:
    """A text column read as a signed decimal integer; NULL when it is not one.

    Surrounding spaces are ignored; anything else that is not an optional sign
    followed by digits gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("decimal(38,0)"))


def with_shard(df: DataFrame, key: Column, shards: int) -> DataFrame:
    """``df`` with an int ``shard`` column computed from ``key``."""
    return df.withColumn("shard", shard_of(key, shards))


def mod_sharded(df: DataFrame, key: Column, shards: int, layout: bool = False) -> DataFrame:
    """The concatenated result of a modulo-sharded template, with its ``shard``.

    With ``layout`` the rows are also hash-partitioned by shard, so that each
    shard's result is produced by its own task, as separate shard queries do.
    """
    out = with_shard(df, key, shards)
    return out.repartition(shards, "shard") if layout else out


def shard_profile(df: DataFrame, key: Column, shards: int) -> DataFrame:
    """Rows per shard for shards ``0 .. shards-1``, empty shards included.

    Columns: ``shard``, ``rows``, ``n_shards`` and ``total_rows`` (the same on
    every row).  Counting is partial per task before the shuffle, so only a
    handful of rows per task move.
    """
    spark = df.sparkSession
    counts = with_shard(df, key, shards).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    profile = every.join(F.broadcast(counts), "shard", "left").select(
        "shard", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    # The profile has exactly ``shards`` rows, so one window over all of them is cheap.
    total = F.sum("rows").over(Window.partitionBy()).cast("bigint")
    return profile.select("shard", "rows", F.lit(shards).cast("int").alias("n_shards"), total.alias("total_rows"))


# A sketch of this many values misses a count by 0.05% of all rows at most.
TRACKED_VALUES = 4096


def overloaded_values(df: DataFrame, shards: int) -> DataFrame:
    """Values that would fill more than one even share of ``shards`` if rows were placed by their column.

    Every column of text or whole numbers is looked at.  Returns column_name,
    value (as text; NULL is a value like any other), row_count and total_rows.
    ``row_count`` may be too high by 0.05% of all rows, so a value that close below
    an even share may show up as well.

    Tasks keep one sketch of frequent values per column.  Sketches are merged in
    two steps, first by groups of tasks and then by column, so that neither step
    gathers the sketches of all tasks in one place.
    """
    columns = [f.name for f in df.schema if isinstance(f.dataType, T.StringType | T.IntegralType)]
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = lambda c: F.expr(f"approx_top_k_accumulate(cast(`{c}` AS string), {TRACKED_VALUES})")
    partial = df.groupBy((F.spark_partition_id() % groups).alias("_tasks")).agg(
        F.count("*").alias("n"), *(sketch(c).alias(f"_{i}") for i, c in enumerate(columns))
    )
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("sketch")) for i, c in enumerate(columns)))
    found = partial.select("n", F.inline(entries)).groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})").alias("sketch")
    )
    values = found.select("column_name", "total_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * shards})")))
    values = values.where(F.col("count") * shards > F.col("total_rows"))
    return values.select("column_name", F.col("item").alias("value"), F.col("count").alias("row_count"), "total_rows")

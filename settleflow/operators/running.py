"""Positions and running totals within groups of any size.

A window over a group puts the whole group into one task.  Here the rows are
sorted into ranges of about equal size first, so that a group may span many
tasks; each range then starts from what the ranges before it hold of its first
group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.session import job_dir


def running(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column] | None = None) -> DataFrame:
    """Add ``position`` (from 1) and running ``totals`` to the rows of each group.

    Groups are the rows with equal ``keys``, nulls included, in ascending
    ``order`` with nulls first; rows that tie are numbered in any order.  Each
    entry of ``totals`` adds a column with the sum of its value up to and with the
    row.  The sorted rows are written to the shared folder, so a lost executor
    cannot change how they tie.
    """
    totals = totals or {}
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The last sort column lets a range end within many equal rows.
    rows = df.withColumns(totals).withColumn("_tie", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(parts, *keys, *order, "_tie").withColumn("_part", F.spark_partition_id())
    path = f"{job_dir(spark, 'running')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    inside = Window.partitionBy("_part", *keys).orderBy(*order, "_tie")
    up_to_row = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumns({"position": F.row_number().over(inside).cast("long")} | {t: F.sum(t).over(up_to_row) for t in totals})

    # Only the first group of a range can have begun before it: one row per range at most.
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_part", *keys).agg(F.count("*").alias("position"), *(F.sum(t).alias(t) for t in totals))
    names = ["position", *totals]
    carried = sums.select(
        F.col("_part").alias("_at"), *(F.col(k).alias(f"_key_{k}") for k in keys), *(F.sum(n).over(earlier).alias(f"_before_{n}") for n in names)
    ).where("_before_position is not null")
    same = F.col("_part") == F.col("_at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    joined = numbered.join(F.broadcast(carried), same, "left")
    whole = {n: F.when(F.col(n).isNull(), F.col(f"_before_{n}")).otherwise(F.col(n) + F.coalesce(f"_before_{n}", F.lit(0))) for n in names}
    return joined.select(*(c for c in df.columns if c not in names), *(whole[n].alias(n) for n in names))

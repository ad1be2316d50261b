"""Current state of every order, maintained from the order feed as a stream.

The stream keeps, per order key, the newest version seen so far in Spark's
state store: ``max`` over (update_time, rec_sn, row) orders NULL times first,
so a version that arrives after a newer one never replaces it, and identical
copies collapse.  Each micro-batch emits the keys it changed (update mode), and
these changes are committed once per epoch (see :mod:`settleflow.streaming.epochs`).

The current state is a keyed table.  A run merges only the epochs that the table
lacks into it, and writes only the buckets they fall in; the table's last commit
says how far it got.  So a stopped stream resumes where it left off, and no run
reads the whole history.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators import keyed
from settleflow.session import configure
from settleflow.sinks.keyed_table import KeyedTable
from settleflow.streaming.epochs import committed, write_epoch
from settleflow.streaming.landings import BATCH_BYTES, read_landings


def newest_per_key(stream: DataFrame, key=keyed.ORDER_KEY) -> DataFrame:
    """Streaming aggregation: the newest version of each key, all columns kept."""
    versions = stream.select(
        *[F.col(k) for k in key],
        F.struct(
            F.col("update_time").alias("_time"), F.col("rec_sn").alias("_serial"), F.struct(*stream.columns).alias("row")
        ).alias("_version"),
    )
    newest = versions.groupBy(*key).agg(F.max("_version").alias("_version"))
    return newest.select("_version.row.*")


def state_table(spark: SparkSession, root: str) -> KeyedTable:
    """The table of current orders under ``root``, with the bucket count it was begun with."""
    name = "order_state_" + hashlib.sha1(root.encode()).hexdigest()[:12]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = KeyedTable(name, os.path.join(root, "state"), keyed.ORDER_KEY, keyed.ORDER_PLACEMENT, buckets)
    return replace(table, buckets=table.stored_buckets(spark) or buckets)


def run_order_state(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    root: str,
    *,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Process every order file available under ``source`` and return the current state.

    ``root`` holds the stream's checkpoint, the committed changes and the state
    table.  Running it again resumes from the checkpoint; with no new files it
    changes nothing.
    """
    configure(spark)
    stream = read_landings(spark, source, schema, bytes_per_batch)
    changes_root = os.path.join(root, "changes")

    def commit(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.sparkSession, changes_root, epoch, {"orders": batch})

    query = (
        newest_per_key(stream)
        .writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge_changes(spark, changes_root, schema, state_table(spark, root))


def merge_changes(spark: SparkSession, changes_root: str, schema: T.StructType, table: KeyedTable) -> DataFrame:
    """Merge the committed epochs that ``table`` lacks into it, and return it.

    The state store has ranked all versions of an order, so the newest change of
    a key replaces what the table holds.
    """
    merged = int(table.source(spark) or -1)
    pending = [c for c in committed(spark, changes_root) if c["epoch"] > merged]
    if not pending:
        return table.open(spark) if table.exists(spark) else spark.createDataFrame([], schema)
    changes = spark.read.schema(schema).parquet(*(c["folders"]["orders"] for c in pending))
    if changes.isEmpty() and table.exists(spark):
        return table.open(spark)
    return keyed.upsert(changes, table, source=str(pending[-1]["epoch"]))

"""Ingest margin statement DBF files continuously, as they land.

The landing table is read as a stream of file rows.  Each micro-batch
decodes its files with the batch scan, and commits three frames once per
epoch: the landings it saw (path, modification_time), the statement rows
(tagged with the landing they came from) and the quarantined files.  The
statement table is then the rows of each path's latest landing over all
committed epochs, so a later copy replaces the rows of an earlier one and a
damaged latest copy leaves its path without rows.  A restart resumes from the
stream checkpoint; a replayed epoch writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators.mapping import with_constants
from settleflow.sources import dbf
from settleflow.streaming.epochs import read_committed, write_epoch
from settleflow.streaming.landings import BATCH_BYTES, read_landings

LANDING_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampNTZType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _row_schema(fields, constants) -> T.StructType:
    return T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modification_time", T.TimestampNTZType()),
            T.StructField("sn", T.LongType()),
            *[T.StructField(name, dtype) for name, (_, dtype) in constants.items()],
            *[T.StructField(f.name, f.dtype) for f in fields],
        ]
    )


def run_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    root: str,
    *,
    prefix: str,
    fields,
    constants,
    bytes_per_batch: int = BATCH_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Process every landing available under ``source``; return (statement rows, quarantine)."""
    stream = read_landings(spark, source, schema, bytes_per_batch)
    out = os.path.join(root, "committed")
    row_schema = _row_schema(fields, constants)

    def commit(batch: DataFrame, epoch: int) -> None:
        files = batch.where(dbf.file_name_starts(prefix))
        scanned = dbf.scan(files, fields, file_columns=["modification_time"])
        rows = with_constants(scanned.rows.withColumnRenamed("record_no", "sn"), constants)
        write_epoch(
            batch.sparkSession,
            out,
            epoch,
            {
                "landings": files.select(*LANDING_SCHEMA.names),
                "rows": rows.select(*row_schema.names),
                "quarantine": scanned.rejected.select(*QUARANTINE_SCHEMA.names),
            },
        )

    query = (
        stream.writeStream.foreachBatch(commit)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return statement_rows(spark, out, row_schema), read_committed(spark, out, "quarantine", QUARANTINE_SCHEMA)


def statement_rows(spark: SparkSession, out: str, row_schema: T.StructType) -> DataFrame:
    """Rows of each path's latest committed landing."""
    landings = read_committed(spark, out, "landings", LANDING_SCHEMA)
    latest = landings.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    rows = read_committed(spark, out, "rows", row_schema)
    return rows.join(latest, ["path", "modification_time"], "left_semi")

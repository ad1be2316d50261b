"""Intermediate tables, and packed rows for shuffles of many small records."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settleflow.session import configure, job_dir

# Texts can be long, so Arrow batches are kept small.
ROWS_PER_BATCH = 1000

_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())  # tables of each open block


def prepared(spark: SparkSession) -> SparkSession:
    """Apply the session settings that the corpus operators need."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and return it as read from there.

    This cuts the lineage: what follows survives lost executors without
    repeating the work before it.  Each call writes to a folder of its own.
    Inside a block of ``passing_tables``, the table goes at the end of the block;
    with ``keep``, at the end of the block around it, if there is one.
    """
    path = f"{job_dir(df.sparkSession, 'corpus')}/{name}-{uuid.uuid4().hex}"
    blocks = _passing.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block once the block ends.

    Nothing that reads them may be used afterwards, so the block's result must
    be stored with ``keep``.  Spark deletes the files of a shuffle once nothing
    refers to it any more, which it finds out when it collects garbage; with a
    large heap that may be long after the disks are full, so the block asks for it.
    Files of the latest shuffles may stay until the next block ends.
    """
    made: list[str] = []
    outer = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(outer)
        for table in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        gc.collect()
        spark._jvm.System.gc()


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


PACKED = "bucket int, records binary"


def packed(records: Iterable[np.ndarray], key: str, buckets: int, flush: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Deal structured ``records`` to buckets by ranges of their 64-bit field ``key``.

    One row holds many records, so a shuffle moves few rows; ``flush`` bounds
    the records that a task holds at a time.
    """
    waiting, count = [], 0
    for part in records:
        waiting.append(part)
        count += len(part)
        if count >= flush:
            yield _dealt(waiting, key, buckets)
            count = 0
    if count:
        yield _dealt(waiting, key, buckets)


def _dealt(parts: list[np.ndarray], key: str, buckets: int) -> pa.RecordBatch:
    rows = np.concatenate(parts)
    parts.clear()
    rows = rows[np.argsort(rows[key])]
    owner = ((rows[key] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([rows[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary())],
        ["bucket", "records"],
    )


def unpacked(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """All records of a partition of packed rows."""
    parts = [np.frombuffer(r.as_py(), dtype) for b in batches for r in b.column("records")]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)

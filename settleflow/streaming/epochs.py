"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a restart.  Each
micro-batch here writes its frames into fresh folders and then records one
commit for its epoch, written with ``errorifexists``.  A replayed epoch finds
its commit and writes nothing; folders of an attempt that never committed
are ignored by readers.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _commit_path(root: str, epoch: int) -> str:
    return os.path.join(root, "_commits", f"e{epoch:012d}")


def committed(spark: SparkSession, root: str) -> list[dict]:
    """Commit records of ``root``, oldest epoch first."""
    try:
        rows = spark.read.text(os.path.join(root, "_commits", "*")).collect()
    except AnalysisException:
        return []
    return sorted((json.loads(r.value) for r in rows), key=lambda c: c["epoch"])


def is_committed(spark: SparkSession, root: str, epoch: int) -> bool:
    return any(c["epoch"] == epoch for c in committed(spark, root))


def write_epoch(spark: SparkSession, root: str, epoch: int, frames: Mapping[str, DataFrame]) -> bool:
    """Write ``frames`` for ``epoch`` once.  Returns False when the epoch was already committed."""
    if is_committed(spark, root, epoch):
        return False
    attempt = uuid.uuid4().hex
    folders = {}
    for name, df in frames.items():
        folder = os.path.join(root, name, f"e{epoch:012d}-{attempt}")
        df.write.mode("errorifexists").parquet(folder)
        folders[name] = folder
    record = json.dumps({"epoch": epoch, "attempt": attempt, "folders": folders})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("errorifexists").text(
        _commit_path(root, epoch)
    )
    return True


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All committed folders of frame ``name``, as one DataFrame (empty when none)."""
    folders = [c["folders"][name] for c in committed(spark, root) if name in c["folders"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)

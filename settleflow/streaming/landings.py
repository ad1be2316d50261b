"""A growing Parquet table as a stream of its files."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from settleflow.session import source_files

BATCH_BYTES = 1 << 30


def read_landings(spark: SparkSession, table: str, schema: T.StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the rows of ``table``, which is one file or a folder of part files.

    Micro-batches take about ``bytes_per_batch``, one file at least.
    """
    folder, name = os.path.split(table.rstrip("/"))
    # A pattern matches a file as well as a folder; a plain path must be a folder.
    pattern = f"{folder}/[{name[0]}]{name[1:]}"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def stream_root(spark: SparkSession, root: str, table: str) -> str:
    """The folder for the state of a stream over ``table``.

    A stream reads each file once, so it would miss one that is replaced under
    its name.  The files seen by each run are noted here; once a noted file has
    changed or gone, the stream starts anew in a folder of its own.
    """
    files = [list(f) for f in source_files(spark, table)]
    try:
        runs = [json.loads(r[0]) for r in spark.read.text(f"{root}/runs/*").collect()]
    except AnalysisException:
        runs = []
    last = max(runs, key=lambda r: r["run"], default={"run": 0, "generation": 0, "files": []})
    kept = all(f in files for f in last["files"])
    if kept and len(files) == len(last["files"]):
        return f"{root}/generation-{last['generation']}"
    run = {"run": last["run"] + 1, "generation": last["generation"] + (not kept), "files": files}
    spark.createDataFrame([(json.dumps(run),)], "value string").coalesce(1).write.text(f"{root}/runs/{run['run']:010d}")
    return f"{root}/generation-{run['generation']}"

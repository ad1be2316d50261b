"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Runtime SQL settings the jobs need.  All are session-scoped and can be set
# on a running session.
JOB_CONF = {
    # GBK is a Java charset; Spark 4 accepts it in encode/decode only with this.
    "spark.sql.legacy.javaCharsets": "true",
    # Undecodable bytes become U+FFFD and unencodable characters '?', as
    # java.lang.String does, instead of failing the task.  The GBK writers
    # detect unencodable rows themselves and report them.
    "spark.sql.legacy.codingErrorAction": "true",
    # Joins on a superset of the bucket column stay shuffle-free.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Runtime re-planning: coalesce small partitions, split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings in ``JOB_CONF`` to ``spark`` and return it.

    Also ships this package's Python functions to executors by value, so
    that workers run them without having the package installed.
    """
    import settleflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(settleflow)
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir``, or a folder of the
    warehouse in a session that names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    return path.rstrip("/") if path else os.path.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_shared")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system that Spark resolves it to."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()
    return "file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file:///") else uri


def source_files(spark: SparkSession, path: str) -> list[tuple]:
    """Path, size and time of the files of a table, from their listing alone."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.unix_micros("modificationTime"))
    return sorted(tuple(r) for r in files.collect())


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared folder that belongs to one job."""
    return os.path.join(shared_dir(spark), "settleflow", job)

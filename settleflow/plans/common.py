"""Helpers shared by the jobs: reading source tables and naming job output."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from settleflow.session import configure, job_dir, source_files


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def source_state(spark: SparkSession, source_dir: str, name: str, buckets: int) -> str:
    """Names the files of a table as they are now, and how many buckets they are loaded into."""
    files = repr((buckets, source_files(spark, os.path.join(source_dir, f"{name}.parquet"))))
    return hashlib.sha256(files.encode()).hexdigest()


def output_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """A stable folder for one job's output over one source folder.

    Running the job again over the same source writes to the same place.
    """
    configure(spark)
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    return os.path.join(job_dir(spark, job), digest)


def fresh_output(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new folder for one run of a job over one source folder."""
    return os.path.join(output_root(spark, job, source_dir), f"run-{uuid.uuid4().hex}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return it as read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_name(job: str, source_dir: str, table: str) -> str:
    """A catalog name for one job's table over one source folder."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    return re.sub(r"[^A-Za-z0-9_]", "_", f"{job}_{table}_{digest}")


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed tables: the session's shuffle partition count.

    Size ``spark.sql.shuffle.partitions`` so that one bucket of the largest
    table fits a task comfortably (a few hundred MB); tables that are joined
    without a shuffle must share the count.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

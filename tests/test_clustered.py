"""A clustered table holds the same rows, and ranges of every column lie in few files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from settleflow.sinks.clustered import clustered_once


def files_to_read(path, column, low, high):
    """Row groups whose smallest and largest value leave room for the range, and all of them."""
    met = total = 0
    for name in glob.glob(f"{path}/*/*.parquet"):
        found = pq.ParquetFile(name).metadata
        for i in range(found.num_row_groups):
            group = found.row_group(i)
            stats = next(group.column(c).statistics for c in range(group.num_columns) if group.column(c).path_in_schema == column)
            total += 1
            met += stats.has_min_max and stats.min <= high and stats.max >= low
    return met, total


def test_ranges_of_each_column_lie_in_few_files(spark, tmp_path):
    rows = spark.range(40_000).select(F.when(F.col("id") % 50 > 0, F.xxhash64("id") % 1000).alias("a"), (F.xxhash64("id", F.lit(1)) % 1000).alias("b"), "id")
    path = str(tmp_path / "t")
    stored = clustered_once(rows, ["a", "b"], path, "first", 64)
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    for column in ("a", "b"):
        met, total = files_to_read(path, column, -900, -880)
        assert total == 64 and 0 < met <= 20
    met, total = files_to_read(path, "id", 100, 200)
    assert met > 2 * total / 3  # not a column of the curve
    assert clustered_once(rows, ["a", "b"], path, "first", 64).inputFiles() == stored.inputFiles()
    assert clustered_once(rows.limit(10), ["a", "b"], path, "second", 4).count() == 10


def test_no_rows_and_equal_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1)] * 5 + [(3, 1)] * 5, "a int, b int")
    assert clustered_once(rows, ["a", "b"], str(tmp_path), "equal", 4).count() == 10
    assert clustered_once(rows.limit(0), ["a", "b"], str(tmp_path), "none", 4).collect() == []

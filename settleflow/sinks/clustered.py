"""Tables laid out along several columns at once, so that range filters skip most files.

Parquet keeps the smallest and largest value of each column for every file and row
group.  Sorting by one column makes these ranges narrow for that column alone.  Here
each column is cut into ranges of about equal size, and rows are sorted by the
interleaved bits of their range numbers (a Z-order), which keeps all of them narrow.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BITS = 6  # each column is cut into 2**BITS ranges


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """Where each row of ``df`` lies along the curve; NULL comes before all values of a column."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = df.agg(*(F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in columns)).first()
    bits = []
    for at, name in enumerate(columns):
        below = sorted(set(cuts[name] or []))
        number = reduce(Column.__add__, ((F.col(name).cast("double") > cut).cast("int") for cut in below), F.lit(0))
        number = F.coalesce(number, F.lit(0))
        bits += [F.shiftleft(F.shiftright(number, i).bitwiseAND(1).cast("long"), i * len(columns) + at) for i in range(BITS)]
    return reduce(Column.__add__, bits)


def write_clustered(df: DataFrame, columns: list[str], path: str, files: int) -> None:
    """Write ``df`` to ``path`` as about ``files`` files along the curve of its numeric or time ``columns``."""
    placed = df.withColumn("_curve", curve_position(df, columns)).withColumn("_tie", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(files, "_curve", "_tie").sortWithinPartitions("_curve", *columns)
    placed.drop("_curve", "_tie").write.parquet(path)


def clustered_once(df: DataFrame, columns: list[str], root: str, source: str, files: int) -> DataFrame:
    """The clustered copy of ``df`` under ``root``, written only if there is none for this state of its ``source``."""
    spark: SparkSession = df.sparkSession
    commit = f"{root}/_commits/{source}"
    try:
        path = spark.read.text(commit).first()[0]
    except AnalysisException:
        path = f"{root}/{uuid.uuid4().hex}"
        write_clustered(df, columns, path, files)
        spark.createDataFrame([(path,)], "value string").coalesce(1).write.mode("errorifexists").text(commit)
    return spark.read.schema(df.schema).parquet(path)

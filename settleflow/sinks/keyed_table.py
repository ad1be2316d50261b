"""Primary-keyed tables stored as bucketed Parquet.

A keyed table lives under one root folder:

* ``v-<id>/_bucket=<n>/``: the rows that one write gave bucket ``n``, sorted by the
  key.  Files are written once and never changed.
* ``_folders/v-<id>``: the columns of a version and the folders that make it up, a list
  for each bucket.  A write that touches some buckets names new folders for those and
  the old ones for all others, so it costs what it changes.
* ``_commits/<n>/``: one small JSON record per committed version, written
  with ``errorifexists`` so that two writers cannot both commit ``n``.

The newest commit names the current version.  A job that stops before its
commit leaves the table as it was, so running it again gives the same table.
Readers see a catalog table whose partitions point at the folders of one version:
it is read bucket by bucket, and joins of tables bucketed alike need no shuffle.
Parquet enforces no key: the writers in :mod:`settleflow.operators.keyed` make rows
unique before they get here.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from settleflow.session import qualified

BUCKET, LAYER = "_bucket", "_layer"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: catalog ``name``, storage ``root``, key and placement."""

    name: str
    root: str
    key: tuple[str, ...]
    placement: str
    buckets: int

    def __post_init__(self):
        if self.placement not in self.key:
            raise ValueError(f"placement column {self.placement!r} must be part of the key {self.key}")
        if self.buckets < 1:
            raise ValueError("a keyed table needs at least one bucket")

    # -- commits ---------------------------------------------------------------

    def _commits(self, spark: SparkSession) -> list[dict]:
        try:
            rows = spark.read.json(f"{self.root}/_commits/*").collect()
        except AnalysisException:
            return []
        return sorted((r.asDict() for r in rows), key=lambda r: r["commit"])

    def current_version(self, spark: SparkSession) -> str | None:
        commits = self._commits(spark)
        return commits[-1]["version"] if commits else None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_version(spark) is not None

    def source(self, spark: SparkSession) -> str | None:
        """What the current version was loaded from, as its commit says."""
        commits = self._commits(spark)
        return commits[-1].get("source") if commits else None

    def _commit(self, spark: SparkSession, version: str, action: str, source: str | None = None) -> None:
        commits = self._commits(spark)
        number = commits[-1]["commit"] + 1 if commits else 1
        record = {
            "commit": number,
            "version": version,
            "action": action,
            "key": ",".join(self.key),
            "placement": self.placement,
            "buckets": self.buckets,
            "source": source,
        }
        spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{self.root}/_commits/{number:010d}")

    # -- versions ----------------------------------------------------------------

    def bucket(self) -> Column:
        """The bucket of a row, as Spark computes it for bucketed tables."""
        return F.pmod(F.hash(self.placement), F.lit(self.buckets))

    def _content(self, spark: SparkSession) -> tuple[str, dict[int, list[str]]]:
        """Column definitions of the current version, and the folders of each bucket that has rows."""
        text = spark.read.text(f"{self.root}/_folders/{self.current_version(spark)}").collect()[0].value
        content = json.loads(text)
        return content["columns"], {int(k): v for k, v in content["folders"].items()}

    def folders(self, spark: SparkSession) -> dict[int, list[str]]:
        """The folders of each bucket that has rows in the current version."""
        return self._content(spark)[1]

    def stored_buckets(self, spark: SparkSession) -> int | None:
        """The bucket count of the current version."""
        commits = self._commits(spark)
        return commits[-1]["buckets"] if commits else None

    def _publish(
        self, spark: SparkSession, version: str, columns: str, folders: dict[int, list[str]], action: str, source: str | None
    ) -> DataFrame:
        content = spark.createDataFrame([(json.dumps({"columns": columns, "folders": folders}),)], "value string")
        content.coalesce(1).write.mode("errorifexists").text(f"{self.root}/_folders/{version}")
        self._commit(spark, version, action, source)
        return self.open(spark)

    def _current(self, spark: SparkSession) -> DataFrame:
        """The current version with the columns that say where each row lies."""
        version = self.current_version(spark)
        if version is None:
            raise ValueError(f"keyed table {self.name} at {self.root} has no committed version")
        if self.stored_buckets(spark) != self.buckets:
            raise ValueError(f"keyed table {self.name} at {self.root} has another number of buckets than {self.buckets}")
        table = f"{self.name}__{version[2:]}"
        if not spark.catalog.tableExists(table):
            self._register(spark, table)
        columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c not in (BUCKET, LAYER))
        spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {table}")
        return spark.table(table)

    def open(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current version, or some of its ``buckets``, as a bucketed catalog table.

        The view ``name`` shows the same rows.  Frames opened earlier keep
        showing the version they were opened at.
        """
        rows = self._current(spark)
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(list(buckets)))).drop(BUCKET, LAYER)

    def lookup(self, spark: SparkSession, value: Any) -> DataFrame:
        """The rows whose placement column equals ``value``, from the files of one bucket."""
        rows = self._current(spark)
        typed = F.lit(value).cast(rows.schema[self.placement].dataType)
        one_bucket = F.col(BUCKET) == F.pmod(F.hash(typed), F.lit(self.buckets))
        return rows.where(one_bucket & (F.col(self.placement) == typed)).drop(BUCKET, LAYER)

    def _register(self, spark: SparkSession, table: str) -> None:
        columns, found = self._content(spark)
        spark.sql(
            f"CREATE TABLE {table} ({columns}, {BUCKET} int, {LAYER} int) USING parquet PARTITIONED BY ({BUCKET}, {LAYER})"
            f" CLUSTERED BY ({self.placement}) SORTED BY ({', '.join(self.key)}) INTO {self.buckets} BUCKETS LOCATION '{self.root}'"
            f" TBLPROPERTIES ('primary_key' = '{','.join(self.key)}', 'placement' = '{self.placement}')"
        )
        parts = [f"PARTITION ({BUCKET}={b}, {LAYER}={i}) LOCATION '{f}'" for b, folders in found.items() for i, f in enumerate(folders)]
        if parts:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")

    # -- writes ----------------------------------------------------------------

    def _write(self, df: DataFrame, version: str) -> dict[int, list[str]]:
        """Write the rows of ``df`` into a folder per bucket.

        ``df`` should already be partitioned by ``placement`` into ``buckets``
        partitions, so that every task writes one bucket file.
        """
        spark, path = df.sparkSession, f"{self.root}/{version}"
        staging = f"{self.name}__{uuid.uuid4().hex[:8]}"
        rows = df.withColumn(BUCKET, self.bucket()).write.format("parquet").mode("errorifexists").option("path", path)
        rows.partitionBy(BUCKET).bucketBy(self.buckets, self.placement).sortBy(*self.key).saveAsTable(staging)
        names = [r.partition for r in spark.sql(f"SHOW PARTITIONS {staging}").collect()]
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        return {int(name.split("=")[1]): [qualified(spark, f"{path}/{name}")] for name in names}

    def replace(self, df: DataFrame, source: str | None = None) -> DataFrame:
        """Make ``df`` the whole table, commit it with its ``source``, and return the table."""
        version = _new_version()
        return self._publish(df.sparkSession, version, _columns(df), self._write(df, version), "replace", source)

    def replace_buckets(self, df: DataFrame, buckets: Iterable[int], source: str | None = None) -> DataFrame:
        """Make ``df`` the content of some ``buckets``, leave all others as they are, and return the table."""
        spark, version = df.sparkSession, _new_version()
        kept = {b: folders for b, folders in self.folders(spark).items() if b not in set(buckets)}
        return self._publish(spark, version, _columns(df), kept | self._write(df, version), "replace buckets", source)

    def append(self, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` next to those the table has, and return the table."""
        spark, version = df.sparkSession, _new_version()
        if not self.exists(spark):
            return self.replace(df)
        before, added = self.folders(spark), self._write(df, version)
        merged = {b: before.get(b, []) + added.get(b, []) for b in before.keys() | added.keys()}
        return self._publish(spark, version, _columns(df), merged, "append", None)

    def start_from(self, spark: SparkSession, other: KeyedTable) -> DataFrame:
        """Make the rows of ``other`` the content of this table without copying them."""
        if (self.key, self.placement, self.buckets) != (other.key, other.placement, other.buckets):
            raise ValueError(f"{self.name} and {other.name} differ in key, placement or buckets")
        return self._publish(spark, _new_version(), *other._content(spark), "start", other.current_version(spark))


def _new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

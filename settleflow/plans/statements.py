"""Daily margin statements and settlement details landed as DBF files.

The landed files come as rows of ``dbf_file`` (the ``binaryFile`` layout):
``RJB_*`` files are daily margin statements, ``jgmx_*`` files settlement
details whose headers often misstate the ``BY3`` width.  Each path counts
once, from its latest copy; damaged files are quarantined with their paths.
"""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators.mapping import positional_constants, transform_records, with_constants
from settleflow.plans.common import output_root, read_table
from settleflow.sources import dbf

STATEMENT_PREFIX = "RJB_"
DETAIL_PREFIX = "jgmx_"

MONEY = T.DecimalType(19, 2)

# Target record of a margin statement row: name, type, source field, default.
STATEMENT_FIELDS = [
    dbf.DbfField("item_le000", T.StringType(), required=True),
    dbf.DbfField("asset_d003", MONEY, required=True),
    dbf.DbfField("asset_l001", MONEY, required=True),
    dbf.DbfField("incomepay", MONEY, default=Decimal("0.00")),
    dbf.DbfField("item_de002", T.StringType(), required=True),
]

# Every field of a margin statement file, and of a settlement detail file.
STATEMENT_FILE_FIELDS = [
    dbf.DbfField("item_le000", T.StringType()),
    dbf.DbfField("asset_d003", MONEY),
    dbf.DbfField("asset_l001", MONEY),
    dbf.DbfField("incomepay", MONEY),
    dbf.DbfField("item_de002", T.StringType()),
    dbf.DbfField("jzrq", T.DateType()),
    dbf.DbfField("yxbz", T.BooleanType()),
]
DETAIL_FILE_FIELDS = [
    *[dbf.DbfField(name, T.StringType()) for name in ("scdm", "qsbh", "zqzh", "zqdm")],
    dbf.DbfField("bdsl", T.DecimalType(16, 0)),
    dbf.DbfField("bdlx", T.StringType()),
    dbf.DbfField("bdrq", T.DateType()),
    dbf.DbfField("by3", T.StringType()),
    dbf.DbfField("bh", T.StringType()),
]

# Batch constants stamped on every statement row (settlement date, batch number).
STATEMENT_BATCH = {"sett_date": (20180808, T.IntegerType()), "sett_bat_no": (1, T.IntegerType())}

STATEMENT_COLUMNS = ["path", "sn", "sett_date", "sett_bat_no", "item_le000", "asset_d003", "asset_l001", "incomepay", "item_de002"]

# The width that settlement detail files really give BY3.
DETAIL_WIDTHS = {"BY3": 50}

# Caller constants of the positional scan: (order number, value).
POSITIONAL_CONSTANTS = [(2, 1), (1, 20180808)]


def _fresh(spark: SparkSession, job: str, source_dir: str) -> str:
    return os.path.join(output_root(spark, job, source_dir), f"run-{uuid.uuid4().hex}")


def load_statements(files: DataFrame, out: str | None = None) -> dbf.DbfScan:
    """Typed margin statement rows from the RJB_ files of ``files``.

    With ``out``, rows are written to ``out/statements`` and rejected files
    to ``out/quarantine``, and the returned frames read them back.
    """
    scanned = dbf.scan_files(files, STATEMENT_PREFIX, fields=STATEMENT_FIELDS)
    rows = with_constants(scanned.rows.withColumnRenamed("record_no", "sn"), STATEMENT_BATCH).select(*STATEMENT_COLUMNS)
    if out is None:
        return dbf.DbfScan(rows, scanned.rejected)
    spark = files.sparkSession
    rows.write.mode("errorifexists").parquet(os.path.join(out, "statements"))
    scanned.rejected.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return dbf.DbfScan(
        spark.read.parquet(os.path.join(out, "statements")), spark.read.parquet(os.path.join(out, "quarantine"))
    )


def statement_totals(statements: DataFrame) -> DataFrame:
    """Per statement date (the ``yyyyMMdd`` folder of the path) and ledger item: count and sums."""
    stmt_date = F.regexp_extract("path", r"/(\d{8})/[^/]*$", 1).try_cast("int")
    return statements.groupBy(stmt_date.alias("stmt_date"), "item_le000").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("asset_d003").alias("sum_d003"),
        F.sum("asset_l001").alias("sum_l001"),
        F.sum("incomepay").alias("sum_incomepay"),
    )


# -- jobs ----------------------------------------------------------------------


def margin_statement_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily margin statement files into typed rows stamped with the batch."""
    files = read_table(spark, source_dir, "dbf_file")
    return load_statements(files, _fresh(spark, "margin_statement_load", source_dir)).rows


def margin_statement_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balance check: statements totalled per statement date and ledger item."""
    rows = load_statements(read_table(spark, source_dir, "dbf_file")).rows
    return statement_totals(rows)


def dbf_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All margin statement files as untyped rows: path, record number, header fields."""
    files = read_table(spark, source_dir, "dbf_file")
    return dbf.scan_files(files, STATEMENT_PREFIX, fields=STATEMENT_FILE_FIELDS).rows


def dbf_scan_with_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin statement records including those flagged deleted."""
    files = read_table(spark, source_dir, "dbf_file")
    return dbf.scan_files(files, STATEMENT_PREFIX, fields=STATEMENT_FILE_FIELDS, include_deleted=True).rows


def dbf_scan_width_override(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement detail files read with BY3 forced to its real 50 bytes."""
    files = read_table(spark, source_dir, "dbf_file")
    return dbf.scan_files(files, DETAIL_PREFIX, fields=DETAIL_FILE_FIELDS, width_overrides=DETAIL_WIDTHS).rows


def record_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live records of every landed file numbered from 1 in file order."""
    return dbf.record_numbers(read_table(spark, source_dir, "dbf_file"))


def add_positional_constants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin statement records as positional rows: number, caller constants, fields, path."""
    rows = dbf.scan_files(read_table(spark, source_dir, "dbf_file"), STATEMENT_PREFIX, fields=STATEMENT_FILE_FIELDS).rows
    fields = [c for c in rows.columns if c not in ("path", "record_no")]
    rows = rows.select("record_no", *fields, "path")
    return positional_constants(rows, POSITIONAL_CONSTANTS, after="record_no")


def dbf_catalog_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit every landed DBF file; the audit table as written."""
    out = os.path.join(_fresh(spark, "dbf_catalog_audit", source_dir), "audit")
    dbf.catalog(read_table(spark, source_dir, "dbf_file")).write.parquet(out)
    return spark.read.parquet(out)


ITEM_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sn", T.LongType()),
        T.StructField("item_le000", T.StringType()),
        T.StructField("item_chars", T.IntegerType()),
        T.StructField("net_assets", MONEY),
    ]
)


def item_summary(batch: pd.DataFrame) -> pd.DataFrame:
    """An example caller function: item text length and net assets of each statement row."""
    net = [
        (a if a is not None else Decimal(0)) - (b if b is not None else Decimal(0))
        for a, b in zip(batch["asset_d003"], batch["asset_l001"])
    ]
    return pd.DataFrame(
        {
            "path": batch["path"],
            "sn": batch["sn"],
            "item_le000": batch["item_le000"],
            "item_chars": batch["item_le000"].str.len().astype("int32"),
            "net_assets": net,
        }
    )


def row_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply a caller-supplied function to every scanned statement record on the workers."""
    rows = load_statements(read_table(spark, source_dir, "dbf_file")).rows
    return transform_records(rows, item_summary, ITEM_SCHEMA)

"""Stage orders as DBF files, load them back and total them by market segment.

A round trip through the DBF format: orders are written as DBF files sorted
by key, every tenth order flagged deleted; the files are scanned back in
parallel, stamped with the settlement batch, joined to customers and totalled.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators.mapping import with_constants
from settleflow.plans.common import output_root, read_table
from settleflow.session import qualified
from settleflow.sinks.dbf_writer import DbfColumn, write_dbf
from settleflow.sources import dbf

BATCH = {"sett_date": (20180808, T.IntegerType()), "sett_bat_no": (1, T.IntegerType())}

SEGMENT_TOTALS_SQL = """
SELECT 20180808 AS sett_date, 1 AS sett_bat_no, c_mktsegment, count(*) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(15, 2))) * 100 AS BIGINT) AS amount_cents
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderkey % 10 <> 0
GROUP BY c_mktsegment
"""


def order_dbf_columns() -> list[DbfColumn]:
    """The DBF layout orders are staged in (field names fit DBF's 10 bytes)."""
    return [
        DbfColumn("ORDERKEY", "N", 19, 0, F.col("o_orderkey")),
        DbfColumn("CUSTKEY", "N", 19, 0, F.col("o_custkey")),
        DbfColumn("STATUS", "C", 1, 0, F.col("o_orderstatus")),
        DbfColumn("TOTALPRICE", "N", 18, 2, F.col("o_totalprice").cast("decimal(15,2)")),
        DbfColumn("ORDERDATE", "D", 8, 0, F.to_date("o_orderdate")),
        DbfColumn("PRIORITY", "C", 15, 0, F.col("o_orderpriority")),
    ]


STAGED_FIELDS = [
    dbf.DbfField("o_orderkey", T.LongType(), source="ORDERKEY", required=True),
    dbf.DbfField("o_custkey", T.LongType(), source="CUSTKEY", required=True),
    dbf.DbfField("o_totalprice", T.DecimalType(15, 2), source="TOTALPRICE", required=True),
]


def stage_orders(orders: DataFrame, path: str, files: int) -> DataFrame:
    """Write orders as ``files`` DBF files sorted by key, every tenth order flagged deleted."""
    return write_dbf(
        orders,
        order_dbf_columns(),
        path,
        files=files,
        order_by=["o_orderkey"],
        deleted=F.col("o_orderkey") % 10 == 0,
    )


def segment_totals(staged: DataFrame, customer: DataFrame) -> DataFrame:
    """Live staged orders joined to customers, counted and totalled in cents per segment."""
    joined = staged.join(customer.select("c_custkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey"))
    totals = joined.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("n_orders"),
        (F.sum("o_totalprice") * 100).cast("bigint").alias("amount_cents"),
    )
    return with_constants(totals, BATCH).select("sett_date", "sett_bat_no", "c_mktsegment", "n_orders", "amount_cents")


def dbf_segment_totals(spark: SparkSession, source_dir: str, files: int | None = None) -> DataFrame:
    """Stage orders as DBF files, load them back with the batch stamp and total by segment."""
    path = os.path.join(output_root(spark, "dbf_segment_totals", source_dir), f"run-{uuid.uuid4().hex}")
    orders = read_table(spark, source_dir, "orders")
    written = stage_orders(orders, path, files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    written.write.parquet(os.path.join(path, "_written"))
    staged = dbf.scan_in_place(spark, qualified(spark, path), STAGED_FIELDS)
    return segment_totals(staged.rows, read_table(spark, source_dir, "customer"))

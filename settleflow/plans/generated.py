"""Generated data jobs: synthetic orders, settlement records and persons.

Each job takes its column names and types from the source table's schema
(its rows are not read), generates rows on the executors and loads them
the way real data is loaded.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from settleflow.operators import keyed
from settleflow.plans.common import default_buckets, output_root, read_table, table_name
from settleflow.plans.settlement import export_settlements, reload_settlements
from settleflow.sinks.keyed_table import KeyedTable
from settleflow.sources import generate

GENERATED_ORDER_COLUMNS = [
    "subsys_sn",
    "trd_date",
    "order_sn",
    "rec_sn",
    "order_bsn",
    "order_time",
    "update_time",
    "order_id",
    "cust_code",
    "cust_name",
    "stk_code",
    "trd_id",
    "order_status",
    "order_price",
]

# Result SQL for the generators, over DuckDB's range().
GENERATED_ORDERS_SQL = """
SELECT 'subsys_sn' AS subsys_sn, 20180101 AS trd_date, i AS order_sn, i AS rec_sn, 3 * i AS order_bsn,
       TIMESTAMP '2018-01-01 00:00:00' AS order_time, TIMESTAMP '2018-01-01 00:00:00' AS update_time,
       'order_id_' || i AS order_id, 'cust_code_' || i AS cust_code, 'cust_name_' || i AS cust_name,
       'stk_code_' || i AS stk_code, '1' AS trd_id, '0' AS order_status,
       CAST(0 AS DECIMAL(38, 18)) AS order_price
FROM range(1, 1000001) t(i)
"""

GENERATED_SETTLEMENTS_SQL = """
SELECT '20180905' AS sett_date, '1' AS sett_bat_no, CAST(480 + i // 1000000 AS VARCHAR) AS sett_file_no,
       'BIZ_CODE_EX' AS biz_code_ex, '1' AS proc_sign, CAST(i AS VARCHAR) AS rec_sn, '2' AS scdm,
       'QSBH' AS qsbh, 'ZQZH' AS zqzh, 'XWH' AS xwh, 'ZQDM' || i AS zqdm, '3' AS zqlb, '4' AS ltlx,
       '5' AS qylb, 'GPNF' AS gpnf, 'BDSL' AS bdsl, 'BDLX-张三' AS bdlx, 'BDRQ' AS bdrq, 'SL' AS sl,
       'BH' AS bh, 'BYZQ' AS byzd
FROM range(0, 5000000) t(i)
"""


def gen_stock_orders(
    spark: SparkSession, source_dir: str, n: int = 1_000_000, at: datetime.datetime = datetime.datetime(2018, 1, 1)
) -> DataFrame:
    """Generate ``n`` orders and load them into the keyed order table."""
    schema = read_table(spark, source_dir, "stk_order").schema
    rows = generate.stock_orders(spark, schema, n, at)
    table = KeyedTable(
        name=table_name("gen_stock_orders", source_dir, "orders"),
        root=os.path.join(output_root(spark, "gen_stock_orders", source_dir), "orders"),
        key=keyed.ORDER_KEY,
        placement=keyed.ORDER_PLACEMENT,
        buckets=default_buckets(spark),
    )
    return keyed.load(rows, table).select(*GENERATED_ORDER_COLUMNS)


def gen_settlement_records(
    spark: SparkSession, source_dir: str, batches: int = 5, batch_size: int = 1_000_000
) -> DataFrame:
    """Generate settlement records in equal batches and export them as GBK text; read back."""
    schema = read_table(spark, source_dir, "sett_record").schema
    rows = generate.settlement_records(spark, schema, batches, batch_size)
    path = os.path.join(output_root(spark, "gen_settlement_records", source_dir), f"run-{uuid.uuid4().hex}")
    export_settlements(rows, path)
    return reload_settlements(spark, path).rows


def gen_keyed_records(spark: SparkSession, source_dir: str, n: int = 20_000) -> DataFrame:
    """Generate ``n`` persons and load them into a table keyed by id."""
    schema = read_table(spark, source_dir, "person").schema
    rows = generate.persons(spark, schema, n)
    table = KeyedTable(
        name=table_name("gen_keyed_records", source_dir, "person"),
        root=os.path.join(output_root(spark, "gen_keyed_records", source_dir), "person"),
        key=("id",),
        placement="id",
        buckets=default_buckets(spark),
    )
    return keyed.load(rows, table, order=[rows["name"].desc_nulls_last()]).select("name", "id", "address")

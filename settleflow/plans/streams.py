"""Streaming jobs over the order feed and the DBF landing table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from settleflow.plans.common import output_root, read_table
from settleflow.plans.orders import ORDER_COLUMNS
from settleflow.plans.statements import STATEMENT_BATCH, STATEMENT_COLUMNS, STATEMENT_FIELDS, STATEMENT_PREFIX
from settleflow.streaming.dbf_ingest import run_ingest
from settleflow.streaming.landings import stream_root
from settleflow.streaming.order_state import run_order_state
from settleflow.streaming.turnover import run_turnover


def order_state_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the current state of every order from the order feed read as a stream."""
    source = os.path.join(source_dir, "stk_order.parquet")
    root = stream_root(spark, output_root(spark, "order_state_stream", source_dir), source)
    schema = read_table(spark, source_dir, "stk_order").schema
    return run_order_state(spark, source, schema, os.path.join(root, "stream")).select(*ORDER_COLUMNS)


def security_turnover_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each security's daily turnover from the order feed read as a stream."""
    source = os.path.join(source_dir, "stk_order.parquet")
    root = stream_root(spark, output_root(spark, "security_turnover_stream", source_dir), source)
    return run_turnover(spark, source, read_table(spark, source_dir, "stk_order").schema, root)


def dbf_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously ingest margin statement files as they land; the statement rows so far."""
    source = os.path.join(source_dir, "dbf_file.parquet")
    root = stream_root(spark, output_root(spark, "dbf_incremental_ingest", source_dir), source)
    schema = read_table(spark, source_dir, "dbf_file").schema
    rows, _ = run_ingest(
        spark,
        source,
        schema,
        root,
        prefix=STATEMENT_PREFIX,
        fields=STATEMENT_FIELDS,
        constants=STATEMENT_BATCH,
    )
    return rows.select(*STATEMENT_COLUMNS)

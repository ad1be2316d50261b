"""Reconcile settled share changes with traded quantities.

Per securities account and security: the net change in shares the clearing
house settled (``bdsl`` of each distinct settlement record) against the net
quantity the broker's keyed orders matched (buys add, sells subtract).  A
non-zero difference is a break for the operations desk to chase.  Both sides
are aggregated per (account, security) before the full outer join, partially
in every task, so hot accounts and securities never gather raw rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.text import parse_integer
from settleflow.operators import keyed
from settleflow.plans.common import read_table

BUY, SELL = "0B", "0S"

RECONCILE_SQL = """
WITH s AS (
    SELECT zqzh AS account, rtrim(zqdm) AS security,
           sum(CASE WHEN regexp_full_match(trim(bdsl), '[+-]?[0-9]+') THEN TRY_CAST(trim(bdsl) AS BIGINT) END) AS settled_qty
    FROM (SELECT * FROM sett_record QUALIFY row_number() OVER (PARTITION BY rec_sn) = 1)
    GROUP BY 1, 2),
k AS (SELECT * FROM stk_order QUALIFY row_number() OVER (PARTITION BY subsys_sn, trd_date, order_sn
      ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1),
o AS (
    SELECT trdacct AS account, stk_code AS security,
           sum(CASE trd_id WHEN '0B' THEN matched_qty WHEN '0S' THEN -matched_qty ELSE 0 END) AS traded_qty
    FROM k GROUP BY 1, 2)
SELECT coalesce(s.account, o.account) AS account, coalesce(s.security, o.security) AS security,
       CAST(coalesce(s.settled_qty, 0) AS BIGINT) AS settled_qty, CAST(coalesce(o.traded_qty, 0) AS BIGINT) AS traded_qty,
       CAST(coalesce(s.settled_qty, 0) - coalesce(o.traded_qty, 0) AS BIGINT) AS difference,
       coalesce(s.settled_qty, 0) = coalesce(o.traded_qty, 0) AS balanced
FROM s FULL OUTER JOIN o ON s.account = o.account AND s.security = o.security
"""


def reconcile(settlements: DataFrame, orders: DataFrame) -> DataFrame:
    """Settled against traded quantity per (account, security); see module docs."""
    settled = (
        settlements.dropDuplicates(["rec_sn"])
        .groupBy(F.col("zqzh").alias("account"), F.rtrim("zqdm").alias("security"))
        .agg(F.sum(parse_integer(F.col("bdsl"), "bigint")).alias("settled_qty"))
    )
    signed = (
        F.when(F.col("trd_id") == BUY, F.col("matched_qty"))
        .when(F.col("trd_id") == SELL, -F.col("matched_qty"))
        .otherwise(F.lit(0))
    )
    traded = (
        keyed.keyed_form(orders)
        .groupBy(F.col("trdacct").alias("account"), F.col("stk_code").alias("security"))
        .agg(F.sum(signed).alias("traded_qty"))
    )
    both = settled.join(traded, ["account", "security"], "full_outer")
    s = F.coalesce("settled_qty", F.lit(0)).cast("bigint")
    t = F.coalesce("traded_qty", F.lit(0)).cast("bigint")
    return both.select(
        "account",
        "security",
        s.alias("settled_qty"),
        t.alias("traded_qty"),
        (s - t).alias("difference"),
        (s == t).alias("balanced"),
    )


def settlement_order_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled share changes against matched order quantities, per account and security."""
    return reconcile(read_table(spark, source_dir, "sett_record"), read_table(spark, source_dir, "stk_order"))

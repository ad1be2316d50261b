"""Daily turnover of every security, kept up to date from the order feed as a stream.

An order arrives in several versions, late and in any order.  The state store
keeps the few versions of each order, each with the time of the micro-batch that
brought it.  So a micro-batch knows the newest version before and after it: it takes
back what the older one had added and adds what the newer one says, also if that
names another security.  These changes go into the totals of the batch before, and
the result is committed once.  A restart repeats nothing, and no run reads more than
the last totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators import keyed
from settleflow.session import configure
from settleflow.streaming.epochs import committed, write_epoch
from settleflow.streaming.landings import BATCH_BYTES, read_landings

GROUP = ["trd_date", "stk_code"]
FIGURES = ["n_orders", "buy_qty", "sell_qty", "turnover"]
TOTALS = "trd_date int, stk_code string, n_orders bigint, buy_qty bigint, sell_qty bigint, turnover bigint"


def order_versions(stream: DataFrame) -> DataFrame:
    """The newest version of each order before and after the micro-batch that changed it."""
    traded = lambda side: F.when(F.col("trd_id") == side, F.col("matched_qty")).otherwise(F.lit(0).cast("long"))
    # Compared field by field, so the newest version is the greatest; a missing time comes first.
    version = F.struct(
        "update_time",
        "rec_sn",
        "stk_code",
        F.lit(1).cast("long").alias("n_orders"),
        traded("0B").alias("buy_qty"),
        traded("0S").alias("sell_qty"),
        F.col("matched_amt").alias("turnover"),
    )
    # The current time is that of the micro-batch, also when the batch is run again.
    arrivals = stream.select(*keyed.ORDER_KEY, F.struct(F.current_timestamp().alias("arrived"), version.alias("version")).alias("arrival"))
    known = arrivals.groupBy(*keyed.ORDER_KEY).agg(F.collect_set("arrival").alias("known"))
    now = known.withColumn("now", F.current_timestamp())
    return now.select(
        "trd_date",
        F.expr("array_max(filter(known, a -> a.arrived <> now).version)").alias("before"),
        F.expr("array_max(known.version)").alias("after"),
    )


def turnover_changes(versions: DataFrame) -> DataFrame:
    """Amounts to add to the totals of each day and security."""
    entry = lambda v, sign: F.struct(F.col(f"{v}.stk_code").alias("stk_code"), *((F.col(f"{v}.{c}") * sign).alias(c) for c in FIGURES))
    changed = versions.where("NOT before <=> after")
    both = changed.select("trd_date", F.inline(F.array(entry("before", -1), entry("after", 1))))
    return both.where("n_orders IS NOT NULL")  # a new order takes nothing back


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals that the last micro-batch committed."""
    commits = committed(spark, out)
    if not commits:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(commits[-1]["folders"]["totals"])


def run_turnover(spark: SparkSession, source: str, schema: T.StructType, root: str, *, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Process every order file available under ``source`` and return the totals.

    ``root`` holds the stream's progress, state and totals; running it again
    resumes from there.  A day and security that no newest version names any more
    has no row.
    """
    configure(spark)
    out = os.path.join(root, "totals")

    def commit(versions: DataFrame, epoch: int) -> None:
        session = versions.sparkSession
        both = current_totals(session, out).unionByName(turnover_changes(versions)).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in FIGURES))
        write_epoch(session, out, epoch, {"totals": both.where("n_orders <> 0")})

    query = (
        order_versions(read_landings(spark, source, schema, bytes_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, out)


TURNOVER_SQL = """
SELECT trd_date, stk_code, count(*) AS n_orders,
       CAST(coalesce(sum(matched_qty) FILTER (WHERE trd_id = '0B'), 0) AS BIGINT) AS buy_qty,
       CAST(coalesce(sum(matched_qty) FILTER (WHERE trd_id = '0S'), 0) AS BIGINT) AS sell_qty,
       CAST(sum(matched_amt) AS BIGINT) AS turnover
FROM (SELECT * FROM stk_order QUALIFY row_number() OVER (
    PARTITION BY subsys_sn, trd_date, order_sn ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1)
GROUP BY trd_date, stk_code
"""

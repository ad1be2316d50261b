"""The exchange's daily trade files: typed trades, their corrections, and breaks against the order ledger.

Trades land as rows of ``trade_file``, Visual FoxPro files ``cjhz_*`` with binary
integers, amounts and times.  A path may land several times; files cut short are
quarantined with their paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settleflow.operators import keyed
from settleflow.operators.running import running
from settleflow.plans.common import fresh_output, read_table, written
from settleflow.sources import dbf

TRADE_FIELDS = [
    dbf.DbfField("htxh", T.StringType()),
    dbf.DbfField("jyrq", T.DateType()),
    *[dbf.DbfField(name, T.StringType()) for name in ("zqzh", "zqdm", "mmbz")],
    dbf.DbfField("cjsl", T.IntegerType()),
    dbf.DbfField("cjje", T.DecimalType(19, 4)),
    dbf.DbfField("cjsj", T.TimestampNTZType()),
]
MEMO = dbf.DbfField("bz", T.StringType())
RECORD = [f.name for f in TRADE_FIELDS]


def trade_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the latest copy of every trade file into a table of typed trades."""
    out = fresh_output(spark, "trade_file_load", source_dir)
    scanned = dbf.scan(read_table(spark, source_dir, "trade_file"), [*TRADE_FIELDS, MEMO])
    written(scanned.rejected, os.path.join(out, "quarantine"))
    return written(scanned.rows, os.path.join(out, "trades"))


def reconcile_trades(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Traded against booked quantities and amounts, per trade date and contract number.

    ``orders`` is in keyed form; its orders that matched nothing are left out.
    Both sides are added up together, so dates that are NULL meet as well, and a
    side without rows counts 0.
    """
    none = {"n_orders": "bigint", "order_qty": "bigint", "order_amt": "decimal(19,4)", "n_trades": "bigint", "trade_qty": "bigint", "trade_amt": "decimal(19,4)"}
    side = lambda **own: [own.get(c, F.lit(0)).cast(kind).alias(c) for c, kind in none.items()]
    booked = orders.where("matched_qty <> 0").select(
        F.col("trd_date").alias("trade_date"),
        F.rtrim("order_id").alias("contract_no"),
        *side(n_orders=F.lit(1), order_qty=F.col("matched_qty"), order_amt=F.col("matched_amt") * F.expr("0.01BD")),
    )
    traded = trades.select(
        F.date_format("jyrq", "yyyyMMdd").cast("int").alias("trade_date"),
        F.col("htxh").alias("contract_no"),
        *side(n_trades=F.lit(1), trade_qty=F.col("cjsl"), trade_amt=F.col("cjje")),
    )
    totals = booked.unionAll(traded).groupBy("trade_date", "contract_no").agg(*(F.sum(c).alias(c) for c in none))
    return totals.withColumn("balanced", F.expr("order_qty = trade_qty AND order_amt = trade_amt"))


def trade_order_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare landed trades with the order ledger; unbalanced rows are written as a table of breaks."""
    out = fresh_output(spark, "trade_order_reconcile", source_dir)
    wanted = [f for f in TRADE_FIELDS if f.name in ("htxh", "jyrq", "cjsl", "cjje")]
    scanned = dbf.scan(read_table(spark, source_dir, "trade_file"), wanted)
    orders = keyed.keyed_form(read_table(spark, source_dir, "stk_order").select(*keyed.ORDER_KEY, "update_time", "rec_sn", "order_id", "matched_qty", "matched_amt"))
    written(scanned.rejected, os.path.join(out, "quarantine"))
    totals = written(reconcile_trades(scanned.rows, orders), os.path.join(out, "totals"))
    written(totals.where("NOT balanced"), os.path.join(out, "breaks"))
    return totals


def corrections(records: DataFrame, copies: DataFrame) -> DataFrame:
    """How each copy of a file changes what the copy before it said.

    ``records`` holds the live records of all sound copies and ``copies`` the
    (path, modification_time) of each, also of those without records.  A copy books
    its records and cancels those of the copy before; what remains is the change.
    """
    along = Window.partitionBy("path").orderBy("modification_time")
    copies = copies.distinct().withColumn("replaced", F.lead("modification_time").over(along))
    counted = records.groupBy("path", "modification_time", *RECORD).agg(F.count("*").alias("n"))
    entry = lambda time, n: F.struct(F.col(time).alias("landed"), n.alias("n"))
    both = F.explode(F.array(entry("modification_time", F.col("n")), entry("replaced", -F.col("n"))))
    entries = counted.join(copies, ["path", "modification_time"]).select("path", *RECORD, both.alias("entry"))
    changes = entries.where("entry.landed IS NOT NULL").groupBy("path", F.col("entry.landed").alias("landed"), *RECORD).agg(F.sum("entry.n").alias("change"))
    return changes.where("change <> 0").select("path", "landed", "change", *RECORD)


def trade_file_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bookings and cancellations that lead from each copy of a trade file to the next."""
    out = fresh_output(spark, "trade_file_corrections", source_dir)
    files = read_table(spark, source_dir, "trade_file")
    scanned = dbf.scan(files, TRADE_FIELDS, file_columns=["modification_time"], every_copy=True)
    damaged = written(scanned.rejected, os.path.join(out, "quarantine"))
    sound = files.select("path", "modification_time").join(damaged, ["path", "modification_time"], "left_anti")
    return written(corrections(scanned.rows, sound), os.path.join(out, "bookings"))


def _clock(day: str, time: str) -> str:
    """SQL for the moment of a time HHmmssSSS on a day yyyyMMdd, both integers; NULL if there is none."""
    seconds = f"cast({time} % 100000 AS decimal(16, 6)) / 1000"
    moment = f"try_make_timestamp_ntz({day} div 10000, {day} div 100 % 100, {day} % 100, {time} div 10000000, {time} div 100000 % 100, {seconds})"
    return f"IF({time} >= 0 AND {time} % 100000 < 60000, {moment}, NULL)"


def market_during(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """What the whole market traded in each order's security while the order was filled.

    ``orders`` is in keyed form; an order is filled from order_time to match_time.
    ``trades`` has security, traded_at, qty and amt.  Trades and the two ends of each
    window are lined up by time, and running totals along the line give each window
    as the difference of its ends.  So no order meets its trades one by one, and a
    security of any size is spread over tasks.
    """
    key = [*keyed.ORDER_KEY, "stk_code", "trd_id", "matched_qty", "matched_amt"]
    orders = orders.withColumn("filled_at", F.expr(_clock("trd_date", "match_time")))
    whole = F.col("filled_at") >= F.col("order_time")
    ends = F.array(*(F.struct(F.col(c).alias("at"), F.lit(rank).alias("rank")) for c, rank in (("order_time", 0), ("filled_at", 2))))
    windows = orders.where(whole).select(F.rtrim("stk_code").alias("security"), F.struct(*keyed.ORDER_KEY).alias("owner"), F.inline(ends))
    none = F.lit(None)
    line = windows.select("security", "at", "rank", "owner", none.cast("long").alias("qty"), none.cast("decimal(19,4)").alias("amt")).unionAll(
        trades.where("traded_at IS NOT NULL").select("security", "traded_at", F.lit(1), none.cast(windows.schema["owner"].dataType), "qty", "amt")
    )
    traded = (F.col("rank") == 1).cast("long")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast(line.schema[c].dataType))
    sums = running(line, ["security"], ["at", "rank"], {"n_trades": traded, "market_qty": zero("qty"), "market_amt": zero("amt")})
    sign = F.when(F.col("rank") == 2, 1).otherwise(-1)
    kinds = {"n_trades": "bigint", "market_qty": "bigint", "market_amt": "decimal(29,4)"}
    found = sums.where("rank <> 1").groupBy(*(F.col(f"owner.{c}").alias(c) for c in keyed.ORDER_KEY)).agg(*(F.sum(F.col(c) * sign).cast(kind).alias(c) for c, kind in kinds.items()))
    rows = orders.select(*key).join(found, list(keyed.ORDER_KEY), "left")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(kind) for c, kind in kinds.items()})
    own, market = F.expr("matched_amt / 100D / matched_qty"), F.expr("cast(market_amt AS double) / market_qty")
    ratio = F.when(F.expr("market_amt > 0 AND market_qty > 0"), own / market)
    return rows.select(*keyed.ORDER_KEY, "stk_code", "trd_id", *kinds, ratio.alias("price_ratio"))


def execution_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each order's average price with the market while it was filled; damaged trade files are written apart."""
    wanted = [f for f in TRADE_FIELDS if f.name in ("zqdm", "cjsl", "cjje", "cjsj")]
    scanned = dbf.scan(read_table(spark, source_dir, "trade_file"), wanted)
    written(scanned.rejected, os.path.join(fresh_output(spark, "execution_quality", source_dir), "quarantine"))
    trades = scanned.rows.select(F.col("zqdm").alias("security"), F.col("cjsj").alias("traded_at"), F.col("cjsl").cast("long").alias("qty"), F.col("cjje").alias("amt"))
    columns = [*keyed.ORDER_KEY, "update_time", "rec_sn", "order_time", "match_time", "stk_code", "trd_id", "matched_qty", "matched_amt"]
    orders = keyed.keyed_form(read_table(spark, source_dir, "stk_order").select(*columns)).where("matched_qty > 0")
    return market_during(orders, trades)

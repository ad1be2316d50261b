"""Share positions along the order ledger: lots bought and sold, and sales that were not covered.

An account may hold a large part of all orders, so running totals are computed
across tasks (see :mod:`settleflow.operators.running`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators import keyed
from settleflow.operators.running import running
from settleflow.plans.audits import daily_changes, settled_changes
from settleflow.plans.common import fresh_output, read_table, written

BUY, SELL = "0B", "0S"
HOLDING = ["trdacct", "stk_code"]
WANTED = [*keyed.ORDER_KEY, "update_time", "rec_sn", "order_time", *HOLDING, "trd_id", "matched_qty", "matched_amt"]


def matched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed orders that matched something, with the columns positions need."""
    return keyed.keyed_form(read_table(spark, source_dir, "stk_order").select(*WANTED)).where("matched_qty > 0")


def match_lots(orders: DataFrame) -> DataFrame:
    """Pair the k-th share sold with the k-th share bought, per account and security.

    Each order covers a stretch of its side's line of shares.  In order of their
    ends, both sides cut the line into pieces that belong to one purchase and one
    sale each: the next of either side whose end is not passed yet.  Their numbers
    are running counts, so the pieces find their orders by an equality join on
    unique keys.  Returns one row per purchase and sale that share a piece.
    """
    traded = orders.where(F.col("trd_id").isin(BUY, SELL))
    line = running(traded, [*HOLDING, "trd_id"], ["order_time", "rec_sn"], {"end": F.col("matched_qty")})
    is_buy, is_sale = ((F.col("trd_id") == side).cast("long") for side in (BUY, SELL))
    cuts = running(line.select(*HOLDING, "trd_id", "end"), HOLDING, ["end", "trd_id"], {"buy_no": is_buy, "sell_no": is_sale})
    # A cut belongs to the order that ends there, and to the next one of the other side.
    pieces = cuts.select(*HOLDING, (F.col("buy_no") + 1 - is_buy).alias("buy_no"), (F.col("sell_no") + 1 - is_sale).alias("sell_no"))

    def side(which: str, name: str) -> DataFrame:
        columns = {"position": f"{name}_no", "rec_sn": f"{name}_rec_sn", "end": f"{name}_end", "matched_qty": f"{name}_qty", "matched_amt": f"{name}_all"}
        return line.where(F.col("trd_id") == which).select(*HOLDING, *(F.col(k).alias(v) for k, v in columns.items()))

    both = pieces.join(side(BUY, "buy"), [*HOLDING, "buy_no"]).join(side(SELL, "sell"), [*HOLDING, "sell_no"])
    start = F.greatest(F.col("buy_end") - F.col("buy_qty"), F.col("sell_end") - F.col("sell_qty"))
    both = both.withColumn("qty", F.least("buy_end", "sell_end") - start).where("qty > 0")
    share = lambda name: (F.col(f"{name}_all").cast("double") * F.col("qty") / F.col(f"{name}_qty")).alias(f"{name}_amt")
    return both.select(*HOLDING, "buy_rec_sn", "sell_rec_sn", "qty", share("buy"), share("sell"))


def trade_lot_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match every account's sales with its purchases, first in first out."""
    return match_lots(matched_orders(spark, source_dir))


def uncovered_sales(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales of shares that the account did not hold when the day began.

    ``changes`` holds settled share changes (account, security, day, change).  The
    shares held are the changes of all earlier days, and earlier sales of the day
    use them up first.
    """
    sales = orders.where(F.col("trd_id") == SELL)
    within = running(sales, [*HOLDING, "trd_date"], ["order_time", "rec_sn"], {"sold": F.col("matched_qty")})
    # Days of sales and days of changes share one line; a day's sales come before its changes.
    asked = sales.select("trdacct", "stk_code", F.col("trd_date").alias("day"), F.lit(0).alias("settled"), F.lit(0).cast("long").alias("change")).distinct()
    booked = changes.select("account", "security", "day", F.lit(1), "change")
    line = running(asked.unionAll(booked), HOLDING, ["day", "settled"], {"held": F.col("change")})
    held = line.where("settled = 0").select(*HOLDING, F.col("day").alias("trd_date"), "held")
    rows = within.join(held, [*HOLDING, "trd_date"]).withColumn("sold_before", F.col("sold") - F.col("matched_qty"))
    rows = rows.withColumn("uncovered", F.least(F.col("matched_qty"), F.col("sold") - F.col("held"))).where("uncovered > 0")
    return rows.select("rec_sn", *HOLDING, "trd_date", "matched_qty", "held", "sold_before", "uncovered")


def oversold_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales without cover; settlement records that cannot be read are written apart."""
    changes, rejected = daily_changes(read_table(spark, source_dir, "sett_record"))
    written(rejected, os.path.join(fresh_output(spark, "oversold_orders", source_dir), "quarantine"))
    return uncovered_sales(matched_orders(spark, source_dir), changes)


STATEMENT = ["account", "entry_no", "day", "source", "rec_sn", "security", "shares", "balance"]


def statement_entries(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Orders and settled changes of every account, numbered by date, with running balances.

    ``settlements`` has account, security, day, rec_sn and shares.  Within a day,
    orders come first, by time; settlements follow by serial number.  The balance
    adds up the settled shares of the entry's security only.
    """
    booked = orders.select(
        F.col("trdacct").alias("account"),
        F.col("trd_date").alias("day"),
        F.lit("order").alias("source"),
        "order_time",
        F.col("rec_sn").alias("serial"),
        F.col("rec_sn").cast("string").alias("rec_sn"),
        F.col("stk_code").alias("security"),
        F.when(F.col("trd_id") == SELL, -F.col("matched_qty")).otherwise(F.col("matched_qty")).alias("shares"),
    )
    settled = settlements.select(
        "account", "day", F.lit("settlement"), F.lit(None).cast("timestamp_ntz"), F.length("rec_sn").cast("long"), "rec_sn", "security", "shares"
    )
    along = ["day", "source", "order_time", "serial", "rec_sn"]
    numbered = running(booked.unionAll(settled), ["account"], along).withColumnRenamed("position", "entry_no")
    change = F.when(F.col("source") == "settlement", F.col("shares")).otherwise(F.lit(0).cast("long"))
    return running(numbered, ["account", "security"], ["entry_no"], {"balance": change}).select(*STATEMENT)


def account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every account's statement; settlement records that cannot be read are kept apart."""
    out = fresh_output(spark, "account_statement", source_dir)
    settlements, rejected = settled_changes(read_table(spark, source_dir, "sett_record"))
    written(rejected, os.path.join(out, "quarantine"))
    orders = keyed.keyed_form(read_table(spark, source_dir, "stk_order").select(*WANTED))
    return written(statement_entries(orders, settlements), os.path.join(out, "statements"))


# -- result SQL ----------------------------------------------------------------

_ORDERS = """
orders AS (SELECT * FROM stk_order QUALIFY row_number() OVER (
    PARTITION BY subsys_sn, trd_date, order_sn ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1)"""

_CHANGES = """
changes AS (
    SELECT DISTINCT ON (rec_sn) zqzh AS account, rtrim(zqdm, ' ') AS security, rec_sn,
           CAST(trim(bdrq) AS INTEGER) AS day, CAST(trim(bdsl) AS BIGINT) AS shares
    FROM sett_record
    WHERE regexp_full_match(trim(bdrq), '[0-9]{8}') AND TRY_CAST(trim(bdsl) AS BIGINT) IS NOT NULL)"""

LOT_MATCHING_SQL = f"""
WITH {_ORDERS}, line AS (
    SELECT *, sum(matched_qty) OVER (PARTITION BY trdacct, stk_code, trd_id ORDER BY order_time, rec_sn) AS last
    FROM orders WHERE matched_qty > 0),
pairs AS (
    SELECT b.trdacct, b.stk_code, b.rec_sn AS buy_rec_sn, s.rec_sn AS sell_rec_sn,
           CAST(least(b.last, s.last) - greatest(b.last - b.matched_qty, s.last - s.matched_qty) AS BIGINT) AS qty,
           b.matched_amt AS buy_all, b.matched_qty AS buy_qty, s.matched_amt AS sell_all, s.matched_qty AS sell_qty
    FROM line b JOIN line s USING (trdacct, stk_code) WHERE b.trd_id = '0B' AND s.trd_id = '0S')
SELECT trdacct, stk_code, buy_rec_sn, sell_rec_sn, qty,
       CAST(buy_all AS DOUBLE) * qty / buy_qty AS buy_amt, CAST(sell_all AS DOUBLE) * qty / sell_qty AS sell_amt
FROM pairs WHERE qty > 0
"""

OVERSOLD_SQL = f"""
WITH {_ORDERS}, {_CHANGES}, sales AS (
    SELECT *, CAST(sum(matched_qty) OVER (PARTITION BY trdacct, stk_code, trd_date ORDER BY order_time, rec_sn) - matched_qty AS BIGINT) AS sold_before
    FROM orders WHERE matched_qty > 0 AND trd_id = '0S'),
held AS (
    SELECT s.rec_sn, CAST(coalesce(sum(c.shares), 0) AS BIGINT) AS held
    FROM sales s LEFT JOIN changes c ON c.account = s.trdacct AND c.security = s.stk_code AND c.day < s.trd_date GROUP BY 1)
SELECT rec_sn, trdacct, stk_code, trd_date, matched_qty, held, sold_before,
       least(matched_qty, sold_before + matched_qty - held) AS uncovered
FROM sales JOIN held USING (rec_sn) WHERE sold_before + matched_qty > held
"""

STATEMENT_SQL = f"""
WITH {_ORDERS}, {_CHANGES}, entries AS (
    SELECT trdacct AS account, trd_date AS day, 'order' AS source, order_time, rec_sn AS serial, CAST(rec_sn AS VARCHAR) AS rec_sn,
           stk_code AS security, CASE trd_id WHEN '0S' THEN -matched_qty ELSE matched_qty END AS shares FROM orders
    UNION ALL SELECT account, day, 'settlement', NULL, length(rec_sn), rec_sn, security, shares FROM changes),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY day, source, order_time, serial, rec_sn) AS entry_no FROM entries)
SELECT account, entry_no, day, source, rec_sn, security, shares,
       CAST(sum(CASE source WHEN 'settlement' THEN shares ELSE 0 END) OVER (PARTITION BY account, security ORDER BY entry_no) AS BIGINT) AS balance
FROM numbered
"""

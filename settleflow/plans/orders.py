"""Order ledger jobs: keyed loads, appends, upserts, joins, shards and profiles.

Each job has a DataFrame-level function and a ``(spark, source_dir)`` form
that reads ``stk_order`` / ``stk_old_order`` from ``source_dir`` and writes
its keyed tables under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators import keyed
from settleflow.operators.running import running
from settleflow.operators.sharding import overloaded_values, shard_profile, with_shard
from settleflow.plans.common import default_buckets, output_root, read_table, source_state, table_name
from settleflow.sinks.clustered import clustered_once
from settleflow.sinks.keyed_table import KeyedTable

# Columns the order jobs return, in order.
ORDER_COLUMNS = [
    "subsys_sn",
    "trd_date",
    "order_sn",
    "rec_sn",
    "update_time",
    "cust_code",
    "cust_name",
    "stk_code",
    "trd_id",
    "order_status",
    "order_qty",
    "matched_qty",
    "matched_amt",
]

HOT_SECURITY = "X00001"


def order_table(spark: SparkSession, job: str, source_dir: str, which: str, buckets: int | None = None) -> KeyedTable:
    """The keyed order table ``which`` that ``job`` keeps for ``source_dir``."""
    return KeyedTable(
        name=table_name(job, source_dir, which),
        root=os.path.join(output_root(spark, job, source_dir), which),
        key=keyed.ORDER_KEY,
        placement=keyed.ORDER_PLACEMENT,
        buckets=buckets or default_buckets(spark),
    )


def keyed_orders(spark: SparkSession, source_dir: str, which: str = "stk_order") -> DataFrame:
    """The keyed form of an order feed, computed (not stored)."""
    return keyed.keyed_form(read_table(spark, source_dir, which))


def load_keyed_orders(spark: SparkSession, job: str, source_dir: str, which: str) -> DataFrame:
    """Store the keyed form of ``which`` as a keyed table placed by order_sn."""
    table = order_table(spark, job, source_dir, which)
    return keyed.load(read_table(spark, source_dir, which), table)


def stored_table(spark: SparkSession, source_dir: str, which: str) -> KeyedTable:
    """The stored keyed table of the feed ``which``, loaded only if the feed's files have changed."""
    table = order_table(spark, "orders", source_dir, which)
    source = source_state(spark, source_dir, which, table.buckets)
    if table.source(spark) != source:
        keyed.load(read_table(spark, source_dir, which), table, source=source)
    return table


def stored_orders(spark: SparkSession, source_dir: str, which: str) -> DataFrame:
    """The rows of :func:`stored_table`."""
    return stored_table(spark, source_dir, which).open(spark)


# -- keyed loads ---------------------------------------------------------------


def order_keyed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order feed into a primary-keyed table, one row per order key."""
    return load_keyed_orders(spark, "order_keyed_load", source_dir, "stk_order").select(*ORDER_COLUMNS)


def order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply today's orders to the archive: each key ends with today's newest version."""
    table = order_table(spark, "order_upsert", source_dir, "orders")
    table.start_from(spark, stored_table(spark, source_dir, "stk_old_order"))
    return keyed.upsert(read_table(spark, source_dir, "stk_order"), table).select(*ORDER_COLUMNS)


def keyed_table_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append today's orders to the archive without touching keys it holds."""
    table = order_table(spark, "keyed_table_append", source_dir, "orders")
    table.start_from(spark, stored_table(spark, source_dir, "stk_old_order"))
    return keyed.append_new_keys(read_table(spark, source_dir, "stk_order"), table).select(*ORDER_COLUMNS)


def keyed_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open the stored keyed order table by name and query it through a SQL view."""
    stored = stored_orders(spark, source_dir, "stk_order")
    view = table_name("keyed_table_scan", source_dir, "view")
    stored.createOrReplaceTempView(view)
    return spark.sql(f"SELECT {', '.join(ORDER_COLUMNS)} FROM {view}")


def keyed_sql(spark: SparkSession, source_dir: str, security: str = HOT_SECURITY, min_matched: int = 0) -> DataFrame:
    """Matched orders of one security above a quantity, by SQL with positional arguments."""
    stored = stored_orders(spark, source_dir, "stk_order")
    view = table_name("keyed_sql", source_dir, "view")
    stored.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT subsys_sn, trd_date, order_sn, cust_code, matched_qty, matched_amt FROM {view}"
        " WHERE stk_code = ? AND matched_qty > ?",
        args=[security, min_matched],
    )


# -- joins ---------------------------------------------------------------------


def _both_stored(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return stored_orders(spark, source_dir, "stk_order"), stored_orders(spark, source_dir, "stk_old_order")


def colocated_join(current: DataFrame, archive: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of two tables bucketed alike on ``on``; the left side's order columns.

    Both sides are read bucket by bucket, so neither is shuffled.  A left row
    appears once per matching right row.
    """
    right = archive.select(*on).hint("merge")  # a broadcast would move the archive
    return current.join(right, on, "inner").select(*ORDER_COLUMNS)


def order_colocated_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join current and archived keyed orders on the placement column order_sn."""
    current, archive = _both_stored(spark, source_dir)
    return colocated_join(current, archive, [keyed.ORDER_PLACEMENT])


def join_colocated_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join current and archived keyed orders on the whole order key."""
    current, archive = _both_stored(spark, source_dir)
    return colocated_join(current, archive, list(keyed.ORDER_KEY))


def join_non_colocated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order records whose key is in the stored keyed archive.

    The archive is unique on the key, so the inner join is a semi-join: each
    raw row appears at most once and repeated raw rows stay repeated.
    """
    archive = stored_orders(spark, source_dir, "stk_old_order")
    raw = read_table(spark, source_dir, "stk_order")
    return raw.join(archive.select(*keyed.ORDER_KEY), list(keyed.ORDER_KEY), "left_semi").select(*ORDER_COLUMNS)


def join_query_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's buy orders that match an archived fully matched order, by key."""
    current, archive = _both_stored(spark, source_dir)
    buys, matched = (table_name("join_query_results", source_dir, v) for v in ("buys", "matched"))
    spark.sql(f"SELECT * FROM {{t}} WHERE trd_id = '0B'", t=current).createOrReplaceTempView(buys)
    spark.sql(f"SELECT * FROM {{t}} WHERE order_status = '8'", t=archive).createOrReplaceTempView(matched)
    cols = ", ".join(f"b.{c}" for c in ORDER_COLUMNS)
    return spark.sql(
        f"SELECT {cols} FROM {buys} b LEFT SEMI JOIN {matched} m"
        " ON b.subsys_sn = m.subsys_sn AND b.trd_date = m.trd_date AND b.order_sn = m.order_sn"
    )


def self_join_on(df: DataFrame, column: str) -> DataFrame:
    """Every row of ``df`` once per row of ``df`` with the same ``column`` value.

    Equal to ``df a JOIN df b ON a.column = b.column`` keeping a's columns,
    but it joins each row to one pre-aggregated count per value and then
    repeats it in place.  A hot value never meets itself in one task, so the
    work per task stays bounded by its input, not by the square of a group.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_matches"))
    joined = df.join(counts, column, "inner")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_matches").cast("int")))).drop(
        "_matches", "_copy"
    )


def join_self_non_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-join of the keyed order table on the basket number order_bsn."""
    stored = stored_orders(spark, source_dir, "stk_order")
    cols = ORDER_COLUMNS[:3] + ["order_bsn"] + ORDER_COLUMNS[3:]
    return self_join_on(stored.select(*cols), "order_bsn").select(*cols)


def cogroup_accounts(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per securities account, its order numbers and its settlement serials side by side.

    ``order_sns`` keeps repeats and ascends; ``sett_rec_sns`` is distinct and
    ascends as text.  A side without rows gives an empty list.  Both sides are
    aggregated per account first (partially, before the shuffle), so the full
    outer join meets one row per account from each side.
    """
    left = orders.groupBy(F.col("trdacct").alias("account")).agg(
        F.array_sort(F.collect_list("order_sn")).alias("order_sns")
    )
    right = settlements.groupBy(F.col("zqzh").alias("account")).agg(
        F.array_sort(F.collect_set("rec_sn")).alias("sett_rec_sns")
    )
    return left.join(right, "account", "full_outer").select(
        "account",
        F.coalesce("order_sns", F.array().cast("array<bigint>")).alias("order_sns"),
        F.coalesce("sett_rec_sns", F.array().cast("array<string>")).alias("sett_rec_sns"),
    )


def cogroup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every securities account, its keyed orders and settlement records side by side."""
    return cogroup_accounts(keyed_orders(spark, source_dir), read_table(spark, source_dir, "sett_record"))


def account_lines(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """The orders and settlement records of each account as numbered lines.

    Returns account, side (``order`` or ``settlement``), position, order_sn and
    sett_rec_sn; the serial of the other side is NULL.  Lines of a side follow their
    serials and are numbered from 1.  An account of any size is spread over tasks.
    """
    left = orders.select(F.col("trdacct").alias("account"), F.lit("order").alias("side"), "order_sn", F.lit(None).cast("string").alias("sett_rec_sn"))
    right = settlements.select("zqzh", F.lit("settlement"), F.lit(None).cast("long"), "rec_sn").distinct()
    lines = running(left.unionAll(right), ["account", "side"], ["order_sn", "sett_rec_sn"])
    return lines.select("account", "side", "position", "order_sn", "sett_rec_sn")


def account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every securities account's keyed orders and settlement records, one numbered line each."""
    return account_lines(keyed_orders(spark, source_dir), read_table(spark, source_dir, "sett_record"))


# -- filters, limits, derived columns -----------------------------------------


def limit_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` orders of the keyed order table in key order."""
    stored = stored_orders(spark, source_dir, "stk_order")
    return stored.select(*ORDER_COLUMNS).orderBy(*keyed.ORDER_KEY).limit(n)


def derive_and_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed orders whose quantity has a square root below 100."""
    rows = keyed_orders(spark, source_dir).withColumn("root", F.sqrt(F.col("order_qty").cast("double")))
    return rows.where(F.col("root") < 100).select("subsys_sn", "trd_date", "order_sn", "order_qty", "root")


def clustered_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of the order feed, stored along quantity, date and amount once for each state of the feed."""
    files = default_buckets(spark)
    source = source_state(spark, source_dir, "stk_order", files)
    root = os.path.join(output_root(spark, "orders", source_dir), "clustered")
    return clustered_once(read_table(spark, source_dir, "stk_order"), ["order_qty", "trd_date", "order_amt"], root, source, files)


def order_range_search(
    spark: SparkSession, source_dir: str, quantity=(1000, 5000), days=(20180801, 20180831), cents=(1_000_000, 10_000_000)
) -> DataFrame:
    """Order records within ranges of quantity, trade date and amount, both ends included.

    For repeated searches: the first one after a change of the feed stores the
    clustered copy, and each reads only the files that its ranges touch.
    """
    rows = clustered_feed(spark, source_dir)
    for column, (low, high) in (("order_qty", quantity), ("trd_date", days), ("order_amt", cents)):
        rows = rows.where(F.col(column).between(low, high))
    return rows.select(*ORDER_COLUMNS)


def filter_range(spark: SparkSession, source_dir: str, low: int = 9, high: int = 100) -> DataFrame:
    """Odd-lot order records: quantity strictly between ``low`` and ``high``."""
    raw = read_table(spark, source_dir, "stk_order")
    return raw.where((F.col("order_qty") > low) & (F.col("order_qty") < high)).select(*ORDER_COLUMNS)


def row_count(spark: SparkSession, source_dir: str, security: str = HOT_SECURITY) -> DataFrame:
    """Rows of the order feed, in total and for one security."""
    raw = read_table(spark, source_dir, "stk_order")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stk_code") == security).alias("n_hot"),
    )


# -- shards ----------------------------------------------------------------------


def sql_per_partition(spark: SparkSession, source_dir: str, shards: int = 36) -> DataFrame:
    """Per order shard and security, the shard-local order count and matched quantity.

    Results are not merged across shards: a security appears once per shard
    that holds it.
    """
    rows = with_shard(keyed_orders(spark, source_dir), F.col("order_sn"), shards)
    return rows.groupBy("shard", "stk_code").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("matched_qty").alias("matched_qty")
    )


def partition_profile(spark: SparkSession, source_dir: str, shards: int = 36) -> DataFrame:
    """How the keyed order table spreads over ``shards`` shards of order_sn, empty ones included."""
    return shard_profile(keyed_orders(spark, source_dir), F.col("order_sn"), shards)


def placement_skew(spark: SparkSession, source_dir: str, shards: int = 36) -> DataFrame:
    """Values of every column of the order feed that would overload one of ``shards`` shards."""
    return overloaded_values(read_table(spark, source_dir, "stk_order"), shards)


# -- result SQL ----------------------------------------------------------------
# Each statement states what a job returns, over views named after the source
# tables (stk_order, stk_old_order, sett_record).  Tests run them in DuckDB.


def _keyed_sql(table: str) -> str:
    return (
        f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY subsys_sn, trd_date, order_sn"
        " ORDER BY update_time DESC NULLS LAST, rec_sn DESC) = 1"
    )


_COLS = ", ".join(ORDER_COLUMNS)
_A_COLS = ", ".join(f"a.{c}" for c in ORDER_COLUMNS)
_SAME_KEY = "a.subsys_sn = b.subsys_sn AND a.trd_date = b.trd_date AND a.order_sn = b.order_sn"
_WITH = f"WITH k AS ({_keyed_sql('stk_order')}), ko AS ({_keyed_sql('stk_old_order')}) "

KEYED_ORDERS_SQL = f"{_WITH}SELECT {_COLS} FROM k"

UPSERT_SQL = (
    f"{_WITH}SELECT {_A_COLS} FROM ko a WHERE NOT EXISTS (SELECT 1 FROM k b WHERE {_SAME_KEY})"
    f" UNION ALL SELECT {_COLS} FROM k"
)

APPEND_NEW_KEYS_SQL = (
    f"{_WITH}SELECT {_COLS} FROM ko"
    f" UNION ALL SELECT {_A_COLS} FROM k a WHERE NOT EXISTS (SELECT 1 FROM ko b WHERE {_SAME_KEY})"
)

KEYED_SQL_SQL = (
    f"{_WITH}SELECT subsys_sn, trd_date, order_sn, cust_code, matched_qty, matched_amt FROM k"
    " WHERE stk_code = 'X00001' AND matched_qty > 0"
)

PLACEMENT_JOIN_SQL = f"{_WITH}SELECT {_A_COLS} FROM k a JOIN ko b ON a.order_sn = b.order_sn"

KEY_JOIN_SQL = f"{_WITH}SELECT {_A_COLS} FROM k a JOIN ko b ON {_SAME_KEY}"

RAW_KEY_JOIN_SQL = f"{_WITH}SELECT {_A_COLS} FROM stk_order a JOIN ko b ON {_SAME_KEY}"

QUERY_RESULTS_JOIN_SQL = (
    f"{_WITH}SELECT {_A_COLS} FROM (SELECT * FROM k WHERE trd_id = '0B') a"
    f" JOIN (SELECT * FROM ko WHERE order_status = '8') b ON {_SAME_KEY}"
)

BASKET_SELF_JOIN_SQL = (
    f"{_WITH}SELECT a.subsys_sn, a.trd_date, a.order_sn, a.order_bsn, a.rec_sn, a.update_time, a.cust_code,"
    " a.cust_name, a.stk_code, a.trd_id, a.order_status, a.order_qty, a.matched_qty, a.matched_amt"
    " FROM k a JOIN k b ON a.order_bsn = b.order_bsn"
)

COGROUP_SQL = (
    f"{_WITH}, l AS (SELECT trdacct AS account, list_sort(list(order_sn)) AS order_sns FROM k GROUP BY 1),"
    " r AS (SELECT zqzh AS account, list_sort(list(DISTINCT rec_sn)) AS sett_rec_sns FROM sett_record GROUP BY 1)"
    " SELECT coalesce(l.account, r.account) AS account,"
    " coalesce(l.order_sns, CAST([] AS BIGINT[])) AS order_sns,"
    " coalesce(r.sett_rec_sns, CAST([] AS VARCHAR[])) AS sett_rec_sns"
    " FROM l FULL OUTER JOIN r ON l.account = r.account"
)

ACCOUNT_LINES_SQL = (
    f"{_WITH} SELECT trdacct AS account, 'order' AS side, row_number() OVER (PARTITION BY trdacct ORDER BY order_sn) AS position,"
    " order_sn, NULL AS sett_rec_sn FROM k"
    " UNION ALL SELECT zqzh, 'settlement', row_number() OVER (PARTITION BY zqzh ORDER BY rec_sn), NULL, rec_sn"
    " FROM (SELECT DISTINCT zqzh, rec_sn FROM sett_record)"
)

FIRST_ROWS_SQL = f"{_WITH}SELECT {_COLS} FROM k ORDER BY subsys_sn, trd_date, order_sn LIMIT 20"

SQUARE_ROOT_SQL = (
    f"{_WITH}SELECT subsys_sn, trd_date, order_sn, order_qty, sqrt(order_qty) AS root FROM k"
    " WHERE sqrt(order_qty) < 100"
)

ODD_LOTS_SQL = f"SELECT {_COLS} FROM stk_order WHERE order_qty > 9 AND order_qty < 100"

RANGE_SEARCH_SQL = (
    f"SELECT {_COLS} FROM stk_order WHERE order_qty BETWEEN 1000 AND 5000"
    " AND trd_date BETWEEN 20180801 AND 20180831 AND order_amt BETWEEN 1000000 AND 10000000"
)

ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(*) FILTER (WHERE stk_code = 'X00001') AS n_hot FROM stk_order"

SHARD_LOCAL_TOTALS_SQL = (
    f"{_WITH}SELECT CAST(((order_sn % 36) + 36) % 36 AS INTEGER) AS shard, stk_code,"
    " count(*) AS n_orders, sum(matched_qty) AS matched_qty FROM k GROUP BY 1, 2"
)

SHARD_PROFILE_SQL = (
    f"{_WITH}, c AS (SELECT ((order_sn % 36) + 36) % 36 AS s, count(*) AS n FROM k GROUP BY 1)"
    " SELECT CAST(r.i AS INTEGER) AS shard, coalesce(c.n, 0) AS rows, 36 AS n_shards,"
    " (SELECT count(*) FROM k) AS total_rows FROM range(36) r(i) LEFT JOIN c ON c.s = r.i"
)

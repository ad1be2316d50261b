"""Synthetic orders, settlement records and persons, generated on the executors.

Rows are pure functions of their sequence number, a seed and a given
timestamp, so the same parameters give the same rows on any cluster.  Values
meant to look random come from ``xxhash64`` of (seed, column
name, number).  Column names and types follow the table whose schema is
passed in; its rows are never read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order columns filled with "<column name>_<i>".
ORDER_NUMBERED_TEXT = [
    "order_id",
    "raw_order_id",
    "cust_code",
    "cust_name",
    "cuacct_code",
    "stkpbu",
    "firmid",
    "trdacct",
    "trdacct_exid",
    "stk_biz_ex",
    "stk_code",
    "stk_name",
    "op_user",
    "op_name",
    "op_site",
    "vote_id",
    "rptpbu",
]

# Order columns holding one fixed code.
ORDER_CODES = {
    "order_type": "0",
    "order_status": "0",
    "subsys_sn": "subsys_sn",
    "cust_type": "1",
    "cust_cls": "2",
    "cuacct_attr": "3",
    "cuacct_cls": "4",
    "cuacct_lvl": "5",
    "cuacct_grp": "6",
    "cuacct_dmf": "7",
    "market": "m",
    "board": "S",
    "trdacct_type": "T",
    "trdacct_excls": "e",
    "trd_id": "1",
    "stk_cls": "c",
    "currency": "c",
    "channel": "c",
    "order_detail_flag": "c",
    "is_withdraw": "1",
    "is_withdrawn": "i",
    "op_role": "o",
}

# Order columns drawn from [0, i).
ORDER_BELOW_I = ["subsys", "int_org", "bond_int"]

# Settlement fields that hold their own column name in upper case.
SETT_OWN_NAMES = ["biz_code_ex", "qsbh", "zqzh", "xwh", "gpnf", "bdsl", "bdrq", "sl", "bh"]

# Settlement fields with one fixed value.
SETT_CONSTANTS = {
    "sett_date": "20180905",
    "sett_bat_no": "1",
    "proc_sign": "1",
    "scdm": "2",
    "zqlb": "3",
    "ltlx": "4",
    "qylb": "5",
    "bdlx": "BDLX-张三",
    "byzd": "BYZQ",
}


def _draw(seed: int, name: str, i: Column) -> Column:
    """A repeatable 64-bit value for row ``i`` of column ``name``."""
    return F.xxhash64(F.lit(seed), F.lit(name), i)


def stock_orders(
    spark: SparkSession,
    schema: T.StructType,
    n: int,
    at: datetime.datetime = datetime.datetime(2018, 1, 1),
    *,
    seed: int = 0,
    slices: int | None = None,
) -> DataFrame:
    """``n`` orders numbered from 1, one column per field of ``schema``."""
    i = F.col("id")
    values: dict[str, Column] = {
        "trd_date": F.lit(20180101),
        "rec_sn": i,
        "order_sn": i,
        "order_bsn": i * 3,
        "order_time": F.lit(at).cast("timestamp_ntz"),
        "update_time": F.lit(at).cast("timestamp_ntz"),
        "order_price": F.lit(0),
        "meeting_code": F.concat(F.lit("metting_code_"), i.cast("string")),
    }
    values.update({c: F.concat(F.lit(f"{c}_"), i.cast("string")) for c in ORDER_NUMBERED_TEXT})
    values.update({c: F.lit(v) for c, v in ORDER_CODES.items()})
    values.update({c: F.pmod(_draw(seed, c, i), i) for c in ORDER_BELOW_I})
    columns = []
    for field in schema.fields:
        value = values.get(field.name)
        if value is None:
            value = _draw(seed, field.name, i)
            if isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
                value = F.pmod(value, F.lit(2**31 - 1))
        columns.append(value.cast(field.dataType).alias(field.name))
    return spark.range(1, n + 1, 1, slices).select(*columns)


def settlement_records(
    spark: SparkSession, schema: T.StructType, batches: int, batch_size: int, *, slices: int | None = None
) -> DataFrame:
    """``batches * batch_size`` settlement records; batch ``b`` has file number ``480 + b``."""
    i = F.col("id")
    values: dict[str, Column] = {
        "sett_file_no": (F.lit(480) + F.floor(i / batch_size)).cast("string"),
        "rec_sn": i.cast("string"),
        "zqdm": F.concat(F.lit("ZQDM"), i.cast("string")),
    }
    values.update({c: F.lit(c.upper()) for c in SETT_OWN_NAMES})
    values.update({c: F.lit(v) for c, v in SETT_CONSTANTS.items()})
    return spark.range(0, batches * batch_size, 1, slices).select(
        *[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def persons(spark: SparkSession, schema: T.StructType, n: int, *, slices: int | None = None) -> DataFrame:
    """``n`` persons: name ``<i>name``, id ``<i>``, address ``<i>addr``."""
    i = F.col("id").cast("string")
    values = {"name": F.concat(i, F.lit("name")), "id": i, "address": F.concat(i, F.lit("addr"))}
    return spark.range(1, n + 1, 1, slices).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

"""Settlement record jobs: typed view, delimited lines, GBK export and reload.

Settlement records arrive as 21 text fields.  The export writes them as GBK
tab-separated lines, one folder per settlement date and file number, the way
downstream clearing systems take them; the reload reads such files back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.text import delimited_line, parse_integer
from settleflow.plans.common import output_root, read_table
from settleflow.sinks.text import TextExport, parse_lines, read_lines, write_lines

SETT_COLUMNS = [
    "sett_date",
    "sett_bat_no",
    "sett_file_no",
    "biz_code_ex",
    "proc_sign",
    "rec_sn",
    "scdm",
    "qsbh",
    "zqzh",
    "xwh",
    "zqdm",
    "zqlb",
    "ltlx",
    "qylb",
    "gpnf",
    "bdsl",
    "bdlx",
    "bdrq",
    "sl",
    "bh",
    "byzd",
]

# Integer columns of the typed view and their types; the rest stay text.
SETT_INTEGER_COLUMNS = {
    "sett_date": "int",
    "sett_bat_no": "int",
    "sett_file_no": "int",
    "gpnf": "int",
    "bdrq": "int",
    "rec_sn": "bigint",
    "bdsl": "bigint",
    "sl": "bigint",
}

EXPORT_FOLDERS = ["sett_date", "sett_file_no"]

# Result SQL over a view named sett_record.
FORMAT_DELIMITED_SQL = (
    "SELECT concat_ws(chr(9), "
    + ", ".join(f"coalesce({c}, '')" for c in SETT_COLUMNS)
    + ") AS line FROM sett_record"
)

SETTLEMENT_TYPED_SQL = (
    "SELECT "
    + ", ".join(
        (
            f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS "
            f"{'INTEGER' if t == 'int' else 'BIGINT'}) END AS {c}"
        )
        if c in SETT_INTEGER_COLUMNS
        else c
        for c, t in ((c, SETT_INTEGER_COLUMNS.get(c)) for c in SETT_COLUMNS)
    )
    + " FROM sett_record"
)

SETTLEMENT_EXPORT_SQL = (
    "SELECT sett_date, sett_file_no, concat_ws(chr(9), "
    + ", ".join(f"coalesce({c}, '')" for c in SETT_COLUMNS)
    + ") AS line FROM sett_record"
)

SETTLEMENT_RELOAD_SQL = "SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in SETT_COLUMNS) + " FROM sett_record"

PERSON_LINES_SQL = "SELECT concat_ws(chr(9), coalesce(id, ''), coalesce(name, ''), coalesce(address, '')) AS line FROM person"


def settlement_lines(records: DataFrame) -> DataFrame:
    """One tab-delimited line per record, NULL as an empty field."""
    return records.select(delimited_line(SETT_COLUMNS).alias("line"))


def typed_settlements(records: DataFrame) -> DataFrame:
    """Settlement records with integer dates and numbers; other fields unchanged."""
    return records.select(
        *[
            parse_integer(F.col(c), SETT_INTEGER_COLUMNS[c]).alias(c) if c in SETT_INTEGER_COLUMNS else F.col(c)
            for c in SETT_COLUMNS
        ]
    )


def export_settlements(records: DataFrame, path: str, charset: str = "GBK") -> TextExport:
    """Write records as tab-separated lines under ``sett_date=…/sett_file_no=…`` folders.

    Every line keeps all 21 fields: it is built before the folder columns are
    taken out.  Records with characters outside the charset are returned, not
    written.
    """
    export = write_lines(
        records.select(*SETT_COLUMNS),
        delimited_line(SETT_COLUMNS),
        os.path.join(path, "lines"),
        partition_by=EXPORT_FOLDERS,
        charset=charset,
        rejected_path=os.path.join(path, "rejected"),
    )
    return export


def exported_lines(spark: SparkSession, path: str, charset: str = "GBK") -> DataFrame:
    """Lines of an export, with the folder they are in."""
    lines = read_lines(spark, os.path.join(path, "lines"), partition_columns=EXPORT_FOLDERS, charset=charset)
    return lines.select(*EXPORT_FOLDERS, "line")


def reload_settlements(spark: SparkSession, path: str, charset: str = "GBK"):
    """Records read back from an export: 21 string fields, empty fields as ''."""
    return parse_lines(read_lines(spark, os.path.join(path, "lines"), charset=charset), SETT_COLUMNS)


def _fresh(spark: SparkSession, job: str, source_dir: str) -> str:
    return os.path.join(output_root(spark, job, source_dir), f"run-{uuid.uuid4().hex}")


# -- jobs ----------------------------------------------------------------------


def format_delimited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every settlement record as one tab-delimited line."""
    return settlement_lines(read_table(spark, source_dir, "sett_record"))


def settlement_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement records with typed integer columns."""
    return typed_settlements(read_table(spark, source_dir, "sett_record"))


def settlement_export_gbk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export settlement records as GBK text per date and file number; the lines as written."""
    path = _fresh(spark, "settlement_export_gbk", source_dir)
    export_settlements(read_table(spark, source_dir, "sett_record"), path)
    return exported_lines(spark, path)


def settlement_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export settlement records, then read the GBK files back into 21-field records."""
    path = _fresh(spark, "settlement_reload", source_dir)
    export_settlements(read_table(spark, source_dir, "sett_record"), path)
    parsed = reload_settlements(spark, path)
    parsed.rejected.write.parquet(os.path.join(path, "unsplittable"))
    return parsed.rows


def text_write_encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the person master as GBK tab-separated lines; the lines as written."""
    path = _fresh(spark, "text_write_encoded", source_dir)
    person = read_table(spark, source_dir, "person")
    write_lines(
        person,
        delimited_line(["id", "name", "address"]),
        os.path.join(path, "lines"),
        rejected_path=os.path.join(path, "rejected"),
    )
    return read_lines(spark, os.path.join(path, "lines"))

"""The DBF writer refuses values that its fields cannot hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from settleflow.sinks.dbf_writer import DbfColumn, write_dbf
from settleflow.sources import dbf


def columns(text, number):
    return [DbfColumn("NAME", "C", 3, 0, F.lit(text)), DbfColumn("N", "N", 5, 0, F.lit(number))]


@pytest.mark.parametrize("text, number", [("abcdef", 1), ("abc", 12345678), ("a\U0001f600", 1)])
def test_values_that_do_not_fit_fail(spark, tmp_path, text, number):
    with pytest.raises(Exception, match="a value of N"):
        write_dbf(spark.range(1), columns(text, number), str(tmp_path), files=1, order_by=["id"]).collect()


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_any_form_of_a_path(spark, tmp_path, prefix):
    path = f"{prefix}{tmp_path}"
    write_dbf(spark.range(3), columns("abc", 12345), path, files=1, order_by=["id"]).collect()
    rows = dbf.scan(dbf.landed_files(spark, path)).rows.select("name", "n").collect()
    assert [tuple(r) for r in rows] == [("abc", 12345)] * 3

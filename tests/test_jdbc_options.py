"""The JDBC helpers refuse bad arguments before touching a database."""

import pytest

from settleflow.sources import jdbc


def test_reversed_bounds_fail(spark):
    with pytest.raises(ValueError):
        jdbc.read_ranges(spark, "jdbc:none:", "t", "c", 10, 1, 4)

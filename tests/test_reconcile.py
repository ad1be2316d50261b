"""Settlement against orders reconciliation, against its result SQL."""

import os

import pytest

from settleflow.plans import reconcile
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconcile_matches_result_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = reconcile.settlement_order_reconcile(spark, source)
    assert_same_rows(got, reconcile.RECONCILE_SQL, source, ["sett_record", "stk_order"])


def test_reconcile_small_case(spark):
    # Made-up records: one account buys 300 and settles +300; another sells 100 and settles nothing.
    sett = spark.createDataFrame(
        [("1", "A1", "X1    ", " 300"), ("1", "A1", "X1    ", " 300")],
        "rec_sn string, zqzh string, zqdm string, bdsl string",
    )
    orders = spark.createDataFrame(
        [("S", 1, 1, 1, None, "A1", "X1", "0B", 300), ("S", 1, 2, 2, None, "A2", "X1", "0S", 100)],
        "subsys_sn string, trd_date int, order_sn bigint, rec_sn bigint, update_time timestamp_ntz,"
        " trdacct string, stk_code string, trd_id string, matched_qty bigint",
    )
    rows = {(r.account, r.security): (r.settled_qty, r.traded_qty, r.balanced) for r in reconcile.reconcile(sett, orders).collect()}
    assert rows == {("A1", "X1"): (300, 300, True), ("A2", "X1"): (0, -100, False)}

"""What intermediate tables leave behind."""

from __future__ import annotations

import time

from settleflow.llm.storage import passing_tables, stored


def test_files_of_earlier_shuffles_go_at_the_end_of_a_block(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    with passing_tables(spark):
        pass
    time.sleep(2)
    before = disk.getAllFiles().size()
    with passing_tables(spark):
        for _ in range(6):
            stored(spark.range(1000).repartition(4, "id"), "spread")
        made = disk.getAllFiles().size() - before
    # Spark deletes them in a thread of its own.
    until = time.time() + 10
    while disk.getAllFiles().size() - before > made / 2 and time.time() < until:
        time.sleep(0.2)
    assert made > 0 and disk.getAllFiles().size() - before <= made / 2

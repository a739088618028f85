"""The folder of stored tables. The rows are made up for the test."""

from __future__ import annotations

import time
from pathlib import Path

from cargolake.sources.store import TableStore


def _shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in Path(folder).rglob("shuffle_*")}


def test_a_written_table_leaves_no_shuffle_files(spark, scratch):
    store, rows = TableStore(spark, scratch), spark.range(1000).selectExpr("id", "id % 3 AS part")
    before = _shuffle_files(spark)
    store.overwrite("t", rows.repartition(4, "id"))
    store.append("t", rows.repartition(4, "id"))
    store.replace_partitions("p", rows.repartition(4, "id"), "part")
    for _ in range(100):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert store.read("t").count() == 2000 and store.read("p").count() == 1000

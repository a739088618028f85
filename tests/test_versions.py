"""Choosing the newest version of every key. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cargolake.operators.versions import flag_newest, row_hashes

SCHEMA = "id string, v int, ingestion_time timestamp, file_modified timestamp, source_file string, line_no int, bucket int"


def _rows(spark):
    """Ids of 1 to 20 versions, NULL among them, each newest line three times."""
    at = dt.datetime(2024, 1, 1)
    rows = []
    for i, name in enumerate([None, "a", "b", "c"]):
        for n in range((1, 20, 2, 5)[i]):
            rows.append((name, n, at + dt.timedelta(days=n % 7), at, f"f{n % 3}", 100 * i + n))
        newest = max((r for r in rows if r[0] == name), key=lambda r: r[2:])
        rows += [newest, newest]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    return rows, df.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int"))


@pytest.mark.parametrize("heavy", [1_000_000, 6])
def test_one_newest_row_per_key_and_no_row_lost(spark, heavy):
    rows, df = _rows(spark)
    found = flag_newest(df, "id", "bucket", 4, heavy).select("id", "v", "ingestion_time", "file_modified", "source_file", "line_no", "is_current").collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(rows)
    newest = {name: max((r for r in rows if r[0] == name), key=lambda r: r[2:]) for name in (None, "a", "b", "c")}
    assert sorted(map(str, (tuple(r)[:-1] for r in found if r["is_current"]))) == sorted(map(str, newest.values()))


def test_rows_are_shuffled_once(spark):
    plan = flag_newest(_rows(spark)[1], "id", "bucket", 4)._jdf.queryExecution().sparkPlan().toString()
    prepared = flag_newest(_rows(spark)[1], "id", "bucket", 4)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert prepared.count("Exchange ") == 1


def test_every_task_gets_an_even_share_of_one_partition(spark):
    at = dt.datetime(2024, 1, 1)
    ids = spark.range(8000).select(F.format_string("S%d", "id").alias("id"), F.lit(1).alias("v"))
    rows = ids.select("*", *[F.lit(at).alias(c) for c in ("ingestion_time", "file_modified")], F.lit("f").alias("source_file"), F.lit(1).alias("line_no"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int"))
    tasks = flag_newest(rows, "id", "bucket", 4).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("bucket"), F.count("*")).collect()
    assert {r[1] for r in tasks} == {1}
    assert max(r[2] for r in tasks) < 1.3 * 8000 / len(tasks)


def test_row_hashes_tell_rows_apart_by_value_and_place(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None), ("a", None)], "x string, y string")
    found = [tuple(r) for r in rows.select(*row_hashes(["x", "y"])).collect()]
    assert found[0] == found[4]
    assert len({h for h, _ in found}) == len({h for _, h in found}) == 4

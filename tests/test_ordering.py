"""Range-sorted positions and ranks, against a brute-force computation in Python."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cargolake.operators.ordering import global_positions, previous_in_order, rank_in_groups


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One key holds about a third of all rows; NULL and empty keys are groups too.
        key = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else ("" if i % 89 == 0 else f"k{rnd.randint(0, 200)}"))
        rows.append((key, rnd.randint(0, 50), i))
    return rows


def test_global_positions_are_a_permutation_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = global_positions(df, [F.col("v").asc(), F.col("id").asc()], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    by_pos = [r["id"] for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2]))]


def test_rank_in_groups_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = rank_in_groups(
        df, ["k"], [F.col("v").desc(), F.col("id").asc()], row_number="rn", group_size="n",
        rank=("rk", ["v"]),
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = {}
    for k, members in groups.items():
        ordered = sorted(members, key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(ordered, start=1):
            higher = sum(1 for m in members if m[1] > r[1])
            expected[r[2]] = (i, len(members), higher + 1)
    assert {r["id"]: (r["rn"], r["n"], r["rk"]) for r in got} == expected


def test_previous_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = previous_in_order(df, ["k"], [F.col("id").asc()], ["v"]).collect()
    last = {}
    expected = {}
    for r in sorted(rows, key=lambda r: r[2]):
        expected[r[2]] = last.get(r[0], None)
        last[r[0]] = r[1]
    assert {r["id"]: r["prev_v"] for r in got} == expected

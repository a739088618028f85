"""How often reports shuffle shipment rows. The rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from cargolake.operators.analytics import robust_outliers
from cargolake.operators.bookings import consolidated_shipments, suspected_double_bookings
from cargolake.operators.cleanse import FACT_COLUMNS
from cargolake.operators.quality import lost_values
from tests.test_warehouse import RAW_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_consolidation_shuffles_daily_totals_once_more(spark):
    types = {"shipment_date": "timestamp", "freight_cost_usd": "double"}
    fact = spark.range(0).select(*[F.lit(None).cast(types.get(c, "string")).alias(c) for c in FACT_COLUMNS])
    rows = fact.rdd  # keeps the empty relation from being folded away
    plan = _plan(consolidated_shipments(spark.createDataFrame(rows, fact.schema)))
    assert plan.count("Exchange ") == 2 and "Join" not in plan


def test_lost_values_are_found_without_a_row_per_cell(spark):
    raw = spark.createDataFrame([("s", *[None] * (len(spark.createDataFrame([], RAW_SCHEMA).columns) - 1))], RAW_SCHEMA)
    assert "stack(" not in _plan(lost_values(raw, "shipment_rows"))


def test_outliers_do_not_shuffle_rows_to_their_medians(spark):
    rows = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 5, 90)], "g string, v double")
    found = robust_outliers(rows, ["g"], "v", "median")
    assert "SortMergeJoin" not in _plan(found) and "BroadcastHashJoin" in _plan(found)
    assert [(r["v"], r["median"]) for r in found.collect()] == [(90.0, 3.5)]


def test_only_repeated_bookings_are_shuffled_whole(spark):
    rows = [(f"S{i}", "c", "p", "r", None, "b", "2024-01-01", float(max(i, 2))) for i in range(1, 6)]
    columns = "shipment_id string, customer_id string, product_id string, carrier_id string, origin_port string, destination_port string, shipment_date string, freight_cost_usd double"
    fact = spark.createDataFrame(rows, columns).withColumn("shipment_date", F.to_timestamp("shipment_date"))
    found = suspected_double_bookings(fact)
    # Both sides of the comparison pass over shipments that no other resembles.
    assert _plan(found).count("LeftSemi") == 2
    assert sorted(tuple(r)[:3] for r in found.collect()) == [("S1", "S1", 2), ("S2", "S1", 2)]

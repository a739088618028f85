"""Exact figures at their limits, and published tables that follow the raw files. All rows are made up or moved."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargolake.functions.money import money_avg, money_sum
from cargolake.operators import analytics
from cargolake.plans import reports
from cargolake.sources.raw import CARRIER_ROWS, CUSTOMER_ROWS, PRODUCT_ROWS, SHIPMENT_ROWS


def _costs(spark, *rows):
    return spark.createDataFrame(rows, "customer_country string, freight_cost_usd double")


def test_share_is_rounded_once(spark):
    base = _costs(spark, ("A", 12.3449996), ("B", 87.6550004)).withColumn(
        "freight_cost_usd", F.col("freight_cost_usd") * 10_000
    )
    shares = {r["customer_country"]: r["share_pct"] for r in analytics.country_revenue_share(base).collect()}
    assert shares == {"A": 12.34, "B": 87.66}


def test_growth_may_be_negative_and_is_null_after_nothing(spark):
    rows = [("2024-01-05", 200.0), ("2024-02-05", 199.99), ("2024-03-05", 0.0), ("2024-04-05", 5.0)]
    base = spark.createDataFrame(rows, "d string, freight_cost_usd double").withColumn(
        "shipment_date", F.to_timestamp("d")
    )
    growth = [r["growth_pct"] for r in analytics.monthly_revenue_growth(base).orderBy("month").collect()]
    assert growth == [None, -0.01, -100.0, None]


def test_histogram_buckets_next_to_powers_of_ten(spark):
    costs = [0.0, 999.9999999999999, 1000.0, 9999.99, 0.01, 1e15]
    fact = _costs(spark, *[("A", c) for c in costs])
    found = {r["bucket_low"]: r["shipments"] for r in analytics.freight_cost_histogram(fact).collect()}
    assert found == {0.0: 1, 100.0: 1, 1000.0: 2, 0.01: 1, 1e15: 1}


def test_a_cost_beyond_every_decimal_stops_no_total(spark):
    fact = _costs(spark, ("A", 1e33), ("A", 1.0), ("B", 1.005), ("B", 2.0))
    totals = fact.groupBy("customer_country").agg(
        money_sum("freight_cost_usd").alias("total"), money_avg("freight_cost_usd").alias("mean")
    )
    found = {r["customer_country"]: (r["total"], r["mean"]) for r in totals.collect()}
    assert found["A"] == (pytest.approx(1e33), pytest.approx(5e32))
    assert found["B"] == (3.01, 1.5)
    assert analytics.country_revenue_share(fact).count() == 2


def test_reports_follow_landed_and_replaced_files(spark, data_root, scratch):
    for name in (CUSTOMER_ROWS, PRODUCT_ROWS, CARRIER_ROWS):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{data_root}/sf0.001/{SHIPMENT_ROWS}.parquet")
    late = F.xxhash64("source_file") % 2 == 0
    raw = f"{scratch}/{SHIPMENT_ROWS}.parquet"

    def shipments():
        return reports.kpi_overview(spark, scratch).first()["total_shipments"]

    def ids(df):
        return df.select(F.upper(F.trim("shipment_id")).alias("i")).filter("i <> ''").distinct().count()

    rows.filter(~late).write.parquet(raw)
    first = shipments()
    rows.filter(late).write.mode("append").parquet(raw)
    both = shipments()
    assert first < both and both >= ids(rows)
    rows.filter(~late).write.mode("overwrite").parquet(raw)
    assert shipments() == first

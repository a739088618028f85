"""Column functions: dates, amounts, codes, names and exact money."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from cargolake.functions.amounts import parse_amount, positive_or_zero
from cargolake.functions.dates import date_layout, parse_date
from cargolake.functions.money import money_avg, money_sum
from cargolake.functions.text import normalize_code, normalize_name, restrict_domain

D = dt.datetime


@pytest.mark.parametrize(
    "text, expected, layout",
    [
        ("2024-03-04", D(2024, 3, 4), "yyyy-MM-dd"),
        ("  2024-03-04 ", D(2024, 3, 4), "yyyy-MM-dd"),
        ("04/03/2024", D(2024, 3, 4), "dd/MM/yyyy"),
        ("4-Mar-2024", D(2024, 3, 4), "d-MMM-yyyy"),
        ("14-Jul-2024", D(2024, 7, 14), "d-MMM-yyyy"),
        ("03-04-2024", D(2024, 3, 4), "MM-dd-yyyy"),  # month first wins
        ("13-04-2024", D(2024, 4, 13), "dd-MM-yyyy"),
        ("2024/04/13", D(2024, 4, 13), "yyyy/MM/dd"),
        ("20240413", D(2024, 4, 13), "yyyyMMdd"),
        ("2024-3-4", None, None),
        ("4/3/2024", None, None),
        ("2024-02-30", None, None),
        ("2024-03-04 10:00", None, None),
        ("24-03-04", None, None),
        ("n/a", None, None),
        ("", None, None),
        ("\t2024-03-04", None, None),
        (None, None, None),
    ],
)
def test_parse_date(spark, text, expected, layout):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_date("t").alias("d"), date_layout("t").alias("l")
    ).first()
    assert row["d"] == expected
    assert row["l"] == layout


@pytest.mark.parametrize(
    "text, amount, cleaned",
    [
        ("100.50", 100.5, 100.5),
        (" 200 ", 200.0, 200.0),
        ("1.2E3", 1200.0, 1200.0),
        ("13.08E2", 1308.0, 1308.0),
        ("-5", -5.0, 0.0),
        ("0", 0.0, 0.0),
        ("abc", None, 0.0),
        ("N/A", None, 0.0),
        ("$1,234.56", None, 0.0),
        ("1,5", None, 0.0),
        ("NaN", "nan", 0.0),
        ("-nan", "nan", 0.0),
        ("Infinity", math.inf, 0.0),
        ("-Infinity", -math.inf, 0.0),
        ("1e400", math.inf, 0.0),
        ("12d", None, 0.0),
        ("\t12", None, 0.0),
        ("", None, 0.0),
        (None, None, 0.0),
    ],
)
def test_parse_amount(spark, text, amount, cleaned):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_amount("t").alias("a"), positive_or_zero(parse_amount("t")).alias("c")
    ).first()
    if amount == "nan":
        assert math.isnan(row["a"])
    else:
        assert row["a"] == amount
    assert row["c"] == cleaned


def test_codes_and_names(spark):
    # Made-up names with apostrophes, hyphens, padding and a tab.
    rows = spark.createDataFrame(
        [(" c1 ", "o'NEIL smith-JONES  dhl", "\tsea"), ("", "  acme FREIGHT ", None)],
        "id string, name string, mode string",
    ).select(
        normalize_code("id").alias("id"),
        normalize_name("name").alias("name"),
        restrict_domain(normalize_code("mode"), ["SEA", "AIR"]).alias("mode"),
    ).collect()
    assert rows[0]["id"] == "C1"
    assert rows[0]["name"] == "O'neil Smith-jones  Dhl"
    assert rows[0]["mode"] == "UNKNOWN"  # the tab is not trimmed
    assert rows[1]["id"] == ""
    assert rows[1]["name"] == "Acme Freight"
    assert rows[1]["mode"] == "UNKNOWN"


def test_money_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.0,), (0.01,), (0.1,), (0.2,)], "c double")
    row = df.agg(money_sum("c").alias("s"), money_avg("c").alias("a")).first()
    assert row["s"] == 1.32  # 1.315 exactly, rounded half-up
    assert row["a"] == 0.26  # 1.315 / 5 = 0.263
    tie = spark.createDataFrame([(0.01,), (0.0,)], "c double").agg(money_avg("c").alias("a")).first()
    assert tie["a"] == 0.01  # 0.005 rounds up
    empty = spark.createDataFrame([], "c double").agg(money_sum("c").alias("s"), money_avg("c").alias("a")).first()
    assert empty["s"] is None and empty["a"] is None


def test_money_sum_does_not_depend_on_partitioning(spark):
    values = [(0.1 * (i % 7) + 0.01 * i,) for i in range(2000)]
    df = spark.createDataFrame(values, "c double")
    one = df.coalesce(1).agg(money_sum("c")).first()[0]
    many = df.repartition(16).agg(money_sum("c")).first()[0]
    assert one == many

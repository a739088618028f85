"""What later loads change: histories, restatements, statements and reports on bookings.

All shipment, customer and file rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from cargolake.operators import as_known, bookings
from cargolake.operators.cleanse import clean_customers
from cargolake.operators.landing import malformed_lines
from cargolake.operators.ordering import values_at_ranks
from cargolake.plans.warehouse import FreightWarehouse

SHIPMENT = (
    "shipment_id string, customer_id string, shipment_status string, freight_cost_usd double,"
    " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int"
)


def load(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 3)


def versions(spark, rows):
    """(id, customer, status, cost, load time) as cleaned rows of one file per load."""
    return spark.createDataFrame([(*r, f"{r[4]}.csv", r[4], n + 2) for n, r in enumerate(rows)], SHIPMENT)


def test_kpi_history_counts_each_version_until_the_next(spark):
    huge = 1e300
    rows = versions(
        spark,
        [
            ("A", "C1", "IN_TRANSIT", 10.5, load(3)),
            ("A", "C1", "IN_TRANSIT", 11.5, load(9)),
            (None, "C2", "DELIVERED", 5.0, load(9)),
            ("A", "C2", "DELIVERED", 20.0, load(1, month=3)),
            ("B", "C3", "UNKNOWN", huge, load(2, month=3)),
            ("B", "C3", "UNKNOWN", 1.0, load(2, month=4)),
            (None, "C3", "UNKNOWN", 7.0, load(2, month=4)),
        ],
    )
    got = [tuple(r) for r in as_known.kpi_history(rows).orderBy("month").collect()]
    assert got == [
        (dt.date(2024, 1, 1), 2, 16.5, 2, 50.0),
        (dt.date(2024, 2, 1), 2, 16.5, 2, 50.0),
        (dt.date(2024, 3, 1), 3, huge, 2, 66.67),
        (dt.date(2024, 4, 1), 3, 28.0, 2, 33.33),
    ]
    assert as_known.kpi_history(rows.limit(0)).collect() == []


CUSTOMER = (
    "customer_id string, customer_name string, country string, city string, tier string,"
    " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int"
)


def customers(spark, rows):
    """(id, country, load time) as raw rows."""
    return spark.createDataFrame([(i, "x", c, "y", None, t, f"{t}.csv", t, n + 2) for n, (i, c, t) in enumerate(rows)], CUSTOMER)


def test_restatement_with_one_hot_customer(spark):
    moves = [("HOT", f"land{day % 3}", load(day)) for day in range(2, 28)]
    raw = customers(spark, [*moves, (None, "nowhere", load(1))])
    fact = [(f"S{n}", "HOT", "UNKNOWN", 1.25, load(1 + n % 28)) for n in range(3000)] + [(None, "NEW", "UNKNOWN", 2.0, load(5))]
    got = {(r[0], r[1]): (r[2], r[3]) for r in as_known.country_restatement(versions(spark, fact), clean_customers(raw)).collect()}
    wanted = Counter()
    for _, customer, _, _, at in fact:
        known = [c.upper() for i, c, t in moves if i == customer and t <= at]
        now = "LAND0" if customer == "HOT" else "Unknown"
        wanted[known[-1] if known else "Unknown", now] += 1
    assert {k: v[0] for k, v in got.items()} == wanted
    assert sum(v[1] for v in got.values()) == 3000 * 1.25 + 2


def test_customer_history_extended_by_later_and_late_loads(spark, scratch):
    raw = customers(
        spark,
        [
            ("c1", "india", load(1)),
            ("C1 ", "India", load(2)),
            ("C1", "oman", load(4)),
            ("C1", "india", load(6)),
            (None, None, load(2)),
            (None, "peru", load(2)),
            ("C1", "peru", load(3)),
        ],
    )
    wh = FreightWarehouse(spark, scratch)
    for part in ("ingestion_time < '2024-01-03'", "ingestion_time <> '2024-01-03 03:00:00'", "true"):
        wh.load_customer_history(raw.filter(part))
    got = sorted((r["customer_id"] or "", r["country"], r["valid_from"], r["valid_to"], r["is_current"]) for r in wh.customer_history().collect())
    assert got == [
        ("", "PERU", load(2), None, True),
        ("C1", "INDIA", load(1), load(3), False),
        ("C1", "INDIA", load(6), None, True),
        ("C1", "OMAN", load(4), load(6), False),
        ("C1", "PERU", load(3), load(4), False),
    ]
    assert not wh.load_customer_history(raw).written


def test_consolidation_walks_each_lane_in_order(spark):
    random = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (f"C{random.integers(3)}", "P", "Q", "SEA", f"R{random.integers(2)}", start + dt.timedelta(days=int(random.integers(60))), 1.5)
        for _ in range(90)
    ] + [("UNKNOWN", "P", "Q", "SEA", "R1", start, 1.0)] * 2 + [("C1", None, "Q", "SEA", "R1", start, 1.0)] * 2
    schema = "customer_id string, origin_port string, destination_port string, shipment_mode string, carrier_id string, shipment_date timestamp, freight_cost_usd double"
    got = sorted((r[0], r[4], r[5], r[6], r[7], r[8]) for r in bookings.consolidated_shipments(spark.createDataFrame(rows, schema)).collect())
    wanted = []
    for customer, lane in groupby(sorted((r for r in rows if r[0] != "UNKNOWN" and r[1]), key=lambda r: (r[0], r[5])), key=lambda r: r[0]):
        consignments = []
        for r in lane:
            if not consignments or r[5] > consignments[-1][0][5] + dt.timedelta(days=3):
                consignments.append([])
            consignments[-1].append(r)
        wanted += [(customer, c[0][5], c[-1][5], len(c), len({r[4] for r in c}), 1.5 * len(c)) for c in consignments if len(c) > 1]
    assert got == sorted(wanted)


def test_ranks_with_a_value_that_fills_most_of_a_group(spark):
    random = np.random.default_rng(2)
    groups = {g: [7.0] * 500 + [float(x) for x in random.integers(20, size=n)] for g, n in ((None, 3), ("a", 400), ("b", 1000))}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = values_at_ranks(df, ["g"], "v", {"least": lambda n: n * 0 + 1, "middle": lambda n: (n + 1) / 2 - (n + 1) / 2 % 1, "most": lambda n: n})
    assert {r["g"]: (r["least"], r["middle"], r["most"]) for r in got.collect()} == {
        g: (min(v), sorted(v)[(len(v) + 1) // 2 - 1], max(v)) for g, v in groups.items()
    }


LANDING = "path string, source string, modified timestamp, content string"


@pytest.mark.parametrize("fields", [2, 100_000])
def test_a_line_of_many_quoted_fields(spark, fields):
    line = ",".join(['"a,""b"'] * fields)
    landing = spark.createDataFrame([("/1.csv", "s", load(1), f"x,y\n{line}\r\r\n")], LANDING)
    found = malformed_lines(landing).collect()
    # One carriage return belongs to the line end, the other one to the last value.
    assert [(r["found_fields"], r["raw_line"]) for r in found] == ([] if fields == 2 else [(fields, line + "\r")])

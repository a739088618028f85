"""Duplicate customers against a comparison of all pairs, and route forecasts against hand-counted months."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from cargolake.operators.customers import duplicate_customers
from cargolake.operators.forecast import route_demand

CUSTOMERS = "customer_id string, customer_name string, country string, city string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_duplicates_match_all_pairs(spark):
    # Names made up for the test from few letters, so that many are one edit apart and some are linked in chains.
    random = np.random.default_rng(2)
    rows = []
    for i in range(120):
        name = "".join("abcé-' A7"[k] for k in random.integers(0, 9, random.integers(1, 7)))
        rows.append((f"C{i:03}", name, "Peru", ["Lima", "Cusco"][i % 2]))
    rows += [(None, "abc", "Peru", "Lima"), ("", "abc", "Peru", "Lima"), ("U1", "Unknown", "Peru", "Lima"), ("U2", "UNKNOWN", "Peru", "Lima")]
    rows += [("U3", "abc", "UNKNOWN", "Lima"), ("U4", "abc", "Peru", ""), ("L1", "x" * 700, "Peru", "Lima"), ("L2", "x" * 701, "Peru", "Lima")]
    plain = {c: "".join(x for x in name.lower() if x.isalnum()) for c, name, _, _ in rows if c and c[0] in "CL"}
    city = {r[0]: r[3] for r in rows}
    group = {c: {c} for c, name in plain.items() if name}
    for a in list(group):
        for b in list(group):
            if city[a] == city[b] and group[a] is not group[b] and one_edit(plain[a], plain[b]):
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    got = duplicate_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()
    expected = {(c, min(g), len(g)) for c, g in group.items() if len(g) > 1}
    assert {tuple(r)[:3] for r in got} == expected and len(got) == len(expected)
    assert duplicate_customers(spark.createDataFrame([], CUSTOMERS)).collect() == []


def test_forecast_is_the_average_of_the_months_before(spark):
    dates = [("A", "B", dt.datetime(2023, 11, 5))] * 6 + [("A", "B", dt.datetime(2024, 12, 31))] * 3
    dates += [("B", "A", dt.datetime(2025, 1, 1)), ("B", None, dt.datetime(2025, 1, 1)), ("C", "A", None)]
    got = route_demand(spark.createDataFrame(dates, "origin_port string, destination_port string, shipment_date timestamp"))
    rows = {(r[0], r["month"]): (r["forecast"], r["actual"]) for r in got.collect()}
    # The last month is January 2025, so February is to come. The feed began in November 2023.
    assert len(rows) == 14 and ("B", dt.date(2025, 1, 1)) not in rows
    assert rows["A", dt.date(2024, 2, 1)] == (2.0, 0) and rows["A", dt.date(2024, 11, 1)] == (0.5, 0)
    assert rows["A", dt.date(2024, 12, 1)] == (0.0, 3) and rows["A", dt.date(2025, 1, 1)] == (0.25, 0)
    assert rows["A", dt.date(2025, 2, 1)] == (0.25, None) and rows["B", dt.date(2025, 2, 1)] == (1 / 12, None)
    assert route_demand(spark.createDataFrame([], got.select("origin_port", "destination_port").schema.add("shipment_date", "timestamp"))).count() == 0

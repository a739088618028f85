"""Property test of the fact load against a brute-force model of its rules.

The feeds are random made-up shipment rows: a few ids (one of them hot, plus
NULL and blank ids), several loads and files, and exact repeats of lines.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cargolake.plans.warehouse import FreightWarehouse

SHIP_COLS = (
    "shipment_id customer_id product_id carrier_id origin_port destination_port "
    "shipment_mode shipment_status shipment_date freight_cost_usd"
).split()
RAW_SCHEMA = (
    ", ".join(f"{c} string" for c in SHIP_COLS)
    + ", _rescued_data string, ingestion_time timestamp, source_file string,"
    " file_modified timestamp, line_no int"
)
IDS = ["S1", "s1 ", "S2", "S3", None, "  ", "HOT"]
T0 = dt.datetime(2024, 1, 1)


def _feed(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        load = rnd.randrange(3)
        at = T0 + dt.timedelta(days=load)
        sid = "HOT" if rnd.random() < 0.35 else rnd.choice(IDS)
        path = f"/drop/{load}-{rnd.randrange(2)}.csv"
        rows.append(
            (sid, "C1", "P1", "R1", "A", "B", "SEA", rnd.choice(["DELIVERED", "in_transit"]),
             "2024-01-01", str(rnd.randrange(1, 50)), None, at, path, at, i + 2)
        )
        if rnd.random() < 0.15:
            rows.append(rows[-1])
    return rows


def _expected(rows):
    """Newest row per cleaned id by (load time, file time, file, line); the rest is audited."""
    def key(r):
        return None if r[0] is None else r[0].strip(" ").upper()

    newest = {}
    for r in rows:
        k = key(r)
        order = (r[11], r[13], r[12], r[14])
        if k not in newest or order > newest[k][0]:
            newest[k] = (order, r)
    fact = sorted(((k, r[11], r[12], r[14]) for k, (_, r) in newest.items()), key=str)
    return fact, len(rows) - len(fact)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n=st.integers(1, 60), parts=st.sampled_from([1, 3, 8]))
def test_fact_load_matches_brute_force(spark, seed, n, parts):
    rows = _feed(seed, n)
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = FreightWarehouse(spark, os.path.join(root, "wh"))
    # Load by load, as daily loads arrive, then once more with nothing new.
    for load in range(3):
        wh.load_fact(raw.filter(raw.ingestion_time <= T0 + dt.timedelta(days=load)))
    wh.load_fact(raw)
    fact = sorted(
        (tuple(r) for r in wh.fact().select("shipment_id", "ingestion_time", "source_file", "line_no").collect()),
        key=str,
    )
    want_fact, want_audit = _expected(rows)
    assert fact == want_fact
    assert wh.audit().count() == want_audit
    ids = [r[0] for r in fact]
    assert len(ids) == len(set(ids))


CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, country string, city string, tier string,"
    " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int"
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n=st.integers(1, 40))
def test_staged_dimension_loads_match_brute_force(spark, seed, n):
    rnd = random.Random(seed)
    # Made-up customer versions: ids in several spellings, names and countries that change or vanish.
    rows = []
    for i in range(n):
        load = rnd.randrange(3)
        at = T0 + dt.timedelta(days=load)
        rows.append(
            (rnd.choice(["c1", " C1", "C2", None, "C3 "]), rnd.choice(["acme", "ACME ltd", None]),
             rnd.choice(["india", None, "Germany "]), "pune", rnd.choice([None, "gold"]),
             at, f"/c/{load}.csv", at, i + 2)
        )
    raw = spark.createDataFrame(rows, CUSTOMER_SCHEMA).repartition(rnd.choice([1, 4]))
    wh = FreightWarehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for load in range(3):
        wh.load_dimension("dim_customer", raw.filter(raw.ingestion_time <= T0 + dt.timedelta(days=load)))
    got = sorted(
        (tuple(r) for r in wh.dimension("dim_customer").select("customer_id", "source_file", "line_no").collect()),
        key=str,
    )
    newest = {}
    for r in rows:
        k = None if r[0] is None else r[0].strip(" ").upper()
        order = (r[5], r[7], r[6], r[8])
        if k not in newest or order > newest[k][0]:
            newest[k] = (order, r)
    want = sorted(((k, r[6], r[8]) for k, (_, r) in newest.items()), key=str)
    assert got == want

"""Per-load monitoring and tier revenue: invariants on the tables and small hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cargolake.operators.analytics import customer_tier_revenue
from cargolake.operators.cleanse import FACT_COLUMNS
from cargolake.operators.history import load_batch_summary
from cargolake.plans import reports, silver
from cargolake.plans.published import published

FACT_DDL = (
    "shipment_id string, customer_id string, product_id string, carrier_id string, "
    "origin_port string, destination_port string, shipment_mode string, shipment_status string, "
    "shipment_date timestamp, freight_cost_usd double, ingestion_time timestamp, "
    "source_file string, file_modified timestamp, line_no int"
)
T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 1, 2)


def _row(sid, load, line, cost=10.0, customer="CUS-1", file="/a.csv"):
    return (sid, customer, "PRD-1", "CR-001", "A", "B", "SEA", "DELIVERED", T1, cost, load, file, load, line)


def test_load_summary_adds_up_on_the_tables(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        folder = os.path.join(data_root, dataset)
        rows = silver.load_batch_summary(spark, folder).collect()
        clean = silver.clean_shipment_rows(spark, folder)
        assert sum(r["raw_rows"] for r in rows) == clean.count()
        assert all(r["raw_rows"] == r["fact_rows"] + r["audit_rows"] for r in rows)
        assert all(r["known_shipments"] >= 0 and r["repeated_lines"] >= 0 for r in rows)
        # Every distinct id (NULL as one) is new in exactly one load.
        ids = clean.select("shipment_id").distinct().count()
        assert sum(r["new_shipments"] for r in rows) == ids
        assert sum(r["fact_rows"] for r in rows) == published(spark, folder).fact().count()


def test_load_summary_small_case(spark):
    rows = [
        _row("S1", T1, 2),
        _row("S1", T1, 2),  # an exact repeat of the line before
        _row("S2", T1, 3),
        _row(None, T1, 4),
        _row("S1", T2, 2, cost=12.0, file="/b.csv"),  # a newer version of a known shipment
        _row(None, T2, 3, file="/b.csv"),
        _row("S3", T2, 4, file="/c.csv"),
    ]
    clean = spark.createDataFrame(rows, FACT_DDL)
    fact = clean.filter(
        (F.col("ingestion_time") == T2) | (F.col("shipment_id") == "S2")
    ).select(*FACT_COLUMNS)
    audit = clean.filter(
        (F.col("ingestion_time") == T1) & (F.col("shipment_id").isNull() | (F.col("shipment_id") == "S1"))
    )
    got = {r["ingestion_time"]: r.asDict() for r in load_batch_summary(clean, fact, audit).collect()}
    assert got[T1] == {
        "ingestion_time": T1, "files": 1, "raw_rows": 4, "repeated_lines": 1, "shipment_ids": 3,
        "new_shipments": 3, "known_shipments": 0, "fact_rows": 1, "audit_rows": 3,
    }
    assert got[T2] == {
        "ingestion_time": T2, "files": 2, "raw_rows": 3, "repeated_lines": 0, "shipment_ids": 3,
        "new_shipments": 1, "known_shipments": 2, "fact_rows": 3, "audit_rows": 0,
    }


def test_tier_revenue_small_case(spark):
    fact = spark.createDataFrame(
        [
            _row("S1", T1, 1, cost=1.005, customer="CUS-1"),
            _row("S2", T1, 2, cost=2.0, customer="CUS-1"),
            _row("S3", T1, 3, cost=3.0, customer="CUS-2"),
            _row("S4", T1, 4, cost=4.0, customer="CUS-3"),
            _row("S5", T1, 5, cost=5.0, customer="CUS-9"),  # no dimension row
            _row("S6", T1, 6, cost=6.0, customer="CUS-4"),
        ],
        FACT_DDL,
    )
    customers = spark.createDataFrame(
        [("CUS-1", " Gold "), ("CUS-2", "gold"), ("CUS-3", None), ("CUS-4", "  ")],
        "customer_id string, tier string",
    )
    got = {r["tier"]: (r["customers"], r["shipments"], r["revenue"]) for r in customer_tier_revenue(fact, customers).collect()}
    assert got == {"gold": (2, 3, 6.01), "untiered": (2, 2, 10.0), "Unknown": (1, 1, 5.0)}


def test_tier_revenue_totals_match_the_fact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = reports.customer_tier_revenue(spark, folder).collect()
    fact = published(spark, folder).fact()
    assert sum(r["shipments"] for r in rows) == fact.count()
    assert sum(r["customers"] for r in rows) == fact.select("customer_id").distinct().count()


def test_group_medians_brute_force(spark):
    import random
    from statistics import median

    from cargolake.operators.analytics import group_medians

    rnd = random.Random(7)
    # One group holds most rows; NULL keys form their own group; counts are odd and even.
    rows = [("hot", None, float(rnd.randint(1, 500))) for _ in range(3001)]
    rows += [(None, "x", float(v)) for v in (5, 1, 3, 2)]
    rows += [("a", "y", 4.0), ("a", "y", 4.0), ("a", "y", 9.5)]
    rows += [("b", None, 2.5)]
    df = spark.createDataFrame(rows, "g1 string, g2 string, v double").repartition(8)
    got = {(r["g1"], r["g2"]): r["m"] for r in group_medians(df, ["g1", "g2"], "v", "m").collect()}
    groups: dict = {}
    for g1, g2, v in rows:
        groups.setdefault((g1, g2), []).append(v)
    assert got == {k: median(vs) for k, vs in groups.items()}


def test_top_with_ties_many_ties_and_nulls(spark):
    from cargolake.operators.analytics import top_with_ties

    # Three rows above the cut, 500 rows tied at it, and NULLs that rank last.
    rows = [("a", 9.0), ("b", 8.0), ("c", 8.0)] + [(f"t{i}", 5.0) for i in range(500)] + [("n", None)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(8)
    got = {r["id"]: r["rk"] for r in top_with_ties(df, "v", 4, "rk").collect()}
    assert got["a"] == 1 and got["b"] == 2 and got["c"] == 2
    assert len(got) == 503 and all(got[f"t{i}"] == 4 for i in range(500))
    small = {r["id"]: r["rk"] for r in top_with_ties(df.filter("id in ('a', 'b', 'n')"), "v", 5, "rk").collect()}
    assert small == {"a": 1, "b": 2, "n": 3}


def test_attribute_changes_small_case(spark):
    from cargolake.operators.history import attribute_changes

    t3 = dt.datetime(2025, 1, 3)
    # Made-up customer versions: a rename, a value going NULL, an exact repeat and a NULL key.
    rows = [
        ("C1", "Acme", "IN", T1, "/a.csv", T1, 2),
        ("C1", "Acme", "IN", T1, "/a.csv", T1, 2),
        ("C1", "Acme Ltd", "IN", T2, "/b.csv", T2, 5),
        ("C1", "Acme Ltd", None, t3, "/c.csv", t3, 2),
        ("C2", "Bolt", "DE", T1, "/a.csv", T1, 3),
        (None, "Ghost", "FR", T1, "/a.csv", T1, 4),
        (None, "Ghost 2", "FR", T2, "/b.csv", T2, 6),
    ]
    clean = spark.createDataFrame(
        rows,
        "customer_id string, customer_name string, country string, ingestion_time timestamp,"
        " source_file string, file_modified timestamp, line_no int",
    )
    values = {"customer_name": F.col("customer_name"), "country": F.col("country")}
    got = sorted(
        tuple(r) for r in attribute_changes(clean, "dim_customer", "customer_id", values).collect()
    )
    assert got == [
        ("dim_customer", "C1", "country", "IN", None, t3, "/c.csv", 2),
        ("dim_customer", "C1", "customer_name", "Acme", "Acme Ltd", T2, "/b.csv", 5),
    ]


def test_stale_in_transit_boundaries(spark):
    from cargolake.operators.analytics import stale_in_transit_shipments

    as_of = dt.datetime(2025, 3, 2, 6, 30)

    def row(sid, status, date, load=T1):
        return (sid, "CUS-1", "PRD-1", "CR-001", "A", "B", "SEA", status, date, 1.0, load, "/a.csv", load, 2)

    fact = spark.createDataFrame(
        [
            row("S60", "IN_TRANSIT", dt.datetime(2025, 1, 1)),  # 60 days before: not yet stale
            row("S61", "IN_TRANSIT", dt.datetime(2024, 12, 31)),
            row("SD", "DELIVERED", dt.datetime(2024, 1, 1)),
            row("SN", "IN_TRANSIT", None),
            row("SX", "IN_TRANSIT", dt.datetime(2025, 3, 1), load=as_of),
        ],
        FACT_DDL,
    )
    got = {r["shipment_id"]: (r["days_in_transit"], r["as_of"]) for r in stale_in_transit_shipments(fact).collect()}
    assert got == {"S61": (61, as_of)}


def test_customer_churn_small_case(spark):
    from cargolake.operators.analytics import customer_churn_by_month

    def row(sid, customer, day):
        return (sid, customer, "PRD-1", "CR-001", "A", "B", "SEA", "DELIVERED", day, 1.0, T1, "/a.csv", T1, 2)

    d = dt.datetime
    fact = spark.createDataFrame(
        [
            row("S1", "C1", d(2024, 1, 5)),
            row("S2", "C1", d(2024, 4, 9)),   # three months later: C1 stays
            row("S3", "C2", d(2024, 1, 20)),  # C2 never ships again: churned in January
            row("S4", "C2", None),            # undated rows do not count
            row("S5", "C3", d(2024, 2, 1)),
            row("S6", "C3", d(2024, 6, 1)),   # four months later: C3 churned in February
        ],
        FACT_DDL,
    )
    got = {
        r["month"]: (r["active_customers"], r["churned_customers"], r["complete"])
        for r in customer_churn_by_month(fact).collect()
    }
    assert got == {
        dt.date(2024, 1, 1): (2, 1, True),
        dt.date(2024, 2, 1): (1, 1, True),
        dt.date(2024, 4, 1): (1, 1, False),
        dt.date(2024, 6, 1): (1, 1, False),
    }


def test_carrier_lane_changes_small_case(spark):
    from cargolake.operators.analytics import carrier_lane_changes

    d = dt.datetime

    def row(sid, carrier, day, origin="A"):
        return (sid, "CUS-1", "PRD-1", carrier, origin, "B", "SEA", "DELIVERED", day, 1.0, T1, "/a.csv", T1, 2)

    base = spark.createDataFrame(
        [
            row("S1", "CR-1", d(2024, 1, 3)),
            row("S2", "CR-2", d(2024, 1, 4)),
            row("S3", "CR-1", d(2024, 2, 5)),  # CR-2 drops out in February, CR-1 takes it all
            row("S4", "CR-3", d(2024, 4, 1)),  # March has no shipments on the route
            row("S5", "CR-1", d(2024, 1, 9), origin=None),  # a route with no origin port
        ],
        FACT_DDL,
    )
    got = {
        (r["origin_port"], r["month"], r["carrier_id"]): (r["shipments"], r["share"], r["prev_share"], r["share_change"])
        for r in carrier_lane_changes(base).collect()
    }
    jan, feb, apr = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    assert got == {
        ("A", jan, "CR-1"): (1, 0.5, None, None),
        ("A", jan, "CR-2"): (1, 0.5, None, None),
        ("A", feb, "CR-1"): (1, 1.0, 0.5, 0.5),
        ("A", feb, "CR-2"): (0, 0.0, 0.5, -0.5),
        ("A", apr, "CR-3"): (1, 1.0, None, None),
        (None, jan, "CR-1"): (1, 1.0, None, None),
    }


def test_port_pair_seasonality_small_case(spark):
    from cargolake.operators.analytics import port_pair_seasonality

    d = dt.datetime

    def row(sid, day, origin="A"):
        return (sid, "CUS-1", "PRD-1", "CR-001", origin, "B", "SEA", "DELIVERED", day, 1.0, T1, "/a.csv", T1, 2)

    base = spark.createDataFrame(
        [
            row("S1", d(2023, 1, 3)),
            row("S2", d(2024, 1, 4)),
            row("S3", d(2024, 1, 5)),
            row("S4", d(2024, 7, 1)),
            row("S5", d(2023, 7, 9), origin="Z"),  # another route makes July 2023 observed
            row("S6", None),
        ],
        FACT_DDL,
    )
    got = {
        (r["origin_port"], r["month_of_year"]): (r["shipments"], r["years"], r["avg_shipments"], r["route_share"])
        for r in port_pair_seasonality(base).collect()
    }
    assert got == {
        ("A", 1): (3, 2, 1.5, 0.75),
        ("A", 7): (1, 2, 0.5, 0.25),
        ("Z", 7): (1, 2, 0.5, 1.0),
    }


def test_customer_cohort_retention_small_case(spark):
    from cargolake.operators.analytics import customer_cohort_retention

    d = dt.datetime

    def row(sid, customer, day):
        return (sid, customer, "PRD-1", "CR-001", "A", "B", "SEA", "DELIVERED", day, 1.0, T1, "/a.csv", T1, 2)

    base = spark.createDataFrame(
        [
            row("S1", "C1", d(2024, 1, 3)),
            row("S2", "C1", d(2024, 1, 9)),   # twice in the cohort month: counted once
            row("S3", "C1", d(2024, 3, 1)),
            row("S4", "C2", d(2024, 1, 20)),
            row("S5", "C3", d(2023, 12, 31)),
            row("S6", "C3", d(2024, 1, 2)),
            row("S7", "C4", None),            # undated only: in no cohort
        ],
        FACT_DDL,
    )
    got = {
        (r["cohort_month"], r["months_since"]): (r["cohort_size"], r["active_customers"], r["retention"])
        for r in customer_cohort_retention(base).collect()
    }
    assert got == {
        (dt.date(2024, 1, 1), 0): (2, 2, 1.0),
        (dt.date(2024, 1, 1), 2): (2, 1, 0.5),
        (dt.date(2023, 12, 1), 0): (1, 1, 1.0),
        (dt.date(2023, 12, 1), 1): (1, 1, 1.0),
    }

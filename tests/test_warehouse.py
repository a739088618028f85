"""Silver loads and gold publish on a hand-built two-drop feed.

The shipment, customer, product and carrier rows below are made up for the
test; spacing and case are significant.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cargolake.operators import marts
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

T1 = dt.datetime(2024, 5, 1, 3, 0)
T2 = dt.datetime(2024, 5, 2, 3, 0)

DROP_1 = [
    (" s1 ", "c1", "p1", "r1", "Mumbai", "Hamburg", "sea", "in_transit", "2024-03-04", "100.50"),
    ("S2", "c1", "p2", "r1", " Mumbai ", "Dubai", "air", "delivered", "04/03/2024", "200"),
    ("S3", "C2", "P1", "R2", "Busan", "Oslo", "road", "IN TRANSIT", "4-Mar-2024", "-5"),
    ("S4", None, "P9", None, "Busan", "Oslo", None, None, "03-04-2024", None),
    ("S5", "C9", "P2", "R2", "Santos", "Cork", "SEA", "DELIVERED", "13-04-2024", "abc"),
    ("S6", "C2", "P1", "R1", "Santos", "Cork", "AIR", "IN_TRANSIT", "2024/04/13", "50"),
    ("S6", "C2", "P1", "R1", "Santos", "Cork", "AIR", "IN_TRANSIT", "20240413", "60"),
    ("S7", "C1", "P1", "R1", None, "Cork", "SEA", "CANCELLED", "2024-02-30", "10"),
]
DROP_2 = [
    ("S1", "C1", "P1", "R1", "Mumbai", "Hamburg", "SEA", "DELIVERED", "2024-03-04", "120.25"),
    (None, "C2", "P2", "R2", "Busan", "Oslo", "AIR", "IN_TRANSIT", None, "1"),
    (None, "C2", "P2", "R2", "Busan", "Oslo", "AIR", "IN_TRANSIT", None, "2"),
]


def shipment_rows(spark, drop, at, path, repeat_line: int | None = None):
    rows = [(*r, None, at, path, at, i + 2) for i, r in enumerate(drop)]
    if repeat_line is not None:
        rows.append(rows[repeat_line])
    return spark.createDataFrame(rows, RAW_SCHEMA)


def dims(spark):
    customers = spark.createDataFrame(
        [
            (" c1 ", "acme FREIGHT", "india", "mumbai", None, T1, "customers/1.csv", T1, 2),
            ("C2", "o'NEIL ltd", None, None, None, T1, "customers/1.csv", T1, 3),
            ("C1", "acme freight", "germany", "bad homburg", "gold", T2, "customers/2.csv", T2, 2),
        ],
        "customer_id string, customer_name string, country string, city string, tier string,"
        " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int",
    )
    products = spark.createDataFrame(
        [
            ("p1", "steel BOLT", "hardware", "2.5", T1, "products/1.csv", T1, 2),
            ("P2", None, None, "-1", T1, "products/1.csv", T1, 3),
        ],
        "product_id string, product_name string, category string, weight_kg string,"
        " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int",
    )
    carriers = spark.createDataFrame(
        [
            ("r1", "BLUE line", "sea", "denmark", T1, "carrier/1.csv", T1, 2),
            ("R2", None, None, None, T1, "carrier/1.csv", T1, 3),
        ],
        "carrier_id string, carrier_name string, carrier_type string, country string,"
        " ingestion_time timestamp, source_file string, file_modified timestamp, line_no int",
    )
    return customers, products, carriers


def _kpi(wh):
    return marts.kpi_overview(wh.base()).first().asDict()


def _publish(wh, spark):
    customers, products, carriers = dims(spark)
    wh.load_dimensions(customers, products, carriers)
    wh.publish_gold()


@pytest.fixture()
def two_drops(spark):
    d1 = shipment_rows(spark, DROP_1, T1, "shipments/1.csv")
    d2 = shipment_rows(spark, DROP_2, T2, "shipments/2.csv")
    return d1, d2


def test_golden_two_drops(spark, scratch, two_drops):
    d1, d2 = two_drops
    wh = FreightWarehouse(spark, scratch)
    wh.load_fact(d1)
    assert (wh.fact().count(), wh.audit().count()) == (7, 1)
    _publish(wh, spark)
    k1 = _kpi(wh)
    assert (k1["total_shipments"], k1["revenue"], k1["customers"], k1["deliverycompletionrate"]) == (
        7, 370.5, 4, 28.57,
    )

    wh.load_fact(d1.unionByName(d2))
    assert (wh.fact().count(), wh.audit().count()) == (8, 3)
    audit = sorted(
        (r["shipment_id"] or "", r["freight_cost_usd"]) for r in wh.audit().collect()
    )
    assert audit == [("", 1.0), ("S1", 100.5), ("S6", 50.0)]
    _publish(wh, spark)
    k2 = _kpi(wh)
    assert (k2["total_shipments"], k2["revenue"], k2["customers"], k2["deliverycompletionrate"]) == (
        8, 392.25, 4, 37.5,
    )

    daily = {r["shipment_date"]: tuple(r)[1:] for r in wh.table("gold_daily_shipments").collect()}
    assert daily[dt.datetime(2024, 3, 4)] == (4, 320.25, 80.06, 2, 0)
    assert daily[dt.datetime(2024, 4, 13)] == (2, 60.0, 30.0, 1, 1)
    assert daily[None] == (2, 12.0, 6.0, 0, 1)

    customers = {tuple(r)[:4]: tuple(r)[4:] for r in wh.table("gold_customer_summary").collect()}
    assert customers[("C1", "Acme Freight", "GERMANY", "Bad Homburg")] == (3, 330.25)
    assert customers[("C2", "O'neil Ltd", "UNKNOWN", "UNKNOWN")] == (3, 62.0)
    assert customers[("C9", "Unknown", "Unknown", "Unknown")] == (1, 0.0)
    products = {tuple(r)[:3]: tuple(r)[3:] for r in wh.table("gold_product_summary").collect()}
    assert products[("P1", "Steel Bolt", "HARDWARE")] == (4, 190.25)
    assert products[("P2", "Unknown", "UNKNOWN")] == (3, 202.0)
    assert products[("P9", "Unknown", "Unknown")] == (1, 0.0)
    by_country = {r[0]: r[1] for r in marts.revenue_by_country(wh.base()).collect()}
    assert by_country == {"GERMANY": 330.25, "UNKNOWN": 62.0, "Unknown": 0.0}

    # A rerun on unchanged input changes no table.
    facts_before = sorted(map(tuple, wh.fact().collect()), key=str)
    audit_before = wh.audit().count()
    report = wh.load_fact(d1.unionByName(d2))
    assert not report.written
    assert sorted(map(tuple, wh.fact().collect()), key=str) == facts_before
    assert wh.audit().count() == audit_before


def test_split_loads_equal_one_load(spark, scratch, two_drops):
    d1, d2 = two_drops
    one = FreightWarehouse(spark, scratch + "/one")
    one.load_fact(d1.unionByName(d2))
    split = FreightWarehouse(spark, scratch + "/split")
    split.load_fact(d1)
    split.load_fact(d1.unionByName(d2))
    assert sorted(map(tuple, one.fact().collect()), key=str) == sorted(
        map(tuple, split.fact().collect()), key=str
    )
    assert sorted(map(tuple, one.audit().collect()), key=str) == sorted(
        map(tuple, split.audit().collect()), key=str
    )


def test_replayed_load_changes_nothing_and_repeats_are_audited(spark, scratch):
    d1 = shipment_rows(spark, DROP_1, T1, "shipments/1.csv", repeat_line=0)
    wh = FreightWarehouse(spark, scratch)
    wh.load_fact(d1, incremental=False, load_id="batch-0")
    wh.load_fact(d1, incremental=False, load_id="batch-0")
    raw = d1.count()
    assert wh.fact().count() + wh.audit().count() == raw
    assert wh.audit().filter(F.trim("shipment_id") == "S1").count() == 1
    # The same lines in another batch are new copies, not a replay.
    wh.load_fact(d1, incremental=False, load_id="batch-1")
    assert wh.fact().count() + wh.audit().count() == 2 * raw
    assert wh.audit().filter(F.trim("shipment_id") == "S1").count() == 3


def test_no_duplicates_gives_an_empty_audit(spark, scratch):
    rows = shipment_rows(spark, DROP_1[:3], T1, "shipments/1.csv")
    wh = FreightWarehouse(spark, scratch)
    wh.load_fact(rows)
    assert wh.audit().count() == 0


def test_empty_base_kpis(spark, scratch):
    wh = FreightWarehouse(spark, scratch)
    wh.load_fact(shipment_rows(spark, [], T1, "x"))
    _publish(wh, spark)
    assert tuple(marts.kpi_overview(wh.base()).first()) == (0, None, 0, None)


def test_dimension_rerun_and_type1_replacement(spark, scratch):
    customers, _, _ = dims(spark)
    wh = FreightWarehouse(spark, scratch)
    wh.load_dimension("dim_customer", customers.filter(F.col("ingestion_time") == T1))
    wh.load_dimension("dim_customer", customers)
    before = sorted(map(tuple, wh.dimension("dim_customer").collect()), key=str)
    assert not wh.load_dimension("dim_customer", customers).written
    assert sorted(map(tuple, wh.dimension("dim_customer").collect()), key=str) == before
    c1 = wh.dimension("dim_customer").filter(F.col("customer_id") == "C1").first()
    assert (c1["customer_name"], c1["country"], c1["city"], c1["tier"]) == (
        "Acme Freight", "GERMANY", "Bad Homburg", "gold",
    )


def test_files_in_any_order_equal_one_load(spark, scratch, two_drops):
    """A second file of the same load time and an older load that lands late are both loaded."""
    d1, d2 = two_drops
    twin = shipment_rows(spark, DROP_1[:2], T2, "shipments/2b.csv")
    whole = d1.unionByName(d2).unionByName(twin)
    one = FreightWarehouse(spark, scratch + "/one")
    one.load_fact(whole)
    split = FreightWarehouse(spark, scratch + "/split")
    split.load_fact(d2)
    split.load_fact(d2.unionByName(twin))
    split.load_fact(whole)
    for table in ("fact", "audit"):
        a, b = (sorted(map(tuple, getattr(wh, table)().collect()), key=str) for wh in (one, split))
        assert a == b
    assert split.fact().count() + split.audit().count() == whole.count()
    assert not split.load_fact(whole).written


def test_grown_file_adds_only_its_new_lines(spark, scratch):
    d1 = shipment_rows(spark, DROP_1, T1, "shipments/1.csv", repeat_line=0)
    wh = FreightWarehouse(spark, scratch)
    wh.load_fact(d1.filter("line_no <= 3"))
    wh.load_fact(d1)
    assert wh.fact().count() + wh.audit().count() == d1.count()


def test_older_dimension_rows_do_not_replace_newer_ones(spark, scratch):
    customers, _, _ = dims(spark)
    one = FreightWarehouse(spark, scratch + "/one")
    one.load_dimension("dim_customer", customers)
    late = FreightWarehouse(spark, scratch + "/late")
    late.load_dimension("dim_customer", customers.filter(F.col("ingestion_time") > T1))
    late.load_dimension("dim_customer", customers)
    a, b = (sorted(map(tuple, wh.dimension("dim_customer").collect()), key=str) for wh in (one, late))
    assert a == b


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("written", [False, True])
@pytest.mark.parametrize("stream", [False, True])
def test_load_that_fails_half_way_recovers_on_rerun(spark, scratch, two_drops, written, stream):
    """The job stops before or after half of its partitions are written; a new one over the same folder repeats the load."""
    d1, d2 = two_drops

    def load(wh, second):
        if stream:
            return wh.load_fact(d2 if second else d1, incremental=False, load_id=f"batch-{int(second)}")
        return wh.load_fact(d1.unionByName(d2) if second else d1)

    clean_run = FreightWarehouse(spark, scratch + "/clean", buckets=4)
    wh = FreightWarehouse(spark, scratch + "/crash", buckets=4)
    for table in (clean_run, wh):
        load(table, False)
    load(clean_run, True)
    replace = wh.store.replace_partitions

    def fail(name, df, *partition):
        if written:
            replace(name, df.filter(F.col("bucket") % 2 == 0), *partition)
        raise RuntimeError("lost the job")

    wh.store.replace_partitions = fail
    with pytest.raises(RuntimeError):
        load(wh, True)
    again = FreightWarehouse(spark, scratch + "/crash")
    load(again, True)
    assert _sorted(again.fact()) == _sorted(clean_run.fact())
    assert _sorted(again.audit()) == _sorted(clean_run.audit())
    assert not load(again, True).written


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/shipment_versions/bucket=*/*.parquet")}


def test_small_load_leaves_other_partitions_as_they_were(spark, scratch, two_drops):
    """A load of two ids rewrites at most two of 16 partitions; ids of one partition may be many."""
    d1, _ = two_drops
    wh = FreightWarehouse(spark, scratch, buckets=16)
    wh.load_fact(d1)
    before = _files(scratch)
    wh.load_fact(d1.unionByName(shipment_rows(spark, DROP_2[:2], T2, "shipments/2.csv")))
    after = _files(scratch)
    changed = {os.path.dirname(f) for f in before.items() ^ after.items() for f in f[:1]}
    assert 1 <= len(changed) <= 2
    assert (wh.fact().count(), wh.audit().count()) == (8, 2)


def test_withdrawn_loads_leave_what_the_remaining_rows_give(spark, scratch, two_drops):
    d1, d2 = two_drops
    T3 = T2 + dt.timedelta(days=1)
    d3 = shipment_rows(spark, [DROP_2[0], DROP_1[1], ("NEW", *DROP_1[2][1:])], T3, "shipments/3.csv", repeat_line=0)
    whole = d1.unionByName(d2).unionByName(d3)
    wh = FreightWarehouse(spark, scratch + "/all", buckets=4)
    wh.load_fact(whole)
    for start, end, left in ((T2, T3, d1.unionByName(d3)), (T3, T3 + dt.timedelta(days=1), d1), (T1, T2, d1.limit(0))):
        assert wh.withdraw(start, end).written
        rebuilt = FreightWarehouse(spark, f"{scratch}/{start:%d}")
        rebuilt.load_fact(left)
        assert _sorted(wh.fact()) == _sorted(rebuilt.fact())
        assert _sorted(wh.audit()) == _sorted(rebuilt.audit())
        assert wh.fact().count() + wh.audit().count() == left.count()
        assert not wh.withdraw(start, end).written
        assert not wh.load_fact(whole).written
    assert not wh.withdraw(T3 + dt.timedelta(days=9), T3 + dt.timedelta(days=10)).written


def test_a_second_session_finds_and_extends_the_tables(spark, scratch, two_drops):
    d1, d2 = two_drops
    FreightWarehouse(spark, scratch).refresh(d1, *dims(spark))
    second = spark.newSession()
    wh = FreightWarehouse(second, scratch)
    assert wh.fact().count() == 7
    wh.register_views("freight_")
    sql = "SELECT count(*), round(sum(freight_cost_usd), 2) FROM freight_base"
    assert tuple(second.sql(sql).first()) == (7, 370.5)
    assert not wh.refresh(d1, *dims(spark))
    assert wh.refresh(d1.unionByName(d2), *dims(spark))
    # The names follow the new publish.
    assert tuple(second.sql(sql).first()) == (8, 392.25)
    changes = {r["table_name"]: tuple(r)[1:] for r in wh.publish_changes(before=1).collect()}
    assert changes["base"] == (7, 8, 6) and changes["daily_shipments"] == (3, 3, 1)
    plan = wh.publish_changes(before=1)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_hash" in plan and "hashpartitioning(shipment" not in plan

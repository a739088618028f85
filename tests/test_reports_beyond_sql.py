"""Reports without reference SQL, checked against brute force over the published tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from cargolake.operators import network
from cargolake.plans import reports
from cargolake.plans.published import published


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_five_percent(spark, sf):
    base = published(spark, sf).base()
    exact = base.select("customer_id").distinct().count()
    row = reports.approx_active_customers(spark, sf).first()
    assert abs(row["customers_estimate"] - exact) <= 0.05 * exact
    assert row["shipments"] == base.count()
    per_day = defaultdict(set)
    for r in base.select("shipment_date", "customer_id").collect():
        per_day[r[0]].add(r[1])
    for r in reports.approx_daily_distinct_customers(spark, sf).collect():
        n = len(per_day[r["shipment_date"]])
        assert abs(r["customers_estimate"] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf):
    fact = published(spark, sf).fact()
    costs = defaultdict(list)
    for r in fact.select("shipment_mode", "freight_cost_usd").collect():
        costs[r[0]].append(r[1])
    for r in reports.approx_freight_cost_quantiles(spark, sf).collect():
        values = sorted(costs[r["shipment_mode"]])
        n = len(values)
        assert r["shipments"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_customers_stated_bounds(spark, sf):
    base = published(spark, sf).base()
    exact = Counter(r[0] for r in base.select("customer_id").collect())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in reports.approx_top_customers(spark, sf).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c <= 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def _links(spark, sf):
    return [(r[0], r[1]) for r in network.port_links(published(spark, sf).fact()).collect()]


def test_port_components_match_union_find(spark, sf):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _links(spark, sf):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in list(parent):
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r[0]: (r[1], r[2]) for r in reports.port_network_components(spark, sf).collect()}
    assert got == expected


def test_port_hops_match_breadth_first_search(spark, sf):
    links = _links(spark, sf)
    fact = published(spark, sf).fact()
    counts = Counter(
        r[0] for r in fact.select("origin_port", "destination_port").collect() if r[0] is not None and r[1] is not None
    )
    hub = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for p in frontier:
            for q in out[p]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    nxt.append(q)
        frontier = nxt
    got = {r[0]: (r[1], r[2]) for r in reports.port_hop_distance(spark, sf).collect()}
    assert got == {p: (hub, d) for p, d in dist.items()}


def test_cost_model_beats_the_mean_on_held_out_rows(spark, sf):
    row = reports.freight_cost_model(spark, sf).first()
    assert row["test_rows"] > 0 and row["train_rows"] > row["test_rows"]
    assert row["rmse_log"] < row["baseline_rmse_log"]
    assert row["mae"] < row["baseline_mae"]

"""Connected components and prefix scans against plain-Python versions."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from orderlens.operators.graph import connected_components
from orderlens.operators.quality_sql import CLEAN_ORDERS_SQL
from orderlens.plans import reports
from orderlens.sources import tables
from tests.helpers import duck

SCANNING = (
    reports.running_revenue_by_month,
    reports.customer_rfm_segments,
    reports.revenue_concentration,
    reports.product_monthly_rank,
    reports.delivery_delays,
)


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _components(spark, edges, schema="src long, dst long"):
    df = spark.createDataFrame(edges, schema)
    return {r["vertex"]: r["component"] for r in connected_components(df).collect()}


def test_components_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    assert _components(spark, edges) == union_find_components(edges)


def test_components_long_chain_hub_and_self_loop(spark):
    chain = [(i, i + 1) for i in range(40, 0, -1)]
    hub = [(1000, j) for j in range(1001, 1100)]
    loops = [(5000, 5000)]
    edges = chain + hub + loops
    assert _components(spark, edges) == union_find_components(edges)


def test_components_on_string_ids(spark):
    edges = [("b", "a"), ("c", "d"), ("d", "e"), ("Z", "c")]
    got = _components(spark, edges, "src string, dst string")
    assert got == union_find_components(edges)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linked_order_customers(spark, request, folder):
    source = request.getfixturevalue(folder)
    pairs = duck(source).execute(
        f"WITH c AS ({CLEAN_ORDERS_SQL}) SELECT DISTINCT order_id, customer_id FROM c "
        "WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"
    ).fetchall()
    by_order = {}
    for order, customer in pairs:
        by_order.setdefault(order, []).append(customer)
    edges = [(cs[0], c) for cs in by_order.values() if len(cs) > 1 for c in cs[1:]]
    comp = union_find_components(edges)
    sizes = {}
    for v, g in comp.items():
        sizes[g] = sizes.get(g, 0) + 1
    expected = {(v, g, sizes[g]) for v, g in comp.items()}
    got = {tuple(r) for r in reports.linked_order_customers(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_reports_over_an_empty_table(spark, scratch, small_dir, partitions):
    folder = tempfile.mkdtemp(dir=scratch)
    for name in ("order_rows", "order_exports", "customer_regions"):
        tables.read_table(spark, small_dir, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for report in SCANNING:
            assert report(spark, folder).count() == 0, report.__name__
            if partitions == "1":
                assert report(spark, small_dir).count() > 0, report.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

"""The star schema, the erasure of customers and the history of daily runs, on made-up lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from orderlens.contract import REQUIRED_COLUMNS
from orderlens.operators import quality as Q
from orderlens.operators import summaries as S
from orderlens.plans import  star_schema
from orderlens.plans import warehouse as W

RAW = "row_no long, export_id long, line_no int, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)


def lines(spark, *rows):
    """Raw lines from (customer, date, product, category)."""
    return spark.createDataFrame(
        [(i, 1, i, f"ORD-{i}", c, d, p, k, "1", "2.5", "completed") for i, (c, d, p, k) in enumerate(rows)], RAW
    )


def test_a_category_that_returns_is_a_new_version(spark, scratch):
    raw = lines(
        spark,
        ("CUST-1", "2024-01-01", "mug", "kitchen"), ("CUST-1", "2024-01-03", "mug", "gifts"), ("CUST-2", "2024-01-03", "mug", "gifts"),
        (None, "2024-01-03 08:00:00", "mug", "kitchen"), ("CUST-9", "2024-01-05", "mug", "kitchen"), ("CUST-1", "2024-01-05", "mug", "office"),
    )
    master = spark.createDataFrame([("CUST-1", " NORTH ", None), ("CUST-2", "\t", "business")], "customer_id string, region string, segment string")
    location = tempfile.mkdtemp(dir=scratch)
    sales = star_schema.publish(spark, Q.clean_orders(Q.annotate(raw)), master, location)
    found = [(r["row_no"], r["product_version"], r["category"], r["region"], r["segment"]) for r in sales.orderBy("row_no").collect()]
    assert found == [
        (0, 1, "kitchen", "north", "unknown"), (1, 2, "gifts", "north", "unknown"), (2, 2, "gifts", "unknown", "business"),
        (3, 2, "gifts", "unknown", "unknown"), (4, 3, "kitchen", "unknown", "unknown"), (5, 3, "kitchen", "north", "unknown"),
    ]
    versions = W.read_published(spark, location, "dim_product").orderBy("first_day").collect()
    assert [(r["product_version"], str(r["first_day"]), str(r["last_day"])) for r in versions] == [
        (1, "2024-01-01", "2024-01-01"), (2, "2024-01-03", "2024-01-03"), (3, "2024-01-05", "2024-01-05")
    ]
    for name, key in [("dim_customer", "customer_key"), ("dim_date", "order_day")]:
        table = W.read_published(spark, location, name)
        assert table.count() == table.select(key).distinct().count()

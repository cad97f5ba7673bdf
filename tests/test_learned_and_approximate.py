"""Models on held-out rows and approximate aggregates against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import approx
from orderlens.plans import reports


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    ordered = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ordered[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_category_suggestions_cover_blank_category_lines(spark, small_dir):
    annotated = reports.annotated_lines(spark, small_dir)
    wanted = {r["row_no"] for r in annotated.filter(F.col("drop_reason") == "blank_category").collect()}
    got = reports.category_from_product_name(spark, small_dir).collect()
    assert {r["row_no"] for r in got} == wanted
    seen = {r["category"] for r in reports.clean_orders(spark, small_dir).select("category").distinct().collect()}
    assert all(r["predicted_category"] in seen for r in got)


def test_forecast_covers_three_months_after_each_category(spark, small_dir):
    clean = reports.clean_orders(spark, small_dir)
    last = {r["category"]: r["m"] for r in clean.groupBy("category").agg(F.max("year_month").alias("m")).collect()}
    rows = reports.monthly_revenue_forecast(spark, small_dir).collect()
    assert len(rows) == 3 * len(last)
    for r in rows:
        assert r["year_month"] > last[r["category"]]
        assert r["forecast_revenue"] >= 0


def test_kmeans_segments_every_customer(spark, small_dir):
    clean = reports.clean_orders(spark, small_dir)
    customers = clean.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    seg = reports.customer_kmeans_segments(spark, small_dir)
    assert seg.count() == customers
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_approximate_distinct_within_five_percent(spark, mid_dir):
    clean = reports.clean_orders(spark, mid_dir)
    exact = {
        r["year_month"]: r["n"]
        for r in clean.groupBy("year_month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {r["year_month"]: r["approx_customers"] for r in approx.approx_distinct_customers_by_month(clean).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_of_rank(spark, mid_dir):
    clean = reports.clean_orders(spark, mid_dir)
    values = {}
    for r in clean.select("category", "revenue").collect():
        values.setdefault(r["category"], []).append(r["revenue"])
    for r in approx.approx_revenue_quantiles_by_category(clean).collect():
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = sum(1 for v in vs if v < r[col])
            upto = sum(1 for v in vs if v <= r[col])
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_heavy_hitters_are_all_found(spark, small_dir):
    clean = reports.clean_orders(spark, small_dir)
    total = clean.count()
    exact = {r["product"]: r["n"] for r in clean.groupBy("product").agg(F.count(F.lit(1)).alias("n")).collect()}
    heavy = {p for p, n in exact.items() if n >= 0.02 * total}
    got = {r["product"]: r["est_lines"] for r in approx.approx_top_products(clean).collect()}
    assert heavy <= set(got)
    for p, n in got.items():
        assert n >= 0.02 * total * 0.95


def _points(spark):
    # Small made-up points: three loose clusters, a repeated point and a column without
    # spread, so the scaler's zero-deviation case is exercised.
    rows = [
        (1, 0.0, 0.1, 5.0, 0.0),
        (2, 0.2, 0.0, 5.0, 0.0),
        (3, 0.1, 0.3, 5.0, 1.0),
        (4, 4.0, 4.2, 5.0, 1.0),
        (5, 4.1, 3.9, 5.0, 1.0),
        (6, 4.1, 3.9, 5.0, 1.0),
        (7, -3.0, 6.0, 5.0, 0.0),
        (8, -3.2, 6.1, 5.0, 1.0),
        (9, 10.0, -2.0, 5.0, 0.0),
    ]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, y double")

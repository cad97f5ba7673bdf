"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``; both keep fixed-size state per
group and merge partially, so their cost does not grow with group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

# Relative standard deviation for distinct counts: estimates land well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(clean: DataFrame) -> DataFrame:
    """Estimated distinct non-null customer ids per month (the month set is exact)."""
    return (
        clean.groupBy("year_month")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))
        .orderBy("year_month")
    )


def approx_revenue_quantiles_by_category(clean: DataFrame) -> DataFrame:
    """Exact line count and approximate median, 90th and 99th percentile of revenue."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        clean.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "category",
            "lines",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("category")
    )


def approx_top_products(clean: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products sold on at least ``min_share`` of clean lines, with their line counts.

    The counts are grouped exactly: with partial aggregation each task sends one row
    per product it saw, which is already as small as a frequency sketch and has no
    error, so the estimate equals the true count.
    """
    # One row per product, stored: the total is their sum, so the lines are cleaned once.
    counts = materialize(clean.groupBy("product").agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return (
        counts.filter(F.col("est_lines") >= F.lit(min_share * total))
        .orderBy(F.desc("est_lines"), "product")
    )

"""The five summary tables built from clean order lines.

Each is a single-key grouping with partial aggregation before the shuffle. Null grouping
keys are left out explicitly. Orderings always name a tie-breaker, so results do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money_key
from orderlens.operators.quality_sql import with_clean_orders


def require_revenue(clean: DataFrame) -> None:
    """Refuse a frame that has not been through cleaning (no revenue column)."""
    if "revenue" not in clean.columns:
        raise ValueError("missing required columns: ['revenue']")


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Revenue per category, highest first."""
    require_revenue(clean)
    return (
        clean.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(money_key("total_revenue").desc(), "category")
    )


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Revenue, distinct non-null order ids and units per calendar month, oldest first."""
    require_revenue(clean)
    return (
        clean.filter(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("year_month")
    )


def top_products(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with most revenue; a tie at the cut does not add rows."""
    require_revenue(clean)
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(money_key("total_revenue").desc(), "product")
        .limit(n)
    )


def status_breakdown(clean: DataFrame) -> DataFrame:
    """Lines with an order id (not distinct orders) and revenue per normalized status."""
    require_revenue(clean)
    return (
        clean.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(money_key("total_revenue").desc(), "status")
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """Spend, distinct orders and mean revenue per line for each customer id."""
    require_revenue(clean)
    return (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("total_spend"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("revenue").alias("avg_order_value"),
        )
        .orderBy(money_key("total_spend").desc(), "customer_id")
    )


def build_summaries(clean: DataFrame) -> dict[str, DataFrame]:
    """All five summaries by table name, in build order."""
    return {
        "revenue_by_category": revenue_by_category(clean),
        "monthly_totals": monthly_totals(clean),
        "top_products": top_products(clean),
        "status_breakdown": status_breakdown(clean),
        "customer_summary": customer_summary(clean),
    }


# The five summaries stated as DuckDB SQL over a ``clean_orders`` relation, and as
# complete statements over the ``order_rows`` view.
SUMMARY_QUERIES = {
    "revenue_by_category": (
        "SELECT category, sum(revenue) AS total_revenue FROM clean_orders WHERE category IS NOT NULL "
        "GROUP BY category ORDER BY total_revenue DESC, category"
    ),
    "monthly_totals": (
        "SELECT year_month, sum(revenue) AS total_revenue, "
        "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, "
        "CAST(sum(quantity) AS BIGINT) AS total_quantity FROM clean_orders GROUP BY year_month ORDER BY year_month"
    ),
    "top_products": (
        "SELECT product, sum(revenue) AS total_revenue FROM clean_orders GROUP BY product "
        "ORDER BY total_revenue DESC, product LIMIT 5"
    ),
    "status_breakdown": (
        "SELECT status, CAST(count(order_id) AS BIGINT) AS order_count, sum(revenue) AS total_revenue "
        "FROM clean_orders WHERE status IS NOT NULL GROUP BY status ORDER BY total_revenue DESC, status"
    ),
    "customer_summary": (
        "SELECT customer_id, sum(revenue) AS total_spend, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, "
        "avg(revenue) AS avg_order_value FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id "
        "ORDER BY total_spend DESC, customer_id"
    ),
}
REVENUE_BY_CATEGORY_SQL = with_clean_orders(SUMMARY_QUERIES["revenue_by_category"])
MONTHLY_TOTALS_SQL = with_clean_orders(SUMMARY_QUERIES["monthly_totals"])
TOP_PRODUCTS_SQL = with_clean_orders(SUMMARY_QUERIES["top_products"])
STATUS_BREAKDOWN_SQL = with_clean_orders(SUMMARY_QUERIES["status_breakdown"])
CUSTOMER_SUMMARY_SQL = with_clean_orders(SUMMARY_QUERIES["customer_summary"])


def over_published_sql(query: str) -> str:
    """A query over the published tables, with each table stated as a CTE over the
    ``order_rows`` view."""
    ctes = "".join(f", {name} AS ({body})" for name, body in SUMMARY_QUERIES.items())
    return with_clean_orders(ctes + "\n" + query)

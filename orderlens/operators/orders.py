"""Order-level reports: totals per order id, order sizes, reused order ids and the
customer groups that reused ids tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.graph import connected_components
from orderlens.operators.quality_sql import annotated_sql, typed_sql, with_clean_orders, with_cte


def order_totals(clean: DataFrame) -> DataFrame:
    """Lines, units, revenue, distinct products and customers, first and last date
    per order id."""
    return (
        clean.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("revenue").alias("order_revenue"),
            F.count_distinct("product").alias("products"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def order_size_distribution(clean: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more clean lines."""
    sizes = (
        clean.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
    )
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders")).orderBy("lines_per_order")


def order_id_conflicts(clean: DataFrame) -> DataFrame:
    """Order ids used with more than one customer or more than one date."""
    per_order = (
        clean.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("date").alias("dates"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return per_order.filter((F.col("customers") > 1) | (F.col("dates") > 1))


def linked_order_customers(clean: DataFrame) -> DataFrame:
    """Customer ids tied together through shared order ids, as connected components.

    Only orders with two or more customers link anyone, so the graph is built from
    those alone. Each such order links its customers to its least customer (a star,
    not all pairs), which keeps the components and adds at most one edge per
    customer and order.
    """
    pairs = (
        clean.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
    )
    hubs = pairs.groupBy("order_id").agg(
        F.min("customer_id").alias("_hub"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    edges = pairs.join(hubs, "order_id").filter(F.col("customer_id") != F.col("_hub")).select(
        F.col("customer_id").alias("src"), F.col("_hub").alias("dst")
    ).distinct()
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        components.join(sizes, "component")
        .select(F.col("vertex").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
    )


def double_counted_lines(clean: DataFrame) -> DataFrame:
    """Order lines that the clean table (with ``export_id``) holds more than once, because the
    copies differ in category, status or spelling, and the revenue counted too much."""
    return (
        clean.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_id", "date", "product", "quantity", "unit_price")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("export_id").alias("exports"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .filter("copies > 1")
        .select(
            "first_row_no",
            "order_id",
            "copies",
            "exports",
            "statuses",
            ((F.col("copies") - 1) * F.col("quantity") * F.col("unit_price")).alias("surplus_revenue"),
        )
    )


# The order reports stated as DuckDB SQL over the ``order_rows`` view.
ORDER_TOTALS_SQL = with_clean_orders(
    "SELECT order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity, "
    "sum(revenue) AS order_revenue, CAST(count(DISTINCT product) AS BIGINT) AS products, "
    "CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, min(date) AS first_date, max(date) AS last_date "
    "FROM clean_orders WHERE order_id IS NOT NULL GROUP BY 1 ORDER BY 1"
)
ORDER_SIZE_DISTRIBUTION_SQL = with_clean_orders(
    "SELECT lines_per_order, CAST(count(*) AS BIGINT) AS orders FROM ("
    "SELECT order_id, CAST(count(*) AS BIGINT) AS lines_per_order FROM clean_orders "
    "WHERE order_id IS NOT NULL GROUP BY 1) GROUP BY 1 ORDER BY 1"
)
ORDER_ID_CONFLICTS_SQL = with_clean_orders(
    "SELECT order_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, "
    "CAST(count(DISTINCT date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS lines FROM clean_orders "
    "WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT date) > 1 "
    "ORDER BY 1"
)
DOUBLE_COUNTED_LINES_SQL = with_cte(
    "clean_orders",
    typed_sql(annotated_sql(), "row_no, export_id"),
    "SELECT min(row_no) AS first_row_no, order_id, count(*) AS copies, count(DISTINCT export_id) AS exports, "
    "coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses, "
    "sum(revenue) - max(revenue) AS surplus_revenue FROM clean_orders WHERE order_id IS NOT NULL "
    "GROUP BY order_id, customer_id, date, product, quantity, unit_price HAVING count(*) > 1",
)

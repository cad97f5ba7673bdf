"""Customer reports: regions, lifetime, cohorts, RFM scores, new versus returning,
category mix, revenue concentration and unknown customers.

Order lines are first reduced to one row per (customer, order) or per customer, so the
customer holding a tenth of all lines becomes a handful of rows before any join. The
customer master is a fixed extract (it does not grow with order data); it is joined
with a plain join, which Spark turns into a broadcast where its size allows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.functions.money import money_key
from orderlens.operators.quality_sql import strip_sql, with_clean_orders
from orderlens.operators.scan import prefix_aggregate, rank_by
from orderlens.session import materialize


def customer_region_table(regions: DataFrame) -> DataFrame:
    """customer_id with its region lower-cased and stripped; null when blank."""
    region = T.strip(F.lower("region"))
    return regions.select(
        "customer_id", F.when(region != "", region).alias("region"), "segment"
    )


def _with_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    joined = facts.join(customer_region_table(regions).select("customer_id", "region"), "customer_id", "left")
    return joined.withColumn("region", F.coalesce("region", F.lit("unknown")))


def regional_revenue(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue, customers, orders and lines per customer region ('unknown' when the
    customer is null, not in the master, or has a blank region)."""
    per_order = clean.groupBy("customer_id", "order_id").agg(
        F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines")
    )
    joined = _with_region(per_order, regions)
    return (
        joined.groupBy("region")
        .agg(
            F.sum("_revenue").alias("total_revenue"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("_lines").cast("long").alias("lines"),
        )
        .orderBy(money_key("total_revenue").desc(), "region")
    )


def top_customers_per_region(clean: DataFrame, regions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest spenders within each region, ties by customer id."""
    spend = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("total_spend"))
    )
    joined = _with_region(spend, regions)
    w = Window.partitionBy("region").orderBy(money_key("total_spend").desc(), "customer_id")
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("region", F.col("rank").cast("int"), "customer_id", "total_spend")
        .orderBy("region", "rank")
    )


def customer_lifetime(clean: DataFrame) -> DataFrame:
    """First and last order day, active months, distinct orders, lines and spend."""
    return (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(F.to_date("date")).alias("first_order_date"),
            F.max(F.to_date("date")).alias("last_order_date"),
            F.count_distinct("year_month").alias("active_months"),
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("total_spend"),
        )
    )


def _customer_months(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "year_month")
        .agg(F.sum("revenue").alias("_revenue"))
        .withColumn(
            "_m",
            F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int"),
        )
    )


def monthly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active again k months later.

    Each customer is reduced to the set of months in which it has a clean line. The
    set is combined map-side and holds at most one entry per calendar month however
    many lines the customer has, so the report is one shuffle on the customer and a
    small aggregation by (cohort, months since). Every customer is active in its own
    cohort month, so a cohort's size is its count at zero months since.
    """
    months = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("year_month").alias("_months"))
    )
    active = months.select(
        F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("year_month")
    )
    counts = active.groupBy(
        "cohort_month",
        (_month_number("year_month") - _month_number("cohort_month")).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per (cohort, months since): a window over a cohort's rows is small.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        counts.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )


def _month_number(year_month: str):
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int")


def customer_rfm_segments(clean: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary values per customer with quintile scores 1-5.

    A score is ``1 + floor(5 * (r - 1) / n)`` where ``r`` is the customer's rank in the
    order that puts better values later (ties share the lowest rank). Ranks come from
    the distributed prefix scan over distinct values, never a single-task window.
    """
    base = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date("date")).alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("int"))
    )
    # One row per customer, stored once: the three rank scans and the count read it
    # instead of re-reading the order lines.
    base = materialize(base)
    ranked = rank_by(base, "recency_days", "_r_rank", descending=True)
    ranked = rank_by(ranked, "frequency", "_f_rank")
    ranked = rank_by(ranked.withColumn("_m_key", money_key("monetary")), "_m_key", "_m_rank")
    # The customer count is one scalar; it enters the plan as a literal.
    n = base.count()

    def score(rank_col: str):
        return (F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_rank").alias("r_score"),
        score("_f_rank").alias("f_score"),
        score("_m_rank").alias("m_score"),
    )


def new_vs_returning_monthly(clean: DataFrame) -> DataFrame:
    """Per month: first-time customers versus customers seen in an earlier month."""
    months = _customer_months(clean)
    first = months.groupBy("customer_id").agg(F.min("_m").alias("_first_m"))
    tagged = months.join(first, "customer_id").withColumn("_new", F.col("_m") == F.col("_first_m"))
    return (
        tagged.groupBy("year_month")
        .agg(
            F.count_if("_new").alias("new_customers"),
            F.count_if(~F.col("_new")).alias("returning_customers"),
            F.coalesce(F.sum(F.when(F.col("_new"), F.col("_revenue"))), F.lit(0.0)).alias("new_revenue"),
            F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_revenue"))), F.lit(0.0)).alias(
                "returning_revenue"
            ),
        )
        .orderBy("year_month")
    )


def customer_category_mix(clean: DataFrame) -> DataFrame:
    """Each customer's spend per category and its share of the customer's spend."""
    cells = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("revenue").alias("spend"))
    )
    totals = cells.groupBy("customer_id").agg(F.sum("spend").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("spend") / F.col("_total"))
    return cells.join(totals, "customer_id").select(
        "customer_id", "category", "spend", share.alias("spend_share")
    )


def revenue_concentration(customer_summary: DataFrame, percents=(1, 10, 50)) -> DataFrame:
    """Share of revenue from the top 1, 10 and 50 percent of customers by spend.

    Customers are reduced to distinct spend values with counts; a prefix scan in
    descending spend gives, for each value, how many customers and how much spend come
    before it. The top-k sum is then the spend before the value holding position k plus
    the tied customers taken from it, so no customer list is ever ordered in one task.
    """
    # Stored once, so both scans and the totals see the same sums.
    spend = materialize(customer_summary.select("customer_id", "total_spend"))
    values = spend.groupBy("total_spend").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_spend").alias("_s"))
    values = values.withColumn("_key", -F.col("total_spend"))
    values = prefix_aggregate(values, "_key", "_n", "sum", strict=True, out="_n_before")
    values = prefix_aggregate(values, "_key", "_s", "sum", strict=True, out="_s_before")
    totals = spend.agg(F.count(F.lit(1)).alias("n"), F.sum("total_spend").alias("total")).first()
    n, total = int(totals["n"]), totals["total"]
    parts = []
    for p in percents:
        k = math.ceil(p * n / 100)
        # Exactly one distinct spend value holds position k in descending order.
        holder = (F.col("_n_before") < F.lit(k)) & (F.lit(k) <= F.col("_n_before") + F.col("_n"))
        top_sum = F.col("_s_before") + (F.lit(k) - F.col("_n_before")) * F.col("total_spend")
        share = top_sum / F.lit(total) if total else F.lit(None).cast("double")
        parts.append(
            values.filter(holder).select(
                F.lit(int(p)).cast("int").alias("top_percent"),
                F.lit(int(k)).cast("long").alias("customers"),
                share.alias("revenue_share"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("top_percent")


def unknown_customers(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Clean customer ids that the customer master does not know (exact text)."""
    per_customer = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("total_revenue"))
    )
    known = regions.select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti")



def signup_after_first_order(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers whose recorded sign-up day in the customer master lies after their
    first clean order day: a master-data error, since nobody orders before signing
    up. ``days_after`` is how many days the sign-up trails the first order."""
    first = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.to_date("date")).alias("first_order_date"))
    )
    signups = regions.filter(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    joined = first.join(signups, "customer_id")
    return (
        joined.filter(F.col("signup_date") > F.col("first_order_date"))
        .select(
            "customer_id",
            "signup_date",
            "first_order_date",
            F.datediff("signup_date", "first_order_date").alias("days_after"),
        )
    )


# The customer reports stated as DuckDB SQL over the ``order_rows`` and
# ``customer_regions`` views.
_REGION = strip_sql("lower(region)")
_WITH_REGIONS = (
    f", regions AS (SELECT customer_id, CASE WHEN {_REGION} <> '' THEN {_REGION} END AS region "
    "FROM customer_regions), "
    "lines AS (SELECT c.*, coalesce(r.region, 'unknown') AS region FROM clean_orders c "
    "LEFT JOIN regions r ON r.customer_id = c.customer_id)\n"
)
REGIONAL_REVENUE_SQL = with_clean_orders(
    _WITH_REGIONS
    + "SELECT region, sum(revenue) AS total_revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS lines "
    "FROM lines GROUP BY region ORDER BY total_revenue DESC, region"
)
TOP_CUSTOMERS_PER_REGION_SQL = with_clean_orders(
    _WITH_REGIONS
    + "SELECT region, CAST(rank AS INTEGER) AS rank, customer_id, total_spend FROM ("
    "SELECT region, customer_id, total_spend, row_number() OVER (PARTITION BY region "
    "ORDER BY total_spend DESC, customer_id) AS rank FROM ("
    "SELECT region, customer_id, sum(revenue) AS total_spend FROM lines WHERE customer_id IS NOT NULL "
    "GROUP BY 1, 2)) WHERE rank <= 5 ORDER BY region, rank"
)
CUSTOMER_LIFETIME_SQL = with_clean_orders(
    "SELECT customer_id, min(CAST(date AS DATE)) AS first_order_date, max(CAST(date AS DATE)) AS last_order_date, "
    "CAST(count(DISTINCT year_month) AS BIGINT) AS active_months, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS lines, "
    "sum(revenue) AS total_spend FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1"
)
_MONTH_KEY = "CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT)"
MONTHLY_COHORT_RETENTION_SQL = with_clean_orders(
    f", m AS (SELECT DISTINCT customer_id, year_month, {_MONTH_KEY} AS k FROM clean_orders "
    "WHERE customer_id IS NOT NULL), "
    "c AS (SELECT customer_id, min(year_month) AS cohort_month, min(k) AS ck FROM m GROUP BY 1), "
    "z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)\n"
    "SELECT c.cohort_month, CAST(m.k - c.ck AS INTEGER) AS months_since, "
    "CAST(count(DISTINCT m.customer_id) AS BIGINT) AS active_customers, CAST(z.cohort_size AS BIGINT) AS cohort_size, "
    "count(DISTINCT m.customer_id) / z.cohort_size AS retention "
    "FROM m JOIN c USING (customer_id) JOIN z USING (cohort_month) "
    "GROUP BY c.cohort_month, m.k - c.ck, z.cohort_size ORDER BY 1, 2"
)
CUSTOMER_RFM_SEGMENTS_SQL = with_clean_orders(
    ", b AS (SELECT customer_id, CAST(DATE '2025-01-01' - max(CAST(date AS DATE)) AS INTEGER) AS recency_days, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, sum(revenue) AS monetary FROM clean_orders "
    "WHERE customer_id IS NOT NULL GROUP BY 1)\n"
    "SELECT customer_id, recency_days, frequency, monetary, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY round(monetary, 6)) - 1) / count(*) OVER ()) AS INTEGER) AS m_score "
    "FROM b ORDER BY customer_id"
)
NEW_VS_RETURNING_MONTHLY_SQL = with_clean_orders(
    ", m AS (SELECT customer_id, year_month, sum(revenue) AS revenue FROM clean_orders "
    "WHERE customer_id IS NOT NULL GROUP BY 1, 2), "
    "f AS (SELECT customer_id, min(year_month) AS first_month FROM m GROUP BY 1)\n"
    "SELECT year_month, CAST(count(*) FILTER (WHERE year_month = first_month) AS BIGINT) AS new_customers, "
    "CAST(count(*) FILTER (WHERE year_month > first_month) AS BIGINT) AS returning_customers, "
    "coalesce(sum(revenue) FILTER (WHERE year_month = first_month), 0.0) AS new_revenue, "
    "coalesce(sum(revenue) FILTER (WHERE year_month > first_month), 0.0) AS returning_revenue "
    "FROM m JOIN f USING (customer_id) GROUP BY 1 ORDER BY 1"
)
CUSTOMER_CATEGORY_MIX_SQL = with_clean_orders(
    "SELECT customer_id, category, spend, CASE WHEN sum(spend) OVER (PARTITION BY customer_id) <> 0 "
    "THEN spend / sum(spend) OVER (PARTITION BY customer_id) END AS spend_share FROM ("
    "SELECT customer_id, category, sum(revenue) AS spend FROM clean_orders WHERE customer_id IS NOT NULL "
    "GROUP BY 1, 2) ORDER BY 1, 2"
)
REVENUE_CONCENTRATION_SQL = with_clean_orders(
    ", s AS (SELECT customer_id, sum(revenue) AS total_spend FROM clean_orders WHERE customer_id IS NOT NULL "
    "GROUP BY 1), r AS (SELECT total_spend, row_number() OVER (ORDER BY total_spend DESC, customer_id) AS pos, "
    "count(*) OVER () AS n, sum(total_spend) OVER () AS total FROM s), "
    "p AS (SELECT unnest([1, 10, 50]) AS top_percent)\n"
    "SELECT CAST(p.top_percent AS INTEGER) AS top_percent, CAST(ceil(p.top_percent * max(r.n) / 100) AS BIGINT) "
    "AS customers, sum(r.total_spend) FILTER (WHERE r.pos <= ceil(p.top_percent * r.n / 100)) / max(r.total) "
    "AS revenue_share FROM p, r GROUP BY p.top_percent ORDER BY 1"
)
UNKNOWN_CUSTOMERS_SQL = with_clean_orders(
    "SELECT customer_id, CAST(count(*) AS BIGINT) AS lines, sum(revenue) AS total_revenue FROM clean_orders c "
    "WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_regions r "
    "WHERE r.customer_id = c.customer_id) GROUP BY 1 ORDER BY 1"
)
SIGNUP_AFTER_FIRST_ORDER_SQL = with_clean_orders(
    ", f AS (SELECT customer_id, min(CAST(date AS DATE)) AS first_order_date FROM clean_orders "
    "WHERE customer_id IS NOT NULL GROUP BY 1)\n"
    "SELECT f.customer_id, r.signup_date, f.first_order_date, "
    "CAST(r.signup_date - f.first_order_date AS INTEGER) AS days_after "
    "FROM f JOIN customer_regions r ON r.customer_id = f.customer_id "
    "WHERE r.signup_date IS NOT NULL AND r.signup_date > f.first_order_date ORDER BY 1"
)

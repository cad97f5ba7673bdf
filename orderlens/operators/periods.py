"""Revenue over time: days, weeks, months, running totals, growth and anomalies.

Everything is grouped first, so later steps work on one row per period. Periods that are read
more than once are stored, so the order lines are cleaned once. Running totals
use the bucketed prefix scan instead of a window over all periods in one task; the
trailing four-week statistics of a day are computed by a bounded fan-out join (each day
sends its revenue to the 28 days after it), which needs no global ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quality_sql import with_clean_orders
from orderlens.operators.scan import prefix_aggregate
from orderlens.session import materialize


def _month_index(ym: str = "year_month"):
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per Monday-started week."""
    return (
        clean.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("week_start")
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per calendar day."""
    return (
        clean.groupBy(F.to_date("date").alias("order_date"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .orderBy("order_date")
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year_month").agg(F.sum("revenue").alias("total_revenue"))


def running_revenue_by_month(clean: DataFrame) -> DataFrame:
    """Monthly revenue with the running total since the first month."""
    months = materialize(monthly_revenue(clean).withColumn("_m", _month_index()))
    scanned = prefix_aggregate(months, "_m", "total_revenue", "sum", out="cumulative_revenue")
    return scanned.select("year_month", "total_revenue", "cumulative_revenue").orderBy("year_month")


def month_over_month_growth(clean: DataFrame) -> DataFrame:
    """Monthly revenue against the calendar month before (a join on month - 1)."""
    months = materialize(monthly_revenue(clean).withColumn("_m", _month_index()))
    previous = months.select(
        (F.col("_m") + 1).alias("_m"), F.col("total_revenue").alias("previous_revenue")
    )
    joined = months.join(previous, "_m", "left")
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
        (F.col("total_revenue") - F.col("previous_revenue")) / F.col("previous_revenue"),
    )
    return joined.select(
        "year_month", "total_revenue", "previous_revenue", growth.alias("growth")
    ).orderBy("year_month")


def status_by_month(clean: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per month and normalized status."""
    return (
        clean.filter(F.col("status").isNotNull())
        .groupBy("year_month", "status")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy("year_month", "status")
    )


def refund_rate_by_month(clean: DataFrame) -> DataFrame:
    """Refunded share of revenue per month."""
    refunded = F.col("status") == F.lit("refunded")
    out = clean.groupBy("year_month").agg(
        F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum(F.when(refunded, F.col("revenue"))), F.lit(0.0)).alias("refunded_revenue"),
    )
    share = F.when(F.col("total_revenue") != 0, F.col("refunded_revenue") / F.col("total_revenue"))
    return out.withColumn("refund_share", share).orderBy("year_month")


def category_month_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and units per (category, month) with the category's share of the month."""
    cells = materialize(
        clean.groupBy("category", "year_month").agg(
            F.sum("revenue").alias("total_revenue"), F.sum("quantity").alias("total_quantity")
        )
    )
    month_totals = cells.groupBy("year_month").agg(F.sum("total_revenue").alias("_month_total"))
    joined = cells.join(month_totals, "year_month")
    share = F.when(F.col("_month_total") != 0, F.col("total_revenue") / F.col("_month_total"))
    return joined.select(
        "category", "year_month", "total_revenue", "total_quantity", share.alias("month_share")
    ).orderBy("year_month", "category")


def category_month_rollup(clean: DataFrame) -> DataFrame:
    """Revenue and lines per (category, month), per category and overall in one result;
    ``level`` 0, 1 and 2 tells the three kinds of row apart."""
    rolled = clean.rollup("category", "year_month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "category", "year_month", "total_revenue", "lines").orderBy(
        "level", "category", "year_month"
    )


def daily_revenue_anomalies(clean: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue departs from the previous ``window_days`` days by more than
    ``threshold`` sample standard deviations. Days without rows count as 0."""
    daily = materialize(clean.groupBy(F.to_date("date").alias("order_date")).agg(F.sum("revenue").alias("revenue")))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date")
    )
    days = calendar.join(daily, "order_date", "left").select(
        "order_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    offsets = F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("_offset")
    sent = days.select(
        "order_date", F.col("revenue").alias("_past_revenue"), offsets
    ).select(F.date_add("order_date", F.col("_offset")).alias("order_date"), "_past_revenue")
    trailing = sent.groupBy("order_date").agg(
        F.avg("_past_revenue").alias("trailing_mean"),
        F.stddev_samp("_past_revenue").alias("trailing_stdev"),
        F.count(F.lit(1)).alias("_n"),
    )
    # A day hears from all window_days predecessors only when that many calendar days
    # precede it, so the count alone selects the days with a full trailing window.
    scored = days.join(trailing, "order_date").filter(F.col("_n") == window_days)
    z = F.when(
        F.col("trailing_stdev") != 0,
        (F.col("revenue") - F.col("trailing_mean")) / F.col("trailing_stdev"),
    )
    return (
        scored.withColumn("z_score", z)
        .select(
            "order_date",
            "revenue",
            "trailing_mean",
            "trailing_stdev",
            "z_score",
            F.coalesce(F.abs("z_score") > threshold, F.lit(False)).alias("anomaly"),
        )
        .orderBy("order_date")
    )


# The period reports stated as DuckDB SQL over the ``order_rows`` view.
WEEKLY_TOTALS_SQL = with_clean_orders(
    "SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, sum(revenue) AS total_revenue, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity "
    "FROM clean_orders GROUP BY 1 ORDER BY 1"
)
DAILY_REVENUE_SQL = with_clean_orders(
    "SELECT CAST(date AS DATE) AS order_date, sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM clean_orders GROUP BY 1 ORDER BY 1"
)
RUNNING_REVENUE_BY_MONTH_SQL = with_clean_orders(
    "SELECT year_month, total_revenue, sum(total_revenue) OVER (ORDER BY year_month) AS cumulative_revenue "
    "FROM (SELECT year_month, sum(revenue) AS total_revenue FROM clean_orders GROUP BY 1) ORDER BY year_month"
)
MONTH_OVER_MONTH_GROWTH_SQL = with_clean_orders(
    "WITH m AS (SELECT year_month, sum(revenue) AS total_revenue, "
    "CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS k "
    "FROM clean_orders GROUP BY 1) "
    "SELECT a.year_month, a.total_revenue, b.total_revenue AS previous_revenue, "
    "CASE WHEN b.total_revenue <> 0 THEN (a.total_revenue - b.total_revenue) / b.total_revenue END AS growth "
    "FROM m a LEFT JOIN m b ON b.k = a.k - 1 ORDER BY a.year_month"
)
STATUS_BY_MONTH_SQL = with_clean_orders(
    "SELECT year_month, status, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, sum(revenue) AS total_revenue "
    "FROM clean_orders WHERE status IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)
REFUND_RATE_BY_MONTH_SQL = with_clean_orders(
    "SELECT year_month, total_revenue, refunded_revenue, "
    "CASE WHEN total_revenue <> 0 THEN refunded_revenue / total_revenue END AS refund_share FROM ("
    "SELECT year_month, sum(revenue) AS total_revenue, "
    "coalesce(sum(revenue) FILTER (WHERE status = 'refunded'), 0.0) AS refunded_revenue "
    "FROM clean_orders GROUP BY 1) ORDER BY year_month"
)
CATEGORY_MONTH_REVENUE_SQL = with_clean_orders(
    "SELECT category, year_month, total_revenue, total_quantity, "
    "CASE WHEN sum(total_revenue) OVER (PARTITION BY year_month) <> 0 "
    "THEN total_revenue / sum(total_revenue) OVER (PARTITION BY year_month) END AS month_share FROM ("
    "SELECT category, year_month, sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity "
    "FROM clean_orders GROUP BY 1, 2) ORDER BY year_month, category"
)
CATEGORY_MONTH_ROLLUP_SQL = with_clean_orders(
    "SELECT CAST(CASE grouping(category, year_month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, "
    "category, year_month, sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS lines "
    "FROM clean_orders GROUP BY ROLLUP (category, year_month) ORDER BY 1, 2, 3"
)
DAILY_REVENUE_ANOMALIES_SQL = with_clean_orders(
    "WITH d AS (SELECT CAST(date AS DATE) AS order_date, sum(revenue) AS revenue FROM clean_orders GROUP BY 1), "
    "cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) "
    "AS order_date FROM d), "
    "s AS (SELECT cal.order_date, coalesce(d.revenue, 0.0) AS revenue FROM cal LEFT JOIN d USING (order_date)), "
    "w AS (SELECT order_date, revenue, "
    "avg(revenue) OVER (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean, "
    "stddev_samp(revenue) OVER (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_stdev, "
    "count(*) OVER (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS n FROM s) "
    "SELECT order_date, revenue, trailing_mean, trailing_stdev, "
    "CASE WHEN trailing_stdev <> 0 THEN (revenue - trailing_mean) / trailing_stdev END AS z_score, "
    "coalesce(abs(CASE WHEN trailing_stdev <> 0 THEN (revenue - trailing_mean) / trailing_stdev END) > 3, false) "
    "AS anomaly FROM w WHERE n = 28 ORDER BY order_date"
)

"""Product reports: per-category top lists, refund rates, monthly ranks, price history,
price outliers, spelling variants, category consistency and products bought together.

All of them aggregate first. Windows run only over aggregated rows, and the ranks within a
month are counted with the distributed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.functions.money import money_key
from orderlens.operators.quality_sql import blank_sql, missing_sql, strip_sql, with_clean_orders
from orderlens.operators.scan import prefix_aggregate
from orderlens.session import materialize, store


def top_products_per_category(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products of each category, ties by product."""
    cells = clean.groupBy("category", "product").agg(F.sum("revenue").alias("total_revenue"))
    w = Window.partitionBy("category").orderBy(money_key("total_revenue").desc(), "product")
    return (
        cells.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("category", "rank", "product", "total_revenue")
        .orderBy("category", "rank")
    )


def _refund_agg(clean: DataFrame, key: str, with_total: bool) -> DataFrame:
    refunded = F.col("status") == F.lit("refunded")
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(refunded, F.lit(False))).alias("refunded_lines"),
    ]
    if with_total:
        aggs.append(F.sum("revenue").alias("total_revenue"))
    aggs.append(F.coalesce(F.sum(F.when(refunded, F.col("revenue"))), F.lit(0.0)).alias("refunded_revenue"))
    out = clean.groupBy(key).agg(*aggs)
    cols = [key, "lines", "refunded_lines", (F.col("refunded_lines") / F.col("lines")).alias("refund_rate")]
    if with_total:
        cols.append("total_revenue")
    cols.append("refunded_revenue")
    return out.select(*cols).orderBy(key)


def refund_rate_by_category(clean: DataFrame) -> DataFrame:
    """Share of lines refunded per category, with total and refunded revenue."""
    return _refund_agg(clean, "category", with_total=True)


def refund_rate_by_product(clean: DataFrame) -> DataFrame:
    """Share of lines refunded per product, with refunded revenue."""
    return _refund_agg(clean, "product", with_total=False)


def product_monthly_rank(clean: DataFrame) -> DataFrame:
    """Every product's dense revenue rank within each month (1 = highest)."""
    cells = clean.groupBy("year_month", "product").agg(F.sum("revenue").alias("total_revenue"))
    # Stored: the sums are joined to their ranks, so they must not be added up again.
    cells = materialize(cells.withColumn("_key", -money_key("total_revenue")))
    sums = cells.select("year_month", "_key").distinct().withColumn("_one", F.lit(1))
    ranks = prefix_aggregate(sums, "_key", "_one", group_cols=["year_month"], out="_rank")
    return cells.join(ranks.select("year_month", "_key", "_rank"), ["year_month", "_key"]).select(
        "year_month", "product", "total_revenue", F.col("_rank").cast("int").alias("revenue_rank")
    )


def product_price_history(clean: DataFrame) -> DataFrame:
    """Each distinct unit price of a product: first and last day seen and line count."""
    return (
        clean.groupBy("product", "unit_price")
        .agg(
            F.min(F.to_date("date")).alias("first_date"),
            F.max(F.to_date("date")).alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def price_outliers(clean: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Lines priced below ``low`` or above ``high`` times the product's median price,
    or not above zero. The exact median aggregate keeps one count per distinct price,
    so its state stays small and merges partially."""
    medians = clean.groupBy("product").agg(F.percentile("unit_price", 0.5).alias("median_price"))
    joined = clean.select("row_no", "product", "unit_price").join(medians, "product")
    far = (
        (F.col("unit_price") < F.col("median_price") * low)
        | (F.col("unit_price") > F.col("median_price") * high)
        | (F.col("unit_price") <= 0)
    )
    return joined.filter(far).select("row_no", "product", "unit_price", "median_price")


def product_spelling_variants(annotated_raw: DataFrame) -> DataFrame:
    """Raw spellings that collapse to one product name after lower-casing and
    stripping, with the most common spelling (ties by code-point order)."""
    raw = annotated_raw.filter(~T.is_blank("product")).select(
        T.missing_to_null("product").alias("_raw")
    )
    spellings = raw.groupBy("_raw").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "product_key", T.strip(F.lower("_raw"))
    )
    w = Window.partitionBy("product_key").orderBy(F.desc("_n"), "_raw")
    best = spellings.withColumn("_pick", F.row_number().over(w))
    return (
        best.groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("_n").cast("long").alias("lines"),
            F.max(F.when(F.col("_pick") == 1, F.col("_raw"))).alias("most_common_spelling"),
        )
        .orderBy("product_key")
    )


def product_category_consistency(clean: DataFrame) -> DataFrame:
    """Categories a product is filed under and its most common category."""
    cells = clean.groupBy("product", "category").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("product").orderBy(F.desc("_n"), "category")
    ranked = cells.withColumn("_pick", F.row_number().over(w))
    out = ranked.groupBy("product").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("_n").cast("long").alias("lines"),
        F.max(F.when(F.col("_pick") == 1, F.col("category"))).alias("main_category"),
        F.max(F.when(F.col("_pick") == 1, F.col("_n"))).alias("_main_n"),
    )
    return out.select(
        "product", "categories", "lines", "main_category", (F.col("_main_n") / F.col("lines")).alias("main_share")
    ).orderBy("product")


def frequent_product_pairs(clean: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought in at least ``min_orders`` common orders.

    A pair can only reach ``min_orders`` if each product does, so products below the
    threshold are removed before pairing (the a-priori rule). Orders are reduced to
    distinct (order, product) rows, and each order pairs only its remaining products
    with each other through a self-join on the order id.
    """
    # Distinct (order, product) rows, stored once: the order count, the product
    # supports and the pairing all read them.
    baskets = store(
        clean.filter(F.col("order_id").isNotNull()).select("order_id", "product").distinct()
    )
    n_orders = baskets.select("order_id").distinct().count()
    frequent = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_orders")).filter(
        F.col("_orders") >= min_orders
    )
    kept = baskets.join(frequent.select("product"), "product", "left_semi")
    a = kept.select("order_id", F.col("product").alias("product_a"))
    b = kept.select("order_id", F.col("product").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return (
        counted.filter(F.col("orders") >= min_orders)
        .withColumn("support", F.col("orders") / F.lit(max(n_orders, 1)))
        .orderBy(F.desc("orders"), "product_a", "product_b")
    )


# The product reports stated as DuckDB SQL over the ``order_rows`` view.
TOP_PRODUCTS_PER_CATEGORY_SQL = with_clean_orders(
    "SELECT category, CAST(rank AS INTEGER) AS rank, product, total_revenue FROM ("
    "SELECT category, product, total_revenue, row_number() OVER (PARTITION BY category "
    "ORDER BY total_revenue DESC, product) AS rank FROM ("
    "SELECT category, product, sum(revenue) AS total_revenue FROM clean_orders GROUP BY 1, 2)) "
    "WHERE rank <= 3 ORDER BY category, rank"
)
REFUND_RATE_BY_CATEGORY_SQL = with_clean_orders(
    "SELECT category, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_lines, "
    "count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate, sum(revenue) AS total_revenue, "
    "coalesce(sum(revenue) FILTER (WHERE status = 'refunded'), 0.0) AS refunded_revenue "
    "FROM clean_orders GROUP BY 1 ORDER BY 1"
)
REFUND_RATE_BY_PRODUCT_SQL = with_clean_orders(
    "SELECT product, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_lines, "
    "count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate, "
    "coalesce(sum(revenue) FILTER (WHERE status = 'refunded'), 0.0) AS refunded_revenue "
    "FROM clean_orders GROUP BY 1 ORDER BY 1"
)
PRODUCT_MONTHLY_RANK_SQL = with_clean_orders(
    "SELECT year_month, product, total_revenue, CAST(dense_rank() OVER (PARTITION BY year_month "
    "ORDER BY round(total_revenue, 6) DESC) AS INTEGER) AS revenue_rank FROM ("
    "SELECT year_month, product, sum(revenue) AS total_revenue FROM clean_orders GROUP BY 1, 2) "
    "ORDER BY year_month, revenue_rank, product"
)
PRODUCT_PRICE_HISTORY_SQL = with_clean_orders(
    "SELECT product, unit_price, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date, "
    "CAST(count(*) AS BIGINT) AS lines FROM clean_orders GROUP BY 1, 2 ORDER BY 1, 2"
)
PRICE_OUTLIERS_SQL = with_clean_orders(
    ", m AS (SELECT product, quantile_cont(unit_price, 0.5) AS median_price FROM clean_orders GROUP BY 1)\n"
    "SELECT row_no, product, unit_price, median_price FROM clean_orders JOIN m USING (product) "
    "WHERE unit_price < median_price * 0.5 OR unit_price > median_price * 2 OR unit_price <= 0 ORDER BY row_no"
)
PRODUCT_SPELLING_VARIANTS_SQL = (
    "WITH raw AS (SELECT " + missing_sql("product") + " AS raw FROM order_rows WHERE NOT " + blank_sql("product")
    + "), s AS (SELECT raw, count(*) AS n, " + strip_sql("lower(raw)") + " AS product_key FROM raw GROUP BY raw)\n"
    "SELECT product_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS lines, "
    "first(raw ORDER BY n DESC, raw) AS most_common_spelling FROM s GROUP BY 1 ORDER BY 1"
)
PRODUCT_CATEGORY_CONSISTENCY_SQL = with_clean_orders(
    ", c AS (SELECT product, category, count(*) AS n FROM clean_orders GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, category) AS pick FROM c)\n"
    "SELECT product, CAST(count(*) AS BIGINT) AS categories, CAST(sum(n) AS BIGINT) AS lines, "
    "max(category) FILTER (WHERE pick = 1) AS main_category, max(n) FILTER (WHERE pick = 1) / sum(n) AS main_share "
    "FROM r GROUP BY 1 ORDER BY 1"
)
FREQUENT_PRODUCT_PAIRS_SQL = with_clean_orders(
    ", b AS (SELECT DISTINCT order_id, product FROM clean_orders WHERE order_id IS NOT NULL), "
    "n AS (SELECT count(DISTINCT order_id) AS n FROM b)\n"
    "SELECT x.product AS product_a, y.product AS product_b, CAST(count(*) AS BIGINT) AS orders, "
    "count(*) / max(n.n) AS support FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product, n "
    "GROUP BY 1, 2 HAVING count(*) >= 20 ORDER BY orders DESC, product_a, product_b"
)

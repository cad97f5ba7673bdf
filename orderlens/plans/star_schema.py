"""The clean orders as a star schema for reporting tools.

``fact_sales`` refers to ``dim_customer``, ``dim_date`` and ``dim_product`` by key. A product has
one version for each unbroken run of days on which most of its lines had the same category, so
that its sales can be reported under the category of their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.operators.quality_sql import strip_sql, with_clean_orders
from orderlens.plans import warehouse as W
from orderlens.session import store

UNKNOWN = "unknown"
#: Key of the customer of lines without a customer id.
NO_CUSTOMER = ""


def product_days(clean: DataFrame) -> DataFrame:
    """(product, order_day, category, product_version): the category that most of a product's
    lines of a day have, the first by name of equally many, and the version of that day."""
    lines = clean.groupBy("product", F.to_date("date").alias("order_day"), "category").count()
    most = lines.groupBy("product", "order_day").agg(F.min(F.struct((-F.col("count")).alias("n"), "category")).alias("most"))
    days = most.select("product", "order_day", "most.category")
    # One row a day for each product.
    order = Window.partitionBy("product").orderBy("order_day")
    changed = ~F.col("category").eqNullSafe(F.lag("category").over(order))
    return days.withColumn("changed", changed.cast("int")).select(
        "product", "order_day", "category", F.sum("changed").over(order).cast("int").alias("product_version")
    )


def dimensions(clean: DataFrame, customers: DataFrame, days: DataFrame) -> dict[str, DataFrame]:
    """The three dimension tables. ``dim_customer`` holds every customer of a clean line."""

    def plain(c: str):
        text = T.normalize_text(c, tokens=())
        return F.when(text != "", text).otherwise(UNKNOWN).alias(c)

    bought = clean.select(F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_key"), "customer_id").distinct()
    master = customers.groupBy(F.col("customer_id").alias("_id")).agg(F.min(F.struct(plain("region"), plain("segment"))).alias("known"))
    day = F.col("order_day")
    return {
        "dim_customer": bought.join(master, F.col("customer_id") == F.col("_id"), "left").select(
            "customer_key",
            "customer_id",
            *(F.coalesce(F.col(f"known.{c}"), F.lit(UNKNOWN)).alias(c) for c in ("region", "segment")),
        ),
        "dim_date": clean.select(F.to_date("date").alias("order_day")).distinct().select(
            "order_day",
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.month(day).alias("month"),
            F.weekofyear(day).alias("week"),
            F.dayofweek(day).alias("weekday"),
        ),
        "dim_product": days.groupBy("product", "product_version", "category").agg(
            F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day")
        ),
    }


def publish(spark: SparkSession, clean: DataFrame, customers: DataFrame, location: str) -> DataFrame:
    """Publish the schema's four tables under ``location`` and return :func:`sales`."""
    clean = store(clean)
    days = store(product_days(clean))
    for name, table in dimensions(clean, customers, days).items():
        W.publish_table(table, location, name)
    dated = clean.withColumn("order_day", F.to_date("date"))
    facts = dated.join(days.drop("category"), ["product", "order_day"]).select(
        "row_no", "order_day", F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_key"),
        "product", "product_version", "quantity", "revenue",
    )
    W.publish_table(facts, location, "fact_sales")
    return sales(spark, location)


def sales(spark: SparkSession, location: str) -> DataFrame:
    """The facts with what their dimensions say of them, one row for each clean line."""
    facts, customers, dates, products = (
        W.read_published(spark, location, name) for name in ("fact_sales", "dim_customer", "dim_date", "dim_product")
    )
    joined = facts.join(dates, "order_day").join(customers, "customer_key").join(products, ["product", "product_version"])
    return joined.select(
        "row_no", "order_day", "customer_id", "region", "segment", "product", "product_version", "category", "quantity", "revenue"
    )


def _plain_sql(column: str) -> str:
    return f"coalesce(nullif({strip_sql(f'lower({column})')}, ''), '{UNKNOWN}')"


# The joined facts stated as DuckDB SQL over ``order_rows`` and ``customer_regions``.
SALES_SQL = with_clean_orders(f"""
WITH lines AS (SELECT *, CAST(date AS DATE) AS order_day FROM clean_orders),
counted AS (SELECT product, order_day, category, count(*) AS n FROM lines GROUP BY ALL),
days AS (SELECT product, order_day, category FROM counted
  QUALIFY row_number() OVER (PARTITION BY product, order_day ORDER BY n DESC, category) = 1),
changes AS (SELECT *, category IS DISTINCT FROM lag(category) OVER (PARTITION BY product ORDER BY order_day) AS changed FROM days),
versions AS (SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY product ORDER BY order_day) AS INT) AS product_version FROM changes)
SELECT row_no, order_day, l.customer_id, {_plain_sql("region")} AS region, {_plain_sql("segment")} AS segment,
  product, product_version, v.category, quantity, revenue
FROM lines l JOIN versions v USING (product, order_day) LEFT JOIN customer_regions c ON l.customer_id = c.customer_id
""")

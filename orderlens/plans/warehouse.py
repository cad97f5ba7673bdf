"""Publishing tables to a folder of Parquet datasets and querying them with Spark SQL.

Every table is a directory ``<location>/<name>`` written with overwrite, so a rerun
replaces it and leaves tables of other names alone. Tables are replaced one at a time;
there is no atomicity across tables.
"""

from __future__ import annotations

import os
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.contract import PUBLISHED_CLEAN_COLUMNS, SUMMARY_TABLES

# The documented example queries over the published tables.
CATEGORY_REVENUE_SQL = (
    "SELECT category, total_revenue FROM revenue_by_category "
    "ORDER BY total_revenue DESC, category"
)
BEST_MONTH_SQL = (
    "SELECT year_month, total_revenue, order_count, total_quantity FROM monthly_totals "
    "ORDER BY total_revenue DESC, year_month LIMIT 1"
)
TOP_CUSTOMERS_SQL = (
    "SELECT customer_id, total_spend FROM customer_summary "
    "ORDER BY total_spend DESC, customer_id LIMIT 5"
)
REFUNDED_TOTALS_SQL = (
    "SELECT status, order_count, total_revenue FROM status_breakdown WHERE status = 'refunded'"
)
TOP_CATEGORIES_SQL = (
    "SELECT category, total_revenue FROM revenue_by_category "
    "ORDER BY total_revenue DESC, category LIMIT 5"
)

PUBLISHED_TABLES = ("clean_orders", *SUMMARY_TABLES)

# Views belong to the whole session, so one query at a time names its tables.
_naming = threading.Lock()


def _norm(path: str) -> str:
    return os.path.normpath(os.path.abspath(path)) if "://" not in path else path.rstrip("/")


def check_no_overlap(output: str, inputs: list[str]) -> None:
    """Refuse an output location inside an input location or the other way round:
    overwriting a path the same plan reads fails half way."""
    out = _norm(output)
    for given in inputs:
        src = _norm(given)
        if out == src or out.startswith(src + os.sep) or src.startswith(out + os.sep):
            raise ValueError(f"output location {output!r} overlaps input {given!r}")


def table_location(location: str, name: str) -> str:
    return os.path.join(location, name)


def publish_table(df: DataFrame, location: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``location``, replacing what was there.
    Parent folders are created by the writer."""
    path = table_location(location, name)
    df.write.mode("overwrite").parquet(path)
    return path


def publish_counted(df: DataFrame, location: str, name: str) -> int:
    """Write ``df`` as table ``name`` like ``publish_table`` and return the number of
    rows written, observed during the write itself (no second job)."""
    observation = Observation(f"rows_{name}")
    publish_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), location, name)
    return int(observation.get["rows"])


def publish_clean_orders(clean: DataFrame, location: str) -> str:
    """Store the clean table without the row number: ten columns, then any further ones of
    the input."""
    further = [f"`{c}`" for c in clean.columns if c not in ("row_no", *PUBLISHED_CLEAN_COLUMNS)]
    return publish_table(clean.select(*PUBLISHED_CLEAN_COLUMNS, *further), location, "clean_orders")


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(location, name))


def register_published(spark: SparkSession, location: str, names=PUBLISHED_TABLES) -> list[str]:
    """Register each published table present under ``location`` as a temporary view. A view
    of an absent table's name is dropped, since it would show another location's rows."""
    registered = []
    for name in names:
        path = table_location(location, name)
        try:
            df = spark.read.parquet(path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.catalog.dropTempView(name)
            continue
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def sql_over_published(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run the caller's SQL text over the published tables (Spark SQL dialect)."""
    with _naming:
        register_published(spark, location)
        # The names are resolved here, so later publications don't change the result.
        return spark.sql(sql)


def publish_to_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> None:
    """Write tables into a relational database over JDBC, each replacing its previous
    content. The database and its driver are the caller's; nothing is started here."""
    for name, df in tables.items():
        df.write.mode("overwrite").jdbc(url, name, properties=properties)

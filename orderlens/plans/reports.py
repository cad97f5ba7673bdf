"""Ready-to-run reports: each function takes a session and the folder holding the raw
tables and returns the report as a DataFrame (lazily, except where a model is fitted
or tables are published).

The folder must contain ``order_rows.parquet`` and, where a report needs them,
``order_exports.parquet``, ``export_lines.parquet`` and ``customer_regions.parquet``.
Reports that publish tables write to a new folder per call under the session's output
root (``orderlens.output.dir``, else the warehouse folder), so a result stays readable
whatever runs later. Those with a ``location`` argument replace the tables there instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import session
from orderlens.contract import PUBLISHED_CLEAN_COLUMNS
from orderlens.operators import approx, customers, exports, models, orders, periods, products, profiling
from orderlens.operators import quality as Q
from orderlens.operators.quality_sql import strip_sql, with_clean_orders
from orderlens.operators import summaries as S
from orderlens.plans import erasure, etl, star_schema
from orderlens.plans.incremental import ExportLoader
from orderlens.plans import warehouse as W
from orderlens.sources import partner_csv, shop_tables, tables

# ---- shared inputs -------------------------------------------------------------------


def annotated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with rule flags, parsed values and drop reasons."""
    return Q.annotate(tables.order_rows(spark, source_dir))


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.clean_orders(annotated_lines(spark, source_dir))


def published_location(spark: SparkSession, source_dir: str, location: str | None = None) -> str:
    """Where a call publishes: the given location, or a new one of its own."""
    chosen = location or session.new_location(spark, source_dir, "warehouse")
    W.check_no_overlap(chosen, [source_dir])
    return chosen


# ---- validation and cleaning ---------------------------------------------------------


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalized lines that survive de-duplication and the drop rules."""
    return clean_lines(spark, source_dir)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.validation_report(annotated_lines(spark, source_dir))


def bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.bad_rows(annotated_lines(spark, source_dir))


def invalid_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.invalid_status_values(annotated_lines(spark, source_dir))


def drop_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.drop_accounting(annotated_lines(spark, source_dir))


def rejected_rows(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The quarantine, written as a table and read back."""
    rejected = Q.rejected_rows(annotated_lines(spark, source_dir))
    location = published_location(spark, source_dir, location)
    W.publish_table(rejected, location, "rejected_rows")
    return W.read_published(spark, location, "rejected_rows")


# Date formats that partners use besides the expected one, the likelier first.
FURTHER_DATE_FORMATS = ("MM/dd/yyyy", "dd/MM/yyyy")


def replay_rejected_dates(
    spark: SparkSession, source_dir: str, location: str | None = None, formats: Sequence[str] = FURTHER_DATE_FORMATS
) -> DataFrame:
    """The lines dropped for their date that pass once further date formats are read.
    Publishes the clean table and the quarantine, then moves these lines from one to the other."""
    location = published_location(spark, source_dir, location)
    annotated = annotated_lines(spark, source_dir)
    W.publish_table(Q.clean_orders(annotated), location, "clean_orders")
    W.publish_table(Q.rejected_rows(annotated), location, "rejected_rows")
    return etl.replay_dates(spark, location, formats)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_profile(tables.order_rows(spark, source_dir))


def null_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_token_counts(tables.order_rows(spark, source_dir))


# ---- the five summaries and the documented SQL ---------------------------------------


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.revenue_by_category(clean_lines(spark, source_dir))


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.monthly_totals(clean_lines(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_products(clean_lines(spark, source_dir))


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.status_breakdown(clean_lines(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.customer_summary(clean_lines(spark, source_dir))


def sales_etl_run(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the whole job over ``order_rows`` and return its one-row summary."""
    raw = tables.order_rows(spark, source_dir)
    summary = etl.run_job(spark, raw, published_location(spark, source_dir, location), [source_dir])
    return etl.summary_frame(spark, summary)


def _published(spark: SparkSession, source_dir: str) -> str:
    """Publish all tables to a new location."""
    location = published_location(spark, source_dir)
    etl.run_job(spark, tables.order_rows(spark, source_dir), location, [source_dir])
    return location


# The documented queries stated as DuckDB SQL over the ``order_rows`` view, with the
# published tables as CTEs.
SQL_CATEGORY_REVENUE_SQL = S.over_published_sql(W.CATEGORY_REVENUE_SQL)
SQL_BEST_MONTH_SQL = S.over_published_sql(W.BEST_MONTH_SQL)
SQL_TOP_CUSTOMERS_SQL = S.over_published_sql(W.TOP_CUSTOMERS_SQL)
SQL_REFUNDED_TOTALS_SQL = S.over_published_sql(W.REFUNDED_TOTALS_SQL)
SQL_TOP_CATEGORIES_SQL = S.over_published_sql(W.TOP_CATEGORIES_SQL)
# What publish_clean_orders stores and what publish_summaries reports.
PUBLISHED_CLEAN_ORDERS_SQL = with_clean_orders(
    "SELECT order_id, customer_id, date, product, category, quantity, unit_price, status, revenue, year_month "
    "FROM clean_orders"
)
PUBLISHED_SUMMARY_COUNTS_SQL = S.over_published_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
        for name in S.SUMMARY_QUERIES
    )
)


def sql_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.sql_over_published(spark, _published(spark, source_dir), W.CATEGORY_REVENUE_SQL)


def sql_best_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.sql_over_published(spark, _published(spark, source_dir), W.BEST_MONTH_SQL)


def sql_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.sql_over_published(spark, _published(spark, source_dir), W.TOP_CUSTOMERS_SQL)


def sql_refunded_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.sql_over_published(spark, _published(spark, source_dir), W.REFUNDED_TOTALS_SQL)


def sql_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.sql_over_published(spark, _published(spark, source_dir), W.TOP_CATEGORIES_SQL)


# An example of caller SQL over several published tables: each category's revenue with
# its share of all clean revenue and its line count from the detail table.
CATEGORY_SHARE_SQL = """
SELECT r.category, r.total_revenue, d.lines,
       r.total_revenue / (SELECT SUM(total_revenue) FROM revenue_by_category) AS revenue_share
FROM revenue_by_category r
JOIN (SELECT category, COUNT(*) AS lines FROM clean_orders GROUP BY category) d
  ON d.category = r.category
ORDER BY r.total_revenue DESC, r.category
"""


def sql_over_published(spark: SparkSession, source_dir: str, sql: str = CATEGORY_SHARE_SQL) -> DataFrame:
    """Run caller SQL over the six published tables (publishing them first)."""
    return W.sql_over_published(spark, _published(spark, source_dir), sql)


def publish_clean_orders(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write the clean table (ten columns) and return what was written, read back."""
    location = published_location(spark, source_dir, location)
    W.publish_clean_orders(clean_lines(spark, source_dir), location)
    return W.read_published(spark, location, "clean_orders")


def publish_summaries(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write the five summaries and no other table; one row per table with the rows written."""
    location = published_location(spark, source_dir, location)
    return etl.publish_summaries(spark, session.store(clean_lines(spark, source_dir)), location)


# ---- time ----------------------------------------------------------------------------


def weekly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.weekly_totals(clean_lines(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.daily_revenue(clean_lines(spark, source_dir))


def running_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.running_revenue_by_month(clean_lines(spark, source_dir))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.month_over_month_growth(clean_lines(spark, source_dir))


def status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.status_by_month(clean_lines(spark, source_dir))


def refund_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.refund_rate_by_month(clean_lines(spark, source_dir))


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.category_month_revenue(clean_lines(spark, source_dir))


def category_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.category_month_rollup(clean_lines(spark, source_dir))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.daily_revenue_anomalies(clean_lines(spark, source_dir))


# ---- customers -----------------------------------------------------------------------


def _regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.customer_regions(spark, source_dir)


def regional_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.regional_revenue(clean_lines(spark, source_dir), _regions(spark, source_dir))


def top_customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.top_customers_per_region(clean_lines(spark, source_dir), _regions(spark, source_dir))


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_lifetime(clean_lines(spark, source_dir))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.monthly_cohort_retention(clean_lines(spark, source_dir))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_segments(clean_lines(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_monthly(clean_lines(spark, source_dir))


def customer_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_category_mix(clean_lines(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_concentration(S.customer_summary(clean_lines(spark, source_dir)))


def signup_after_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.signup_after_first_order(clean_lines(spark, source_dir), _regions(spark, source_dir))


def unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.unknown_customers(clean_lines(spark, source_dir), _regions(spark, source_dir))


# ---- products and orders -------------------------------------------------------------


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_products_per_category(clean_lines(spark, source_dir))


def refund_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.refund_rate_by_category(clean_lines(spark, source_dir))


def refund_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.refund_rate_by_product(clean_lines(spark, source_dir))


def product_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_monthly_rank(clean_lines(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_price_history(clean_lines(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.price_outliers(clean_lines(spark, source_dir))


def product_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_spelling_variants(tables.order_rows(spark, source_dir))


def product_category_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_category_consistency(clean_lines(spark, source_dir))


def frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.frequent_product_pairs(clean_lines(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_totals(clean_lines(spark, source_dir))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_size_distribution(clean_lines(spark, source_dir))


def order_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_id_conflicts(clean_lines(spark, source_dir))


def linked_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.linked_order_customers(clean_lines(spark, source_dir))


# ---- export files --------------------------------------------------------------------


def export_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.export_quality_scorecard(
        annotated_lines(spark, source_dir), tables.order_exports(spark, source_dir)
    )


def cross_export_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.cross_export_duplicates(annotated_lines(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = Q.clean_with_source(annotated_lines(spark, source_dir))
    return exports.late_rows_report(clean, tables.order_exports(spark, source_dir))


def monthly_totals_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue grew as later export files arrived."""
    clean = Q.clean_with_source(annotated_lines(spark, source_dir))
    return exports.monthly_totals_maturity(clean, tables.order_exports(spark, source_dir))


def strict_export_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Load each export file as a whole or not at all; one row per file with its outcome."""
    location = published_location(spark, source_dir, location)
    return etl.load_strictly(spark, tables.order_rows(spark, source_dir), location)


def shop_tables_job(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The whole job on a shop platform's own tables; returns the published clean lines."""
    location = published_location(spark, source_dir, location)
    # Missing values are nulls there, and an empty text is blank anyway.
    summary = etl.run_job(spark, shop_tables.shop_order_lines(spark, source_dir), location, tokens=())
    W.publish_table(etl.summary_frame(spark, summary), location, "run_summary")
    return W.read_published(spark, location, "clean_orders")


def sales_star_schema(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The clean lines as facts and dimensions; returns the facts joined with their dimensions."""
    location = published_location(spark, source_dir, location)
    return star_schema.publish(spark, clean_lines(spark, source_dir), tables.customer_regions(spark, source_dir), location)


def erase_customers(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The clean lines after the customers without a sign-up day have been erased from all that is
    stored. Publishes the clean lines and the quarantine first, with their row numbers."""
    location = published_location(spark, source_dir, location)
    annotated = annotated_lines(spark, source_dir)
    W.publish_table(Q.clean_orders(annotated), location, "clean_orders")
    W.publish_table(Q.rejected_rows(annotated), location, "rejected_rows")
    unknown = tables.customer_regions(spark, source_dir).filter("signup_date is null")
    return erasure.erase_customers(spark, location, unknown).select("row_no", *PUBLISHED_CLEAN_COLUMNS)


ERASED_CUSTOMERS_SQL = with_clean_orders(
    f"SELECT o.* REPLACE (CASE WHEN {strip_sql('lower(o.customer_id)')} NOT IN (SELECT {strip_sql('lower(customer_id)')} "
    "FROM customer_regions WHERE signup_date IS NULL) THEN o.customer_id END AS customer_id) FROM clean_orders o"
)


def daily_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.daily_run_history(tables.order_rows(spark, source_dir), tables.order_exports(spark, source_dir))


def double_counted_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.double_counted_lines(Q.clean_with_source(annotated_lines(spark, source_dir)))


def all_sources_order_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """One clean table for the parsed export files and the partner CSV files together."""
    clean = etl.load_all_sources(
        spark,
        tables.order_rows(spark, source_dir),
        tables.export_lines(spark, source_dir),
        tables.order_exports(spark, source_dir),
        published_location(spark, source_dir, location),
    )
    return clean.select("export_id", "line_no", "source", *PUBLISHED_CLEAN_COLUMNS)


def delivery_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.delivery_delays(tables.order_exports(spark, source_dir))


def resent_file_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.resent_file_diff(tables.order_rows(spark, source_dir), tables.order_exports(spark, source_dir))


def pending_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per re-sent delivery, pending lines settled as completed or refunded."""
    return exports.pending_settlements(resent_file_diff(spark, source_dir))


def export_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return partner_csv.header_check(tables.export_lines(spark, source_dir))


def csv_export_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the partner CSV files into raw order rows and write them, with the list of
    rejected files, as raw tables; returns the parsed rows read back."""
    location = session.new_location(spark, source_dir, "partner")
    W.check_no_overlap(location, [source_dir])
    parsed = partner_csv.ingest(tables.export_lines(spark, source_dir))
    W.publish_table(parsed.rows, location, "partner_order_rows")
    W.publish_table(parsed.files, location, "partner_files")
    return W.read_published(spark, location, "partner_order_rows")


# ---- approximate ---------------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(clean_lines(spark, source_dir))


def approx_revenue_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_revenue_quantiles_by_category(clean_lines(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(clean_lines(spark, source_dir))


# ---- learned -------------------------------------------------------------------------


def refund_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.refund_propensity(clean_lines(spark, source_dir), _regions(spark, source_dir))


def category_from_product_name(spark: SparkSession, source_dir: str) -> DataFrame:
    annotated = annotated_lines(spark, source_dir)
    blank_category = annotated.filter(F.col("drop_reason") == "blank_category").select("row_no", "product")
    return models.category_from_product_name(Q.clean_orders(annotated), blank_category)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(clean_lines(spark, source_dir))


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(clean_lines(spark, source_dir))


# ---- incremental loading -------------------------------------------------------------


def incremental_export_load(spark: SparkSession, source_dir: str, files_per_run: int | None = None) -> DataFrame:
    """Load the export files in arrival order, all or ``files_per_run`` at a time, into the
    durable clean table (re-sent files replace earlier deliveries); returns the table
    of the latest committed run. Calling it again loads only what is new."""
    location = session.output_location(spark, source_dir, "incremental")
    W.check_no_overlap(location, [source_dir])
    loader = ExportLoader(spark, location)
    loader.run_until_done(tables.order_rows(spark, source_dir), tables.order_exports(spark, source_dir), files_per_run)
    return loader.clean_orders()

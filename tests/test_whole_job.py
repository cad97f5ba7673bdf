"""The whole job: its run summary and the tables it publishes."""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlens.operators import quality_sql as QS
from orderlens.operators import summaries as S
from orderlens.plans import etl, reports, warehouse
from orderlens.sources import partner_csv, tables
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_run_summary_and_published_tables(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    summary = etl.run_job(spark, tables.order_rows(spark, source), location, [source])
    con = duck(source)

    def count(sql):
        return con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]

    rows = con.execute("SELECT count(*) FROM order_rows").fetchone()[0]
    clean = count(QS.CLEAN_ORDERS_SQL)
    assert summary.rows_ingested == rows
    assert summary.issues_found == count(QS.VALIDATION_REPORT_SQL)
    assert summary.bad_rows_flagged == count(QS.BAD_ROWS_SQL)
    assert summary.rows_clean == clean
    assert summary.rows_dropped == rows - clean
    assert (summary.aggregates_built, summary.tables_created) == (5, 6)

    def published(name):
        return warehouse.read_published(spark, location, name).toPandas()

    assert_same_rows(published("validation_report"), con.execute(QS.VALIDATION_REPORT_SQL).df())
    assert_same_rows(published("bad_rows"), con.execute(QS.BAD_ROWS_SQL).df())
    assert_same_rows(published("rejected_rows"), con.execute(QS.REJECTED_ROWS_SQL).df())
    for name in S.SUMMARY_QUERIES:
        expected = con.execute(getattr(S, f"{name.upper()}_SQL")).df()
        assert_same_rows(published(name), expected)
    stored = warehouse.read_published(spark, location, "clean_orders")
    assert stored.columns == [
        "order_id", "customer_id", "date", "product", "category",
        "quantity", "unit_price", "status", "revenue", "year_month",
    ]


def test_missing_columns_stop_the_run_before_any_write(spark, scratch, small_dir):
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    raw = tables.order_rows(spark, small_dir).drop("status", "date")
    with pytest.raises(ValueError) as err:
        etl.run_job(spark, raw, location, [small_dir])
    assert "date" in str(err.value) and "status" in str(err.value)
    assert not os.path.exists(location)


def test_output_inside_input_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        etl.run_job(spark, tables.order_rows(spark, small_dir), os.path.join(small_dir, "out"), [small_dir])


def test_caller_sql_over_published_tables(spark, small_dir):
    got = reports.sql_over_published(spark, small_dir).toPandas()
    expected = duck(small_dir).execute(
        S.over_published_sql(
            "SELECT r.category, r.total_revenue, d.lines, "
            "r.total_revenue / (SELECT sum(total_revenue) FROM revenue_by_category) AS revenue_share "
            "FROM revenue_by_category r JOIN (SELECT category, count(*) AS lines FROM clean_orders "
            "GROUP BY category) d ON d.category = r.category"
        )
    ).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_sources_give_one_clean_table(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    got = reports.all_sources_order_load(spark, source, location).toPandas()
    con = duck(source)
    con.register("partner_rows", partner_csv.ingest(tables.export_lines(spark, source)).rows.toPandas())
    con.execute(
        "CREATE TABLE lines AS SELECT r.*, source, received_at FROM "
        "(SELECT * EXCLUDE (row_no) FROM order_rows UNION ALL BY NAME SELECT * FROM partner_rows) r "
        "JOIN (SELECT * FROM order_exports QUALIFY row_number() OVER "
        "(PARTITION BY file_name ORDER BY received_at DESC, export_id DESC) = 1) USING (export_id)"
    )
    annotated = QS.annotated_sql("lines", order="received_at, export_id, line_no")
    assert_same_rows(got, con.execute(QS.typed_sql(annotated, "export_id, line_no, source")).df())
    stored = warehouse.read_published(spark, location, "monthly_totals")
    assert stored.agg({"total_quantity": "sum"}).first()[0] == got["quantity"].sum()


def test_replaying_dates_moves_lines_once(spark, scratch, small_dir):
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    recovered = reports.replay_rejected_dates(spark, small_dir, location).count()
    assert recovered > 0

    def sizes():
        return [warehouse.read_published(spark, location, name).count() for name in ("clean_orders", "rejected_rows")]

    before = sizes()
    assert sum(before) == tables.order_rows(spark, small_dir).count()
    assert etl.replay_dates(spark, location, reports.FURTHER_DATE_FORMATS).count() == 0
    assert sizes() == before


def test_files_that_fail_leave_no_line(spark, scratch, small_dir):
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    outcomes = reports.strict_export_load(spark, small_dir, location).toPandas()
    stored = warehouse.read_published(spark, location, "clean_orders").toPandas()
    assert stored.groupby("export_id").size().to_dict() == {
        r.export_id: r.lines_loaded for r in outcomes.itertuples() if r.lines_loaded
    }

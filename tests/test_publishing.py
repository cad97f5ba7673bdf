"""Published results stay readable side by side, and rules hold on written-out values."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.operators import graph, summaries
from orderlens.plans import reports, warehouse
from orderlens.session import output_location, output_root
from orderlens.sources import csv_files, partner_csv

PUBLISHING = (
    reports.sales_etl_run, reports.publish_clean_orders, reports.publish_summaries, reports.sql_over_published,
    reports.sql_category_revenue, reports.sql_best_month, reports.sql_top_customers, reports.sql_refunded_totals,
    reports.sql_top_categories, reports.rejected_rows, reports.csv_export_ingest,
)


def test_published_results_are_all_readable_after_the_last_one(spark, small_dir):
    frames = [report(spark, small_dir) for report in PUBLISHING]
    assert all(frame.count() > 0 for frame in frames)


def test_two_publishing_reports_at_the_same_time(spark, small_dir):
    with ThreadPoolExecutor(2) as pool:
        a, b = pool.map(lambda report: report(spark, small_dir).collect(), (reports.sql_best_month, reports.sql_top_customers))
    assert (len(a), len(b)) == (1, 5)


def test_sql_does_not_see_tables_of_another_location(spark, small_dir, scratch):
    reports.sql_best_month(spark, small_dir)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql_over_published(spark, f"{scratch}/nothing-here", warehouse.BEST_MONTH_SQL)


def test_folders_with_the_same_last_name_have_their_own_output(spark):
    assert output_location(spark, "/a/x") != output_location(spark, "/b/x")


def test_dates(spark):
    cases = {
        "2024-01-05": datetime(2024, 1, 5), "2024-01-05 07:08:09": datetime(2024, 1, 5, 7, 8, 9), "2024-01-05T07:08:09": datetime(2024, 1, 5, 7, 8, 9),
        "2024-02-30": None, "2023-13-01": None, "2024-01-05\n": None, "2024-01-05 23:59:60": None, "01/05/2024": None, "NA": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "d string").select("d", T.parse_order_date("d").alias("t")).collect()
    assert {r["d"]: r["t"] for r in rows} == cases


def test_sums_that_tie_after_rounding_are_ordered_by_name(spark):
    # 0.1 + 0.2 and 0.3 differ in their last bit.
    rows = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    clean = spark.createDataFrame(rows, "product string, revenue double")
    assert [r["product"] for r in summaries.top_products(clean).collect()] == ["a", "b"]


def test_partner_fields(spark):
    cases = {
        'a,5" pipe,b': ["a", '5" pipe', "b"],
        '"a, ""b""",,c': ['a, "b"', "", "c"],
        "": [""],
        ",": ["", ""],
        '"' * 40_000: ['"' * 19_999],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "l string").select("l", partner_csv.split_fields(F.col("l")).alias("f")).collect()
    assert {r["l"]: r["f"] for r in rows} == cases
    line = spark.createDataFrame([("a\r\r", 2)], "l string, n int").select(partner_csv.line_text(F.col("l"), F.col("n"))).first()[0]
    assert line == "a\r"


HEADER = "order_id,customer_id,date,product,category,quantity,unit_price,status,note\n"


def test_csv_files_keep_line_breaks_and_further_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + 'o,c,2024-01-05,"two\nlines",k,1,2.0,completed,hello\n')
    row = csv_files.read_order_csv(spark, str(tmp_path)).first()
    assert (row["product"], row["note"]) == ("two\nlines", "hello")


def test_csv_line_with_too_many_fields_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "o,c,2024-01-05,p,k,1,2.0,completed,hello,more\n")
    with pytest.raises(Exception, match="more fields than the header"):
        csv_files.read_order_csv(spark, str(tmp_path)).collect()


def test_long_chain_settles_in_few_rounds(spark):
    # The least id is at the far end.
    chain = [(i, i + 1) for i in range(1, 1024)] + [(1024, 0)]
    rounds = list(graph.component_rounds(spark.createDataFrame(chain, "src long, dst long")))
    assert len(rounds) <= 15
    assert rounds[-1].select("component").distinct().collect() == [(0,)]


def cluster_session(checkpoints: str | None, master: str = "spark://host:7077") -> SimpleNamespace:
    """What ``output_root`` asks of a session on a cluster whose warehouse is at Spark's default."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)


def test_a_cluster_without_a_warehouse_of_its_own_publishes_beside_the_checkpoints():
    first, second = (cluster_session(f"hdfs://store/shared/{session}") for session in ("a1", "b2"))
    assert output_root(first) == output_root(second) == "hdfs://store/shared/orderlens"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        output_root(cluster_session(None))


def test_only_a_session_in_one_process_publishes_to_a_warehouse_left_at_its_default():
    separate = cluster_session("file:/shared/a1", "local-cluster[3,4,10240]")
    assert output_root(separate) == "file:/shared/orderlens"
    for master in ("local", "local[*]", "local[4]"):
        assert output_root(cluster_session("file:/shared/a1", master)) == f"file:{os.getcwd()}/spark-warehouse/orderlens"

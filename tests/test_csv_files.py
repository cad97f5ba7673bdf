"""Reading order lines from headered CSV files."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from orderlens.contract import REQUIRED_COLUMNS
from orderlens.operators import quality as Q
from orderlens.plans import etl
from orderlens.sources import csv_files
from tests.helpers import assert_same_rows

# Made-up order lines: a padded header, a quoted comma, doubled quotes, missing tokens
# and an empty field.
SAMPLE = (
    " order_id ,customer_id,date,product,category,quantity,unit_price, status\n"
    'ORD-1,CUST-1,2024-01-05,"mug, large",kitchen,2,3.50,completed\n'
    'ORD-2,CUST-2,2024-01-06,"the ""best"" pan",Kitchen ,1,NA,pending\n'
    "ORD-3,,2024-01-07,lamp,home,N/A,9.99,  Refunded\n"
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_reads_text_fields_with_tokens_as_null(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = _write(folder, "orders.csv", SAMPLE)
    df = csv_files.read_order_csv(spark, path)
    assert df.columns == ["row_no", "export_id", "line_no", *REQUIRED_COLUMNS]
    rows = [r.asDict() for r in df.orderBy("row_no").collect()]
    assert [r["product"] for r in rows] == ["mug, large", 'the "best" pan', "lamp"]
    assert rows[1]["category"] == "Kitchen "
    assert rows[1]["unit_price"] is None
    assert rows[2]["customer_id"] is None
    assert rows[2]["quantity"] is None
    assert rows[2]["status"] == "  Refunded"
    assert len({r["export_id"] for r in rows}) == 1
    assert csv_files.shape(csv_files.read_csv_text(spark, path)) == (3, 8)


def test_missing_columns_are_named(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = _write(folder, "orders.csv", "order_id,date,product\nORD-1,2024-01-01,mug\n")
    with pytest.raises(ValueError) as err:
        csv_files.read_order_csv(spark, path)
    assert "customer_id" in str(err.value) and "status" in str(err.value)


def test_files_with_another_column_order_are_refused_by_name(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    header = ",".join(REQUIRED_COLUMNS)
    line = "ORD-1,CUST-1,2024-01-05,{},{},2,3.50,completed\n"
    _write(folder, "a.csv", f"{header}\n" + line.format("ink", "office"))
    _write(folder, "b.csv", f"{header}\n" + line.format("mug", "kitchen"))
    both = csv_files.read_order_csv(spark, os.path.join(folder, "*.csv"))
    assert {(r["product"], r["category"]) for r in both.collect()} == {("ink", "office"), ("mug", "kitchen")}
    swapped = header.replace("product,category", "category,product")
    path = _write(folder, "swapped.csv", f"{swapped}\n" + line.format("office", "ink"))
    with pytest.raises(Exception, match="swapped.csv"):
        csv_files.read_order_csv(spark, os.path.join(folder, "*.csv")).collect()
    alone = csv_files.read_order_csv(spark, path).first()
    assert (alone["product"], alone["category"]) == ("ink", "office")
    # Files with headers of their own are read together by the other reader.
    rows = csv_files.read_order_files(spark, os.path.join(folder, "*.csv")).rows.collect()
    assert sorted(r["product"] for r in rows) == ["ink", "ink", "mug"]


def test_short_lines_are_read_and_long_ones_are_refused(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    header = ",".join(REQUIRED_COLUMNS)
    path = _write(folder, "short.csv", f'{header}\nORD-1,CUST-1,2024-01-05,"two\nlines, ""quoted"""\n')
    row = csv_files.read_order_csv(spark, path).first()
    assert (row["product"], row["category"]) == ('two\nlines, "quoted"', None)
    path = _write(folder, "long.csv", f'{header}\nORD-1,CUST-1,2024-01-05,"a\nb",c,1,2,completed,more\n')
    with pytest.raises(Exception, match="more fields than the header in: .*long.csv"):
        csv_files.read_order_csv(spark, path).collect()


def test_dates_in_several_formats_are_cleaned_in_one_run(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    dates = ["2024-01-05", "03/04/2024", "25/12/2024", "31/31/2024", "3/4/2024", " 03/04/2024", "2024-02-30"]
    lines = "".join(f"ORD-{i},CUST-1,{d},mug,kitchen,1,2,completed\n" for i, d in enumerate(dates))
    path = _write(folder, "orders.csv", ",".join(REQUIRED_COLUMNS) + "\n" + lines)
    for formats, expected in [
        ((), {"ORD-0": "2024-01-05"}),
        (("MM/dd/yyyy",), {"ORD-0": "2024-01-05", "ORD-1": "2024-03-04"}),
        (("MM/dd/yyyy", "dd/MM/yyyy"), {"ORD-0": "2024-01-05", "ORD-1": "2024-03-04", "ORD-2": "2024-12-25"}),
    ]:
        location = os.path.join(folder, f"published{len(formats)}")
        summary = etl.run_csv_job(spark, path, location, date_formats=formats)
        clean = spark.read.parquet(os.path.join(location, "clean_orders")).collect()
        assert {r["order_id"]: str(r["date"].date()) for r in clean} == expected
        assert summary.rows_dropped == len(dates) - len(expected)


def test_round_trip_through_csv_cleans_the_same(spark, scratch, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "order_rows.parquet")).sort_values("row_no")
    raw = raw[~raw[list(REQUIRED_COLUMNS)].apply(lambda c: c.str.contains("\n|\r", na=False)).any(axis=1)]
    folder = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(folder, "orders.csv")
    raw[list(REQUIRED_COLUMNS)].to_csv(path, index=False)
    from_csv = Q.clean_orders(Q.annotate(csv_files.read_order_csv(spark, path)))
    expected_raw = spark.createDataFrame(raw)
    expected = Q.clean_orders(Q.annotate(expected_raw.select("row_no", "export_id", "line_no", *REQUIRED_COLUMNS)))
    cols = [c for c in expected.columns if c != "row_no"]
    assert_same_rows(from_csv.select(cols).toPandas(), expected.select(cols).toPandas())


def test_whole_job_over_csv(spark, scratch, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "order_rows.parquet")).sort_values("row_no")
    raw = raw[~raw[list(REQUIRED_COLUMNS)].apply(lambda c: c.str.contains("\n|\r", na=False)).any(axis=1)]
    folder = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(folder, "orders.csv")
    raw[list(REQUIRED_COLUMNS)].to_csv(path, index=False)
    summary = etl.run_csv_job(spark, path, os.path.join(folder, "published"))
    assert summary.rows_ingested == len(raw)
    assert summary.rows_clean + summary.rows_dropped == len(raw)
    stored = spark.read.parquet(os.path.join(folder, "published", "clean_orders"))
    assert stored.count() == summary.rows_clean


def test_cast_failures_drop_or_fail(spark):
    # Made-up lines: a fractional quantity and a price with a currency sign.
    lines = [
        (1, 1, 2, "ORD-1", "CUST-1", "2024-01-01", "mug", "kitchen", "2", "3.50", "completed"),
        (2, 1, 3, "ORD-2", "CUST-1", "2024-01-02", "cup", "kitchen", "2.5", "1.00", "completed"),
        (3, 1, 4, "ORD-3", "CUST-2", "2024-01-03", "pan", "kitchen", "1", "$4", "pending"),
    ]
    schema = "row_no long, export_id long, line_no int, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
    annotated = Q.annotate(spark.createDataFrame(lines, schema))
    kept = Q.clean_orders(annotated).collect()
    assert [r["row_no"] for r in kept] == [1]
    reasons = {r["row_no"]: r["drop_reason"] for r in annotated.collect()}
    assert reasons == {1: None, 2: "cast_quantity", 3: "cast_unit_price"}
    with pytest.raises(Exception) as err:
        Q.clean_orders(annotated, on_cast_error="fail").collect()
    assert "does not cast" in str(err.value)


# Made-up files: other column orders, a byte-order mark, quoted line breaks, a file without
# a category and one with a line that is too long.
FILES = {
    "a.csv": '﻿note,order_id,customer_id,date,product,category,quantity,unit_price,status\r\n'
    '"first\nsecond, third",ORD-1,CUST-1,2024-01-05,"the ""best"" mug",kitchen,2,3.50,completed\r\n'
    "other,ORD-1,CUST-1,2024-01-05,\"the \"\"best\"\" mug\",kitchen,2,3.50,completed\r\n",
    "b.csv": " order_id , customer_id,date,product,category,quantity,unit_price,status\n"
    'ORD-2,CUST-2,2024-01-06,5" pipe,hardware,1,4,pending\n\nORD-3,CUST-2,2024-01-06,lamp\n',
    "c.csv": "order_id,customer_id,date,product,quantity,unit_price,status\nORD-4,CUST-2,2024-01-06,lamp,1,4,pending\n",
    "d.csv": "order_id,customer_id,date,product,category,quantity,unit_price,status\n"
    "ORD-5,CUST-2,2024-01-06,lamp,home,1,4,pending,more\n",
    "e.csv": "order_id,customer_id,date,product,category,quantity,unit_price,status,note\n"
    'ORD-1,CUST-1,2024-01-05,"the ""best"" mug",kitchen,2,3.50,completed,other',
}


def test_job_over_files_with_headers_of_their_own(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    location = os.path.join(tempfile.mkdtemp(dir=scratch), "published")
    summary = etl.run_files_job(spark, os.path.join(folder, "*.csv"), location, ["note"])
    assert (summary.rows_ingested, summary.rows_clean) == (5, 3)
    clean = spark.read.parquet(os.path.join(location, "clean_orders"))
    assert clean.columns[-1] == "note"
    found = {(r["order_id"], r["product"], r["note"], r["revenue"]) for r in clean.collect()}
    assert found == {
        ("ORD-1", 'the "best" mug', "first\nsecond, third", 7.0),
        ("ORD-1", 'the "best" mug', "other", 7.0),
        ("ORD-2", '5" pipe', None, 4.0),
    }
    rejected = spark.read.parquet(os.path.join(location, "rejected_files")).collect()
    assert {(os.path.basename(r["file"]), r["reason"]) for r in rejected} == {
        ("c.csv", "missing columns: category"),
        ("d.csv", "a line has more fields than the header"),
    }
    assert spark.read.parquet(os.path.join(location, "run_summary")).first()["rows_clean"] == 3


def test_further_columns_of_one_file_reach_the_clean_table(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = _write(folder, "orders.csv", FILES["e.csv"] + "\n" + FILES["e.csv"].split("\n")[1] + " one\n")
    etl.run_csv_job(spark, path, os.path.join(folder, "published"))
    clean = spark.read.parquet(os.path.join(folder, "published", "clean_orders"))
    assert {r["note"] for r in clean.collect()} == {"other", "other one"}

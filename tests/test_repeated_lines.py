"""Repeated order lines are found without moving the lines that have no copy, and reports
read the order lines once however many steps they have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.contract import REQUIRED_COLUMNS
from orderlens.operators import approx, periods
from orderlens.operators import quality as Q


@pytest.fixture(scope="module")
def lines(spark):
    """300 lines made up for the test; every tenth has two copies, and one of these writes its
    missing customer as a token."""
    plain = spark.range(300).select(
        F.col("id").alias("row_no"),
        F.lit(1).cast("long").alias("export_id"),
        F.concat(F.lit("o"), (F.col("id") / 3).cast("int")).alias("order_id"),
        F.when(F.col("id") % 20 != 0, F.concat(F.lit("c"), F.col("id") % 7)).alias("customer_id"),
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int")), "yyyy-MM-dd").alias("date"),
        F.concat(F.lit("desk "), F.col("id") % 5).alias("product"),
        F.lit("furniture").alias("category"),
        F.col("id").cast("string").alias("quantity"),
        F.lit("2.5").alias("unit_price"),
        F.when(F.col("id") % 3 == 0, "refunded").otherwise("completed").alias("status"),
    )
    copied = plain.filter("row_no % 10 = 0")
    again = copied.withColumns({"row_no": F.col("row_no") + 1000, "export_id": F.lit(2).cast("long")})
    token = copied.withColumns({"row_no": F.col("row_no") + 2000, "customer_id": F.coalesce("customer_id", F.lit("N/A"))})
    return plain.unionByName(again).unionByName(token)


@pytest.mark.parametrize("marks", [Q.MARKS, 64, 1])
def test_first_copies_whatever_the_bitmap_tells_apart(lines, monkeypatch, marks):
    monkeypatch.setattr(Q, "MARKS", marks)
    found = {r["row_no"]: (r["_first_row_no"], r["_first_export_id"]) for r in Q.with_first_copy(lines).collect()}
    assert len(found) == 360
    assert found == {n: (n % 1000, 1) if n % 10 == 0 else (None, None) for n in found}


def test_lines_without_a_copy_are_not_compared(lines):
    single, maybe = Q.split_by_marks(Q.with_line_keys(lines))
    assert {r["row_no"] % 10 for r in single.collect()} == set(range(1, 10))
    assert maybe.count() == 90


def test_no_line_at_all(lines):
    assert Q.with_first_copy(lines.limit(0)).count() == 0


@pytest.mark.parametrize(
    "report",
    [
        approx.approx_top_products,
        periods.running_revenue_by_month,
        periods.month_over_month_growth,
        periods.category_month_revenue,
        periods.daily_revenue_anomalies,
    ],
)
def test_stored_steps_spare_a_second_cleaning(spark, lines, scratch, report):
    folder = f"{scratch}/lines-read-once"
    lines.select("row_no", "export_id", *REQUIRED_COLUMNS).write.mode("overwrite").parquet(folder)
    result = report(Q.clean_orders(Q.annotate(spark.read.parquet(folder))))
    assert not [path for path in result.inputFiles() if folder in path]
    assert result.count() > 0


def test_marks_use_every_bit_of_the_bitmaps(lines):
    """Repeated lines, made up for the test, whose hashes fall on all 64 bits of a word."""
    numbered = lines.filter("row_no = 1").drop("row_no", "order_id").crossJoin(lines.sparkSession.range(6000).withColumnRenamed("id", "row_no"))
    # Orders 0 to 1999 have two equal lines each, the other 2000 one.
    raw = numbered.withColumn("order_id", (F.col("row_no") % 4000).cast("string"))
    single, maybe = Q.split_by_marks(Q.with_line_keys(raw))
    orders = {r["order_id"] for r in single.select("order_id").collect()}
    assert 1900 < len(orders) <= 2000 and min(map(int, orders)) >= 2000
    assert maybe.filter("cast(order_id as int) < 2000").count() == 4000


def test_looking_for_a_mark_copies_no_bitmap(lines):
    assert dict(Q.repeated_marks(Q.with_line_keys(lines)).dtypes) == {"_bucket": "bigint", "_words": "array<bigint>"}


def test_validation_counts_every_further_copy(lines):
    counts = {r["rule"]: r["violations"] for r in Q.validation_report(Q.annotate(lines)).collect()}
    assert counts == {"duplicate_rows": 60, "blank_customer_id": 45, "quantity_not_positive": 3}

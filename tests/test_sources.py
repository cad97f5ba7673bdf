"""Table readers: column selection and spreading of small scans."""

from __future__ import annotations

import os
import tempfile

from orderlens.sources import tables


def test_order_rows_reads_the_job_columns(spark, small_dir):
    df = tables.order_rows(spark, small_dir)
    assert df.columns[:3] == ["row_no", "export_id", "line_no"]
    assert len(df.columns) == 11


def test_spread_leaves_wide_scans_alone(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "wide")
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, numPartitions=cores * 2).write.parquet(folder)
    wide = spark.read.parquet(folder)
    assert tables.spread(wide, "id") is wide


def test_spread_fans_out_a_single_task_scan(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "narrow")
    spark.range(0, 1000, numPartitions=1).write.parquet(folder)
    narrow = spark.read.parquet(folder)
    spread = tables.spread(narrow, "id")
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r["id"] for r in spread.collect()) == list(range(1000))

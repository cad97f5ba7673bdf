"""Readers for the raw order tables.

Each reader selects only the columns the jobs use, so Parquet scans read just those
columns; filters added later are pushed into the scan by Spark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.contract import REQUIRED_COLUMNS


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail, naming every missing column in contract order, unless all required
    columns are present by exact, case-sensitive name. Runs no Spark job."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a table stored as a single small file over all cores by hashing ``key``: such
    a file often has one row group, which a single task reads. A table of several files is
    returned unchanged, so a large one is never shuffled for this."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) > 1 or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines: row_no, export_id, line_no and the eight text fields."""
    df = read_table(spark, source_dir, "order_rows")
    check_required_columns(df)
    return spread(df.select("row_no", "export_id", "line_no", *REQUIRED_COLUMNS), "row_no")


def order_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered export file."""
    return read_table(spark, source_dir, "order_exports").select(
        "export_id", "file_name", "source", "exported_at", "received_at"
    )


def export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text lines of the partner CSV files."""
    return read_table(spark, source_dir, "export_lines").select(
        "line_id", "export_id", "line_no", "line"
    )


def customer_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer master extract."""
    return read_table(spark, source_dir, "customer_regions").select(
        "customer_id", "region", "segment", "signup_date"
    )

"""What the corpus operators share: reading documents and telling folds apart."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, "documents.parquet"))


def benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold``: CRC-32 of its id as text, modulo ``folds``.
    False for a document without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))

"""Session-level locations: where published tables and checkpoints go.

Jobs never invent machine-local folders. Published tables live under the session's
``orderlens.output.dir`` setting, or else under ``spark.sql.warehouse.dir``, which on a
cluster is shared storage. Where a cluster leaves the warehouse at Spark's default, a folder
of the machine that started the session, they live in the checkpoint folder's parent.
Lineage is cut with ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "orderlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables, durable state and stream checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    default = os.path.join(os.getcwd(), "spark-warehouse")
    # Only "local" and "local[...]" run in one process; "local-cluster[...]" has executors of its own.
    if warehouse.removeprefix("file:") == default and spark.sparkContext.master.partition("[")[0] != "local":
        # Each session has a checkpoint folder of its own; the one around it stays the same.
        checkpoints = spark.sparkContext.getCheckpointDir()
        if not checkpoints:
            raise ValueError(
                f"set {OUTPUT_DIR_SETTING}, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all machines share"
            )
        return os.path.join(os.path.dirname(checkpoints), "orderlens")
    return os.path.join(warehouse, "orderlens")


def output_location(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for one job's output, distinct per source folder so that runs over
    different inputs never overwrite each other. Its name ends in a digest of the whole
    path, because folders in different places may share their last name."""
    path = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = f"{os.path.basename(path) or 'source'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return os.path.join(output_root(spark), tag, *parts)


def new_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder that no other call gets, for results that are read after later calls."""
    return output_location(spark, source_dir, name, uuid.uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder: the one the cluster names in
    ``spark.checkpoint.dir``; only where that is unset, a ``checkpoints`` folder under
    the output root, which lives on the same shared storage as the published tables."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(
        output_root(spark), "checkpoints"
    )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the stored copy.

    Used where several jobs read one derived table (so the raw input is scanned once)
    and where later steps join a table with itself on computed values, which must not
    be recomputed with different floating-point rounding. A lost executor re-reads the
    stored copy instead of recomputing the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the reliable checkpoint folder
    and read it back.

    Like :func:`materialize`, but columnar: later jobs read only the columns they need,
    and Spark knows the stored size when it plans joins. The folder stays until the
    checkpoint folder is cleared, because the returned frame reads it."""
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

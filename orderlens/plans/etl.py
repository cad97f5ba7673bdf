"""The whole order job: read raw lines, validate, clean, summarize, publish, report.

Plan of the run:

1. Check the eight required fields by name before anything is written.
2. Annotate every raw line once (rule flags, parsed values, drop reason) and persist it;
   one global aggregate then yields every count of the run in a single job.
3. Write ``clean_orders`` (ten columns), the quarantine of dropped lines, the validation
   report and the bad rows.
4. Read ``clean_orders`` back from storage, which cuts the lineage at a durable table,
   and build and write the five summaries from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.contract import MISSING_TOKENS, REQUIRED_COLUMNS, RULES, SUMMARY_TABLES
from orderlens.operators import exports as E
from orderlens.operators import quality as Q
from orderlens.operators import summaries as S
from orderlens.plans import erasure
from orderlens.plans import warehouse as W
from orderlens.session import store
from orderlens.sources import csv_files, partner_csv, tables


@dataclass(frozen=True)
class RunSummary:
    rows_ingested: int
    issues_found: int
    bad_rows_flagged: int
    rows_dropped: int
    rows_clean: int
    aggregates_built: int
    tables_created: int


def count_columns() -> list[Column]:
    """Every count of a run as aggregate columns over the annotated lines."""
    flagged = None
    for r in Q.ROW_FLAGGING_RULES:
        flagged = F.col(r) if flagged is None else flagged | F.col(r)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(F.col("drop_reason").isNull()).alias("clean"),
        *[F.count_if(F.col(r)).alias(r) for r in Q.RULE_NAMES],
    ]


def run_counts(annotated: DataFrame) -> dict[str, int]:
    """All counts of a run from one aggregate over the annotated lines."""
    return annotated.agg(*count_columns()).first().asDict()


def report_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The validation report (rules that fired, in rule order) from the run's counts."""
    rows = [(name, order, int(counts[name])) for name, order, _ in RULES if counts[name] > 0]
    return spark.createDataFrame(rows, "rule string, rule_order int, violations long")


def run_job(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    inputs: list[str] | None = None,
    on_cast_error: str = "drop",
    date_formats: Sequence[str] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> RunSummary:
    """Run the whole job over ``raw`` (row_no, export_id and the eight text fields) and
    publish under ``location``. Fails before writing anything when a required field is
    missing; a failed validation does not stop the run, and neither does a value that does
    not cast, unless ``on_cast_error`` is ``fail``. Further columns tell lines apart when
    duplicates are sought, and reach the clean and the rejected table. Dates are read as
    ``yyyy-MM-dd``, with or without a time, or else by the first of ``date_formats`` (Spark
    datetime patterns) that fits. Fields that equal one of ``tokens`` are missing. Customers
    erased from ``location`` stay erased.

    The annotated lines are persisted; the write of ``clean_orders`` fills that cache
    and observes every count of the run on the way, so the counts cost no pass of
    their own and the validation report is built from them."""
    tables.check_required_columns(raw)
    W.check_no_overlap(location, inputs or [])
    further = Q.further_columns(raw)
    annotated = Q.annotate(raw, further, date_formats, tokens)
    # Hidden only now, since ids tell repeated lines apart.
    annotated = erasure.without_erased(annotated, location).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        observation = Observation("run_counts")
        observed = annotated.observe(observation, *count_columns())
        W.publish_clean_orders(Q.clean_orders(observed, on_cast_error, further, tokens), location)
        counts = observation.get
        W.publish_table(Q.rejected_rows(annotated, further), location, "rejected_rows")
        W.publish_table(report_frame(spark, counts), location, "validation_report")
        W.publish_table(Q.bad_rows(annotated), location, "bad_rows")
    finally:
        annotated.unpersist()
    stored = W.read_published(spark, location, "clean_orders")
    for name, df in S.build_summaries(stored).items():
        W.publish_table(df, location, name)
    issues = sum(1 for r in Q.RULE_NAMES if counts[r] > 0)
    return RunSummary(
        rows_ingested=counts["rows"],
        issues_found=issues,
        bad_rows_flagged=counts["flagged"],
        rows_dropped=counts["rows"] - counts["clean"],
        rows_clean=counts["clean"],
        aggregates_built=len(SUMMARY_TABLES),
        tables_created=len(SUMMARY_TABLES) + 1,
    )


def run_csv_job(
    spark: SparkSession,
    paths: str | list[str],
    location: str,
    on_cast_error: str = "drop",
    date_formats: Sequence[str] = (),
) -> RunSummary:
    """The whole job over CSV files with one common header (see ``sources.csv_files``)."""
    raw = csv_files.read_order_csv(spark, paths)
    inputs = [paths] if isinstance(paths, str) else list(paths)
    return run_job(spark, raw, location, inputs, on_cast_error, date_formats)


def run_files_job(
    spark: SparkSession,
    paths: str | list[str],
    location: str,
    further: Sequence[str] = (),
    on_cast_error: str = "drop",
    date_formats: Sequence[str] = (),
) -> RunSummary:
    """The whole job over CSV files that each have a header of their own. Files that can't be
    read are left out and listed with the reason in the table ``rejected_files``; the run's
    counts are stored as ``run_summary``."""
    inputs = [paths] if isinstance(paths, str) else list(paths)
    W.check_no_overlap(location, inputs)
    parsed = csv_files.read_order_files(spark, paths, further)
    W.publish_table(parsed.files.filter("NOT accepted"), location, "rejected_files")
    summary = run_job(spark, parsed.rows, location, inputs, on_cast_error, date_formats)
    W.publish_table(summary_frame(spark, summary), location, "run_summary")
    return summary


def load_all_sources(
    spark: SparkSession, order_rows: DataFrame, export_lines: DataFrame, exports: DataFrame, location: str
) -> DataFrame:
    """One clean table for parsed export files and partner CSV files together.

    Each file counts in its newest delivery only. Of equal lines the one that was received
    first stays, whichever feed it is from. Publishes the clean table, the five summaries and
    the rejected partner files, and returns the clean table."""
    partner = partner_csv.ingest(export_lines)
    W.publish_table(partner.files.filter("NOT accepted"), location, "rejected_files")
    columns = ["export_id", "line_no", *REQUIRED_COLUMNS]
    current = exports.join(E.current_deliveries(exports), "export_id", "left_semi")
    lines = (
        order_rows.select(columns)
        .unionByName(partner.rows.select(columns))
        .join(current.select("export_id", "source", "received_at"), "export_id")
        .withColumn("row_no", F.struct("received_at", "export_id", "line_no"))
    )
    clean = Q.clean_with_source(Q.annotate(lines), "line_no", "source").drop("row_no")
    W.publish_table(clean, location, "clean_orders")
    stored = W.read_published(spark, location, "clean_orders")
    publish_summaries(spark, stored, location)
    return stored


def load_strictly(spark: SparkSession, raw: DataFrame, location: str) -> DataFrame:
    """Load each export file as a whole or not at all.

    A file with a value that doesn't cast fails and the others are loaded. Lines are
    duplicates only within their file. The clean lines of the loaded files are published with
    ``export_id`` and ``line_no``; returns the outcome of every file, stored beside them."""
    by_line = raw.withColumn("row_no", F.col("line_no"))
    annotated = Q.annotate(by_line, ["export_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        W.publish_table(E.strict_outcomes(annotated), location, "export_outcomes")
        outcomes = W.read_published(spark, location, "export_outcomes")
        clean = Q.clean_with_source(annotated).withColumnRenamed("row_no", "line_no")
        W.publish_table(clean.join(outcomes.filter("loaded"), "export_id", "left_semi"), location, "clean_orders")
    finally:
        annotated.unpersist()
    return outcomes


def replay_dates(spark: SparkSession, location: str, formats: Sequence[str]) -> DataFrame:
    """Read the quarantined dates under ``location`` by further ``formats`` and move the lines
    that now pass from ``rejected_rows`` to ``clean_orders``, which keeps ``row_no`` here.

    Returns the recovered lines. A second run finds none. After a stop between the two writes,
    the next run recovers the same lines and adds only those that the clean table lacks."""
    quarantine = W.read_published(spark, location, "rejected_rows")
    waiting = F.col("drop_reason") == "bad_date"
    reread = Q.reread_dates(quarantine.filter(waiting), formats)
    # Stored, because the tables they are computed from change below.
    recovered = store(Q.clean_orders(reread))
    remaining = store(quarantine.filter(~waiting).unionByName(Q.rejected_rows(reread)))
    present = W.read_published(spark, location, "clean_orders").select("row_no")
    added = recovered.join(present, "row_no", "left_anti")
    added.write.mode("append").parquet(W.table_location(location, "clean_orders"))
    W.publish_table(remaining, location, "rejected_rows")
    return recovered


def summary_frame(spark: SparkSession, summary: RunSummary) -> DataFrame:
    """The run summary as a one-row DataFrame."""
    schema = (
        "rows_ingested long, issues_found long, bad_rows_flagged long, rows_dropped long, "
        "rows_clean long, aggregates_built int, tables_created int"
    )
    return spark.createDataFrame([tuple(asdict(summary).values())], schema)


def publish_summaries(spark: SparkSession, clean: DataFrame, location: str) -> DataFrame:
    """Write the five summaries under their names; one row per table with its rows."""
    rows = [(name, W.publish_counted(df, location, name)) for name, df in S.build_summaries(clean).items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")

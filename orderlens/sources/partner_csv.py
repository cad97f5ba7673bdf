"""The partner feed: CSV files delivered as text lines, parsed with Spark expressions.

Each file's first line is its header; names are stripped and bind fields by name, so
files may order or add columns freely. A field that starts with a double quote runs to
its closing quote and loses both, and doubled quotes in it become one; quotes anywhere
else are ordinary text. Every step is a column expression over the
lines, joined to a one-row-per-file header table, so files of any number and size are
parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contract import REQUIRED_COLUMNS
from orderlens.functions import text as T

# A comma and the field after it, without backtracking into what has matched.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# A quoted field: its content, and what follows the closing quote.
QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"([^"]*+)\z'


def line_text(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, without a
    leading byte-order mark."""
    s = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(s, "^\ufeff", "")).otherwise(s)


def split_fields(text: Column) -> Column:
    """The line's fields as an array of strings, quotes resolved."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))

    def unquote(x: Column) -> Column:
        inner = F.replace(F.regexp_extract(x, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        return F.when(x.rlike(QUOTED_PATTERN), F.concat(inner, F.regexp_extract(x, QUOTED_PATTERN, 2))).otherwise(x)

    return F.transform(parts, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: header_columns (stripped names in file order),
    missing_columns (required names absent, in contract order) and passes."""
    first = lines.filter(F.col("line_no") == 1).select(
        "export_id", split_fields(line_text(F.col("line"), F.col("line_no"))).alias("_raw_names")
    )
    names = F.transform("_raw_names", lambda x: T.strip(x))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    out = first.select("export_id", names.alias("header_columns"))
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("header_columns"), r))
    return out.withColumn("missing_columns", missing).withColumn(
        "passes", F.size("missing_columns") == 0
    )


def header_check(lines: DataFrame) -> DataFrame:
    return headers(lines).orderBy("export_id")


@dataclass(frozen=True)
class ParsedExports:
    rows: DataFrame
    files: DataFrame


def ingest(lines: DataFrame, further: Sequence[str] = ()) -> ParsedExports:
    """Parse partner files into raw order rows (export_id, line_no, eight text fields and
    the ``further`` columns, null where a file lacks them).

    A file is rejected whole when its header lacks a required name or any data line has
    more fields than the header. Empty lines are skipped; short lines get nulls; a field
    that equals a missing-value token exactly becomes null; values are not trimmed.
    ``files`` lists every file with ``accepted`` and, when rejected, its ``reason``.
    """
    head = headers(lines)
    data = (
        lines.filter(F.col("line_no") > 1)
        .select("export_id", "line_no", line_text(F.col("line"), F.col("line_no")).alias("_text"))
        .filter(F.col("_text") != "")
        .select("export_id", "line_no", split_fields(F.col("_text")).alias("_fields"))
    )
    widths = data.groupBy("export_id").agg(F.max(F.size("_fields")).alias("max_fields"))
    files = head.join(widths, "export_id", "left").withColumn(
        "reason",
        F.when(~F.col("passes"), F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
        .when(
            F.coalesce(F.col("max_fields") > F.size("header_columns"), F.lit(False)),
            F.lit("a line has more fields than the header"),
        ),
    ).withColumn("accepted", F.col("reason").isNull())
    accepted = files.filter("accepted").select("export_id", "header_columns")
    bound = data.join(accepted, "export_id")
    values = {}
    for c in (*REQUIRED_COLUMNS, *further):
        pos = F.array_position("header_columns", F.lit(c))
        raw = F.when((pos > 0) & (pos <= F.size("_fields")), F.element_at("_fields", pos.cast("int")))
        values[c] = T.missing_to_null(raw).alias(c)
    rows = bound.select("export_id", "line_no", *values.values())
    return ParsedExports(
        rows=rows,
        files=files.select(
            "export_id", "header_columns", "missing_columns", "max_fields", "accepted", "reason"
        ),
    )

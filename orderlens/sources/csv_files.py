"""Reading raw order lines from CSV files that have a header row.

Every column is read as text: nothing is inferred, so a malformed number stays visible
to the quality rules. Header names are stripped of white space (case is kept), and a
field that is exactly a missing-value token becomes null, as for the other sources.

Lines are numbered in read order: ``row_no`` increases along each file (Spark keeps the
splits of one file in offset order) and ``export_id`` identifies the file by a 64-bit
hash of its path. Among several files, the first copy of a repeated line is the one
with the lower ``row_no``, which follows the order in which Spark packs the files into
tasks. A quoted field may hold line breaks, so a file is read by one task; files are read
in parallel. Files that differ in their header or have a line that is too long stop the read with
an error; :func:`read_order_files` reads files with headers of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.contract import REQUIRED_COLUMNS
from orderlens.functions import text as T
from orderlens.session import store
from orderlens.sources import partner_csv
from orderlens.sources.partner_csv import ParsedExports
from orderlens.sources.tables import check_required_columns

_TOO_MANY = "_field_after_the_last"
_MISFIT = "_record_of_another_width"
_FORMAT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_csv_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The files' columns as text, with stripped header names.

    Every file must have the same header as the first one, apart from case: a file with other
    columns, or with the same ones in another order, stops the read with an error that names
    it. So does a line with more fields than the header. A header that holds a name twice is
    refused as well."""
    reader = spark.read.options(
        **_FORMAT, header=True, inferSchema=False, multiLine=True, columnPruning=False, enforceSchema=False,
        columnNameOfCorruptRecord=_MISFIT,
    )
    fields = [StructField(name, StringType()) for name in reader.csv(paths).columns]
    df = reader.schema(StructType([*fields, StructField(_MISFIT, StringType())])).csv(paths)
    # Records that are too short or too long come with their text. One column more than the
    # header has shows which are too long.
    wider = StructType([*fields, StructField(_TOO_MANY, StringType())])
    too_long = F.from_csv(_MISFIT, wider.toDDL(), _FORMAT)[_TOO_MANY].isNotNull()
    # The message names a proper column as well: Spark refuses to read misfits alone, as a count would.
    first = F.concat(F.lit("it starts with "), F.col(f"`{fields[0].name}`"))
    message = F.concat_ws(": ", F.lit("a line has more fields than the header in"), F.input_file_name(), first, _MISFIT)
    fits = F.when(F.col(_MISFIT).isNull() | ~too_long, True).otherwise(F.raise_error(message).cast("boolean"))
    return df.filter(fits).drop(_MISFIT).toDF(*[T.strip_name(f.name) for f in fields])


def read_order_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw order lines from CSV files: ``row_no``, ``export_id``, ``line_no`` (null:
    not counted by Spark's reader), the eight text fields and any further columns of the
    files, missing tokens as null.
    Fails naming every missing required column before any data is read."""
    df = read_csv_text(spark, paths)
    check_required_columns(df)
    return df.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.xxhash64(F.input_file_name()).alias("export_id"),
        F.lit(None).cast("int").alias("line_no"),
        *[T.missing_to_null(f"`{c}`").alias(c) for c in REQUIRED_COLUMNS],
        *[T.missing_to_null(f"`{c}`").alias(c) for c in df.columns if c not in REQUIRED_COLUMNS],
    )


# A record of a CSV text, which ends at a line break outside quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"


def read_order_files(spark: SparkSession, paths: str | list[str], further: Sequence[str] = ()) -> ParsedExports:
    """Raw order lines from CSV files that each have a header of their own.

    The names in a file's header bind its fields in any order. ``rows`` holds the lines of all
    accepted files with the eight text fields and the ``further`` columns; ``row_no`` is the
    file and the record in it. ``files`` lists every file with the reason why it was rejected:
    a missing required column, or a record with more fields than the header. A task holds one
    whole file at a time, so very large files are better read with :func:`read_order_csv`."""
    texts = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    records = F.regexp_extract_all("value", F.lit(RECORD_PATTERN), F.lit(1))
    # Stored, since the headers, the widths and the fields are each read from it.
    lines = store(texts.select("file", F.posexplode(records).alias("_at", "line"))).select(
        "file", F.xxhash64("file").alias("export_id"), (F.col("_at") + 1).alias("line_no"), "line"
    )
    parsed = partner_csv.ingest(lines, further)
    names = lines.filter("line_no = 1").select("export_id", "file")
    return ParsedExports(
        rows=parsed.rows.select(F.struct("export_id", "line_no").alias("row_no"), "*"),
        files=names.join(parsed.files, "export_id"),
    )


def shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns) of what was read: one counting job."""
    return df.count(), len(df.columns)

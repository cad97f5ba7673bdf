"""Profiles of the raw text fields: missing, blank and distinct counts, longest values
and the missing-value tokens found.

The eight fields are unpivoted into (column_name, value) rows with ``stack`` so one
grouped aggregation covers all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.contract import MISSING_TOKENS, REQUIRED_COLUMNS
from orderlens.functions import text as T
from orderlens.operators.quality_sql import blank_sql, missing_sql


def _long(raw: DataFrame) -> DataFrame:
    args = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_COLUMNS)
    return raw.selectExpr(f"stack({len(REQUIRED_COLUMNS)}, {args}) as (column_name, value)")


def column_profile(raw: DataFrame) -> DataFrame:
    """Per field: missing (null or token), blank (missing or white space), distinct
    non-missing values and the longest non-missing value in code points."""
    long = _long(raw).withColumn("_m", T.missing_to_null("value"))
    order = F.array_position(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("column_name"))
    return (
        long.groupBy("column_name")
        .agg(
            F.count_if(F.col("_m").isNull()).alias("missing"),
            F.count_if(T.is_blank("value")).alias("blank"),
            F.count_distinct("_m").alias("distinct_values"),
            F.max(F.char_length("_m")).cast("int").alias("max_length"),
        )
        .orderBy(order)
    )


def null_token_counts(raw: DataFrame) -> DataFrame:
    """How often each field equals each missing-value token exactly (nulls excluded)."""
    long = _long(raw).filter(F.col("value").isin(*MISSING_TOKENS))
    return (
        long.groupBy("column_name", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy("column_name", "token")
    )


def _profile_sql(c: str) -> str:
    m = missing_sql(c)
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE {blank_sql(c)}) AS BIGINT) AS blank, "
        f"CAST(count(DISTINCT {m}) AS BIGINT) AS distinct_values, CAST(max(length({m})) AS INTEGER) AS max_length "
        "FROM order_rows"
    )


# The raw-field profiles stated as DuckDB SQL over the ``order_rows`` view.
COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in REQUIRED_COLUMNS)
NULL_TOKEN_COUNTS_SQL = (
    "SELECT column_name, token, CAST(count(*) AS BIGINT) AS occurrences FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS token FROM order_rows" for c in REQUIRED_COLUMNS)
    + ") WHERE token IN (" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    + ") GROUP BY 1, 2 ORDER BY 1, 2"
)

"""Data-quality rules and cleaning decisions over raw order lines, in one pass.

``annotate`` adds to every raw line its rule flags, its parsed values and the first
cleaning step that drops it. The validation report, the bad rows, the invalid statuses,
the drop accounting, the quarantine and the clean table are all filters or aggregates of
that one annotated frame, so a job that persists it parses the raw text once.

Duplicate detection compares the eight text fields with missing values equal to each
other. A first pass counts the lines' hashes and marks those that repeat in a bitmap. A line
whose hash is not marked has no copy and passes without a shuffle. The others are compared
in full: a grouped ``min(row_no)`` with partial aggregation, so a line repeated millions of
times collapses map-side before the shuffle; only keys that occur more than once are joined
back, which adaptive execution broadcasts while that set is small and splits with its
skew-join handling when one key is hot.

Some text fields stand for a missing value (``tokens``); sources whose missing values are
nulls pass none.

``row_no`` orders the lines: of equal lines the lowest stays. It can be a number or a
struct, such as the file and the line in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contract import (
    BLANK_CHECKED_COLUMNS,
    DROP_STEPS,
    KEPT_STEP,
    MISSING_TOKENS,
    PUBLISHED_CLEAN_COLUMNS,
    REQUIRED_COLUMNS,
    RULES,
)
from orderlens.functions import text as T

KEY_COLUMNS = tuple(f"_key_{c}" for c in REQUIRED_COLUMNS)
RULE_NAMES = tuple(name for name, _, _ in RULES)
ROW_FLAGGING_RULES = tuple(name for name, _, flags in RULES if flags)


def _further_key(column: str) -> str:
    return f"_key_further_{column}"


def further_columns(raw: DataFrame) -> list[str]:
    """The columns of ``raw`` besides the eight text fields and the line's place."""
    return [c for c in raw.columns if c not in ("row_no", "export_id", "line_no", *REQUIRED_COLUMNS)]


def with_line_keys(raw: DataFrame, further: Sequence[str] = (), tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Add the duplicate key: the eight fields with missing-value tokens as null, and the
    ``further`` columns as they are."""
    keys = {k: T.missing_to_null(c, tokens) for k, c in zip(KEY_COLUMNS, REQUIRED_COLUMNS)}
    return raw.withColumns(keys | {_further_key(c): F.col(f"`{c}`") for c in further})


def repeated_lines(keyed: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """One row per duplicate key that occurs more than once: its first row_no and the
    export that first delivered it."""
    return (
        keyed.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(
            # Fixed-width aggregates keep this a hash aggregate (no sort of the keys).
            F.min("row_no").alias("_first_row_no"),
            F.min_by("export_id", "row_no").alias("_first_export_id"),
            F.count(F.lit(1)).alias("_copies"),
        )
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )


#: Hashes that the bitmap tells apart, a power of two. It takes 8 MB at most, so each executor can
#: hold it; when it gets full, more lines are compared in full.
MARKS = 1 << 26


def _with_hash(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return keyed.withColumn("_key_hash", F.xxhash64(*[F.col(f"`{k}`") for k in keys]))


def _place() -> tuple[Column, Column]:
    """The bitmap that has the mark of ``_key_hash``, and the mark's bit there."""
    mark = F.col("_key_hash").bitwiseAND(F.lit(MARKS - 1))
    return F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)


def repeated_marks(keyed: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """The marks of hashes that occur more than once, as bitmaps (``_bucket``, ``_words``).

    A bitmap is an array of 64-bit words, of which a line reads one. Looking into a binary
    column would copy the whole bitmap for every line."""
    bucket, position = _place()
    repeated = _with_hash(keyed, keys).groupBy("_key_hash").count().filter("count > 1")
    # conv takes the first byte of a word as its highest, so the bytes are filled from the last.
    marks = repeated.select(bucket.alias("_bucket"), position.bitwiseXOR(F.lit(56)).alias("_position"))
    # Each bitmap is built in one place; the marks are far smaller than partial bitmaps.
    bitmaps = marks.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_position").alias("_bits"))
    words = F.transform(
        F.sequence(F.lit(1), F.octet_length("_bits"), F.lit(8)),
        lambda first: F.conv(F.hex(F.substring("_bits", first, F.lit(8))), 16, -10).cast("long"),
    )
    return bitmaps.select("_bucket", words.alias("_words"))


def split_by_marks(keyed: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(lines without a copy, lines that may have one)."""
    bucket, position = _place()
    probed = _with_hash(keyed, keys).join(F.broadcast(repeated_marks(keyed, keys)), bucket == F.col("_bucket"), "left")
    word = F.get("_words", F.shiftright(position, 6).cast("int"))
    marked = F.coalesce(F.getbit(word, (position % 64).cast("int")) == 1, F.lit(False))
    return probed.filter(~marked).select(keyed["*"]), probed.filter(marked).select(keyed["*"])


def with_first_copy(raw: DataFrame, further: Sequence[str] = (), tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Add ``_first_row_no`` and ``_first_export_id`` of the line's first copy (null
    when the line is unique) and a copy of each ``further`` column."""
    keys = [*KEY_COLUMNS, *map(_further_key, further)]
    single, maybe = split_by_marks(with_line_keys(raw, further, tokens), keys)
    renamed = repeated_lines(maybe, keys).toDF(*[f"{k}_g" for k in keys], "_first_row_no", "_first_export_id")
    cond = [maybe[f"`{k}`"].eqNullSafe(renamed[f"`{k}_g`"]) for k in keys]
    compared = maybe.join(renamed, cond, "left").drop(*KEY_COLUMNS, *[f"{k}_g" for k in keys])
    first = {c: F.lit(None).cast(compared.schema[c].dataType) for c in ("_first_row_no", "_first_export_id")}
    return single.drop(*KEY_COLUMNS).withColumns(first).unionByName(compared)


def _rule_columns(tokens: Sequence[str]) -> dict[str, Column]:
    qty = T.to_number("quantity")
    rules = {
        "duplicate_rows": F.coalesce(F.col("row_no") > F.col("_first_row_no"), F.lit(False)),
    }
    for c in BLANK_CHECKED_COLUMNS:
        rules[f"blank_{c}"] = T.is_blank(c, tokens)
    rules["quantity_not_numeric"] = qty.isNull()
    rules["quantity_not_positive"] = F.coalesce(qty <= 0, F.lit(False))
    rules["unit_price_not_numeric"] = T.to_number("unit_price").isNull()
    rules["status_invalid"] = ~T.status_is_valid("status")
    return rules


def drop_reason() -> Column:
    """Name of the first cleaning step that drops the line, null when it is kept.
    Needs the rule flags and parsed columns added by ``annotate``."""
    steps = {
        "duplicate": F.col("duplicate_rows"),
        "blank_product": F.col("blank_product"),
        "blank_category": F.col("blank_category"),
        "blank_unit_price": F.col("blank_unit_price"),
        "bad_date": F.col("_date").isNull(),
        "bad_quantity": F.coalesce(F.col("_quantity_number") <= 0, F.lit(True)),
        "cast_quantity": F.col("_quantity").isNull(),
        "cast_unit_price": F.col("_unit_price").isNull(),
    }
    expr = None
    for name, _ in DROP_STEPS:
        expr = F.when(steps[name], F.lit(name)) if expr is None else expr.when(steps[name], F.lit(name))
    return expr


def annotate(
    raw: DataFrame,
    further: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Raw lines plus rule flags (one boolean column per rule), parsed values
    (``_date``, ``_quantity_number``, ``_quantity``, ``_unit_price``) and ``drop_reason``.
    Lines are duplicates when they are equal in the eight text fields and in the
    ``further`` columns. A date that is not in the usual form is read by the first of
    ``date_formats`` that fits its whole text."""
    return add_rule_columns(with_first_copy(raw, further, tokens), date_formats, tokens)


def reread_dates(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Annotate lines that were dropped for their date once more, with the date read by the
    first of ``formats`` that fits its whole text. They have passed the steps before."""
    return add_rule_columns(lines.withColumn("_first_row_no", F.lit(None).cast("long")), formats)


def add_rule_columns(
    df: DataFrame, date_formats: Sequence[str] = (), tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Rule flags, parsed values and drop reason for lines that already carry
    ``_first_row_no`` (the row number of their first copy, null when unique)."""
    date = T.parse_order_date("date")
    if date_formats:
        date = F.coalesce(date, T.parse_date_formats("date", date_formats))
    df = df.withColumns(_rule_columns(tokens))
    df = df.withColumns(
        {
            "_date": date,
            "_quantity_number": T.to_number("quantity"),
            "_quantity": T.to_whole("quantity"),
            "_unit_price": T.to_number("unit_price"),
        }
    )
    return df.withColumn("drop_reason", drop_reason())


def validation_counts(annotated: DataFrame) -> DataFrame:
    """Violations per rule, all eleven rules, zero counts included: one global
    aggregate (partial counts per task, one row to merge)."""
    counts = annotated.agg(*[F.count_if(F.col(r)).alias(r) for r in RULE_NAMES])
    stack_args = ", ".join(f"'{name}', {order}, `{name}`" for name, order, _ in RULES)
    return counts.selectExpr(
        f"stack({len(RULES)}, {stack_args}) as (rule, rule_order, violations)"
    ).select("rule", F.col("rule_order").cast("int"), F.col("violations").cast("long"))


def validation_report(annotated: DataFrame) -> DataFrame:
    """One row per rule that fired, in rule order; the data passes when it is empty."""
    return validation_counts(annotated).filter(F.col("violations") > 0).orderBy("rule_order")


def bad_rows(annotated: DataFrame) -> DataFrame:
    """Every line broken by a row-flagging rule, with the broken rules in rule order.
    A non-numeric price alone does not make a bad row."""
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROW_FLAGGING_RULES]))
    flagged = None
    for r in ROW_FLAGGING_RULES:
        flagged = F.col(r) if flagged is None else flagged | F.col(r)
    return annotated.filter(flagged).select("row_no", reasons.alias("reasons"))


def invalid_status_values(annotated: DataFrame) -> DataFrame:
    """Distinct raw statuses that break the status rule, first-seen order. All missing
    statuses (null or a token) form one value shown as null."""
    return (
        annotated.filter(F.col("status_invalid"))
        .groupBy(T.missing_to_null("status").alias("status"))
        .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("occurrences"))
        .orderBy("first_row_no")
    )


def drop_accounting(annotated: DataFrame) -> DataFrame:
    """Lines per cleaning step (first failing step) plus the kept lines; every step is
    listed, zero counts included. One global aggregate."""
    names = [n for n, _ in DROP_STEPS]
    counts = annotated.agg(
        *[F.count_if(F.col("drop_reason") == F.lit(n)).alias(n) for n in names],
        F.count_if(F.col("drop_reason").isNull()).alias(KEPT_STEP[0]),
    )
    steps = list(DROP_STEPS) + [KEPT_STEP]
    stack_args = ", ".join(f"'{n}', {o}, `{n}`" for n, o in steps)
    return (
        counts.selectExpr(f"stack({len(steps)}, {stack_args}) as (step, step_order, lines)")
        .select("step", F.col("step_order").cast("int"), F.col("lines").cast("long"))
        .orderBy("step_order")
    )


def _further(columns: Sequence[str], taken: Sequence[str]) -> list[Column]:
    """The ``further`` columns given to ``annotate``, unless the result has their name."""
    return [F.col(f"`{_further_key(c)}`").alias(c) for c in columns if c not in taken]


def rejected_rows(annotated: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Quarantine: every dropped line with its drop reason and its raw text fields."""
    columns = ("row_no", "export_id", "drop_reason", *REQUIRED_COLUMNS)
    return annotated.filter(F.col("drop_reason").isNotNull()).select(*columns, *_further(further, columns))


def _clean_projection(
    kept: DataFrame, *extra: str, further: Sequence[str] = (), tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    return kept.select(
        "row_no",
        *extra,
        T.missing_to_null("order_id", tokens).alias("order_id"),
        T.missing_to_null("customer_id", tokens).alias("customer_id"),
        F.col("_date").alias("date"),
        T.normalize_text("product", tokens).alias("product"),
        T.normalize_text("category", tokens).alias("category"),
        F.col("_quantity").alias("quantity"),
        F.col("_unit_price").alias("unit_price"),
        T.normalize_text("status", tokens).alias("status"),
        (F.col("_quantity") * F.col("_unit_price")).alias("revenue"),
        T.year_month("_date").alias("year_month"),
        *_further(further, ("row_no", *PUBLISHED_CLEAN_COLUMNS)),
    )


# Drop steps that reject a line only because a value does not cast to its type.
CAST_STEPS = ("cast_quantity", "cast_unit_price")


def clean_orders(
    annotated: DataFrame,
    on_cast_error: str = "drop",
    further: Sequence[str] = (),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """The kept lines, typed and normalized, with revenue and year_month, then those of the
    ``further`` columns given to ``annotate`` that no computed column replaces.

    ``on_cast_error="drop"`` rejects a line whose quantity is not a whole number or
    whose price is not a number (it is counted under its cast step); ``"fail"`` makes
    the job fail on the first such line instead, naming its row number.
    """
    if on_cast_error not in ("drop", "fail"):
        raise ValueError(f"on_cast_error must be 'drop' or 'fail', not {on_cast_error!r}")
    if on_cast_error == "fail":
        failed = F.col("drop_reason").isin(*CAST_STEPS)
        message = F.concat(F.lit("value does not cast, row_no "), F.col("row_no").cast("string"))
        annotated = annotated.withColumn(
            "drop_reason", F.when(failed, F.raise_error(message)).otherwise(F.col("drop_reason"))
        )
    return _clean_projection(annotated.filter(F.col("drop_reason").isNull()), further=further, tokens=tokens)


def clean_with_source(annotated: DataFrame, *more: str) -> DataFrame:
    """Clean lines that also keep the export they came from (for file-level reports) and
    ``more`` columns of the raw lines."""
    return _clean_projection(annotated.filter(F.col("drop_reason").isNull()), "export_id", *more)

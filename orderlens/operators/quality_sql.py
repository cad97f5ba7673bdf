"""The quality rules and cleaning steps stated as plain SQL over a view named
``order_rows`` (DuckDB dialect).

They state what the Spark operators in ``quality`` compute, so tests can compare the
two on the same tables. The statements are built from the contract constants.
"""

from __future__ import annotations

from orderlens.contract import MISSING_TOKENS, VALID_STATUSES, WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
_WS = _quote(WHITESPACE)
_STATUSES = ", ".join(_quote(s) for s in VALID_STATUSES)
_FIELDS = ("order_id", "customer_id", "date", "product", "category", "quantity", "unit_price", "status")


def _m(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip_sql(x: str) -> str:
    """SQL that strips Unicode white space from both ends of ``x``."""
    return f"trim({x}, {_WS})"


_strip = strip_sql


def _number(c: str) -> str:
    s = _strip(_m(c))
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _whole(c: str) -> str:
    s = _strip(_m(c))
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def blank_sql(c: str) -> str:
    """SQL that is true when column ``c`` is missing or only white space."""
    return f"coalesce({_strip(_m(c))} = '', true)"


def missing_sql(c: str) -> str:
    """SQL for column ``c`` with missing-value tokens as null."""
    return _m(c)


_blank = blank_sql


def _date(c: str) -> str:
    s = _m(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(TRY_CAST({s} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND TRY_CAST(substr({s}, 12, 2) AS INT) < 24 AND TRY_CAST(substr({s}, 15, 2) AS INT) < 60 "
        f"AND TRY_CAST(substr({s}, 18, 2) AS INT) < 60 "
        f"THEN TRY_CAST(substr({s}, 1, 10) AS DATE) + TRY_CAST(substr({s}, 12, 8) AS TIME) END)"
    )


def annotated_sql(source: str = "order_rows", within: tuple[str, ...] = (), order: str = "row_no") -> str:
    """Every raw line of ``source`` with its rule flags, parsed values and first
    failing cleaning step. Of lines that are equal in the eight fields and in the columns
    ``within``, the first by ``order`` is no duplicate."""
    return f"""
SELECT *,
  CASE
    WHEN duplicate_rows THEN 'duplicate'
    WHEN blank_product THEN 'blank_product'
    WHEN blank_category THEN 'blank_category'
    WHEN blank_unit_price THEN 'blank_unit_price'
    WHEN p_date IS NULL THEN 'bad_date'
    WHEN coalesce(q_number <= 0, true) THEN 'bad_quantity'
    WHEN q_whole IS NULL THEN 'cast_quantity'
    WHEN p_number IS NULL THEN 'cast_unit_price'
  END AS drop_reason
FROM (
  SELECT * EXCLUDE ({", ".join(_FIELDS)}), {", ".join(_FIELDS)},
    row_number() OVER (PARTITION BY {", ".join([*within, *map(_m, _FIELDS)])} ORDER BY {order}) > 1
      AS duplicate_rows,
    {_blank("order_id")} AS blank_order_id,
    {_blank("customer_id")} AS blank_customer_id,
    {_blank("date")} AS blank_date,
    {_blank("product")} AS blank_product,
    {_blank("category")} AS blank_category,
    {_blank("unit_price")} AS blank_unit_price,
    {_number("quantity")} IS NULL AS quantity_not_numeric,
    coalesce({_number("quantity")} <= 0, false) AS quantity_not_positive,
    {_number("unit_price")} IS NULL AS unit_price_not_numeric,
    NOT coalesce(lower({_m("status")}) IN ({_STATUSES}), false) AS status_invalid,
    {_date("date")} AS p_date,
    {_number("quantity")} AS q_number,
    {_whole("quantity")} AS q_whole,
    {_number("unit_price")} AS p_number
  FROM {source}
) flagged
"""


def clean_sql(source: str = "order_rows") -> str:
    """The clean order table over ``source``: kept lines, typed and normalized."""
    return typed_sql(annotated_sql(source))


def typed_sql(annotated: str, place: str = "row_no") -> str:
    """The kept lines of ``annotated``, typed and normalized, with the columns ``place``."""
    return f"""
SELECT {place},
  {_m("order_id")} AS order_id,
  {_m("customer_id")} AS customer_id,
  p_date AS date,
  {_strip("lower(" + _m("product") + ")")} AS product,
  {_strip("lower(" + _m("category") + ")")} AS category,
  q_whole AS quantity,
  p_number AS unit_price,
  {_strip("lower(" + _m("status") + ")")} AS status,
  q_whole * p_number AS revenue,
  strftime(p_date, '%Y-%m') AS year_month
FROM ({annotated}) annotated
WHERE drop_reason IS NULL
"""


ANNOTATED_ORDER_ROWS_SQL = annotated_sql()
# The clean order table: the kept lines, typed and normalized, with revenue.
CLEAN_ORDERS_SQL = clean_sql()


def with_cte(name: str, body: str, query: str) -> str:
    """Prefix ``query`` with ``name AS (body)`` as its first CTE; a query that has a
    WITH clause of its own keeps its CTEs after that one."""
    head = f"WITH {name} AS ({body})"
    stripped = query.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"{head},\n{stripped[5:]}"
    return f"{head}\n{query}"


def with_clean_orders(query: str) -> str:
    """Prefix a query over ``clean_orders`` with the clean table as a CTE."""
    return with_cte("clean_orders", CLEAN_ORDERS_SQL, query)


def with_annotated(query: str) -> str:
    """Prefix a query over ``annotated`` with the annotated raw lines as a CTE."""
    return with_cte("annotated", ANNOTATED_ORDER_ROWS_SQL, query)


_RULE_COLUMNS = (
    "duplicate_rows", "blank_order_id", "blank_customer_id", "blank_date", "blank_product",
    "blank_category", "blank_unit_price", "quantity_not_numeric", "quantity_not_positive",
    "unit_price_not_numeric", "status_invalid",
)

# Violations per rule for the rules that fired, in rule order.
VALIDATION_REPORT_SQL = with_annotated(
    "SELECT rule, rule_order, violations FROM ("
    + " UNION ALL ".join(
        f"SELECT '{r}' AS rule, CAST({i + 1} AS INTEGER) AS rule_order, "
        f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS violations FROM annotated"
        for i, r in enumerate(_RULE_COLUMNS)
    )
    + ") WHERE violations > 0 ORDER BY rule_order"
)

# Violations per rule for all eleven rules, zero counts included.
VALIDATION_COUNTS_SQL = with_annotated(
    "SELECT rule, rule_order, violations FROM ("
    + " UNION ALL ".join(
        f"SELECT '{r}' AS rule, CAST({i + 1} AS INTEGER) AS rule_order, "
        f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS violations FROM annotated"
        for i, r in enumerate(_RULE_COLUMNS)
    )
    + ") ORDER BY rule_order"
)

# Every line broken by a row-flagging rule, with the broken rules in order.
BAD_ROWS_SQL = with_annotated(
    "SELECT row_no, list_filter(["
    + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in _RULE_COLUMNS if r != "unit_price_not_numeric")
    + "], lambda x: x IS NOT NULL) AS reasons FROM annotated WHERE "
    + " OR ".join(r for r in _RULE_COLUMNS if r != "unit_price_not_numeric")
)

# Distinct invalid raw statuses, first-seen order.
INVALID_STATUS_VALUES_SQL = with_annotated(
    f"SELECT {_m('status')} AS status, min(row_no) AS first_row_no, "
    "CAST(count(*) AS BIGINT) AS occurrences FROM annotated WHERE status_invalid "
    f"GROUP BY {_m('status')} ORDER BY first_row_no"
)

_STEPS = (
    "duplicate", "blank_product", "blank_category", "blank_unit_price", "bad_date",
    "bad_quantity", "cast_quantity", "cast_unit_price",
)

# Lines per cleaning step (first failing step) plus the kept lines.
DROP_ACCOUNTING_SQL = with_annotated(
    " UNION ALL ".join(
        f"SELECT '{s}' AS step, CAST({i + 1} AS INTEGER) AS step_order, "
        f"CAST(count(*) FILTER (WHERE drop_reason = '{s}') AS BIGINT) AS lines FROM annotated"
        for i, s in enumerate(_STEPS)
    )
    + " UNION ALL SELECT 'kept', CAST(9 AS INTEGER), "
    "CAST(count(*) FILTER (WHERE drop_reason IS NULL) AS BIGINT) FROM annotated ORDER BY step_order"
)

# The lines dropped for their date that pass once MM/dd/yyyy, then dd/MM/yyyy count as dates.
REPLAYED_DATES_SQL = typed_sql(
    "SELECT * REPLACE (day AS p_date, CASE WHEN q_number > 0 AND q_whole IS NOT NULL AND p_number IS NOT NULL "
    "THEN NULL ELSE drop_reason END AS drop_reason) FROM (SELECT *, "
    "CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN coalesce(try_strptime(date, '%m/%d/%Y'), try_strptime(date, '%d/%m/%Y')) END AS day "
    "FROM (" + annotated_sql() + ") WHERE drop_reason = 'bad_date') WHERE day IS NOT NULL"
)

# The quarantine of dropped lines.
REJECTED_ROWS_SQL = with_annotated(
    "SELECT row_no, export_id, drop_reason, " + ", ".join(_FIELDS)
    + " FROM annotated WHERE drop_reason IS NOT NULL"
)

_FLAGGED = " OR ".join(r for r in _RULE_COLUMNS if r != "unit_price_not_numeric")

# The counts of one run of the whole job.
RUN_SUMMARY_SQL = with_annotated(
    "SELECT CAST(count(*) AS BIGINT) AS rows_ingested, CAST("
    + " + ".join(f"CAST(count(*) FILTER (WHERE {r}) > 0 AS INTEGER)" for r in _RULE_COLUMNS)
    + f" AS BIGINT) AS issues_found, CAST(count(*) FILTER (WHERE {_FLAGGED}) AS BIGINT) AS bad_rows_flagged, "
    "CAST(count(*) FILTER (WHERE drop_reason IS NOT NULL) AS BIGINT) AS rows_dropped, "
    "CAST(count(*) FILTER (WHERE drop_reason IS NULL) AS BIGINT) AS rows_clean, "
    "CAST(5 AS INTEGER) AS aggregates_built, CAST(6 AS INTEGER) AS tables_created FROM annotated"
)

# The latest delivery of each file name among deliveries with lines, and the clean
# table over those lines only.
CURRENT_DELIVERIES_CLEAN_SQL = (
    "WITH delivered AS (SELECT * FROM order_exports WHERE export_id IN (SELECT export_id FROM order_rows)), "
    "current_exports AS (SELECT export_id FROM (SELECT export_id, row_number() OVER (PARTITION BY file_name "
    "ORDER BY received_at DESC, export_id DESC) AS r FROM delivered) WHERE r = 1), "
    "current_rows AS (SELECT * FROM order_rows WHERE export_id IN (SELECT export_id FROM current_exports))\n"
    + clean_sql("current_rows")
)

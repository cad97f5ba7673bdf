"""Fixed settings of the order data contract.

The raw order tables carry eight text fields per order line. These constants say which
fields are required, which text counts as missing, which statuses are valid and in which
order the quality rules and cleaning steps are reported.
"""

from __future__ import annotations

import sys

# The eight text fields every raw order line must carry, in contract order.
REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "date",
    "product",
    "category",
    "quantity",
    "unit_price",
    "status",
)

# Text that counts as a missing value when a whole field equals it exactly
# (case-sensitive); these are the default missing-value markers of common CSV readers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Python's str.isspace() accepts: the Unicode white space that
# stripping removes from both ends of a value.
WHITESPACE = "".join(chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace())

# Valid order statuses, compared after lower-casing (without stripping).
VALID_STATUSES = ("completed", "refunded", "pending")

# Fields checked for blank values by the validation report, in report order.
BLANK_CHECKED_COLUMNS = ("order_id", "customer_id", "date", "product", "category", "unit_price")

# Fields whose blank values make cleaning drop the line, in step order.
BLANK_DROPPED_COLUMNS = ("product", "category", "unit_price")

# Validation rules in report order: (rule name, rule_order, flags the row as bad).
RULES = (
    ("duplicate_rows", 1, True),
    ("blank_order_id", 2, True),
    ("blank_customer_id", 3, True),
    ("blank_date", 4, True),
    ("blank_product", 5, True),
    ("blank_category", 6, True),
    ("blank_unit_price", 7, True),
    ("quantity_not_numeric", 8, True),
    ("quantity_not_positive", 9, True),
    ("unit_price_not_numeric", 10, False),
    ("status_invalid", 11, True),
)

# Cleaning steps in the order they run; a dropped line is counted at its first failing step.
DROP_STEPS = (
    ("duplicate", 1),
    ("blank_product", 2),
    ("blank_category", 3),
    ("blank_unit_price", 4),
    ("bad_date", 5),
    ("bad_quantity", 6),
    ("cast_quantity", 7),
    ("cast_unit_price", 8),
)
KEPT_STEP = ("kept", 9)

# Names of the five summary tables, in the order the job builds them.
SUMMARY_TABLES = (
    "revenue_by_category",
    "monthly_totals",
    "top_products",
    "status_breakdown",
    "customer_summary",
)

# Columns of the published clean order table (the row number is not stored).
PUBLISHED_CLEAN_COLUMNS = (
    "order_id",
    "customer_id",
    "date",
    "product",
    "category",
    "quantity",
    "unit_price",
    "status",
    "revenue",
    "year_month",
)

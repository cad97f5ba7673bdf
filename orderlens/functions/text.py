"""Column expressions for raw order text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.contract import MISSING_TOKENS, VALID_STATUSES, WHITESPACE

# A finite decimal literal: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# An order date: yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_POS_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (``trim`` alone keeps tabs and
    no-break spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_name(name: str) -> str:
    """A header name without white space at either end (same characters as ``strip``)."""
    return name.strip(WHITESPACE)


def is_missing_token(c: Column | str) -> Column:
    """True when the value is exactly one of the missing-value tokens (never null)."""
    return F.coalesce(_col(c).isin(*MISSING_TOKENS), F.lit(False))


def missing_to_null(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The value itself, or null when it is null or one of the missing-value ``tokens``."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c) if tokens else c


def is_blank(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True for null, missing tokens, the empty string and white space only."""
    return F.coalesce(strip(missing_to_null(c, tokens)) == F.lit(""), F.lit(True))


def to_number(c: Column | str) -> Column:
    """The stripped value as a double when it is a finite decimal literal, else null.

    ``try_cast`` alone would accept ``NaN``, ``inf``, ``1d`` and hex floats, so the
    text is checked against a plain decimal pattern first; overflow to infinity is
    treated as not a number.
    """
    s = strip(missing_to_null(c))
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_POS_INF), value)


def to_whole(c: Column | str) -> Column:
    """The stripped value as a bigint when it is sign and digits only, else null."""
    s = strip(missing_to_null(c))
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("long"))


def parse_order_date(c: Column | str) -> Column:
    """A timestamp without time zone for a real calendar day ``yyyy-MM-dd``, optionally
    followed by a space or ``T`` and ``HH:mm:ss``; null for anything else.

    The cast gives null for impossible days such as 2024-02-30.
    """
    s = missing_to_null(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date_formats(c: Column | str, formats: Sequence[str]) -> Column:
    """Midnight of the day that the whole text names under the first of ``formats``
    (Spark datetime patterns) that fits it, without time zone; null where none does."""
    s = missing_to_null(c)
    return F.coalesce(*[F.try_to_date(s, f) for f in formats]).cast("timestamp_ntz")


def normalize_text(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Lower-cased and Unicode-stripped; missing values stay null."""
    return strip(F.lower(missing_to_null(c, tokens)))


def status_is_valid(c: Column | str) -> Column:
    """True when the status, lower-cased but not stripped, is a valid status."""
    return F.coalesce(F.lower(missing_to_null(c)).isin(*VALID_STATUSES), F.lit(False))


def year_month(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")

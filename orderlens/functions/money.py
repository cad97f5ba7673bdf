"""Comparing money sums.

A sum of double revenues depends in its last bits on the order the rows were added
in, which a shuffle does not fix. Ranks and tie-breaks therefore compare sums rounded
to ``RANK_DECIMALS`` places: sums that are equal in exact arithmetic tie however the
rows arrived, and the reported sums themselves stay unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_DECIMALS = 6


def money_key(c: Column | str) -> Column:
    """The sum as compared by ranks and orderings."""
    return F.round(F.col(c) if isinstance(c, str) else c, RANK_DECIMALS)

"""Measures rendered as text for the BI tool, and cent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column) -> Column:
    """Round half away from zero to two decimals, as decimal(38,2)."""
    return F.round(_col(c), 2).cast(CENTS_TYPE)


def decimal_comma(c: str | Column) -> Column:
    """Cent value as text with a decimal comma and one trailing zero dropped.

    160.00 -> '160,0', 7.10 -> '7,1', 84.75 -> '84,75', -7.10 -> '-7,1'.
    The decimal's plain text never uses scientific notation or thousands
    separators.
    """
    text = to_cents(c).cast("string")
    return F.translate(F.regexp_replace(text, r"(\.[0-9])0$", "$1"), ".", ",")

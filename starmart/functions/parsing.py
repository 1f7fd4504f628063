"""Column rules that turn the extracts' text into typed values.

Every rule is a built-in Spark expression, so it stays inside whole-stage
codegen and never raises under ANSI mode: a value that does not read gives
NULL instead of an error. ``nullif`` names a step's result once; repeating the
expression in a condition would run it twice per value, and with many columns the
generated method would become too long for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written where a value is missing ("not provided").
SENTINEL = "Não Informado"

# White space: ASCII blanks, vertical tab, next-line and every Unicode
# separator (no-break space, em space, line separator, ...).
WHITESPACE_CLASS = r"[\s\x0B\x{85}\p{Z}]"
# The same characters listed one by one, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BLANK_PATTERN = rf"^{WHITESPACE_CLASS}+$"

# Optional white space, a sign, digits, optionally a point and more digits,
# optional white space; group 1 is the whole part.
INTEGER_PATTERN = rf"^{WHITESPACE_CLASS}*([+-]?[0-9]+)(?:[.][0-9]*)?{WHITESPACE_CLASS}*$"
# Day and month with one or two digits, a four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "d/M/yyyy"

MONEY_TYPE = "decimal(24,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for a non-empty value made only of white space."""
    return _col(c).rlike(BLANK_PATTERN)


def parse_int(c: str | Column) -> Column:
    """Integer rule: trimmed, whole part of a plain decimal, 32 bits.

    '12.7' gives 12 and '-12.7' gives -12 (truncation, as a legacy cast
    does); '12,7', '1e3', '' and values beyond 32 bits give NULL.
    """
    return F.nullif(F.regexp_extract(_col(c), INTEGER_PATTERN, 1), F.lit("")).try_cast("int")


def parse_money(c: str | Column) -> Column:
    """Money rule: trimmed, decimal comma read as a point, decimal(24,6).

    '12,5' and '12.50' read; '1.234,56', '-' and '' give NULL.
    """
    x = _col(c)
    # The cast itself ignores ASCII blanks, so only text with other characters needs the slower trim.
    trimmed = F.when(F.octet_length(x) == F.char_length(x), F.trim(x)).otherwise(trim_whitespace(x))
    return F.nullif(F.translate(trimmed, ",", "."), F.lit("")).try_cast(MONEY_TYPE)


def parse_date(c: str | Column) -> Column:
    """Date rule: d/M/yyyy only, and a real calendar date; else NULL."""
    x = _col(c)
    return F.when(x.rlike(DATE_PATTERN), F.try_to_date(x, DATE_FORMAT))


def blank_to_sentinel(c: str | Column, value: str = SENTINEL) -> Column:
    """Replace a value made only of white space; keep '', NULL and padded text."""
    x = _col(c)
    return F.when(x.rlike(BLANK_PATTERN), F.lit(value)).otherwise(x)


def fill_text(c: str | Column, value: str = SENTINEL) -> Column:
    """NULL or '' becomes the sentinel; other text is unchanged."""
    x = _col(c)
    return F.when(x.isNull() | (x == ""), F.lit(value)).otherwise(x)

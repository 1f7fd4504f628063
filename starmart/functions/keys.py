"""Surrogate keys of the star and the natural texts behind them.

A key is the lower-case hex SHA-256 of a text built from natural values.
The texts are built from typed values only, so a key does not depend on the
session time zone or on how a date would print as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def customer_natural(customerkey: str | Column) -> Column:
    """The customer key's decimal text."""
    return _col(customerkey).cast("string")


def time_natural(invoice_date: str | Column) -> Column:
    """'yyyy-MM-dd 00:00:00|year|month|day' with unpadded numbers; '' for NULL.

    The midnight text is appended to the date rather than formatted from a
    timestamp, so a daylight-saving gap in the session zone cannot shift it.
    """
    d = _col(invoice_date)
    return F.concat_ws(
        "|",
        F.concat(d.cast("string"), F.lit(" 00:00:00")),
        F.year(d).cast("string"),
        F.month(d).cast("string"),
        F.dayofmonth(d).cast("string"),
    )


def location_natural(division: str | Column, region_code: str | Column,
                     address_number: str | Column) -> Column:
    """Division, region code and address number joined by '|', NULL parts left out."""
    return F.concat_ws(
        "|",
        _col(division).cast("string"),
        _col(region_code).cast("string"),
        _col(address_number).cast("string"),
    )


def customer_key(customerkey: str | Column) -> Column:
    return sha256_hex(customer_natural(customerkey))


def time_key(invoice_date: str | Column) -> Column:
    return sha256_hex(time_natural(invoice_date))


def location_key(division: str | Column, region_code: str | Column,
                 address_number: str | Column) -> Column:
    return sha256_hex(location_natural(division, region_code, address_number))

"""The integer and money rules against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.parsing import WHITESPACE_CHARS, parse_int, parse_money

TEXT = st.text(alphabet="0123456789+-.,e \t ", max_size=14)


def int_rule(text: str | None) -> int | None:
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.[0-9]*)?", text.strip(WHITESPACE_CHARS))
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


def money_rule(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.strip(WHITESPACE_CHARS).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 18 else None


def _spark_values(spark, values, rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", rule(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=200))
def test_integer_rule_matches_python(spark, values):
    assert _spark_values(spark, values, parse_int) == [int_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT.filter(lambda t: "e" not in t)),
                min_size=1, max_size=200))
def test_money_rule_matches_python(spark, values):
    assert _spark_values(spark, values, parse_money) == [money_rule(v) for v in values]


def date_rule(text: str | None):
    import datetime as dt
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    day, month, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


DATES = st.builds(
    lambda d, m, y, pad, tail: f"{d:0{pad}d}/{m:0{pad}d}/{y}{tail}",
    st.integers(0, 32), st.integers(0, 13), st.integers(1000, 2999),
    st.sampled_from([1, 2]), st.sampled_from(["", "", "", " ", "0", " 10:00"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), DATES, TEXT), min_size=1, max_size=200))
def test_date_rule_matches_python(spark, values):
    from starmart.functions.parsing import parse_date
    assert _spark_values(spark, values, parse_date) == [date_rule(v) for v in values]

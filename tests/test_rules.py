"""Edge cases of the column rules, keys and text formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.formatting import decimal_comma
from starmart.functions.keys import location_key, time_key
from starmart.functions.parsing import (
    blank_to_sentinel,
    fill_text,
    parse_date,
    parse_int,
    parse_money,
)


def _apply(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_rule(spark):
    assert _apply(spark, [" 12 ", "007", "12.7", "-12.7", "+3", "\t5 "], parse_int) == [
        12, 7, 12, -12, 3, 5]
    assert _apply(spark, ["", "12,7", "1e3", "3000000000", None, ".5", "abc"], parse_int) == [
        None] * 7


def test_money_rule(spark):
    got = _apply(spark, ["1,5", " -2,50 ", "1.234", "1.234,56", "", "-", "12.50", None],
                 parse_money)
    assert got == [Decimal("1.5"), Decimal("-2.5"), Decimal("1.234"), None, None, None,
                   Decimal("12.5"), None]


def test_date_rule(spark):
    got = _apply(spark, ["28/04/2018", "5/4/2018", "31/02/2018", "28/04/18",
                         "28/04/2018 10:00", "", "2018-04-28", " 5/4/2018", "29/02/2024"],
                 parse_date)
    assert got == [dt.date(2018, 4, 28), dt.date(2018, 4, 5), None, None, None, None, None,
                   None, dt.date(2024, 2, 29)]


def test_blank_and_fill(spark):
    values = ["  ", "\t", "", None, " a "]
    assert _apply(spark, values, blank_to_sentinel) == [
        "Não Informado", "Não Informado", "", None, " a "]
    assert _apply(spark, values, fill_text) == ["  ", "\t", "Não Informado", "Não Informado",
                                               " a "]


def test_location_key_skips_null_parts(spark):
    df = spark.createDataFrame([(1, 2, None), (1, None, 2)], "a int, b int, c int")
    keys = [r[0] for r in df.select(location_key("a", "b", "c")).collect()]
    assert keys[0] == keys[1]


def test_decimal_comma(spark):
    values = ["100.00", "7.10", "84.75", "12345678.90", "0.00", "-7.10", "123456789012.35"]
    got = _apply(spark, values, lambda c: decimal_comma(c.cast("decimal(38,2)")))
    assert got == ["100,0", "7,1", "84,75", "12345678,9", "0,0", "-7,1", "123456789012,35"]


def test_time_key_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 4),)], "d date")
    keys = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Sao_Paulo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys.append(df.select(time_key("d")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    import hashlib
    assert keys[0] == keys[1] == hashlib.sha256(b"2018-11-04 00:00:00|2018|11|4").hexdigest()

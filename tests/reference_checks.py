"""Comparing jobs with their DuckDB reference SQL over the test data folders."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

from starmart.sources.tables import SOURCES


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_reference(sql: str, folder: str, tables=SOURCES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str, tables=SOURCES):
    cols, ref = run_reference(sql, folder, tables)
    assert df.columns == cols, (df.columns, cols)
    got = multiset(rows_of(df))
    want = multiset(ref)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
            f"missing: {missing}\nextra: {extra}"
        )

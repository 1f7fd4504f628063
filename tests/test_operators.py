"""Join, ranking and merge operators against brute-force Python results.

Inputs are small rows built here, with a hot key, ties, NULLs and repeats.
"""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import hot_keys, skew_aware_join
from starmart.operators.ranking import global_rank_running_sum, top_n_per_group


def _big_and_small(spark):
    rng = random.Random(7)
    big = [(0 if rng.random() < 0.4 else rng.randint(1, 40), i) for i in range(3000)]
    big += [(None, 9000 + i) for i in range(5)]
    small = [(k, f"v{k}-{j}") for k in range(0, 35) for j in range(1 + k % 3)]
    small += [(None, "nullkey")]
    return (spark.createDataFrame(big, "k int, id int"),
            spark.createDataFrame(small, "k int, v string"), big, small)


def test_salted_join_equals_plain_join(spark):
    big_df, small_df, big, small = _big_and_small(spark)
    salts = hot_keys(big_df, "k", partitions=16)
    assert 0 in salts and salts[0] >= 2
    for how in ["inner", "left"]:
        got = Counter(tuple(r) for r in skew_aware_join(
            big_df, small_df, "k", how, salt_columns=["id"], salts=salts).select(
            "k", "id", "v").collect())
        want = Counter()
        for k, i in big:
            matches = [v for k2, v in small if k is not None and k2 == k]
            for v in matches:
                want[(k, i, v)] += 1
            if how == "left" and not matches:
                want[(k, i, None)] += 1
        assert got == want, how


def test_global_rank_matches_sorting(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rng = random.Random(3)
        rows = [(i, Decimal(rng.choice([0, 5, 5, 10, 12, -3, 7])) + Decimal(i % 3) / 100)
                for i in range(400)]
        df = spark.createDataFrame(rows, "c int, amount decimal(38,2)")
        out = global_rank_running_sum(df, [F.col("amount").desc(), F.col("c").asc()],
                                      "amount")
        got = {r["c"]: (r["rank"], r["running"]) for r in out.collect()}
        ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
        running = Decimal(0)
        for rank, (c, amount) in enumerate(ordered, start=1):
            running += amount
            assert got[c] == (rank, running)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_top_n_per_group(spark):
    rows = [(g, i, (i * 7) % 5) for g in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    out = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 4)
    got = sorted((r["g"], r["rank"], r["i"]) for r in out.collect())
    want = []
    for g in range(3):
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, n + 1, r[1]) for n, r in enumerate(grp)]
    assert got == sorted(want)


def test_current_table_takes_deliveries_in_any_order(spark, tmp_path):
    from starmart.sources.current_table import CurrentTable

    def rows(*values):
        return spark.createDataFrame(values, "k int, v string, dt_foto string")

    first = rows(*[(k, f"v{k}", "d1") for k in range(40)])
    second = rows((3, "new", "d2"), (3, "new2", "d2"), (3, "new", "d2"), (99, None, "d2"))
    want = sorted([(k, f"v{k}", "d1") for k in range(40) if k != 3]
                  + [(3, "new", "d2"), (3, "new2", "d2"), (99, None, "d2")])
    table = CurrentTable(spark, str(tmp_path / "table"), ["k"], buckets=8)
    assert table.read() is None
    table.merge(first)
    kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "table/data").glob("*/*/*.parquet")}
    table.merge(second)
    assert sorted(map(tuple, table.read().collect())) == want
    untouched = [p for p, at in kept.items() if p.exists() and p.stat().st_mtime_ns == at]
    assert 0 < len(untouched) < len(kept)
    # An older delivery that comes again, in a later run, replaces nothing.
    again = CurrentTable(spark, str(tmp_path / "table"), ["k"], buckets=8)
    again.merge(first)
    assert sorted(map(tuple, again.read().collect())) == want


def test_a_merge_that_stops_on_the_way_leaves_no_trace(spark, tmp_path, monkeypatch):
    from starmart.sources.current_table import CurrentTable

    first = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], "k int, v string, dt_foto string")
    second = spark.createDataFrame([(1, "c", "d2")], first.schema)
    table = CurrentTable(spark, str(tmp_path / "table"), ["k"])
    table.merge(first)
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", lambda *a: 1 / 0)  # before the list of versions is written
        with pytest.raises(ZeroDivisionError):
            table.merge(second)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", "d1"), (2, "b", "d1")]
    table.merge(second)
    assert sorted(map(tuple, table.read().collect())) == [(1, "c", "d2"), (2, "b", "d1")]


def test_a_long_chain_is_one_component(spark):
    from starmart.operators.components import connected_components

    chain = [(i, i + 1) for i in range(2000)] + [(5000, 5001), (5001, 5000), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(2001)] + [(5000, 5000), (5001, 5000)]

"""Product questions against their reference SQL, and traced returns against a replay."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from reference_checks import assert_same_rows, data_dir
from starmart.operators.tracing import traced_returns
from starmart.plans import products


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["returns_traced_to_purchases", "revenue_change_drivers", "recommend_items"])
def test_matches_reference(spark, folder, name):
    job, sql = getattr(products, name), getattr(products, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


def _replayed(lines):
    """Unit by unit: each return takes the oldest unit bought by that day."""
    found, stock = Counter(), {}
    for key, day, quantity in sorted(lines, key=lambda x: (x[1], -x[2])):
        held = stock.setdefault(key, [])
        if quantity > 0 and key:
            held += [day] * quantity
        for _ in range(-quantity):
            found[key, day, held.pop(0) if held else None] += 1
    return found


def test_returns_equal_a_replay_of_every_unit(spark):
    rng = random.Random(5)
    lines = [(rng.randrange(9), date(2024, 1, 1) + timedelta(rng.randrange(25)), rng.choice([-4, -3, -1, 0, 1, 2, 3]))
             for _ in range(600)]
    rows = spark.createDataFrame(lines, "k int, day date, n int")
    found = traced_returns(rows, ["k"], "day", "n", F.col("k") != 0).collect()
    assert {(r.k, r.return_date, r.purchase_date): r.units for r in found} == _replayed(lines)
    assert len(found) == len(_replayed(lines)) and any(r.purchase_date is None and r.k for r in found)


def test_groups_without_returns_are_left_out_first(spark):
    """Groups with an empty key count like others, and only groups with returns are sorted."""
    day = date(2024, 1, 1)
    rows = spark.createDataFrame([(None, day, 3), (None, day, -2), *((k, day, 1) for k in range(50))], "k int, day date, n int")
    found = traced_returns(rows, ["k"], "day", "n", F.lit(True))
    assert [tuple(r) for r in found.select("k", "return_date", "purchase_date", "units").collect()] == [(None, day, day, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_recommendations_read_only_the_head_of_long_lists(spark):
    """500 made-up items that all go together: a customer's best ones, without a row for each pair of items and customers."""
    rng = random.Random(7)
    pairs = [(a, b, rng.randrange(1, 200) / 200) for a in range(500) for b in range(a)]
    both = pairs + [(b, a, s) for a, b, s in pairs]
    bought = {(c, item) for c in range(40) for item in rng.sample(range(510), 1 + c % 12)}
    found = products.nearest_items(spark.createDataFrame(sorted(bought), "customerkey int, item_a int"),
                                   spark.createDataFrame(both, "item_a int, item_b int, similarity double"), 10).collect()
    near, want, got = {}, {}, {}
    for a, b, s in both:
        near.setdefault(a, []).append((-s, b))
    for c, a in bought:
        for distance, b in near.get(a, []):
            if (c, b) not in bought:
                want.setdefault(c, {})[b] = min(want.get(c, {}).get(b, (9, 9)), (distance, a))
    for r in found:
        got.setdefault(r.customerkey, {})[r.item_number] = tuple(r.best)
    for c, items in want.items():
        first = [sorted((best, item) for item, best in x.items()) for x in (items, got[c])]
        first = [sorted(((d, item, because) for (d, because), item in x))[:10] for x in first]
        assert first[0] == first[1]
    assert len(found) < 0.5 * sum(map(len, want.values()))

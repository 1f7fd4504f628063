"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators import linkage


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_names():
    """Made-up company names, some of them misspelt up to three times."""
    rng = random.Random(11)
    parts = ["mercado", "oficina", "do", "sul", "irmaos", "souza", "lima", "auto", "pecas", "ltda", "a"]
    names = [" ".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(60)]
    for name in list(names):
        for _ in range(4):
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(name) + 1)
                name = name[:at] + rng.choice(["", "x", "ab"[:rng.randint(0, 1)]]) + name[at + rng.randint(0, 1):]
            names.append(name)
    return names


def test_finds_exactly_the_pairs_of_a_full_comparison(spark):
    rows = [(i % 250, n) for i, n in enumerate(made_up_names())] + [(1, None), (None, "mercado"), (2, ""), (400, "mercado"), (401, "mercado")]
    got = linkage.similar_keys(spark.createDataFrame(rows, "key int, text string"), "key", "text").collect()
    want = {}
    for a, x in rows:
        for b, y in rows:
            if a is not None and b is not None and a < b and x and y and abs(len(x) - len(y)) < 3:
                distance = edits(x, y)
                if distance <= min(2, max(len(x), len(y)) // 10):
                    want[a, b] = min(distance, want.get((a, b), distance))
    assert len(got) == len(want) > 100 and {(r.key_a, r.key_b): r.distance for r in got} == want


def test_crowds_with_common_segments_lose_no_pair(spark, monkeypatch):
    """Made-up names that share their first and last word; with a small limit they meet by their rests."""
    monkeypatch.setattr(linkage, "CROWD", 5)
    rng = random.Random(5)
    names = {f"cooperativa {''.join(rng.choices('abcd', k=rng.randint(2, 5)))} ltda" for _ in range(150)} | set(made_up_names())
    want = {(a, b): edits(a, b) for a in names for b in names if a < b and abs(len(a) - len(b)) < 3}
    want = {(a, b): d for (a, b), d in want.items() if d <= min(2, max(len(a), len(b)) // 10)}
    got = linkage.similar_texts(spark.createDataFrame([(n,) for n in names], "text string")).collect()
    assert len(got) == len(want) > 500 and {(r.a, r.b): r.distance for r in got} == want


def test_comparable_names(spark):
    names = {"  JOSÉ & Irmãos--Ltda. ": "jose irmaos ltda", "A\u0301 B": "a b", "...": "", "Łódź 9": "łodz 9", "İo": "io"}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", linkage.comparable(F.col("name")).alias("c"))
    assert {r.name: r.c for r in rows.collect()} == names

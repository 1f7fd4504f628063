"""Top-k inner products against brute force, ties and repeats included."""

import numpy as np
import pytest

from starmart.llm import top_k


@pytest.mark.parametrize("blocks", [(16_384, 4_096), (150, 7)])
def test_against_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_k, "BLOCK_CANDIDATES", blocks[0])
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", blocks[1])
    rng = np.random.default_rng(5)
    groups = rng.integers(-40, 40, (6, 8))
    vectors = groups[rng.integers(0, 6, 700)] + rng.integers(-2, 3, (700, 8))
    vectors[100:300] = vectors[100]  # many equal vectors
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (9000, None), (9001, [1] * 3)], "vec_id long, embedding array<long>")
    got = sorted(map(tuple, top_k.top_inner_products(table, table.filter("vec_id % 20 = 0")).collect()))
    want, ids = [], np.arange(len(vectors))
    for q in range(0, len(vectors), 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, embedding array<long>")
    assert [tuple(r) for r in top_k.top_inner_products(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert top_k.top_inner_products(table.limit(0), table.limit(0)).collect() == []

"""Vector codes against a search over all entries and a plain fit."""

import os

import numpy as np
import pytest

from starmart.llm import vector_codes


def brute_force(parts, book):
    apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("spread", [2, 500])
def test_nearest_entries_equal_a_full_search(spread):
    rng = np.random.default_rng(spread)
    parts, book = rng.integers(-spread, spread + 1, (800, 5)), rng.integers(-spread, spread + 1, (60, 5))
    book[30:40] = book[:10]  # equal entries: the first one counts
    got, want = vector_codes.nearest_entries(parts, book), brute_force(parts, book)
    assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_codebooks_and_codes_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (300, 8)), 3)
    vectors[50:90] = vectors[7]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    # Made-up vectors that take no part.
    rows += [(-1, None, "x"), (-2, [0.1] * 7 + [None], "x"), (-3, [0.1] * 7 + [float("nan")], "x"),
             (-4, [float("inf")] * 8, "x"), (-5, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string").repartition(7)
    whole = vector_codes.whole_vectors(table)
    books = vector_codes.fit_codebooks(whole, parts=2, entries=20, rounds=3)
    values = np.floor(vectors * 1024).astype(np.int64)
    want = [values[:20, :4].copy(), values[:20, 4:].copy()]
    for _ in range(3):
        for book, part in zip(want, (values[:, :4], values[:, 4:])):
            entry, _ = brute_force(part, book)
            for e in set(entry):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    assert all((b == w).all() for b, w in zip(books, want, strict=True))
    found = [brute_force(part, book) for book, part in zip(want, (values[:, :4], values[:, 4:]))]
    coded = whole.select("id", vector_codes.code_of(whole.vector, books).alias("c")).select("id", "c.*").orderBy("id").collect()
    assert [(r.id, *bytes(r.code), r.error) for r in coded] == [
        (i, a, b, x + y) for i, (a, b, x, y) in enumerate(zip(found[0][0], found[1][0], found[0][1], found[1][1]))]
    away = [((values[r.id] - vector_codes.decode(bytes(r.code), books)) ** 2).sum() for r in coded]
    assert away == [r.error for r in coded]


def test_embeddings_table(spark):
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    rows = vector_codes.embedding_codes(spark, odd).collect()
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 8 for r in rows)
    labels = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label").collect()}
    for label in {labels[r.vec_id] for r in rows}:
        mine = [r for r in rows if labels[r.vec_id] == label]
        assert {sum(r.error for r in mine)} == {r.label_error for r in mine}


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    assert vector_codes.embedding_codes(spark, str(tmp_path)).collect() == []

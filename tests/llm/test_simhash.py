"""SimHash: fingerprints bit by bit, groups against all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", None, "a", "A b", "A b c", "a b c d a b c  É\x0bx\n y", "x " * 50, "\xa0 \x85 z"]:
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def near_prints(rng, centres, n):
    """Fingerprints that scatter around a few centres."""
    base = rng.integers(0, 2**63, centres, dtype=np.uint64)[rng.integers(0, centres, n)]
    for _ in range(4):
        base = base ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)) * rng.integers(0, 2, n).astype(np.uint64)
    return np.unique(base)


def all_pairs_roots(prints):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(prints))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label
        label = lower


@pytest.mark.parametrize("group_rows", [20_000, 5])
def test_links_give_the_components_of_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    prints = near_prints(np.random.default_rng(1), 4, 900)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    parent = np.arange(len(prints))
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    links = simhash.fingerprint_links(table).collect()
    assert len(links) < 10 * len(prints)
    pairs = np.array([(place[r.a], place[r.b]) for r in links])
    parent = simhash._unite(parent, pairs[:, 0], pairs[:, 1])
    assert (parent == all_pairs_roots(prints)).all()


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(4)
    long = " ".join(rng.choices(["red", "green", "blue", "dog", "runs", "over", "hill", "slowly"], k=400))
    rows = [(5, long, 1), (3, long + " end", 2), (8, "something else altogether", 3), (9, None, 4), (2, "", 5),
            (2, "", 6), (None, " ", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (8, 8), (9, 2), (2, 2), (None, 2)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, ""), (3, long + " end"), (8, "something else altogether")]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []

"""Near-duplicates by word sets against a comparison of all pairs."""

import os
import random

import numpy as np
import pytest

from starmart.llm import odd_sketches


def word_set(text, n=3):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute_force(rows, similarity=85):
    """{row: smallest id in reach} by comparing all pairs of different sets."""
    sets = {}
    for i, (key, text) in enumerate(rows):
        sets.setdefault(word_set(text) or i, []).append(i)
    different = [s for s in sets if isinstance(s, frozenset)]
    root = {s: s for s in sets}

    def top(s):
        while root[s] != s:
            s = root[s]
        return s

    for i, a in enumerate(different):
        for b in different[:i]:
            if 100 * min(len(a), len(b)) >= similarity * max(len(a), len(b)) and top(a) != top(b):
                shared = len(a & b)
                if 100 * shared >= similarity * (len(a) + len(b) - shared):
                    root[top(a)] = top(b)
    smallest = {}
    for s, members in sets.items():
        key = min(rows[i][0] for i in members)
        smallest[top(s)] = min(key, smallest.get(top(s), key))
    return {i: smallest[top(s)] for s, members in sets.items() for i in members}


def made_up_texts():
    """Copies with more and more changed words, chains of them, and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(5, 200))
        for _ in range(rng.choice([1, 3, 70])):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
            if rng.random() < 0.2:
                text = copy
    return [*texts, None, "", " \n", "one", "ONE", "one two", "one  two", texts[2].upper(), "Éa b c", "éa b c", " ".join(words * 20)]


@pytest.mark.parametrize("block, shingles", [(20_000, 4_000_000), (20_000, 3000), (25, 4_000_000)])
def test_against_all_pairs(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(odd_sketches, "BLOCK_ROWS", block)
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", shingles)
    rows = [(1000 - i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in odd_sketches.near_duplicates(docs).collect()}
    want = brute_force(rows)
    assert got == {key: (len(word_set(t)), want[i]) for i, (key, t) in enumerate(rows)}


def test_sketches_tell_high_similarities():
    rng = np.random.default_rng(2)
    for shared in (700, 850, 950):
        values = rng.integers(0, 1 << 63, 1000, np.uint64) * np.uint64(2)
        extra = (1000 - shared) // 2
        a, b = (odd_sketches.min_hashes(s) for s in (values[extra:], values[:1000 - extra]))
        assert abs((a == b).mean() - shared / 1000) < 0.08
        odd = np.bitwise_count(np.frombuffer(odd_sketches.odd_sketch(a), np.uint64)
                               ^ np.frombuffer(odd_sketches.odd_sketch(b), np.uint64)).sum()
        assert (odd <= odd_sketches.most_odd_bits(85)) == (shared >= 850)


def test_documents_table(spark):
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    want = brute_force(rows)
    got = odd_sketches.document_near_duplicates(spark, odd).collect()
    assert sorted(map(tuple, got)) == sorted((key, len(word_set(t)), want[i], key == want[i]) for i, (key, t) in enumerate(rows))


def test_empty_table(spark):
    assert odd_sketches.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

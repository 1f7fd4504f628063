"""Periodic runs against a check of every period at every place."""

import random

import numpy as np

from starmart.llm import periodic_runs as runs


def brute_force(words):
    """Runs by trying every period; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + p - start
                if length >= max(24, 3 * p):
                    found.setdefault((start, length), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts():
    """Few different words with loops in them, at the ends too, and odd texts."""
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices("abcdef", k=rng.randint(0, 30))
            loop = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijk", k=rng.randint(1, 20))
            words += (loop * 9)[:rng.randint(1, 9 * len(loop))]
        texts.append(" ".join(words))
    return [*texts, None, "", " \n", "a", "a " * 23, "a " * 24, "ab\tcd\n" * 400, texts[3], "A a " * 30]


def test_common_prefixes_equal_a_word_by_word_count():
    rng = np.random.default_rng(1)
    words = np.r_[rng.integers(0, 2, 400), np.tile([0, 1, 1], 60), -2]
    common = runs.CommonPrefixes(words)
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    want = [next(k for k in range(len(words)) if max(x, y) + k == len(words) or words[x + k] != words[y + k])
            for x, y in zip(a, b)]
    assert common(a, b).tolist() == want


def test_against_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in runs.run_digests(runs.periodic_runs(docs)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = brute_force(words)
        assert [tuple(r) for r in got[i].runs] == want
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[i][1:5]) == (len(want), *best)
        assert digests[i].exponent_milli == (1000 * best[1] // best[2] if want else None)


def test_long_texts_are_searched_in_parts(monkeypatch):
    words = np.r_[np.arange(40), np.tile([1, 2, 1, 3], 50), np.arange(9)]
    want = runs.runs_of([words, words[:70], words[:0]])
    monkeypatch.setattr(runs, "_WORDS_AT_ONCE", 7)
    assert runs.runs_of([words, words[:70], words[:0]]) == want == [[(40, 200, 4)], [(40, 30, 4)], []]


def test_empty_table(spark):
    assert runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

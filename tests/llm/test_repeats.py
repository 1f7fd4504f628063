"""Removal of repeated strings against a brute-force count of every string."""

import random
from collections import Counter

import pytest

from starmart.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(a and not b for a, b in zip(gone, gone[1:]))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


def made_up_texts():
    """Random words around passages that several texts share, and odd texts."""
    rng = random.Random(2)
    words = ["ab", "the", "of ", "éa", "x", "qu\n"]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(5)]
    texts = []
    for _ in range(60):
        around = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(2)]
        texts.append(around[0] + rng.choice(passages)[:rng.randint(20, 170)] + around[1])
    return [*texts, "a" * 500, "ab" * 150, None, "", texts[3], "short"]


@pytest.mark.parametrize("length, anchor_pieces", [(60, 50_000), (100, 50_000), (60, 2)])
def test_against_brute_force(spark, monkeypatch, length, anchor_pieces):
    monkeypatch.setattr(repeats, "ANCHOR_PIECES", anchor_pieces)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = sorted(map(tuple, repeats.remove_repeats(docs, length=length).collect()))
    assert [(bytes(r[1]), *r[2:]) for r in got] == brute_force(texts, length)


def test_long_texts_are_cut_without_a_seam(monkeypatch):
    text = bytes(random.Random(1).choices(b"abcd", k=5000))
    whole = {(at + i, anchor_at) for at, n, anchor_at, _, _ in repeats.pieces_of(text, 200) for i in range(n)}
    monkeypatch.setattr(repeats, "_STARTS_AT_ONCE", 700)
    assert whole == {(at + i, p) for at, n, p, _, _ in repeats.pieces_of(text, 200) for i in range(n)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).collect() == []

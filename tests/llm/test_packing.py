"""Packing: every id in one piece, full sequences, ids as the tokenizer gives them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import packing


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_fill_all_rooms():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.choice([rng.randint(1, 60), rng.randint(1, 5000)]) for _ in range(rng.randint(1, 40))]
        rooms = packing.sequence_lengths(sum(lengths), last=True)
        filled, parts = [0] * len(rooms), defaultdict(list)
        for doc, start, n, seq, offset in packing.assign_pieces(lengths, rooms):
            assert offset == filled[seq] and n > 0
            filled[seq] += n
            parts[doc].append((start, n))
        assert filled == rooms
        for doc, total in enumerate(lengths):
            at = 0
            for start, n in sorted(parts[doc]):
                assert start == at
                at += n
            assert at == total


def test_costs_even_out():
    """Long and short documents mix, instead of one sequence holding all long ones."""
    lengths = [1000] * 8 + [131] * 64
    pieces = packing.assign_pieces(lengths, packing.sequence_lengths(sum(lengths), last=True))
    long_ones = [seq for doc, _, n, seq, _ in pieces if n == 1000]
    assert len(set(long_ones)) >= 7


def test_ids_are_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = ["a<|endoftext|>b ć ́x  it's 12ab\tq\x85z  ΑΣ İx", "\n\n", "", None, "word " * 9000, "Don't, stop. Ünï."]
    docs = docs.unionByName(spark.createDataFrame([(9000 + i, t) for i, t in enumerate(odd)], docs.schema))
    library = Tokenizer.from_file(tokenizer_file())
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
           for r in docs.collect()}
    pieces = packing.pack_documents(docs, tokenizer_file()).collect()
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) // 4
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start:4 * (p.start + p.length)])
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == {d: len(i) // 4 for d, i in ids.items()}
    for parts in sequences.values():
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & (total - 1) == 0
        assert [o for o, _ in sorted(parts)] == [sum(n for o2, n in parts if o2 < o) for o, _ in sorted(parts)]
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).collect() == []

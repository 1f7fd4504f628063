"""Packing tokenized documents into training sequences of equal attention cost.

A document's ids are cut where they must be, and every id lands in exactly one
piece. Attention within a piece costs a linear and a quadratic part, so
sequences with the same number of tokens can differ in cost. Pieces are
therefore dealt out in descending length, each to the cheapest sequence that
still has room; what fits nowhere whole is cut to fill the room that is left.

The work needs no shuffle: every task packs the documents of its own input
partition, ``GROUP_TOKENS`` tokens at a time, which also bounds its memory. A
retried task reads the same rows again and gives the same sequences.

The last tokens of a partition go to sequences whose lengths are smaller powers
of two, a shape that trainers take without padding, so nothing is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 2048 * 1024
# The id that ends each document.
END_ID = 1
# Piece length at which the quadratic part of the attention cost equals the linear one.
EVEN_COST_TOKENS = 1024
# Words whose ids a worker remembers, and the longest word that it remembers.
CACHED_WORDS = 500_000
CACHED_CHARS = 40

# Letters whose lower case and composed form don't depend on their neighbours.
PLAIN_WORD = re.compile("([A-Za-z\u00df-\u00f6\u00f8-\u00ff\u00c0-\u00d6\u00d8-\u00de]+)([.,]?)")
# Byte-level vocabularies write the bytes 0x80 to 0xA0 and 0xAD as these signs.
BYTE_SIGNS = {b: 0x122 + i for i, b in enumerate([*range(0x7F, 0xA1), 0xAD], -1)}

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder(dict):
    """Ids of whole texts, from a tokenizer whose tokens never span white space.

    Texts repeat their words, so the ids of each word are kept, as little-endian
    32-bit integers; at ``CACHED_WORDS`` words the memory starts afresh. A word
    of plain Latin letters is lower-cased and goes straight to the tokenizer's
    merge model, apart from a full stop or comma that ends it; all other words
    take the tokenizer's whole path.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        elif plain[2] or word != word.lower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def sequence_lengths(tokens: int, last: bool) -> list[int]:
    """Lengths of the sequences that ``tokens`` fill exactly.

    Only the ``last`` group of a partition has tokens beyond full sequences;
    they take one sequence for each power of two in their number.
    """
    full, rest = divmod(tokens, SEQUENCE_TOKENS)
    bits = [1 << b for b in reversed(range(SEQUENCE_TOKENS.bit_length())) if rest >> b & 1]
    return [SEQUENCE_TOKENS] * full + (bits if last else [])


def assign_pieces(lengths: list[int], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of the given ``lengths`` to sequences with the given ``rooms``.

    Returns (document, start, length, sequence, offset) for each piece. The
    rooms are filled completely; tokens beyond their sum stay unassigned and
    are the last ones of the last documents to be cut.
    """
    room = np.array(rooms, np.int64)
    cost = np.zeros(len(rooms))
    size = room.copy()
    pieces = []

    def put(doc: int, start: int, n: int, seq: int) -> None:
        pieces.append((doc, start, n, seq, int(size[seq] - room[seq])))
        room[seq] -= n
        cost[seq] += n + n * n / EVEN_COST_TOKENS

    # Long documents fill whole sequences first; their rest is dealt out as a document.
    rests, seq = [], 0
    for doc, n in enumerate(lengths):
        start = 0
        while n - start >= SEQUENCE_TOKENS and seq < len(rooms) and rooms[seq] == SEQUENCE_TOKENS:
            put(doc, start, SEQUENCE_TOKENS, seq)
            start, seq = start + SEQUENCE_TOKENS, seq + 1
        if start < n:
            rests.append((n - start, doc, start))
    rests.sort(key=lambda r: (-r[0], r[1]))
    left = []
    for n, doc, start in rests:
        open_cost = np.where(room >= n, cost, np.inf)
        best = int(open_cost.argmin()) if len(rooms) else 0
        if len(rooms) and open_cost[best] < np.inf:
            put(doc, start, n, best)
        else:
            left.append((n, doc, start))
    open_seqs = iter(sorted(np.flatnonzero(room), key=lambda s: (cost[s], s)))
    seq = next(open_seqs, None)
    for n, doc, start in left:
        while n and seq is not None:
            take = min(n, int(room[seq]))
            put(doc, start, take, int(seq))
            n, start = n - take, start + take
            if not room[seq]:
                seq = next(open_seqs, None)
    return pieces


def pack_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack all documents; one row per piece (see ``SCHEMA``).

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. A NULL or empty text is a document of the end id alone; repeated
    rows are packed each for itself; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).ids
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        # Documents not yet packed: id, ids, tokens packed before, tokens in all.
        held: list[tuple] = []
        tokens = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal held, tokens, sequence
            rooms = sequence_lengths(tokens, last)
            rows, packed = [], [0] * len(held)
            for doc, start, n, seq, offset in assign_pieces([len(h[1]) // 4 for h in held], rooms):
                key, ids, before, total = held[doc]
                crc = zlib.crc32(ids[4 * start:4 * (start + n)])
                rows.append((key, before + start, n, crc, total, sequence + seq, offset))
                packed[doc] += n
            sequence += len(rooms)
            held = [(k, ids[4 * p:], before + p, total) for (k, ids, before, total), p
                    in zip(held, packed) if 4 * p < len(ids)]
            tokens = sum(len(h[1]) // 4 for h in held)
            columns = list(zip(*rows)) or [[]] * 7
            names = [c.split()[0] for c in SCHEMA.split(",")]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                held.append((key, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= GROUP_TOKENS:
                    yield flush(False)
        yield flush(True)

    rows = documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    return rows.mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the table ``documents`` with the word tokenizer that TOKENIZER_DIR holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)

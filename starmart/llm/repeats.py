"""Removing long strings that occur more than once in a collection of texts.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also starts
somewhere else. Which strings repeat is read off a suffix array's common
prefixes, built column by column over many strings at once:

1. The string that starts at a position contains one k-gram with the lowest hash,
   its anchor. Equal strings have equal anchors at equal places, so only strings
   with the same anchor need comparing. Neighbouring positions mostly share their
   anchor; they form a piece.
2. Equal pieces are collapsed into one with a count; a piece that occurs twice
   repeats as a whole. A piece whose anchor no other piece has can't repeat.
3. The pieces that are left are lined up at their anchors. From the last column to
   the first, each round puts one more symbol before every string, re-sorts them
   by it (the Burrows-Wheeler step) and updates the common prefixes of
   neighbours. Where a prefix reaches ``LENGTH``, the string repeats. Columns are
   read in turn from a file; memory holds a few numbers per string.

Anchors that more than ``ANCHOR_PIECES`` different pieces share would put too much
into one task; their strings are counted one by one by their hashes instead.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.sources.workspace import Scratch

LENGTH = 400
ANCHOR_BYTES = 32
ANCHOR_PIECES = 50_000
# Starts that are hashed at once in a long text; their places fit the bits below a hash.
_PLACE_BITS = 20
_STARTS_AT_ONCE = 1 << 18
_STRINGS_AT_ONCE = 20_000
_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = "array<struct<at: int, starts: int, anchor_at: int, anchor: long, digest: long>>"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes in a row."""
    n = len(data)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:n])]
    found = (sums[width:] - sums[:-width]) * _powers(pow(_BASE, -1, 1 << 64), n)[:n - width + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` values in a row."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def pieces_of(data: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """(at, starts, anchor_at, anchor, digest) of each piece, in order.

    A piece holds the strings that start at ``at`` and the ``starts - 1`` places after it.
    """
    import xxhash

    out = []
    whole = np.frombuffer(data, np.uint8)
    for first in range(0, len(data) - length + 1, _STARTS_AT_ONCE):
        part = whole[first:first + _STARTS_AT_ONCE + length - 1]
        hashes = rolling_hashes(part, ANCHOR_BYTES)
        places = np.arange(len(hashes), dtype=np.uint64)
        order = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places
        at = (lowest_in_windows(order, length - ANCHOR_BYTES + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        anchors = at[cuts]
        for a, b, p, h in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)], anchors.tolist(),
                              hashes[anchors].view(np.int64).tolist()):
            digest = xxhash.xxh3_64_intdigest(memoryview(data)[first + a:first + b - 1 + length])
            out.append((first + a, b - a, first + p, h, digest - (1 << 63)))
    return out


def repeated_starts(strings: list[tuple[bytes, int, int]], length: int) -> list[np.ndarray]:
    """For each (piece, starts, anchor's place in it) whether each of its strings is in another piece.

    All pieces are different, and those with the same anchor are lined up at it.
    """
    reach = length - ANCHOR_BYTES
    columns, n = reach + length, len(strings)
    first = np.array([reach - at for _, _, at in strings])
    starts = np.array([s for _, s, _ in strings])
    found = np.zeros((n, int(starts.max())), bool)
    with tempfile.TemporaryFile() as file:
        # Written in blocks of strings, read back column by column from the last.
        held = np.memmap(file, np.int16, "w+", shape=(columns, n))
        for at in range(0, n, 1024):
            block = np.full((min(1024, n - at), columns), -1, np.int16)
            for row, (piece, _, _) in zip(block, strings[at:at + 1024]):
                begin = first[at]
                row[begin:begin + len(piece)] = np.frombuffer(piece, np.uint8)
                at += 1
            held[:, at - len(block):at] = block.T
        order, common = np.arange(n), np.zeros(n + 1, np.int32)
        for column in range(columns - 1, -1, -1):
            symbols = held[column][order]
            moved = np.argsort(symbols, kind="stable")
            sorted_symbols = symbols[moved]
            same = np.flatnonzero((sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] >= 0))
            fresh = np.zeros(n + 1, np.int32)
            if len(same):
                bounds = np.column_stack([moved[same], moved[same + 1]]).ravel() + 1
                fresh[same + 1] = np.minimum.reduceat(common, bounds)[::2] + 1
            order, common = order[moved], fresh
            if column <= reach:
                long = np.maximum(common[:-1], common[1:]) >= length
                who = order[long]
                place = column - first[who]
                inside = (place >= 0) & (place < starts[who])
                found[who[inside], place[inside]] = True
    return [row[:s] for row, s in zip(found, starts)]


def runs(flags: np.ndarray) -> list[dict]:
    """Runs of set flags as structs of their first place and the place after their last."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [{"a": int(a), "b": int(b)} for a, b in zip(edges[::2], edges[1::2])]


_RUNS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def _pieces(text, length: int):
    @F.arrow_udf(_PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("at", "starts", "anchor_at", "anchor", "digest")
        kind = pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))))
        for texts in batches:
            found = [pieces_of((t.as_py() or "").encode("utf-8", "replace"), length) for t in texts]
            flat = [p for f in found for p in f]
            columns = np.array(flat, np.int64).reshape(-1, 5).T
            structs = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, kind)], fields=list(kind))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)

    return cut(text)


def _compare(length: int):
    """mapInArrow function over (anchor, digest, piece, starts, place), sorted by anchor."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def result(rows: list[tuple]) -> pa.RecordBatch:
            found = repeated_starts([r[2:] for r in rows], length) if rows else []
            kept = [(r[0], r[1], runs(f)) for r, f in zip(rows, found) if f.any()]
            return pa.record_batch([pa.array([k[i] for k in kept], t) for i, t in
                                    enumerate((pa.int64(), pa.int64(), _RUNS))], ["anchor", "digest", "repeated"])

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if len(held) >= _STRINGS_AT_ONCE and held[0][0] != held[-1][0]:
                cut = len(held)
                while held[cut - 1][0] == held[-1][0]:  # the last anchor may go on
                    cut -= 1
                yield result(held[:cut])
                held = held[cut:]
        yield result(held)

    return compare


def _string_hashes(piece, length: int):
    @F.arrow_udf("array<string>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pieces in batches:
            yield pa.array([[hashlib.blake2b(p[i:i + length], digest_size=16).hexdigest()
                             for i in range(len(p) - length + 1)] for p in pieces.to_pylist()], pa.list_(pa.string()))

    return hashed(piece)


def repeated_pieces(pieces: DataFrame, texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """(anchor, digest, repeated): the pieces with repeated strings, and the runs of these.

    ``pieces`` has the columns of ``_PIECE`` and id and text_key, ``texts`` these two and text.
    """
    different = scratch.save(pieces.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "text_key", "at", "starts", "anchor_at")).alias("p")),
        "different")
    twice = different.filter("n > 1").select(
        "anchor", "digest", F.array(F.struct(F.lit(0).alias("a"), F.col("p.starts").alias("b"))).alias("repeated"))
    shared = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces"), F.min("n").alias("least"))
    # A piece that repeats as a whole is still compared with, unless all pieces of its anchor do.
    open_pieces = (different.join(shared.filter("pieces > 1 and least = 1"), "anchor")
                   .select("anchor", "digest", "n", "pieces", "p.*"))
    wanted = open_pieces.groupBy("id", "text_key").agg(F.collect_list(
        F.struct("anchor", "digest", "n", "pieces", "at", "starts", "anchor_at")).alias("wanted"))
    bytes_of = F.expr(f"substring(cast(text as binary), w.at + 1, w.starts - 1 + {length})")
    cut = (texts.join(wanted, texts.id.eqNullSafe(wanted.id) & (texts.text_key == wanted.text_key))
           .select("text", F.explode("wanted").alias("w"))
           .select("w.anchor", "w.digest", "w.n", "w.pieces", bytes_of.alias("piece"), "w.starts",
                   (F.col("w.anchor_at") - F.col("w.at")).alias("place")))
    cut = scratch.save(cut.dropDuplicates(["anchor", "digest"]), "cut")
    compared = (cut.filter(F.col("pieces") <= ANCHOR_PIECES).select("anchor", "digest", "piece", "starts", "place")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare(length), "anchor long, digest long, repeated array<struct<a: int, b: int>>"))
    strings = cut.filter(F.col("pieces") > ANCHOR_PIECES).select(
        "anchor", "digest", F.posexplode(_string_hashes(F.col("piece"), length)).alias("a", "string"))
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    counted = strings.join(again, "string").groupBy("anchor", "digest").agg(F.collect_list(
        F.struct("a", (F.col("a") + 1).alias("b"))).alias("repeated"))
    return twice.unionByName(compared.unionByName(counted).join(twice, ["anchor", "digest"], "left_anti"))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """(``id_column``, kept, n_bytes, n_removed, n_spans) of every row.

    ``kept`` holds the UTF-8 bytes that are left, in order; ``n_spans`` counts the removed
    runs. Repeats are judged on the input, so both copies go; overlaps and
    repeats within one text count, and no string spans two texts. NULL and empty
    texts have no bytes. Texts shorter than ``length`` stay as they are; of repeated
    rows with longer texts nothing stays.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    pieces = scratch.save(texts.filter(F.octet_length("text") >= length)
                          .select("id", "text_key", F.explode(_pieces(F.col("text"), length)).alias("p"))
                          .select("id", "text_key", "p.*"), "pieces")
    removed = (pieces.join(repeated_pieces(pieces, texts, length, scratch), ["anchor", "digest"])
               .select("id", "text_key", F.explode(F.transform("repeated", lambda r: F.struct(
                   (F.col("at") + r.a).alias("a"), (F.col("at") + r.b - 1 + length).alias("b")))).alias("r"))
               .groupBy("id", "text_key").agg(F.array_sort(F.collect_set("r")).alias("removed")))
    texts = texts.alias("t").join(removed.alias("r"), F.expr("t.id <=> r.id and t.text_key = r.text_key"), "left")
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("kept binary, n_bytes long, n_spans long")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for found, spans in batches:
            rows = []
            for t, s in zip(found, spans):
                data, parts, at, n = t.as_py().encode("utf-8", "replace"), [], 0, 0
                for r in s.as_py() or ():
                    if r["a"] > at or not n:
                        parts.append(data[at:r["a"]])
                        n += 1
                    at = max(at, r["b"])
                rows.append({"kept": b"".join(parts) + data[at:], "n_bytes": len(data), "n_spans": n})
            yield pa.array(rows, kind)

    return (texts.select(F.col("t.id").alias("id"), keep(F.col("t.text"), F.col("r.removed")).alias("k"))
            .select(F.col("id").alias(id_column), "k.kept", "k.n_bytes",
                    (F.col("k.n_bytes") - F.octet_length("k.kept")).alias("n_removed"), "k.n_spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of ``documents`` when long repeated strings go, as counts and a digest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""SimHash near-duplicates: fingerprints, and their links within a few bits.

Fingerprints are linked exactly, without comparing all pairs:

1. Two fingerprints within ``d`` bits agree in at least one of ``d + 1`` bit
   fields, so each distinct fingerprint goes to one group per field. A group
   that is far above the usual size is split again by the bits it doesn't share,
   so no task has to take a hot one.
2. Inside a group the fingerprints are sorted by Gray rank, which puts similar
   ones side by side. Runs of them form the nodes of a hierarchical index: a node
   keeps the bits on which its whole run agrees. Two nodes whose agreed bits
   already differ in more than ``d`` places are pruned with everything below.
3. A group sends on one link per fingerprint, to the smallest one it is connected
   with there. Components over these links are those over all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.operators.components import connected_components
from starmart.sources.workspace import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
# Fingerprints in a group above which it is split by further bit fields.
GROUP_ROWS = 20_000
# Fingerprints in the lowest nodes of the index, and children of the higher ones.
LEAF_ROWS = 32
CHILDREN = 8
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 without a word.

    A to Z are lower-cased and words end at ASCII white space. A bit is set if
    more than half of all shingles, repeats included, set it in their XXH64.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        chunk = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long with the same bits."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return hashed(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if (above == parent).all():
            return parent
        parent = above


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each a and b; roots are the smallest members."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)
    return parent


def _linked_in_index(p: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``max_bits`` among fingerprints in Gray order, found top down."""
    n = len(p)
    # Levels from the leaves up: bits on which a node's whole run agrees, and their values.
    levels, size = [], LEAF_ROWS
    ones = np.bitwise_and.reduceat(p, np.arange(0, n, size))
    zeros = np.bitwise_and.reduceat(~p, np.arange(0, n, size))
    levels.append((ones | zeros, ones))
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(ones), CHILDREN)
        ones, zeros = np.bitwise_and.reduceat(ones, at), np.bitwise_and.reduceat(zeros, at)
        levels.append((ones | zeros, ones))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > _PAIRS_AT_ONCE // 64:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        fan = CHILDREN if level else LEAF_ROWS
        below = len(levels[level - 1][0]) if level else n
        ca = (a[:, None, None] * fan + np.arange(fan)[None, :, None])
        cb = (b[:, None, None] * fan + np.arange(fan)[None, None, :])
        ca, cb = (x.ravel() for x in np.broadcast_arrays(ca, cb))
        keep = (cb < below) & (ca <= cb if level else ca < cb) & (ca < below)
        ca, cb = ca[keep], cb[keep]
        if level:
            agreed, value = levels[level - 1]
            apart = np.bitwise_count((value[ca] ^ value[cb]) & agreed[ca] & agreed[cb])
            near = apart <= max_bits
            if near.any():
                todo.append((level - 1, ca[near], cb[near]))
        else:
            near = np.bitwise_count(p[ca] ^ p[cb]) <= max_bits
            yield ca[near], cb[near]


def link_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups: each print that isn't its group component's smallest, and that one.

    ``keys`` number the groups and come in order. Groups as small as a leaf of the
    index are compared directly, all at once.
    """
    order = np.lexsort((gray_rank(prints), keys))
    keys, p = keys[order], prints[order]
    parent = np.arange(len(p))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(p)])
    small = np.repeat(sizes <= LEAF_ROWS, sizes)
    for step in range(1, min(LEAF_ROWS, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(p[at] ^ p[at + step]) <= max_bits]
        parent = _unite(parent, at, at + step)
    for start, size in zip(starts[sizes > LEAF_ROWS], sizes[sizes > LEAF_ROWS]):
        for a, b in _linked_in_index(p[start:start + size], max_bits):
            parent = _unite(parent, a + start, b + start)
    linked = np.flatnonzero(parent != np.arange(len(p)))
    return p[linked], p[parent[linked]]


def _fields(bits: Column, width: int, fields: int, first: int = 0) -> Column:
    """The lowest ``width`` bits cut into fields: structs of the field's number and its bits."""
    edges = [round(i * width / fields) for i in range(fields + 1)]
    return F.array(*[F.struct(
        F.lit(first + i).alias("field"),
        F.shiftrightunsigned(F.shiftleft(bits, BITS - hi), BITS - hi + lo).alias("bits"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])


def _finer_fields(print_: Column, fields: int) -> Column:
    """For each field of ``_fields`` the other bits, cut into as many fields again."""
    edges = [round(i * BITS / fields) for i in range(fields + 1)]
    return F.array(*[_fields(
        print_ if hi == BITS else F.shiftrightunsigned(print_, hi).bitwiseOR(F.shiftleft(print_, BITS - hi)),
        BITS - hi + lo, fields) for lo, hi in zip(edges, edges[1:])])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``max_bits``.

    ``prints`` has distinct fingerprints in its column ``print``.
    """
    fields = max_bits + 1
    keyed = prints.select("print", F.explode(_fields(F.col("print"), BITS, fields)).alias("k"))
    keyed = keyed.select("print", "k.field", "k.bits")
    sizes = keyed.groupBy("field", "bits").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    whole = F.array(F.struct(F.lit(-1).alias("field"), F.lit(0).cast("long").alias("bits")))
    finer = F.element_at(_finer_fields(F.col("print"), fields), F.col("field") + 1)
    grouped = (keyed.join(sizes, ["field", "bits"])
               .select("print", "field", "bits",
                       F.explode(F.when(F.col("size") > GROUP_ROWS, finer).otherwise(whole)).alias("f"))
               .select("print", F.struct("field", "bits", "f").alias("k"))
               .repartition("k").sortWithinPartitions("k")
               .select("print", F.xxhash64("k").alias("k")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0

        def links(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            groups = np.cumsum(np.r_[0, keys[1:] != keys[:-1]]) if len(keys) else keys
            a, b = link_groups(groups, found.view(np.uint64), max_bits)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append((batch.column(1).to_numpy(), batch.column(0).to_numpy()))
            rows += batch.num_rows
            if rows >= _ROWS_AT_ONCE and held[-1][0][0] != held[-1][0][-1]:
                keys, found = map(np.concatenate, zip(*held))
                cut = int(np.flatnonzero(keys[1:] != keys[:-1])[-1]) + 1  # the last group may go on
                yield links(keys[:cut], found[:cut])
                held, rows = [(keys[cut:], found[cut:])], len(keys) - cut
        if rows:
            yield links(*map(np.concatenate, zip(*held)))

    return grouped.mapInArrow(link, "a long, b long").distinct()


def fingerprint_groups(hashed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, first, component): each distinct fingerprint with its smallest id and its group.

    ``hashed`` has the columns id and print; a group is named by its smallest fingerprint.
    """
    smallest = hashed.groupBy("print").agg(F.min("id").alias("first"))
    components = connected_components(fingerprint_links(smallest, max_bits)).withColumnRenamed("node", "print")
    return smallest.join(components, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(``id_column``, print, component_id) for every row.

    ``component_id`` is the smallest id that chains of fingerprints at most
    ``max_bits`` apart reach, the row's own included. Texts that are NULL, empty or
    white space have fingerprint 0 and are linked like any other. Rows with a
    repeated id keep their own fingerprints; NULL names a group only if no row
    in it has an id.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    hashed = scratch.save(documents.select(F.col(f"`{id_column}`").alias("id"), fingerprint_of(
        F.col(f"`{text_column}`"), shingle_words).alias("print")), "prints")
    groups = fingerprint_groups(hashed, max_bits)
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return (hashed.join(groups.join(firsts, "component").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_column), "print", "component_id"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with all columns.

    Of rows that repeat that id, one stays.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    saved = scratch.save(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(f"`{id_column}`").alias("id"),
        fingerprint_of(F.col(f"`{text_column}`"), shingle_words).alias("print"),
        F.monotonically_increasing_id().alias("place")), "prints")
    groups = fingerprint_groups(saved.select("id", "print"), max_bits).select("print", "component")
    kept = saved.select("id", "print", "place").join(groups, "print").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("first"))
    return (saved.join(kept.select("first.place"), "place", "left_semi")
            .select(*[F.col("row")[c].alias(c) for c in documents.columns]))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every row of ``documents``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

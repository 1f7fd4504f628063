"""Near-duplicates by their sets of word shingles, with MinHash and odd sketches.

1. Texts with equal sets count as one set from here on.
2. ``SAMPLES`` MinHash values sample a set. The first of them form bands; sets that agree
   in all values of a band meet in a bucket.
3. An odd sketch folds all samples into a short bitmap: each flips one bit. Where two
   sketches differ tells how many samples do, which is precise for high similarities. Pairs
   whose sketches differ too much for the wanted similarity are left out.
4. The full sets of the pairs that remain decide.

Groups of thousands of near copies would give millions of pairs, so large buckets take two
passes. In the first, a member is only paired with its nearest one and with the middle
one, whose sketch is nearest to most. Where that leaves sets apart that chains of close
sketches connect, their full sets meet in one place, and only the links found there go on.

Only step 2 can miss a pair: at the wanted similarity of 0.85 less than one in ten million,
and step 3 about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.operators.components import connected_components
from starmart.operators.joins import checked_broadcast, skew_aware_join
from starmart.sources.workspace import Scratch

SHINGLE_WORDS = 3
# Percent of the union that two sets must share.
SIMILARITY = 85
SAMPLES = 512
BANDS = 30
BAND_SAMPLES = 5
SKETCH_BITS = 1024
# Buckets up to this size give all their pairs at once; above BLOCK_ROWS they are cut into blocks.
SMALL_BUCKET = 12
BLOCK_ROWS = 20_000
# Shingles of the full sets that meet in one block.
BLOCK_SHINGLES = 4_000_000
_CACHED_WORDS = 500_000
_SHINGLES_AT_ONCE = 2048
_ROWS_AT_ONCE = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(12).integers(0, 1 << 32, (2, SAMPLES), np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, words_of: WordHashes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different word shingles.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer words is one
    shingle, without any it has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(words_of.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = _mixed(found * _MIX + hashes[i:len(words) - width + 1 + i])
    return np.unique(found)


def set_key(shingles: np.ndarray) -> str:
    import xxhash

    return xxhash.xxh3_128_hexdigest(shingles.tobytes())


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of the set's members under each of ``SAMPLES`` hash functions."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    members = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(members), _SHINGLES_AT_ONCE):
        values = np.multiply.outer(_SEEDS[0] | np.uint32(1), members[at:at + _SHINGLES_AT_ONCE])
        values += _SEEDS[1][:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    found = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples[:BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).T:
        found = _mixed(found * _MIX + column)
    return found.view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap in which each sample flips the bit that it and its place choose."""
    places = _mixed(np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32) | samples) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1 == 1).tobytes()


def most_odd_bits(similarity: int) -> int:
    """Bits in which the sketches of two sets with this similarity differ at most.

    Taken where five standard deviations more samples differ than can be expected.
    """
    apart = 1 - similarity / 100
    differing = SAMPLES * apart + 5 * (SAMPLES * apart * (1 - apart)) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))) + 10


def signature_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Struct (n, key, bands, sketch) of each text's set; only ``n`` without a word."""

    @F.arrow_udf("struct<n: long, key: string, bands: array<long>, sketch: binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("key", pa.string()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
        words_of = WordHashes()
        for texts in batches:
            rows = []
            for t in texts:
                shingles = shingle_set(t.as_py(), words_of, shingle_words)
                rows.append({"n": len(shingles)})
                if len(shingles):
                    samples = min_hashes(shingles)
                    rows[-1] |= {"key": set_key(shingles), "bands": band_keys(samples), "sketch": odd_sketch(samples)}
            yield pa.array(rows, kind)

    return sign(text)


def shingles_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Struct (key, shingles) of each text's set, the hashes as bytes."""

    @F.arrow_udf("struct<key: string, shingles: binary>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words_of = WordHashes()
        for texts in batches:
            found = [shingle_set(t.as_py(), words_of, shingle_words) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([set_key(s) for s in found], pa.string()),
                                              pa.array([s.tobytes() for s in found], pa.binary())], ["key", "shingles"])

    return read(text)


def similar(a: Column, b: Column, similarity: int = SIMILARITY) -> Column:
    """Whether two sets of ``shingles_of`` share ``similarity`` percent of their union."""

    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                found.append(100 * shared >= similarity * (len(both) - shared))
            yield pa.array(found, pa.bool_())

    return compare(a, b)


class Buckets:
    """Sets in cells, and which of them may be similar enough."""

    def __init__(self, cell: np.ndarray, node: np.ndarray, n: np.ndarray, sketch: np.ndarray, similarity: int):
        self.node, self.n, self.sketch = node, n, sketch
        self.similarity, self.most = similarity, most_odd_bits(similarity)
        edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
        self.cell, self.small = cell, np.repeat(np.diff(edges) <= SMALL_BUCKET, np.diff(edges))
        self.large = [np.arange(a, b) for a, b in zip(edges, edges[1:]) if b - a > SMALL_BUCKET]

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Odd bits between the sketches at places a and b; sizes that rule a pair out count as one above the most."""
        bits = np.bitwise_count(self.sketch[a] ^ self.sketch[b]).sum(axis=-1, dtype=np.int64)
        small, large = np.minimum(self.n[a], self.n[b]), np.maximum(self.n[a], self.n[b])
        return np.where(100 * small < self.similarity * large, self.most + 1, bits)

    def pairs_of_small(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All close pairs in small cells."""
        for step in range(1, SMALL_BUCKET):
            a = np.flatnonzero((self.cell[step:] == self.cell[:-step]) & self.small[step:])
            a = a[self.apart(a, a + step) <= self.most]
            yield a, a + step

    def nearest(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row of a cell with its nearest and with the middle one, if these are close."""
        ones = sum(np.unpackbits(self.sketch[r].view(np.uint8)).astype(np.int64) for r in rows)
        usual = np.packbits(2 * ones > len(rows)).view(np.uint64)
        middle = rows[np.bitwise_count(self.sketch[rows] ^ usual).sum(axis=1, dtype=np.int64).argmin()]
        for part in np.array_split(rows, 1 + len(rows) ** 2 // _ROWS_AT_ONCE):
            if len(part):
                bits = self.apart(part[:, None], rows[None])
                bits[part[:, None] == rows] = self.most + 1
                best = bits.argmin(axis=1)
                close = bits[np.arange(len(part)), best] <= self.most
                yield part[close], rows[best[close]]
                part = part[(part != middle) & (self.apart(part, np.array([middle])) <= self.most)]
                yield part, np.full(len(part), middle)

    def chains(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row of a cell with the first one that chains of close rows reach."""
        while len(rows):
            first, todo, rows = rows[0], [rows[0]], rows[1:]
            while todo and len(rows):
                close = self.apart(np.array([todo.pop()]), rows) <= self.most
                found, rows = rows[close], rows[~close]
                todo += found.tolist()
                yield found, np.full(len(found), first)


def _whole_cells(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of whole cells with about ``rows`` rows at least, from batches in the order of ``cell``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows and held[0]["cell"][0] != batch["cell"][-1]:
                table = pa.Table.from_batches(held)
                cell = table["cell"].to_numpy()
                whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def close_pairs(sets: DataFrame, similarity: int) -> DataFrame:
    """(a, b, chain): pairs of ``sets`` to confirm, and ``chain`` links between members of large buckets that may have more."""
    keyed = sets.select("node", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # A large bucket has a cell for each two of its blocks.
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("node", "bucket"), blocks)
    cells = (keyed.join(shared, "bucket")
             .select("node", "bucket", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
             .join(sets.select("node", "n", "sketch"), "node"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, _ROWS_AT_ONCE):
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
            buckets = Buckets(*(table[c].to_numpy() for c in ("cell", "node", "n")), sketches, similarity)
            found = [(buckets.pairs_of_small(), False)]
            for rows in buckets.large:
                found += [(buckets.nearest(rows), False), (buckets.chains(rows), True)]
            for pairs, chain in found:
                for a, b in pairs:
                    a, b = buckets.node[a], buckets.node[b]
                    yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                                           pa.array(np.full(len(a), chain))], ["a", "b", "chain"])

    return (cells.select("cell", "node", "n", "sketch").repartition("cell").sortWithinPartitions("cell", "node")
            .mapInArrow(search, "a long, b long, chain boolean").distinct())


def links_between_groups(node: np.ndarray, group: np.ndarray, main: np.ndarray, own: np.ndarray,
                         sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join the groups of a cell, by its full sets.

    Sets outside the ``main`` group are compared with those in it, and with each other in the cell that they ``own``.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    held, group, links = np.zeros(len(shingle), bool), group.copy(), []
    for a in np.flatnonzero(~main):
        mine = shingle[starts[a]:starts[a] + sizes[a]]
        held[mine] = True
        shared = np.add.reduceat(held[shingle], starts, dtype=np.int64)
        held[mine] = False
        alike = (100 * shared >= similarity * (sizes + sizes[a] - shared)) & (main | own[a])
        while (other := np.flatnonzero(alike & (group != group[a]))).size:
            links.append((int(node[a]), int(node[other[0]])))
            group[group == group[other[0]]] = group[a]
    return links


def remaining_links(chains: DataFrame, links: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """(a, b): links between sets that ``chains`` connect, but ``links`` don't yet."""
    places = connected_components(chains).withColumnRenamed("component", "place")
    groups = connected_components(links).withColumnRenamed("component", "group")
    rows = places.join(groups, "node", "left").join(full, "node").select(
        "node", "place", F.coalesce("group", "node").alias("group"), "shingles")
    shares = rows.groupBy("place", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("shingles") / 8).alias("shingles"))
    mixed = shares.groupBy("place").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups"),
                                        F.ceil(F.sum("shingles") / BLOCK_SHINGLES).alias("blocks")).filter("groups > 1")
    # The main group is dealt to blocks, all others go to each block.
    cells = (rows.join(checked_broadcast(mixed), "place").withColumn("main", F.col("group") == F.col("main"))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("at", F.explode(F.when(F.col("main"), F.array("block")).otherwise(
                 F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
             .select(F.xxhash64("place", "at").alias("cell"), "node", "group", "main", (F.col("at") == F.col("block")).alias("own"),
                     "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, 1):
            cell = table["cell"].to_numpy()
            edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            found = []
            for a, b in zip(edges, edges[1:]):
                part = table.slice(a, b - a)
                sets = [np.frombuffer(s, np.uint64) for s in part["shingles"].to_pylist()]
                found += links_between_groups(*(part[c].to_numpy() for c in ("node", "group", "main", "own")), sets, similarity)
            yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(compare, "a long, b long")


def linked_sets(documents: DataFrame, sets: DataFrame, id_column: str, text_column: str, shingle_words: int,
                similarity: int, scratch: Scratch) -> DataFrame:
    """(node, component) of the ``sets`` (node, first, key, n, bands, sketch) that are linked with another one."""
    near = scratch.save(close_pairs(sets, similarity), "near")
    pairs = near.filter("not chain").select("a", "b")
    # Whoever has a close partner at all is in a pair, so these sets are enough for all later steps.
    needed = checked_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                               .join(sets.select("node", "first", "key"), "node").withColumnRenamed("key", "of"))
    full = scratch.save(
        documents.join(needed, F.col(f"`{id_column}`").eqNullSafe(F.col("first")))
        .select("node", "of", shingles_of(F.col(f"`{text_column}`"), shingle_words).alias("s"))
        .filter("s.key = of").select("node", "s.shingles").dropDuplicates(["node"]), "full")
    with_b = skew_aware_join(pairs, full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    both = skew_aware_join(with_b, full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a",
                           salt_columns=["b"])
    links = scratch.save(both.filter(similar(F.col("x"), F.col("y"), similarity)).select("a", "b"), "links")
    left = scratch.save(remaining_links(near.filter("chain"), links, full, similarity), "left")
    return connected_components(links.union(left))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(``id_column``, n_shingles, component_id) for every row.

    Texts are linked if their sets share ``similarity`` percent of their union; ``component_id``
    is the smallest id that chains of links reach, the row's own included. Texts that are NULL
    or have no word are linked with nothing. Rows with a repeated id are judged each by its own
    text; NULL names a group only if no row in it has an id.
    """
    scratch = Scratch(documents.sparkSession, "sketches")
    signed = scratch.save(documents.select(F.col(f"`{id_column}`").alias("id"), signature_of(
        F.col(f"`{text_column}`"), shingle_words).alias("s")).select("id", "s.*"), "signed")
    sets = scratch.save(signed.filter("n > 0").groupBy("key").agg(
        F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("n", "bands", "sketch")])
        .withColumn("node", F.monotonically_increasing_id()), "sets")
    linked = linked_sets(documents, sets, id_column, text_column, shingle_words, similarity, scratch)
    grouped = scratch.save(sets.select("node", "key", "first").join(linked, "node", "left").select(
        "key", "first", F.coalesce("component", "node").alias("component")), "grouped")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = skew_aware_join(signed.select("id", "n", "key"), grouped.join(firsts, "component").select("key", "component_id"),
                            "key", "left", salt_columns=["id"])
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every row of ``documents``; one row of each group is kept."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn("kept", F.expr("doc_id = component_id"))

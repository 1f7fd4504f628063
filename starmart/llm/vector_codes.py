"""Short codes for vectors, by product quantization with exact whole numbers.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in its codebook. Codebooks are fitted by rounds of assigning all parts and
moving every entry to the mean of its parts. Spark spreads the vectors; only sums
per entry are shuffled, and only the codebooks, whose size is fixed, reach the
driver and go back to the tasks.

The nearest entry is found by equal-average search. By the Cauchy-Schwarz inequality
the squared distance of two parts is at least the squared gap between their
component sums, divided by their dimension. Entries are sorted by sum, and the search
goes outward from the part's own sum until that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.operators.joins import checked_broadcast
from starmart.sources.workspace import Scratch

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# A gap between sums that no two parts have; its square still fits 64 bits.
_BEYOND = 3_000_000_000
# One array (entries, width of the part) for each part position.
Codebooks = list[np.ndarray]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``book`` and squared distance of each part's nearest entry, ties to lower places."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    entries, sums = book[order], book.sum(axis=1)[order]
    width, own = parts.shape[1], parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, found = np.full(len(parts), (_BEYOND ** 2 - 1) // width), np.full(len(parts), len(book))
    rows = np.arange(len(parts))
    while len(rows):
        low, high = below[rows], above[rows]
        down = np.where(low >= 0, own[rows] - sums[np.maximum(low, 0)], _BEYOND)
        up = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - own[rows], _BEYOND)
        lower = down <= up
        open_ = np.minimum(down, up) ** 2 <= width * best[rows]
        rows, lower = rows[open_], lower[open_]
        at = np.where(lower, low[open_], high[open_])
        distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], order[at][better]
        below[rows[lower]] -= 1
        above[rows[~lower]] += 1
    return found, best


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _entry_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(part, entry, rows, sums): what each task's vectors add to the entries they are nearest to."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0]), width), np.int64)
        rows = np.zeros((len(books), len(books[0])), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column(0))
                for p, book in enumerate(books):
                    part = values[:, p * width:(p + 1) * width]
                    entry, _ = nearest_entries(part, book)
                    np.add.at(sums[p], entry, part)
                    np.add.at(rows[p], entry, 1)
        part, entry = np.nonzero(rows)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(rows[part, entry]),
                               pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "rows", "sums"])

    return vectors.select("vector").mapInArrow(add, "part long, entry long, rows long, sums array<long>")


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of a table (id, vector) of whole numbers.

    They start as the parts of the vectors with the smallest ids, fewer if there are
    fewer. A round moves each entry to the mean of its parts, rounded down; entries that
    no part is nearest to stay. A table without rows has no codebooks. All vectors have the
    same length, which ``parts`` divides.
    """
    first = [r["vector"] for r in vectors.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return []
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = [b.copy() for b in np.split(np.array(first, np.int64), parts, axis=1)]
    for _ in range(rounds):
        moved = (_entry_sums(vectors, books).select("part", "entry", "rows", F.posexplode("sums").alias("at", "value"))
                 .groupBy("part", "entry", "at").agg(F.sum("value").alias("value"), F.sum("rows").alias("rows")))
        for r in moved.collect():
            books[r["part"]][r["entry"], r["at"]] = r["value"] // r["rows"]
    return books


def code_of(vector: Column, books: Codebooks) -> Column:
    """Struct of a vector's ``code``, one byte per part, and its ``error``, the squared distance to what the code stands for."""

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values = _matrix(vectors)
            found = [nearest_entries(part, book) for part, book in zip(np.split(values, len(books), axis=1), books)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(sum(distance for _, distance in found))], ["code", "error"])

    return encode(vector)


def decode(code: bytes, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for entry, book in zip(code, books)])


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components by part, entry and position, as decimal text joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def whole_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  scale: int = SCALE) -> DataFrame:
    """(id, vector, row) with components in steps of 1 / ``scale``, rounded down; ``row`` keeps all columns.

    Vectors that are NULL or empty or hold NULL or non-finite components are left out. Components
    may reach 1,000 in size, so that all sums and squares are exact.
    """
    vector = f"`{vector_column}`"
    return table.filter(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) "
        "and abs(cast(x as double)) < double('Infinity'))").select(
        F.col(f"`{id_column}`").alias("id"),
        F.expr(f"transform({vector}, x -> cast(floor({scale} * cast(x as double)) as long))").alias("vector"),
        F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, with the total error of its label."""
    scratch = Scratch(spark, "codes")
    vectors = scratch.save(whole_vectors(read_table(spark, folder, "embeddings")), "vectors")
    books = fit_codebooks(vectors.select("id", "vector"))
    coded = vectors.select("id", "row.label", code_of(F.col("vector"), books).alias("c")) if books else (
        vectors.selectExpr("id", "row.label", "struct(cast(null as binary) code, 0L error) c"))
    coded = scratch.save(coded.select("id", "label", "c.*"), "coded")
    totals = checked_broadcast(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

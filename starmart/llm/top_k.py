"""Exact search of the highest inner products, by two cover trees.

Vectors are dealt to blocks, and each pair of a block of queries and a block of
candidates is searched in one task: memory is bounded, and queries and candidates
may both grow. In a task both blocks become cover trees: a node is a vector
with a radius that covers everything below it. For two nodes the inner product
of any pair below them is at most that of the two centres plus what the radii
add; if that is less than the worst k-th score in the query node, the pair is
pruned. The best of all blocks are then merged for each query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.operators.ranking import top_n_per_group

K = 5
SCALE = 256
QUERY_STEP = 50
BLOCK_CANDIDATES = 16_384
BLOCK_QUERIES = 4_096
# Vectors in the lowest nodes, and children of the others.
LEAF_ROWS = 64
CHILDREN = 8
# Candidates that a query node is compared with at once.
ROWS_AT_ONCE = 1024
_NONE = np.iinfo(np.int64).max


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A tree over the given rows; each child's centre is a vector far from its siblings'."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    apart = np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
    node = Node(vectors[centre], float(apart.max()), rows)
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    centres, own = [centre], np.zeros(len(rows), np.int64)
    while len(centres) < CHILDREN and apart.max() > node.radius / 2:
        centres.append(rows[apart.argmax()])
        new = np.linalg.norm(vectors[rows] - vectors[centres[-1]], axis=1)
        own[new < apart] = len(centres) - 1
        apart = np.minimum(apart, new)
    node.children = [cover_tree(vectors, rows[own == c], at) for c, at in enumerate(centres) if (own == c).any()]
    return node


class Search:
    """The ``k`` best candidates of each query so far, ties to smaller ids."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), _NONE)

    def compare(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[candidates].T
        scores[self.ids[candidates] == self.query_ids[rows][:, None]] = -np.inf
        # Only candidates that reach a row's k best, ties included, are put in order.
        floor = self.scores[rows, -1]
        if len(candidates) > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, found = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        old = np.repeat(np.arange(len(rows)), self.k)
        row, values, ids = (np.concatenate(x) for x in (
            (old, row), (self.scores[rows].ravel(), scores[row, found]), (self.best[rows].ravel(), self.ids[candidates][found])))
        order = np.lexsort((ids, -values, row))
        # Each row has its k old entries at least, so its first k places exist.
        first = np.searchsorted(row[order], np.arange(len(rows)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[rows], self.best[rows] = values[best], ids[best]

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Search the candidates below ``nodes`` for all queries below ``query``."""
        while nodes:
            centres = np.array([n.centre for n in nodes])
            radii = np.array([n.radius for n in nodes])
            most = (centres @ query.centre + np.linalg.norm(query.centre) * radii
                    + query.radius * (np.linalg.norm(centres, axis=1) + radii))
            # Rounding must not prune a tie; true scores are whole numbers.
            near = np.flatnonzero(most + 0.5 >= self.scores[query.rows, -1].min())
            near = near[np.argsort(-most[near], kind="stable")]
            nodes = [nodes[i] for i in near]
            if query.children:
                wider = [c for n in nodes for c in n.children or [n]]
                for child in query.children:
                    self.visit(child, wider)
                return
            # The most promising nodes first: leaves are compared together, others opened.
            taken = 1 + int(np.searchsorted(np.cumsum([len(n.rows) for n in nodes]), ROWS_AT_ONCE))
            leaves = [n.rows for n in nodes[:taken] if not n.children]
            rows = np.concatenate(leaves) if leaves else np.zeros(0, np.int64)
            for at in range(0, len(rows), 2 * ROWS_AT_ONCE):
                self.compare(query.rows, rows[at:at + 2 * ROWS_AT_ONCE])
            nodes = [c for n in nodes[:taken] for c in n.children] + nodes[taken:]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_column``, score): the ``k`` highest inner products of each query.

    Both tables hold arrays of whole numbers whose inner products stay below 2^53.
    Candidates with the query's id are its own and don't count; ties go to smaller
    ids, and a query with fewer than ``k`` candidates gets them all. Only vectors of
    equal length are compared; NULL vectors and ids take no part.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                         F.col(f"`{vector_column}`").cast("array<double>").alias("v")).filter(
            "id is not null and size(v) > 0").withColumn("width", F.size("v"))

    candidates, asked = rows(vectors), rows(queries)
    c_blocks = 1 + candidates.count() // BLOCK_CANDIDATES
    q_blocks = 1 + asked.count() // BLOCK_QUERIES

    def blocks(df: DataFrame, own: str, n: int, other: str, others: int, query: bool) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).select(
            "width", "c", "q", F.lit(query).alias("query"), "id", "v")

    cells = blocks(candidates, "c", c_blocks, "q", q_blocks, False).unionByName(
        blocks(asked, "q", q_blocks, "c", c_blocks, True))

    def search(cell: pa.Table) -> pa.Table:
        width = cell["width"][0].as_py()
        values = cell["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        ids, asks = cell["id"].to_numpy(), cell["query"].to_numpy()
        found = Search(values[asks], ids[asks], values[~asks], ids[~asks], k)
        if asks.any() and not asks.all():
            found.visit(cover_tree(found.queries), [cover_tree(found.vectors)])
        kept = found.best != _NONE
        return pa.table({"query_id": np.repeat(found.query_ids, k)[kept.ravel()], id_column: found.best[kept],
                         "score": found.scores[kept].astype(np.int64)})

    best = cells.groupBy("width", "c", "q").applyInArrow(search, f"query_id long, `{id_column}` long, score long")
    return top_n_per_group(best, ["query_id"], [F.desc("score"), F.col(f"`{id_column}`")], k).select(
        "query_id", "rank", id_column, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every ``QUERY_STEP``-th vector of ``embeddings`` among all others.

    Components count in steps of 1 / ``SCALE``, rounded down; vectors with a missing or
    endless component take no part.
    """
    x = "cast(x as double)"
    vectors = read_table(spark, folder, "embeddings").filter(
        f"forall(embedding, x -> x is not null and not isnan(x) and abs({x}) < double('Infinity'))").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({SCALE} * {x})) embedding")
    return top_inner_products(vectors, vectors.filter(f"vec_id % {QUERY_STEP} = 0"))

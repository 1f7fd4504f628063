"""Assigning rows to shards by weighted draws down a tree of regions and racks.

At each level a row draws one number per child from a hash of its key and the
child's name, and descends to the child with the best draw for its weight. A
child's share of the rows is its share of the weight. When a weight changes, only
rows of subtrees whose weights change move, and a new region takes rows only into
itself.

The key and the tree decide alone, so rows are placed in one pass by built-in
expressions. Numbering the rows of a shard shuffles them without their texts, in
``SLOT_GROUPS`` groups per shard, so a shard needn't fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

SHARDS = 24
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3
SLOT_GROUPS = 256
# Bytes that a record takes beside its text.
RECORD_BYTES = 8

# A tree is a shard's number with its weight, or a dict of named subtrees.
Tree = dict | tuple


def shard_tree(shards: int) -> Tree:
    """``shards`` equal shards in full racks and regions; the next one after a full region opens a new one."""
    tree: dict = {}
    for s in range(shards):
        region, place = divmod(s, SHARDS_PER_RACK * RACKS_PER_REGION)
        rack = tree.setdefault(f"region{region}", {}).setdefault(f"rack{place // SHARDS_PER_RACK}", {})
        rack[f"shard{s}"] = (s, 1.0)
    return tree


def weight(tree: Tree) -> float:
    return tree[1] if isinstance(tree, tuple) else sum(map(weight, tree.values()))


def placed(key: Column, tree: Tree, path: str = "") -> Column:
    """The number of the shard that ``key`` reaches in ``tree``; NULL keys share one shard."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    names = [n for n in tree if weight(tree[n]) > 0]
    if len(names) == 1:
        return placed(key, tree[names[0]], f"{path}/{names[0]}")
    # Exponential waiting times: the first child to arrive wins, with odds by weight.
    waits = [-F.ln((F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{n}")), 11) + 0.5) / 2.0 ** 53)
             / weight(tree[n]) for n in names]
    first = F.array_min(F.array(*[F.struct(w.alias("wait"), F.lit(i).alias("child"))
                                  for i, w in enumerate(waits)]))["child"]
    below = [placed(key, tree[n], f"{path}/{n}") for n in names]
    if all(isinstance(tree[n], tuple) for n in names):
        return F.element_at(F.array(*below), first + 1)
    chosen = F.when(first == 0, below[0])
    for i, b in enumerate(below[1:], 1):
        chosen = chosen.when(first == i, b)
    return chosen


def assign_shards(documents: DataFrame, tree: Tree, grown: Tree, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Size, checksum, shard, slot in the shard, and the shard under a ``grown`` tree, of every row.

    A NULL text has no bytes. Rows with the same id share a shard and get slots of
    their own. Slots run from 0 without a gap, in an order fixed by the ids.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    key = F.col(f"`{id_column}`")
    group = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int")
    rows = documents.select(
        key.alias("doc_id"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), placed(key, tree).alias("shard"), group.alias("group"))
    sizes = (documents.select(placed(key, tree).alias("shard"), group.alias("group"))
             .groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and group, whatever the number of documents.
    starts = F.broadcast(sizes.select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "group").orderBy("doc_id", "size", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "group"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot"),
                    placed(F.col("doc_id"), grown).alias("grown_shard")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of all ``documents``, and where each row goes when one more shard joins."""
    return assign_shards(read_table(spark, folder, "documents"), shard_tree(SHARDS), shard_tree(SHARDS + 1))

"""Sharding: even shares, gapless slots, and moves only into a new shard."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm import sharding


def test_shares_slots_and_growth(spark):
    docs = spark.range(4800).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), F.col("id")).alias("text"),
                                    F.lit(1).alias("shard"))
    odd = spark.createDataFrame([(5, "é5", 1), (None, None, 1), (None, "", 1)], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs.unionByName(odd), sharding.shard_tree(24), sharding.shard_tree(25)).collect()
    shards = Counter(r.shard for r in rows)
    assert len(rows) == 4803 and set(shards) == set(range(24)) and max(shards.values()) < 1.4 * min(shards.values())
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    for s, n in shards.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 5} == {(11, zlib.crc32("é5".encode()))}
    assert {r.size for r in rows if r.doc_id is None} == {8}


def test_weights_set_the_shares_and_changes_stay_in_their_subtree(spark):
    ids = spark.range(6000)
    tree = {"a": {"x": (0, 1.0), "y": (1, 3.0)}, "b": {"z": (2, 4.0), "off": (3, 0.0)}}
    swapped = {"a": {"x": (0, 3.0), "y": (1, 1.0)}, "b": tree["b"]}
    rows = ids.select(sharding.placed(F.col("id"), tree).alias("s"), sharding.placed(F.col("id"), swapped).alias("t")).collect()
    shares = Counter(r.s for r in rows)
    assert abs(shares[0] / 750 - 1) < 0.2 and abs(shares[1] / 2250 - 1) < 0.1 and shares[3] == 0
    assert all(r.t == 2 for r in rows if r.s == 2)

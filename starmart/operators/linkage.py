"""Finding texts that differ in a few characters, without comparing all pairs.

A text is cut into two segments more than it may have edits, so at least two of them
stay as they are, shifted by no more than the edits before them. Texts meet if two
segments of one are found in the other at such a place; their edit distance then decides.
Two segments hold half of a text, so few texts meet by chance.

Where many texts share two segments, such as a common first word and legal form, they
would all be compared with each other. Those texts meet by what is left of them when as
many characters are deleted as edits are allowed: similar texts always have a rest in common.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import Scratch

# One edit is allowed for each so many characters of the longer text, and MOST_EDITS at most.
CHARS_PER_EDIT = 10
MOST_EDITS = 2
# Texts that share two segments with more others than this meet by their rests instead.
CROWD = 500


def _plain_letters() -> tuple[str, str]:
    """Letters with accents below U+2000, and the letter that each has without them."""
    pairs = [(c, "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.combining(x)))
             for c in map(chr, range(0xC0, 0x2000))]
    changed = [(c, plain) for c, plain in pairs if len(plain) == 1 and plain != c]
    return "".join(c for c, _ in changed), "".join(plain for _, plain in changed)


def comparable(text: Column) -> Column:
    """Lower case without accents; each run of other signs than letters and digits is one space, none at the ends."""
    plain = F.regexp_replace(F.translate(F.lower(text), *_plain_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def _plans() -> list[tuple[int, ...]]:
    """(edits, shorter, i, j, shift_i, shift_j): where segments i and j of a text may stand in one that is ``shorter`` by so much."""
    out = []
    for edits in range(1, MOST_EDITS + 1):
        for shorter, (i, j) in product(range(edits + 1), combinations(range(edits + 2), 2)):
            for a, b in product(range(-edits, edits + 1), repeat=2):
                if abs(a) + abs(b - a) + abs(-shorter - b) <= edits:
                    out.append((edits, shorter, i, j, a, b))
    return out


def _allowed(size: str) -> str:
    """Edits that a text of so many characters may have, in SQL."""
    return f"least({MOST_EDITS}, {size} div {CHARS_PER_EDIT})"


def _rests(texts: DataFrame) -> DataFrame:
    """(id, key): hashes of what is left of each text (id, text, size) after as many deletions as edits are allowed.

    As above, a text takes the part of the longer one and of each shorter one, which has fewer characters to lose.
    """
    parts = texts.sparkSession.createDataFrame(
        [(edits, shorter) for edits in range(1, MOST_EDITS + 1) for shorter in range(edits + 1)], "edits int, shorter int")
    rests = texts.join(F.broadcast(parts), F.expr(f"edits = {_allowed('(size + shorter)')}")).selectExpr(
        "id", "size + shorter whole", "edits - shorter deletions", "text rest", "1 at")
    out = rests.filter("deletions = 0")
    for n in range(1, MOST_EDITS + 1):
        # Places are taken from left to right, so each choice of characters comes once.
        rests = (rests.filter(f"deletions >= {n} and at <= length(rest)")
                 .selectExpr("id", "whole", "deletions", "rest", "explode(sequence(at, length(rest))) at")
                 .withColumn("rest", F.expr("concat(substring(rest, 1, at - 1), substring(rest, at + 1))")))
        out = out.unionByName(rests.filter(f"deletions = {n}"))
    return out.selectExpr("id", "xxhash64(whole, rest) key")


def _texts_with_common_rests(texts: DataFrame) -> DataFrame:
    """(a, b): pairs of ``texts`` (id, text, size) that may be similar, found by their rests."""
    rests = _rests(texts)
    # The hint keeps the rests from being broadcast, since they are far more than the texts' size suggests.
    pairs = (rests.select(F.col("id").alias("x"), "key").join(rests.select(F.col("id").alias("y"), "key").hint("merge"), "key")
             .filter("x < y").select("x", "y").distinct())
    return (pairs.join(texts.select(F.col("id").alias("x"), F.col("text").alias("left")), "x")
            .join(texts.select(F.col("id").alias("y"), F.col("text").alias("right")), "y")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")))


def similar_texts(texts: DataFrame) -> DataFrame:
    """(a, b, distance) of all similar pairs among the different values of the column ``text``, a < b."""
    spark = texts.sparkSession
    plans = F.broadcast(spark.createDataFrame(_plans(), "edits int, shorter int, i int, j int, shift_i int, shift_j int"))
    scratch = Scratch(spark, "similar_texts")
    # A text has hundreds of keys and rests below, so few texts are work for many tasks.
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = scratch.save(texts.select("text").distinct().repartition(tasks).select(
        F.monotonically_increasing_id().alias("id"), "text", F.length("text").alias("size")), "texts")

    # A text takes the part of the longer one, whose segments are looked up, and of each shorter one.
    placed = rows.join(plans, F.expr(f"edits = {_allowed('(size + shorter)')}")).withColumn("whole", F.expr("size + shorter"))

    def segment(n: str, shift: str) -> str:
        start, end = f"({n} * whole div (edits + 2))", f"(({n} + 1) * whole div (edits + 2))"
        return f"if({start} + {shift} < 0, null, substring(text, {start} + {shift} + 1, {end} - {start}))"

    keyed = placed.select("id", "text", "shorter", "shift_i", "shift_j", F.expr(
        f"xxhash64(whole, i, j, {segment('i', 'shift_i')}, {segment('j', 'shift_j')})").alias("key"))
    crowded = scratch.save(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select("key"), "crowded")
    own = keyed.filter("shorter = 0 and shift_i = 0 and shift_j = 0").select(F.col("text").alias("longer"), "key")
    met = own.join(crowded, "key", "left_anti").join(keyed.select("text", "key"), "key").filter("longer != text").select(
        F.least("longer", "text").alias("a"), F.greatest("longer", "text").alias("b"))
    in_crowds = scratch.save(rows.join(keyed.join(crowded, "key", "left_semi").select("id").distinct(), "id", "left_semi").repartition(tasks), "in_crowds")
    return met.unionByName(_texts_with_common_rests(in_crowds)).distinct().withColumn(
        "distance", F.levenshtein("a", "b", MOST_EDITS)).filter(
        F.expr(f"distance >= 0 and distance <= {_allowed('greatest(length(a), length(b))')}"))


def similar_keys(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key_a, key_b, distance): pairs of different keys with equal or similar texts, by their nearest texts."""
    keyed = rows.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key is not null and text != ''").distinct()
    close = similar_texts(keyed)
    pairs = close.unionByName(keyed.select(F.col("text").alias("a"), F.col("text").alias("b")).distinct()
                              .withColumn("distance", F.lit(0)))
    found = (pairs.join(keyed.select(F.col("key").alias("x"), F.col("text").alias("a")), "a")
             .join(keyed.select(F.col("key").alias("y"), F.col("text").alias("b")), "b").filter("x != y"))
    return found.groupBy(F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b")).agg(
        F.min("distance").alias("distance"))

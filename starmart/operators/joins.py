"""Join strategies that hold when one key carries a large share of the rows.

* ``checked_broadcast`` broadcasts a side only after counting that it is
  below a row bound; above it the planner keeps a shuffle join.
* ``skew_aware_join`` finds the keys that hold more than one shuffle
  partition's fair share of the large side and spreads each of them over
  several salted partitions, replicating only the matching rows of the small
  side. Salts come from a hash of row values, so a recomputed task (after a
  lost executor) puts every row in the same place again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables broadcast below this many rows.
BROADCAST_MAX_ROWS = 200_000
SALT = "_salt"


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count stops early (a limit), so checking a large table costs little.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checked_broadcasts(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """``checked_broadcast`` for several sides, counted in one Spark job."""
    if not dfs:
        return []
    counted = None
    for i, df in enumerate(dfs):
        part = df.limit(max_rows + 1).select(F.lit(i).alias("_side"))
        counted = part if counted is None else counted.unionByName(part)
    sizes = {r["_side"]: r["n"] for r in
             counted.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= max_rows else df
            for i, df in enumerate(dfs)]


def shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Keys holding more rows than one shuffle partition's fair share.

    Returns ``{key: salts}``, where ``salts`` spreads the key so that each
    piece is about one fair share. At most ``partitions`` keys can qualify,
    so the result the driver receives is bounded by the partition count.
    """
    p = partitions or shuffle_partitions(df)
    if p <= 1:
        return {}
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    hot = (
        counts.filter(F.col(key).isNotNull())
        .filter(F.col("_rows") * F.lit(p) > total)
        .withColumn("_share", F.col("_rows") / total)
        .select(key, "_share")
        .collect()
    )
    return {
        r[key]: min(4 * p, max(2, math.ceil(r["_share"] * p))) for r in hot
    }


def _salt_count(key_col: Column, salts: dict) -> Column:
    pairs = [F.lit(v) for item in salts.items() for v in item]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key_col), F.lit(1)) if pairs else F.lit(1)


def with_salt(big: DataFrame, key: str, salts: dict, salt_columns: list[str] | None = None) -> DataFrame:
    """``big`` with the column ``SALT``, a hash of ``salt_columns``, by default all, that spreads the keys in ``salts``."""
    cols = salt_columns or big.columns
    return big.withColumn(
        SALT, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), _salt_count(F.col(key), salts)).cast("int"))


def join_salted(big: DataFrame, small: DataFrame, key: str, salts: dict, how: str = "inner") -> DataFrame:
    """Equi-join of a side that ``with_salt`` made with one whose rows are repeated for each salt of their key."""
    last = (_salt_count(F.col(key), salts) - 1).cast("int")
    salted = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), last)))
    return big.join(salted, [key, SALT], how).drop(SALT)


def skew_aware_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    salt_columns: list[str] | None = None,
                    salts: dict | None = None) -> DataFrame:
    """Equi-join on one column, salting the hot keys of ``big``.

    ``how`` is 'inner' or 'left' (``big`` preserved). NULL keys never match.
    ``salt_columns`` are the ``big`` columns hashed to choose a salt;
    by default all of them.
    """
    if salts is None:
        salts = hot_keys(big, key)
    if not salts:
        return big.join(small, key, how)
    return join_salted(with_salt(big, key, salts, salt_columns), small, key, salts, how)

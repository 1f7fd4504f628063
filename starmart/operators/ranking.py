"""Rankings and running totals that never gather all rows in one task.

A global rank with a running sum is a prefix sum over a sorted table. It is
computed in three distributed steps: range-partition the rows and tag each
with its partition (checkpointed, so every later step sees the same tags),
take ranks and running sums inside each range partition, then add the counts
and sums of all earlier partitions (one row per partition, so that table is
bounded by the partition count and is broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import shuffle_partitions
from starmart.sources.workspace import shared_folder

_PART = "_range_part"


def global_rank_running_sum(df: DataFrame, order: list[Column], value: str,
                            rank_name: str = "rank",
                            running_name: str = "running") -> DataFrame:
    """Add a 1-based gapless rank by ``order`` and the running sum of ``value``.

    ``order`` must be a total order (add a unique tie-breaker), so that ranks
    are the same however the rows are partitioned.
    """
    p = shuffle_partitions(df)
    shared_folder(df.sparkSession)
    # Range bounds come from sampling, so the partition tag is computed once
    # and checkpointed: both branches below then see the same partitions.
    ranged = (df.repartitionByRange(p, *order)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint())
    local_order = Window.partitionBy(_PART).orderBy(*order)
    running = local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({
        "_local_rank": F.row_number().over(local_order),
        "_local_sum": F.sum(value).over(running),
    })
    totals = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
    )
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.withColumns({
        rank_name: (F.col("_local_rank") + F.col("_n_before")).cast("long"),
        running_name: F.col("_local_sum") + F.col("_s_before"),
    }).drop(_PART, "_local_rank", "_local_sum", "_n_before", "_s_before")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (gapless, ``order`` a total order).

    A row-number filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank.

    The sort-and-limit keeps ``n`` rows per task before merging, and the rank
    is then taken over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))

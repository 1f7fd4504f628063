"""Splitting rows into a few groups of similar values by k-means."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One k-means run can settle on a poor split, so the best of several is taken.
STARTS = 6
MAX_ROUNDS = 25


def scaled(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the named doubles brought to mean 0 and deviation 1; those that don't vary become 0."""
    found = rows.agg(*[F.avg(n).alias(f"mean_{n}") for n in names],
                     *[F.stddev_pop(n).alias(f"dev_{n}") for n in names]).first()
    return rows.withColumns({n: (F.col(n) - found[f"mean_{n}"]) / found[f"dev_{n}"] if found[f"dev_{n}"] else F.lit(0.0)
                             for n in names})


def segmented(rows: DataFrame, names: list[str], segments: int, by: Column) -> DataFrame:
    """``rows`` with the column ``segment``: 1 for the segment with the highest mean of ``by``, and so on.

    The named columns hold doubles without NULL. Rows with equal values share a
    segment, and with fewer different values than ``segments`` each has its own.
    The rows are read in every k-means round, so they should be a saved table.
    """
    points = VectorAssembler(inputCols=names, outputCol="_point").transform(rows)
    different = rows.select(*names).distinct().limit(segments + 1).collect()
    if len(different) <= segments:
        labels = [F.when(reduce(and_, [F.col(n) == r[n] for n in names]), i) for i, r in enumerate(different)]
        labelled = points.withColumn("_label", F.coalesce(*labels, F.lit(0)))
    else:
        held = points.select("_point").persist()
        runs = [KMeans(k=segments, seed=seed, maxIter=MAX_ROUNDS, featuresCol="_point", predictionCol="_label").fit(held)
                for seed in range(STARTS)]
        held.unpersist()
        labelled = min(runs, key=lambda m: m.summary.trainingCost).transform(points)
    order = [r["_label"] for r in labelled.groupBy("_label").agg(F.avg(by).alias("mean"))
             .orderBy(F.desc("mean"), "_label").collect()]
    place = F.array_position(F.array(*map(F.lit, order)), F.col("_label")).cast("int") if order else F.lit(0)
    return labelled.withColumn("segment", place).drop("_point", "_label")

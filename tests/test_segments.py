"""Customer segments: the split's quality against a plain k-means, and few or equal values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reference_checks import data_dir
from starmart.operators.segments import scaled, segmented
from starmart.plans import insights


def least_cost(points: np.ndarray, k: int, starts: int = 60) -> float:
    """Lowest sum of squared distances to the nearest centre over many random starts."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_segments(spark, folder):
    rows = insights.customer_segments(spark, data_dir(folder)).collect()
    assert len({r["customerkey"] for r in rows}) == len(rows) > 0
    points = np.array([(r["days_since_last"], np.log(r["invoices"]), np.log1p(max(0.0, float(r["amount"])))) for r in rows])
    spread = points.std(axis=0)
    points = (points - points.mean(axis=0)) / np.where(spread == 0, 1, spread)
    own = np.array([r["segment"] for r in rows])
    assert set(own) == set(range(1, 6))
    cost = sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in set(own))
    assert cost <= 1.1 * least_cost(points, 5)
    means = [np.mean([float(r["amount"]) for r in rows if r["segment"] == s]) for s in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_few_different_values(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 9.0), (3, 5.0, 9.0), (4, 5.0, 4.0)], "id int, same double, x double")
    points = scaled(df.withColumn("amount", F.col("x")), ["same", "x"])
    assert {r["same"] for r in points.collect()} == {0.0}
    found = segmented(points, ["same", "x"], 5, F.col("amount"))
    assert {r["id"]: r["segment"] for r in found.collect()} == {1: 3, 2: 1, 3: 1, 4: 2}
    assert segmented(points.limit(0), ["same", "x"], 5, F.col("amount")).count() == 0

"""Mergeable sketches for measures that are costly to compute exactly at scale.

Each sketch is a partial aggregate: every task builds a small sketch per
group before the shuffle and only sketches move, so neither a hot group nor
a huge number of groups gathers raw values in one place.

* Distinct counts use DataSketches HLL (``hll_sketch_agg``) or Theta
  (``theta_sketch_agg``) sketches. Both stay exact while a group is small
  (HLL in its list mode, Theta below its nominal entries) and switch to a
  bounded-error estimate beyond.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``;
  results are values that occur in the group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of HLL buckets: relative standard error about 1.6%.
HLL_LG_K = 12
# log2 of Theta nominal entries: exact up to 4096 distinct values, then
# relative standard error about 1.6%.
THETA_LG_K = 12
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(c: str | Column, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of ``c``, one per probability."""
    return F.percentile_approx(c, probabilities, accuracy)

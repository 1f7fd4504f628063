"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until each node points at the smallest node
of its component. A round has two steps:

* every node hands its larger neighbours to its smallest neighbour;
* every node hands its smaller neighbours to the smallest of them.

Both keep the components and shorten paths, so a chain settles in a number of
rounds that grows with the logarithm of its length. Minima are pre-aggregated
before each shuffle and adaptive execution splits the joins of hot nodes, so a
node linked with a large share of all others is no obstacle. Each round's links
are written to the shared folder, which cuts the lineage, and the round before
is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import Scratch


def _round(links: DataFrame) -> DataFrame:
    """One round over links (high, low), high > low."""
    below = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("smallest"))
    lifted = links.join(below, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")).distinct()
    smallest = lifted.groupBy("high").agg(F.min("low").alias("smallest"))
    handed = lifted.join(smallest, "high").select(
        F.explode(F.array(F.struct(F.col("high"), F.col("smallest").alias("low")),
                          F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))).alias("l"))
    return handed.select("l.high", "l.low").filter("high > low").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): each linked node with the smallest node of its component.

    Links hold in both directions; repeats, links of a node with itself and
    links with NULL add nothing. Nodes without a link to another are not returned.
    """
    scratch = Scratch(links.sparkSession, "components")
    rows = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    now = scratch.save(rows.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
                       .distinct(), "0")
    before, rounds = None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before, rounds = state, rounds + 1
        now = scratch.save(_round(now), str(rounds))
        scratch.remove(str(rounds - 1))

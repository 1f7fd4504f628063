"""First in, first out: which purchase each returned unit came from.

Units are numbered instead of replayed. With P(d) and R(d) the units bought and
returned up to day d, the units traced up to d are T(d) = R(d) + min(0, the lowest
P(s) - R(s) of any day s up to d), as a return can never reach beyond what was bought.
The n-th traced unit is then the n-th one bought, so cutting the numbers at every P and
T gives stretches with one purchase day and one return day each. That takes running
sums over days, not over units or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.merge import same_key


def traced_returns(lines: DataFrame, group: list[str], day: str, quantity: str, known: Column) -> DataFrame:
    """Returned units per group, ``return_date`` and ``purchase_date``, the latter NULL for units without a purchase.

    In ``lines``, a positive quantity is a purchase and a negative one a return. Each
    returned unit goes to the oldest unit of its group that was bought by that day and
    isn't back yet. Where ``known``, a condition on ``group``, fails, nothing is traced.
    """
    units = F.col(quantity).cast("long")
    # Most groups have no returns. Leaving their lines out first keeps what is grouped and sorted small.
    returning = lines.filter(units < 0).select(*group).distinct().hint("shuffle_hash")
    lines = lines.join(returning, same_key(lines, returning, group), "left_semi")
    days = lines.groupBy(*group, day).agg(
        F.sum(F.when(known & (units > 0), units).otherwise(0)).alias("bought"),
        F.sum(F.when(units < 0, -units).otherwise(0)).alias("returned"))
    until = Window.partitionBy(*group).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = days.withColumns({"_bought": F.sum("bought").over(until), "_returned": F.sum("returned").over(until)})
    short = F.least(F.lit(0), F.min(F.col("_bought") - F.col("_returned")).over(until))
    traced = sums.withColumn("_traced", F.col("_returned") + short)
    before = F.coalesce(F.lag("_traced").over(Window.partitionBy(*group).orderBy(day)), F.lit(0))
    traced = traced.withColumn("_now", F.col("_traced") - before)
    # Each day gives up to three rows: where its purchases end, where its traced returns end, and what stays untraced.
    nothing = F.lit(None).cast("date")
    marks = traced.select(*group, F.inline(F.array(
        F.struct(F.col("_bought").alias("end"), F.col(day).alias("purchase_date"), nothing.alias("return_date"),
                 F.col("bought").alias("units")),
        F.struct(F.col("_traced").alias("end"), nothing.alias("purchase_date"), F.col(day).alias("return_date"),
                 F.col("_now").alias("units")),
        F.struct(F.lit(None).cast("long").alias("end"), nothing.alias("purchase_date"), F.col(day).alias("return_date"),
                 (F.col("returned") - F.col("_now")).alias("units"))))).filter("units > 0")
    by_end = Window.partitionBy(*group).orderBy("end")
    ahead = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stretches = marks.filter("end is not null").select(
        *group, F.first("return_date", ignorenulls=True).over(ahead).alias("return_date"),
        F.first("purchase_date", ignorenulls=True).over(ahead).alias("purchase_date"),
        (F.col("end") - F.coalesce(F.lag("end").over(by_end), F.lit(0))).alias("units"))
    untraced = marks.filter("end is null").select(*group, "return_date", "purchase_date", "units")
    return stretches.filter("units > 0 and return_date is not null").unionByName(untraced)

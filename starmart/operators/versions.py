"""Versions of slowly changing attributes, and the version that held on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group


def attribute_versions(rows: DataFrame, key: str, attrs: list[str], date: str = "dt_foto") -> DataFrame:
    """One row per key and version: key, attributes, ``valid_from`` and ``valid_to`` (NULL for the last).

    A delivery's state of a key is the first of its rows by ``attrs``, NULL last. A
    version starts with the delivery in which the state is new or changes; a key that
    is missing from a delivery keeps its version.
    """
    order = [F.col(a).asc_nulls_last() for a in attrs]
    states = top_n_per_group(rows, [key, date], order, 1).drop("rank")
    by_key = Window.partitionBy(key).orderBy(date)
    state = F.struct(*attrs)
    starts = states.withColumn("_before", F.lag(state).over(by_key)).filter(~state.eqNullSafe(F.col("_before")))
    return starts.select(key, *attrs, F.col(date).alias("valid_from"), F.lead(date).over(by_key).alias("valid_to"))


def with_version_at(facts: DataFrame, versions: DataFrame, key: str, day: str, attrs: list[str]) -> DataFrame:
    """``facts`` with ``valid_from`` and ``attrs`` of the last version started on or before ``day``.

    Rows dated before the first version, or not at all, get the first one; rows of an
    unknown key get NULL. A key's versions, at most one per delivery, travel as one
    array, so the join returns each row once however many versions there are.
    """
    held = versions.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("valid_from", *attrs))).alias("_held"))
    started = F.filter("_held", lambda v: v["valid_from"] <= F.date_format(day, "yyyyMMdd"))
    version = F.coalesce(F.try_element_at(started, F.lit(-1)), F.try_element_at("_held", F.lit(1)))
    return (facts.join(held, key, "left").withColumn("_version", version)
            .select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in ("valid_from", *attrs)]))

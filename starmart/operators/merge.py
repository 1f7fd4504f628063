"""Merging successive deliveries: current rows, attribute history, delivery diffs.

Sets of rows are compared exactly: both sides are grouped by all their columns,
each distinct row is marked with the sides that hold it, and a key differs if one
of its rows is on one side only. Grouping treats NULLs as equal, in keys too, so a
value that moves to a neighbouring empty column is a difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.workspace import Scratch


def latest_rows(rows: DataFrame, keys: list[str], date: str = "dt_foto") -> DataFrame:
    """The distinct rows of the latest delivery that holds each key.

    Merging this way gives the same table in whatever order, and however often,
    deliveries arrive: an older one that is sent again never replaces newer rows.
    """
    last = F.max(date).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).filter(F.col(date) == F.col("_last")).drop("_last").distinct()


def delivery_index(dates: DataFrame, date_col: str = "dt_foto") -> DataFrame:
    """Number the distinct delivery dates 1..n in text order.

    The table has one row per delivery, so its single-partition window is
    bounded by the number of deliveries.
    """
    d = dates.select(date_col).distinct()
    return d.withColumn("_idx", F.row_number().over(Window.orderBy(date_col)))


def _sides(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows over ``columns`` of both tables, with the sides that hold them."""
    both = old.select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new")).unionByName(
        new.select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new")))
    return both.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))


def changed_keys(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys whose sets of distinct rows differ; ``_old`` and ``_new`` tell which sides hold the key."""
    return (_sides(old, new, [*keys, *columns]).groupBy(*keys)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"),
                 F.max(F.col("_old") != F.col("_new")).alias("_differs"))
            .filter("_differs").drop("_differs"))


def same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` under which NULL matches NULL."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def history_changes(history: DataFrame | None, rows: DataFrame, key: str, attrs: list[str],
                    date: str) -> DataFrame:
    """What the delivery of ``date`` adds to an append-only attribute history.

    ``history`` holds the changes so far, ``rows`` the delivery's (key, attrs...) rows.
    A key whose set of rows differs from its open version gets its rows as a new
    version with ``valid_from``; the open version of a key that changed or is missing
    gets one row with ``valid_to`` and without attributes.
    """
    rows = rows.select(key, *attrs).distinct()
    opened = (rows.limit(0).withColumn("valid_from", F.lit(None).cast("string")) if history is None
              else open_versions(history, key))
    changed = changed_keys(opened, rows, [key], attrs)
    starts = rows.join(changed.filter("_new"), key, "left_semi").select(
        key, *attrs, F.lit(date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"))
    ends = opened.join(changed.filter("_old"), key, "left_semi").select(key, "valid_from").distinct()
    return starts.unionByName(ends.withColumn("valid_to", F.lit(date)), allowMissingColumns=True)


def open_versions(history: DataFrame, key: str) -> DataFrame:
    """Rows of the versions that no change has ended."""
    ended = history.filter("valid_to is not null").select(key, "valid_from")
    return history.filter("valid_to is null").drop("valid_to").join(ended, [key, "valid_from"], "left_anti")


def dated_versions(history: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """All versions with the dates they hold from and to (NULL while current)."""
    ended = history.filter("valid_to is not null").select(key, "valid_from", "valid_to")
    return (history.filter("valid_to is null").drop("valid_to").join(ended, [key, "valid_from"], "left")
            .select(key, *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def delivery_diff(old: DataFrame, new: DataFrame, keys: dict[str, Column],
                  columns: list[str], scope_key: str) -> DataFrame:
    """Compare two deliveries key by key.

    ``keys`` maps output key names to expressions over the raw rows; the
    comparison covers keys whose ``scope_key`` occurs in ``old``, NULL included. A
    key's versions are its distinct raw rows over ``columns``. Status: 'removed',
    'added', 'unchanged' (same set of versions) or 'changed', with the sorted
    names of the columns whose value sets differ.
    """
    names = [f"_k_{n}" for n in keys]
    old, new = (df.select(*[e.alias(f"_k_{n}") for n, e in keys.items()], *columns) for df in (old, new))
    # The hint makes the join hash the few scope keys instead of sorting all new rows, which spills if they are many.
    scope = old.select(f"_k_{scope_key}").distinct().hint("shuffle_hash")
    new = new.join(scope, same_key(new, scope, scope.columns), "left_semi")
    # Both results below read these rows, which are far narrower in number than the deliveries' copies.
    rows = Scratch(old.sparkSession, "delivery_diff").save(_sides(old, new, [*names, *columns]), "rows")
    status = rows.groupBy(*names).agg(
        F.when(~F.max("_new"), "removed").when(~F.max("_old"), "added")
        .when(F.max(F.col("_old") != F.col("_new")), "changed").otherwise("unchanged").alias("status"))
    # Values are compared only for changed keys.
    changed = status.filter("status = 'changed'").select(*names)
    values = rows.join(changed, same_key(rows, changed, names), "left_semi").select(
        *names, "_old", "_new", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v"))
    differing = (values.groupBy(*names, "v.column", "v.value").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
                 .filter("_old != _new").groupBy(*names)
                 .agg(F.array_sort(F.collect_set("column")).alias("_columns")))
    none = F.array().cast("array<string>")
    return status.join(differing, same_key(status, differing, names), "left").select(
        *[status[f"_k_{n}"].alias(n) for n in keys], "status", F.coalesce("_columns", none).alias("changed_columns"))

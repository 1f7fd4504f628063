"""Dated snapshot tables of the raw extracts.

Each source has one columnar (ORC, Snappy) table of text columns partitioned
by the delivery date ``dt_foto``. A load writes its rows to a fresh folder and then
points the date's partition at it, so readers find the old rows until the new
ones are complete, and a load that stops on the way changes nothing. Loading a date
again replaces its rows and leaves other dates untouched; an empty file empties the date.

Lines whose number of fields is wrong have values in the wrong columns. They are
loaded like all others, and kept whole in a second table, ``<source>_malformed``.

A date's partition exists only while it has rows, so the catalog alone tells
which dates there are.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.delimited import MALFORMED, malformed_lines, read_delimited
from starmart.sources.tables import COLUMNS, DELIVERY, SOURCES, Extracts, at_delivery
from starmart.sources.workspace import latest_version, mark, path_exists, subfolders

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_DATE = re.compile(r"^[0-9]{8}$")
# Sorting the distinct values of a column into a dictionary takes much of a load's time, so only
# columns that repeat ten values or more for each distinct one get it.
_STORED = {"compression": "snappy", "orc.dictionary.key.threshold": "0.1"}
# Marks a load without rows.
_EMPTY = "_EMPTY"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def malformed_table(table: str) -> str:
    return f"{table}_malformed"


def create_snapshot_tables(spark: SparkSession, database: str, location: str,
                           tables=SOURCES) -> None:
    """Create the database and the snapshot tables if missing.

    Tables are external, at ``location/<table>``, so a later session attaches
    to the stored partitions again.
    """
    db = _check_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    columns = {t: ", ".join(f"`{c}` STRING" for c in COLUMNS[t]) for t in tables}
    for t, cols in [*columns.items(), *((malformed_table(t), MALFORMED) for t in tables)]:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{_check_name(t)} ({cols}, {DELIVERY} STRING) "
            f"USING ORC PARTITIONED BY ({DELIVERY}) LOCATION '{location}/{t}' "
            "OPTIONS (compression 'snappy')"
        )
        for folder in subfolders(spark, f"{location}/{t}"):
            _point(spark, f"{db}.{t}", folder.rpartition(f"/{DELIVERY}=")[2], latest_version(spark, folder))


def _point(spark: SparkSession, table: str, date: str, load: str | None) -> None:
    """Let readers of a date find the rows of one complete load; without rows the date has no partition."""
    partition = f"PARTITION ({DELIVERY} = '{date}')"
    if load is None or path_exists(spark, f"{load}/{_EMPTY}"):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    elif date in partition_dates(spark, table):
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{load}'")
    else:
        spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{load}'")
    spark.catalog.refreshTable(table)


def load_rows(spark: SparkSession, database: str, table: str, rows: DataFrame, date: str) -> None:
    """Replace the rows of one date once all new ones are written."""
    if not _DATE.match(date):
        raise ValueError(f"delivery date must be yyyyMMdd: {date!r}")
    name = f"{_check_name(database)}.{_check_name(table)}"
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
    folder = f"{described['data_type']}/{DELIVERY}={date}"
    last = latest_version(spark, folder)
    number = 1 + int(last.rpartition("/v")[2].partition("-")[0]) if last else 1
    load = f"{folder}/v{number:010d}-{uuid.uuid4().hex[:8]}"
    rows.write.options(**_STORED).orc(load)
    if spark.read.schema(rows.schema).orc(load).isEmpty():
        mark(spark, f"{load}/{_EMPTY}")
    _point(spark, name, date, load)


def load_delivery(spark: SparkSession, database: str, table: str, path: str, date: str) -> None:
    """Load one delimited file (or folder) as the ``date`` partition of ``table``."""
    load_rows(spark, database, table, read_delimited(spark, path, COLUMNS[table]), date)
    load_rows(spark, database, malformed_table(table), malformed_lines(spark, path, COLUMNS[table]), date)


def ingest_delivery(spark: SparkSession, database: str, location: str,
                    files: dict[str, str], date: str) -> None:
    """Load the files of one delivery, one source after another."""
    create_snapshot_tables(spark, database, location)
    for table, path in files.items():
        load_delivery(spark, database, table, path, date)


def partition_dates(spark: SparkSession, table: str) -> set[str]:
    """Dates that have rows in ``database.table``, from the catalog alone."""
    return {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


LATEST = "latest"
EVERY = "every"


def snapshot_scan(spark: SparkSession, database: str, table: str, date: str = LATEST) -> DataFrame:
    """Read a snapshot table at one date: its own latest one, or a given one (partition-pruned).

    ``EVERY`` reads all dates together, which repeats whatever several deliveries hold.
    """
    name = f"{_check_name(database)}.{_check_name(table)}"
    if date == LATEST:
        date = max(partition_dates(spark, name), default="")
    return spark.table(name) if date == EVERY else at_delivery(spark.table(name), date)


def snapshot_extracts(spark: SparkSession, database: str) -> Extracts:
    """All five snapshot tables with every date, as the jobs over extracts take them."""
    return Extracts(*(snapshot_scan(spark, database, t, EVERY) for t in SOURCES))


def latest_snapshots(spark: SparkSession, database: str) -> tuple[str, Extracts]:
    """The latest date that all five snapshot tables hold, and their rows of that date."""
    db = _check_name(database)
    shared = set.intersection(*(partition_dates(spark, f"{db}.{t}") for t in SOURCES))
    if not shared:
        raise ValueError("the five snapshot tables share no delivery date")
    return max(shared), Extracts(*(snapshot_scan(spark, database, t, max(shared)) for t in SOURCES))


def replaced_loads(spark: SparkSession, location: str, table: str) -> list[str]:
    """Folders under ``location`` with loads that a later one replaced or that never completed.

    Only readers that began before the later load still need them.
    """
    return [load for date in subfolders(spark, f"{location}/{table}") for load in subfolders(spark, date)
            if load.rpartition("/")[2] != (latest_version(spark, date) or "").rpartition("/")[2]]


def snapshot_counts(spark: SparkSession, database: str, tables=SOURCES) -> DataFrame:
    """Rows stored per (source, dt_foto)."""
    frames = [
        snapshot_scan(spark, database, t, EVERY).groupBy(DELIVERY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("source"), DELIVERY, "rows")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Sets of tables that readers see all at once, and only after they pass their checks.

Every attempt writes its tables to a version folder of their own. The version counts
once its marker file exists, and that is written last, if the checks find nothing.
Readers take all tables from the newest version that counts, so they never see a
half-written or broken set, or tables of two versions together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.workspace import latest_version, mark, subfolders


class PublishedTables:
    """The published tables in ``folder``; one publisher at a time, any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _tables(self, version: str) -> dict[str, DataFrame]:
        return {p.rpartition("/")[2]: self.spark.read.parquet(p) for p in subfolders(self.spark, version)}

    def publish(self, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], dict[str, int]]) -> dict[str, int]:
        """Write ``tables`` out of sight and publish them if ``check`` finds no breach.

        ``check`` gets the written tables and returns the number of breaches by rule.
        Returns the rules that failed, none if the tables are published. A version that
        fails stays unpublished in ``folder``, where it can be looked into.
        """
        last = max((int(p.rpartition("/v")[2].partition("-")[0]) for p in subfolders(self.spark, self.folder)), default=0)
        version = f"{self.folder}/v{last + 1:010d}-{uuid.uuid4().hex[:8]}"
        for name, table in tables.items():
            table.write.parquet(f"{version}/{name}")
        failed = {rule: n for rule, n in check(self._tables(version)).items() if n}
        if not failed:
            mark(self.spark, f"{version}/_SUCCESS")
        return failed

    def read(self) -> dict[str, DataFrame]:
        """The published tables by name; none before the first version that passed."""
        version = latest_version(self.spark, self.folder)
        return self._tables(version) if version else {}

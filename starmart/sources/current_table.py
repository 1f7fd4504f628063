"""Current tables: stored rows that each merge brings up to date.

A table is cut into buckets by a hash of its key. A merge reads and rewrites only
the buckets that hold an incoming key, as a new version, and then writes a list of
each bucket's version. Readers take the newest complete list, so a merge shows all
at once or, if it stops on the way, not at all; it can then simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import latest_rows
from starmart.sources.workspace import latest_version, remove_own

BUCKETS = 64
_BUCKET = "key_bucket"


class CurrentTable:
    """The rows of the latest delivery of each key, in ``folder``.

    ``buckets`` is fixed when the table is made; choose it so that one bucket is a
    few files. Versions that this object wrote are removed once a later merge
    replaces them, so read the table again after a merge.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.folder, self.keys, self.buckets = spark, folder, keys, buckets
        self._own: set[tuple[int, str]] = set()

    def _versions(self) -> tuple[int, dict[int, str]]:
        """Number of the newest complete list, and the version of each bucket in it."""
        path = latest_version(self.spark, f"{self.folder}/lists")
        if path is None:
            return 0, {}
        return int(path.rpartition("/v")[2]), {r.bucket: r.version for r in self.spark.read.parquet(path).collect()}

    def _rows(self, versions: dict[int, str]) -> DataFrame | None:
        paths = [f"{self.folder}/data/{v}/{_BUCKET}={b}" for b, v in sorted(versions.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All current rows; None before the first merge with rows."""
        return self._rows(self._versions()[1])

    def merge(self, incoming: DataFrame) -> None:
        """Take in rows of one or more deliveries, in any order; see ``latest_rows``."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias(_BUCKET)
        touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
        if not touched:
            return
        number, versions = self._versions()
        current = self._rows({b: v for b, v in versions.items() if b in touched})
        rows = latest_rows(incoming if current is None else current.unionByName(incoming), self.keys)
        version = f"{number + 1:010d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing joins small partitions and splits large ones, so a bucket gets few files.
        (rows.select("*", bucket).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.folder}/data/{version}"))
        replaced = {(b, versions[b]) for b in touched if b in versions}
        versions |= dict.fromkeys(touched, version)
        (self.spark.createDataFrame(sorted(versions.items()), "bucket int, version string").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/lists/v{number + 1:010d}"))
        for b, v in replaced & self._own:
            remove_own(self.spark, f"{self.folder}/data/{v}/{_BUCKET}={b}")
        self._own = (self._own - replaced) | {(b, version) for b in touched}

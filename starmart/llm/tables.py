"""Reading the corpus tables and bounding what a Python worker holds at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows and bytes that go to a Python worker at once; documents can be long.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 32 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of ``folder``.

    Also lowers the session's Arrow batch size to ``ROWS_PER_BATCH`` rows and
    ``BYTES_PER_BATCH`` bytes, so a worker's memory holds for tables of long texts.
    """
    for name, most in (("maxRecordsPerBatch", ROWS_PER_BATCH), ("maxBytesPerBatch", BYTES_PER_BATCH)):
        key = f"spark.sql.execution.arrow.{name}"
        now = spark.conf.get(key)
        if not now.isdigit() or not 0 < int(now) <= most:
            spark.conf.set(key, most)
    return spark.read.parquet(f"{folder}/{table}.parquet")

"""Streaming jobs over rows made here."""

from __future__ import annotations

from starmart.sources.tables import SALES, text_schema
from starmart.sources.workspace import subfolders
from starmart.streaming import invoice_stream as streams


def test_deduplication_spreads_its_rows_over_enough_partitions(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    schema = text_schema(SALES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for numbers in (["1", "2", "2", None], ["2", "3", None]):
        rows = [[n] * len(schema) for n in numbers]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        streams.run_available(streams.dedup(spark, landing, table, checkpoint))
    assert len(subfolders(spark, f"{checkpoint}/state/0")) >= streams.STATE_PARTITIONS > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    found = [r[0] for r in spark.read.parquet(table).collect()]
    assert sorted(found, key=str) == ["1", "2", "3", None]

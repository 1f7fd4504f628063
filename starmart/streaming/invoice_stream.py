"""Structured Streaming jobs over invoice-line files arriving in a landing folder.

Every job reads the landing folder as a file stream (new files are picked up
once, tracked in the checkpoint), runs until the available files are
processed (``availableNow``), and can be stopped and restarted from its
checkpoint at any point:

* ``ingest``: cleaned lines appended to a Parquet table. The file sink's
  commit log and the checkpoint make each input file land exactly once.
* ``dedup``: exact repeats dropped with streaming deduplication on a 128-bit
  fingerprint of the whole row (two independent 64-bit hashes), so the state
  holds 16 bytes per distinct row instead of the row itself. The stream keeps its
  number of state partitions for ever, so it starts with enough for large deliveries.
* ``daily_totals``: running totals per delivery and invoice date. No
  watermark: back-dated lines still count, and the state is bounded by the
  number of (delivery, day) pairs. Each batch writes the complete totals as a
  new version folder named after the batch id, so a replayed batch
  overwrites its own version and readers take the newest complete one.
* ``upsert``: each batch is merged into the current invoice-line table,
  rewriting only the key buckets the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.formatting import to_cents
from starmart.operators.clean import clean_sales
from starmart.operators.joins import shuffle_partitions
from starmart.plans.deliveries import LINE_KEYS, keyed_lines
from starmart.sources.current_table import BUCKETS, CurrentTable
from starmart.sources.tables import COLUMNS, DELIVERY, SALES, text_schema
from starmart.sources.workspace import latest_version, path_exists

# Every row of a batch passes the state partitions; a task reads one of them.
STATE_PARTITIONS = 64


def invoice_line_stream(spark: SparkSession, landing: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines (all text, with dt_foto) from Parquet files in ``landing``."""
    reader = spark.readStream.schema(text_schema(SALES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed every available file."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving line, typed and filled, to the cleaned table."""
    cleaned = clean_sales(invoice_line_stream(spark, landing, max_files_per_trigger))
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table))


def fingerprint(columns: list[str]) -> list:
    """Two independent 64-bit hashes of the whole row (NULL-aware)."""
    cols = [F.col(c) for c in columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return [F.xxhash64(*cols, nulls).alias("_fp1"),
            F.xxhash64(nulls, F.lit("|"), *cols).alias("_fp2")]


def dedup(spark: SparkSession, landing: str, table: str, checkpoint: str,
          max_files_per_trigger: int | None = None, partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Store every distinct raw line once, however often it is sent.

    Lines are compared by 128 bits of hashes, so that the state stays small. Two different
    lines would count as one only if both hashes agreed. The state gets ``partitions``, or the
    session's shuffle partitions if those are more, when the stream first starts; a restart keeps them.
    """
    raw = invoice_line_stream(spark, landing, max_files_per_trigger)
    columns = list(COLUMNS[SALES]) + [DELIVERY]
    unique = (raw.select("*", *fingerprint(columns))
              .dropDuplicates(["_fp1", "_fp2"]).drop("_fp1", "_fp2"))
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    # A stream copies the session's settings as it starts.
    before = shuffle_partitions(unique)
    spark.conf.set("spark.sql.shuffle.partitions", max(before, partitions))
    try:
        return writer.start(table)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def daily_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running lines, units and revenue per delivery and invoice date."""
    cleaned = clean_sales(invoice_line_stream(spark, landing, max_files_per_trigger))
    totals = cleaned.groupBy(DELIVERY, "invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_quantity").alias("quantity"),
        F.sum("sales_amount").alias("_amount"),
    )

    def write_version(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(DELIVERY, "invoice_date", "lines", "quantity",
                           to_cents("_amount").alias("amount"))
        out.write.mode("overwrite").parquet(f"{table}/v{batch_id:010d}")

    return (totals.writeStream.outputMode("complete").foreachBatch(write_version)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
           max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge each arriving delivery into the current invoice-line table.

    A batch rewrites only the buckets holding its keys. Batches that are replayed
    after a restart and deliveries that are sent again, older ones too, change
    nothing; a delivery split over batches keeps all its rows.
    """
    keyed = keyed_lines(invoice_line_stream(spark, landing, max_files_per_trigger))
    current = CurrentTable(spark, table, LINE_KEYS, buckets)
    return (keyed.writeStream.foreachBatch(lambda batch, _: current.merge(batch))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_versioned_totals(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete version of a versioned totals table (empty if none)."""
    path = latest_version(spark, table) if path_exists(spark, table) else None
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current table of ``upsert`` (empty if none)."""
    rows = CurrentTable(spark, table, LINE_KEYS).read()
    return spark.createDataFrame([], schema) if rows is None else rows

"""A delivery's cleaned tables, stored once for all jobs that read them.

Parsing the text of every sales line costs more than most reports do afterwards.
The stored lines are typed and lie in buckets of their customer key, so the join with
customers doesn't shuffle them. A customer that holds more than a bucket's share of the
lines is spread over several buckets by a salt.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import SALT, hot_keys, shuffle_partitions, with_salt
from starmart.operators.stage import Cleaned

HOT_CUSTOMERS = "hot_customers"
_SALES = "sales"
_TABLES = tuple(f.name for f in fields(Cleaned) if f.name != "salts")


@dataclass(frozen=True)
class StoredDelivery:
    """A stored delivery by the database that holds its tables."""

    database: str

    def read(self, spark: SparkSession) -> Cleaned:
        tables = {t: spark.table(f"{self.database}.{t}") for t in _TABLES}
        hot = spark.table(f"{self.database}.{HOT_CUSTOMERS}").collect()  # fewer rows than buckets
        return Cleaned(**tables, salts={r["customerkey"]: r["salts"] for r in hot})


def store_delivery(cleaned: Cleaned, database: str, location: str, buckets: int | None = None) -> StoredDelivery:
    """Write the cleaned tables to ``database``, replacing what an earlier call wrote there.

    ``buckets`` defaults to the session's number of shuffle partitions. With fewer
    Spark may shuffle the lines in a join after all.
    """
    spark: SparkSession = cleaned.sales.sparkSession
    buckets = buckets or shuffle_partitions(cleaned.sales)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def save(df: DataFrame, name: str, bucketed: bool = False) -> None:
        # One task for each bucket, so that a bucket is one file.
        writer = (df.repartition(buckets, "customerkey", SALT).write.bucketBy(buckets, "customerkey", SALT)
                  .sortBy("customerkey", SALT) if bucketed else df.write)
        writer.mode("overwrite").option("path", f"{location}/{name}").saveAsTable(f"`{database}`.{name}")

    salts = hot_keys(cleaned.sales, "customerkey", buckets)
    save(spark.createDataFrame(list(salts.items()), "customerkey int, salts int"), HOT_CUSTOMERS)
    save(with_salt(cleaned.sales, "customerkey", salts), _SALES, bucketed=True)
    for t in _TABLES:
        if t != _SALES:
            save(getattr(cleaned, t), t)
    return StoredDelivery(database)

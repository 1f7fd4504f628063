"""The five extracts of the sales database and how they are read.

Each extract is a table of nullable text columns plus the delivery date
``dt_foto`` (text ``yyyyMMdd``) stamped on every row by the loader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SALES = "invoice_lines"
CUSTOMERS = "customer_master"
ADDRESSES = "customer_addresses"
REGIONS = "region_codes"
DIVISIONS = "division_codes"

SOURCES = (SALES, CUSTOMERS, ADDRESSES, REGIONS, DIVISIONS)

# Columns of each extract in file order (the delivery date is not in the file).
COLUMNS: dict[str, tuple[str, ...]] = {
    SALES: (
        "actual_delivery_date", "customerkey", "datekey", "discount_amount",
        "invoice_date", "invoice_number", "item_class", "item_number", "item",
        "line_number", "list_price", "order_number", "promised_delivery_date",
        "sales_amount", "sales_amount_based_on_list_price", "sales_cost_amount",
        "sales_margin_amount", "sales_price", "sales_quantity", "sales_rep", "u_m",
    ),
    CUSTOMERS: (
        "address_number", "business_family", "business_unit", "customer",
        "customerkey", "customer_type", "division", "line_of_business", "phone",
        "region_code", "regional_sales_mgr", "search_type",
    ),
    ADDRESSES: (
        "address_number", "city", "country", "customer_address_1",
        "customer_address_2", "customer_address_3", "customer_address_4",
        "state", "zip_code",
    ),
    REGIONS: ("region_code", "region_name"),
    DIVISIONS: ("division", "division_name"),
}

# The column that identifies a row of each extract (first key).
FIRST_KEY = {
    SALES: "invoice_number",
    CUSTOMERS: "customerkey",
    ADDRESSES: "address_number",
    REGIONS: "region_code",
    DIVISIONS: "division",
}

DELIVERY = "dt_foto"


def text_schema(table: str, with_delivery: bool = True) -> StructType:
    cols = COLUMNS[table] + ((DELIVERY,) if with_delivery else ())
    return StructType([StructField(c, StringType(), True) for c in cols])


@dataclass(frozen=True)
class Extracts:
    """The five extracts as DataFrames, all deliveries included."""

    sales: DataFrame
    customers: DataFrame
    addresses: DataFrame
    regions: DataFrame
    divisions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            SALES: self.sales,
            CUSTOMERS: self.customers,
            ADDRESSES: self.addresses,
            REGIONS: self.regions,
            DIVISIONS: self.divisions,
        }

    def map(self, fn) -> "Extracts":
        return Extracts(*(fn(name, df) for name, df in self.by_name().items()))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one extract stored as Parquet under ``folder``, columns in file order."""
    df = spark.read.schema(text_schema(table)).parquet(f"{folder}/{table}.parquet")
    return df.select(*COLUMNS[table], DELIVERY)


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(*(read_table(spark, folder, t) for t in SOURCES))


def delivery_dates(df: DataFrame) -> DataFrame:
    """Distinct delivery dates of a table (reads only the date column)."""
    return df.select(DELIVERY).distinct()


def latest_shared_delivery(extracts: Extracts) -> str:
    """The greatest delivery date present in all five tables, compared as text.

    Only the date column is scanned; each task keeps the set of dates it saw
    per table (one entry per delivery), so the driver receives five small
    sets. Fails when the tables share no date, instead of silently reading
    every delivery.
    """
    tagged = None
    for name, df in extracts.by_name().items():
        part = df.select(F.lit(name).alias("table_name"), DELIVERY)
        tagged = part if tagged is None else tagged.unionByName(part)
    rows = tagged.groupBy("table_name").agg(F.collect_set(DELIVERY).alias("dates")).collect()
    sets = {r["table_name"]: set(r["dates"]) for r in rows}
    shared = set.intersection(*(sets.get(t, set()) for t in SOURCES))
    if not shared:
        raise ValueError("the five extracts share no delivery date")
    return max(shared)


def at_delivery(df: DataFrame, date: str) -> DataFrame:
    """Rows of one delivery; the filter reaches the scan (or prunes partitions)."""
    return df.filter(F.col(DELIVERY) == F.lit(date))


def latest_extracts(extracts: Extracts) -> tuple[str, Extracts]:
    """The latest shared date and each extract filtered to it."""
    date = latest_shared_delivery(extracts)
    return date, extracts.map(lambda _, df: at_delivery(df, date))


def read_latest(spark: SparkSession, folder: str) -> tuple[str, Extracts]:
    """Read the five extracts at their latest shared delivery date."""
    return latest_extracts(read_extracts(spark, folder))

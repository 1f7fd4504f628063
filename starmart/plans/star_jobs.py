"""Jobs that build the cleaned tables, the stage and the star.

Each job takes a SparkSession and the folder holding the five extracts, reads
the latest delivery date shared by all five, and returns a lazy DataFrame. The stage, the
fact and the dimensions can also be built from a stored delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import clean, star
from starmart.operators.stage import Cleaned, build_stage, clean_all, enrich_customers
from starmart.plans.reference_sql import CLEANED_CTES, FACT_CTES, STAGE_CTES
from starmart.sources.stored_delivery import StoredDelivery
from starmart.sources.tables import read_latest


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reduced_stage(cleaned: Cleaned, work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Enriched customers and customer-days, written once under ``work`` if given."""
    enriched = enrich_customers(cleaned)
    days = star.customer_days(cleaned.sales)
    if work is not None:
        enriched = materialize(enriched, f"{work}/enriched_customers")
        days = materialize(days, f"{work}/customer_days")
    return enriched, days


def latest_cleaned(spark: SparkSession, folder: str | StoredDelivery) -> Cleaned:
    """The five cleaned tables of the latest shared delivery, or those of a stored one.

    Every job that builds on these takes a stored delivery in place of its folder.
    """
    if isinstance(folder, StoredDelivery):
        return folder.read(spark)
    _, extracts = read_latest(spark, folder)
    return clean_all(extracts)


def clean_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines of the latest delivery, zero and sentinel filled."""
    _, extracts = read_latest(spark, folder)
    return clean.clean_sales(extracts.sales)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers of the latest delivery, exact repeats removed."""
    _, extracts = read_latest(spark, folder)
    return clean.clean_customers(extracts.customers)


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed addresses of the latest delivery, blanks as the sentinel."""
    _, extracts = read_latest(spark, folder)
    return clean.clean_addresses(extracts.addresses)


def clean_regions(spark: SparkSession, folder: str) -> DataFrame:
    _, extracts = read_latest(spark, folder)
    return clean.clean_regions(extracts.regions)


def clean_divisions(spark: SparkSession, folder: str) -> DataFrame:
    _, extracts = read_latest(spark, folder)
    return clean.clean_divisions(extracts.divisions)


def sales_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The line-level stage of the latest delivery."""
    return build_stage(latest_cleaned(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact per customer, invoice date and location key."""
    cleaned = latest_cleaned(spark, folder)
    return star.fact_sales(cleaned.sales, enrich_customers(cleaned))


def fact_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with measures as decimal-comma text."""
    return star.fact_export(fact_sales(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = latest_cleaned(spark, folder)
    days = star.customer_days(cleaned.sales)
    return star.dim_customer(enrich_customers(cleaned), star.buying_customers(days))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = latest_cleaned(spark, folder)
    dates = cleaned.sales.select("customerkey", "invoice_date")
    return star.dim_time(dates, enrich_customers(cleaned))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = latest_cleaned(spark, folder)
    days = star.customer_days(cleaned.sales)
    return star.dim_location(enrich_customers(cleaned), star.buying_customers(days))


CLEAN_SALES_LINES_SQL = CLEANED_CTES + "\nSELECT * FROM sales"
CLEAN_CUSTOMERS_SQL = CLEANED_CTES + "\nSELECT * FROM customers"
CLEAN_ADDRESSES_SQL = CLEANED_CTES + "\nSELECT * FROM addresses"
CLEAN_REGIONS_SQL = CLEANED_CTES + "\nSELECT * FROM regions"
CLEAN_DIVISIONS_SQL = CLEANED_CTES + "\nSELECT * FROM divisions"
SALES_STAGE_SQL = STAGE_CTES + "\nSELECT * FROM stage"
FACT_SALES_SQL = FACT_CTES + "\nSELECT * FROM fact"

_COMMA = "regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '(\\.[0-9])0$', '\\1'), '\\.', ',')"
FACT_SALES_EXPORT_SQL = FACT_CTES + f"""
SELECT key_cliente, key_tempo, key_localidade, qty_vendas,
  CAST(quantity AS VARCHAR) AS quantity,
  {_COMMA.format(c='amount')} AS amount,
  {_COMMA.format(c='cost')} AS cost,
  {_COMMA.format(c='total_amount')} AS total_amount
FROM fact"""

DIM_CUSTOMER_SQL = STAGE_CTES + """
SELECT DISTINCT key_cliente, business_family, customer, line_of_business, search_type
FROM stage"""
DIM_TIME_SQL = STAGE_CTES + """
SELECT DISTINCT key_tempo, invoice_date, Ano, Mes, Dia, Trimestre FROM stage"""
DIM_LOCATION_SQL = STAGE_CTES + """
SELECT DISTINCT key_localidade, division_name, region_name, country, state, city
FROM stage"""

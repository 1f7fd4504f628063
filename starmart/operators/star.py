"""The star schema: three dimensions and the sales fact.

The star is computed from two reduced inputs instead of the line-level stage:

* **customer-days**: sales lines grouped by (customerkey, invoice_date) with
  their distinct invoices and measure sums. Partial aggregation runs before
  any shuffle, and a customer holding a third of all lines becomes at most one
  row per day, so the join below no longer sees a hot key.
* **places**: enriched customer rows grouped by the location key parts with
  their multiplicity (how many customer rows share them).

A stage row is a sales line times a matching enriched customer row, so a fact
group (customer, date, location) sums each measure over the customer-day
times the place's multiplicity, while distinct invoices are unchanged by the
multiplication. Grouping on natural keys (ints and a date) and hashing once
per output row replaces three SHA-256 calls per sales line; the natural and
hashed keys are one to one, so the groups are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.formatting import decimal_comma, to_cents
from starmart.functions.keys import customer_key, location_key, time_key
from starmart.functions.parsing import fill_text

FACT_COLUMNS = (
    "key_cliente", "key_tempo", "key_localidade", "qty_vendas", "quantity",
    "amount", "cost", "total_amount",
)
DIM_CUSTOMER_COLUMNS = (
    "key_cliente", "business_family", "customer", "line_of_business", "search_type",
)
DIM_TIME_COLUMNS = ("key_tempo", "invoice_date", "Ano", "Mes", "Dia", "Trimestre")
DIM_LOCATION_COLUMNS = (
    "key_localidade", "division_name", "region_name", "country", "state", "city",
)
LOCATION_PARTS = ("division", "region_code", "address_number")


def customer_days(sales: DataFrame) -> DataFrame:
    """Cleaned sales reduced to one row per (customerkey, invoice_date)."""
    return sales.groupBy("customerkey", "invoice_date").agg(
        F.count_distinct("invoice_number").alias("qty_vendas"),
        F.sum("sales_quantity").alias("quantity"),
        F.sum("sales_amount").alias("amount"),
        F.sum("sales_cost_amount").alias("cost"),
        F.sum("sales_margin_amount").alias("total_amount"),
    )


def places(enriched: DataFrame) -> DataFrame:
    """Enriched customers reduced to location key parts and multiplicity."""
    return enriched.groupBy("customerkey", *LOCATION_PARTS).agg(
        F.count(F.lit(1)).alias("multiplicity")
    )


def fact_from_reduced(days: DataFrame, place: DataFrame,
                      date_column: str | None = None) -> DataFrame:
    """The numeric fact from customer-days and places.

    With ``date_column`` the invoice date is kept under that name, for
    tables partitioned by date.
    """
    mult = F.col("multiplicity")
    joined = days.join(place, "customerkey", "inner")
    extra = [F.col("invoice_date").alias(date_column)] if date_column else []
    return joined.select(
        customer_key("customerkey").alias("key_cliente"),
        time_key("invoice_date").alias("key_tempo"),
        location_key(*LOCATION_PARTS).alias("key_localidade"),
        F.col("qty_vendas"),
        (F.col("quantity") * mult).alias("quantity"),
        to_cents(F.col("amount") * mult.cast("decimal(10,0)")).alias("amount"),
        to_cents(F.col("cost") * mult.cast("decimal(10,0)")).alias("cost"),
        to_cents(F.col("total_amount") * mult.cast("decimal(10,0)")).alias("total_amount"),
        *extra,
    )


def fact_sales(sales: DataFrame, enriched: DataFrame) -> DataFrame:
    """Sales fact per customer, invoice date and location key.

    qty_vendas counts distinct invoices (a blank invoice, read as 0, counts
    once); quantity, amount, cost and total_amount (the margin) are exact sums,
    money rounded half away from zero to cents after summing.
    """
    return fact_from_reduced(customer_days(sales), places(enriched))


def fact_from_stage(stage: DataFrame) -> DataFrame:
    """The same fact grouped directly over the line-level stage."""
    return stage.groupBy("key_cliente", "key_tempo", "key_localidade").agg(
        F.count_distinct("invoice_number").alias("qty_vendas"),
        F.sum("sales_quantity").alias("quantity"),
        to_cents(F.sum("sales_amount")).alias("amount"),
        to_cents(F.sum("sales_cost_amount")).alias("cost"),
        to_cents(F.sum("sales_margin_amount")).alias("total_amount"),
    )


def fact_export(fact: DataFrame, *kept: str) -> DataFrame:
    """The fact as the BI tool reads it: measures as text, decimal comma. Columns in ``kept`` stay as they are."""
    return fact.select(
        "key_cliente", "key_tempo", "key_localidade", "qty_vendas",
        F.col("quantity").cast("string").alias("quantity"),
        decimal_comma("amount").alias("amount"),
        decimal_comma("cost").alias("cost"),
        decimal_comma("total_amount").alias("total_amount"),
        *kept,
    )


def buying_customers(days: DataFrame) -> DataFrame:
    return days.select("customerkey").distinct()


def dim_customer(enriched: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct customer attributes of customers with a surviving sale."""
    kept = enriched.join(buyers, "customerkey", "left_semi")
    return kept.select(
        customer_key("customerkey").alias("key_cliente"),
        *[fill_text(c).alias(c) for c in DIM_CUSTOMER_COLUMNS[1:]],
    ).distinct()


def time_members(dates: DataFrame) -> DataFrame:
    """Calendar attributes and key of each distinct date (NULL gives one member)."""
    d = F.col("invoice_date")
    return dates.select(
        time_key(d).alias("key_tempo"),
        d.alias("invoice_date"),
        F.year(d).alias("Ano"),
        F.month(d).alias("Mes"),
        F.dayofmonth(d).alias("Dia"),
        F.quarter(d).alias("Trimestre"),
    )


def dim_time(days: DataFrame, enriched: DataFrame) -> DataFrame:
    """Observed invoice dates of surviving sales, with calendar parts."""
    matched = days.join(enriched.select("customerkey").distinct(), "customerkey",
                        "left_semi")
    return time_members(matched.select("invoice_date").distinct())


def dim_location(enriched: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct location attributes of surviving sales, keyed by division,
    region and address number."""
    kept = enriched.join(buyers, "customerkey", "left_semi")
    return kept.select(
        location_key(*LOCATION_PARTS).alias("key_localidade"),
        *[fill_text(c).alias(c) for c in DIM_LOCATION_COLUMNS[1:]],
    ).distinct()


def dims_from_stage(stage: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions as distinct projections of the line-level stage."""
    return {
        "dim_customer": stage.select(*DIM_CUSTOMER_COLUMNS).distinct(),
        "dim_time": stage.select(*DIM_TIME_COLUMNS).distinct(),
        "dim_location": stage.select(*DIM_LOCATION_COLUMNS).distinct(),
    }

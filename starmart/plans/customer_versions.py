"""The sales fact on customers as they were on the day of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.parsing import fill_text
from starmart.operators.clean import clean_sales
from starmart.operators.versions import attribute_versions, with_version_at
from starmart.plans.deliveries import CUSTOMER_ATTRS, keyed_customers
from starmart.plans.insights import CUSTOMER_ARCHIVE, with_archive
from starmart.plans.reference_sql import CLEANED_CTES, CUSTOMER_ROWS_SELECT, SENTINEL_SQL, fill_sql
from starmart.sources.tables import COLUMNS, CUSTOMERS, read_latest
from starmart.sources.workspace import run_folder

TEXT_ATTRS = ("business_family", "customer", "line_of_business", "search_type")
REPORTED = ["business_family", "line_of_business"]


def star_with_customer_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sales per customer version and day, so that old sales keep the attributes their customer had then.

    Writes the customer dimension, one row per version over all deliveries, and the
    fact as Parquet to the folder ``out``, by default a fresh one of this run, and
    returns the fact. Every sales line of the latest delivery counts once; those of
    unknown customers have no version and the text for missing values.
    """
    out = out or f"{run_folder(spark, 'customer_versions')}/gold"
    rows = keyed_customers(with_archive(spark, folder, CUSTOMERS, CUSTOMER_ARCHIVE))
    filled = rows.withColumns({c: fill_text(c) for c in TEXT_ATTRS})
    attribute_versions(filled, "customerkey", CUSTOMER_ATTRS).write.mode("overwrite").parquet(f"{out}/dim_clientes")
    versions = spark.read.parquet(f"{out}/dim_clientes")
    _, extracts = read_latest(spark, folder)
    # A customer with very many lines has at most one row per day in the join.
    days = clean_sales(extracts.sales).groupBy("customerkey", "invoice_date").agg(
        F.sum("sales_quantity").alias("quantity"), to_cents(F.sum("sales_amount")).alias("amount"))
    fact = with_version_at(days, versions, "customerkey", "invoice_date", REPORTED).select(
        "customerkey", "valid_from", "invoice_date", *[fill_text(c).alias(c) for c in REPORTED], "quantity", "amount")
    fact.write.mode("overwrite").parquet(f"{out}/ft_vendas")
    return spark.read.parquet(f"{out}/ft_vendas")


_SOURCE = ", ".join((*COLUMNS[CUSTOMERS], "dt_foto"))
STAR_WITH_CUSTOMER_HISTORY_SQL = CLEANED_CTES + f""",
r AS ({CUSTOMER_ROWS_SELECT}
      FROM (SELECT {_SOURCE} FROM customer_master UNION ALL SELECT {_SOURCE} FROM customer_archive)),
f AS (SELECT customerkey AS k, dt_foto AS d, address_number AS a, division AS v, region_code AS g,
        {fill_sql('business_family')} AS b, {fill_sql('customer')} AS c, {fill_sql('line_of_business')} AS l,
        {fill_sql('search_type')} AS s FROM r WHERE customerkey IS NOT NULL),
o AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY a NULLS LAST, b, c, v NULLS LAST, l, g NULLS LAST, s) = 1),
x AS (SELECT *, row(a, b, c, v, l, g, s)::VARCHAR AS state FROM o),
w AS (SELECT k, d, b, l FROM x QUALIFY lag(state) OVER (PARTITION BY k ORDER BY d) IS DISTINCT FROM state),
i AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d) AS n, lead(d) OVER (PARTITION BY k ORDER BY d) AS e FROM w),
t AS (SELECT customerkey, invoice_date, coalesce(strftime(invoice_date, '%Y%m%d'), '') AS day, sales_quantity, sales_amount FROM sales)
SELECT customerkey, d AS valid_from, invoice_date, coalesce(b, {SENTINEL_SQL}) AS business_family,
  coalesce(l, {SENTINEL_SQL}) AS line_of_business, CAST(sum(sales_quantity) AS BIGINT) AS quantity,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
FROM t LEFT JOIN i ON k = customerkey AND (d <= day OR n = 1) AND (e IS NULL OR e > day) GROUP BY ALL"""

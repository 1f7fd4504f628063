"""Approximate measures and skew reports over the latest delivery.

The estimates replace exact distinct counts and quantiles by mergeable
sketches; their groups and exact companion columns stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.keys import customer_key, location_key, time_key
from starmart.functions.parsing import parse_int, trim_whitespace
from starmart.operators import star
from starmart.operators.approx import (
    THETA_LG_K,
    approx_distinct,
    approx_quantiles,
)
from starmart.operators.components import connected_components
from starmart.operators.stage import enrich_customers
from starmart.plans.reference_sql import LATEST_SQL, STAGE_CTES, int_sql, trim_sql
from starmart.plans.star_jobs import latest_cleaned, sales_stage
from starmart.sources.tables import read_latest


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and estimated distinct buying customers per invoice month."""
    cleaned = latest_cleaned(spark, folder)
    rows = enrich_customers(cleaned).groupBy("customerkey").agg(F.count(F.lit(1)).alias("rows"))
    # One row per customer and month meets the customers, so a customer with very many lines isn't a hot key.
    months = cleaned.sales.groupBy("customerkey", F.year("invoice_date").alias("Ano"), F.month("invoice_date").alias("Mes")).agg(
        F.count(F.lit(1)).alias("lines"))
    return months.join(rows, "customerkey").groupBy("Ano", "Mes").agg(
        F.sum(F.col("lines") * F.col("rows")).alias("exact_lines"), approx_distinct("customerkey").alias("approx_customers"))


def approx_amount_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and approximate median, p90 and p99 of line revenue per region."""
    stage = sales_stage(spark, folder)
    q = approx_quantiles("sales_amount", [0.5, 0.9, 0.99])
    return stage.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select("region_name", "lines", F.col("_q")[0].alias("p50"),
             F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_invoice_count_by_fact_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with their exact amount and an estimated distinct invoice count.

    The sketch replaces the two-shuffle exact distinct count of the fact:
    customer-days carry one Theta sketch each, merged map-side.
    """
    cleaned = latest_cleaned(spark, folder)
    days = cleaned.sales.groupBy("customerkey", "invoice_date").agg(
        F.theta_sketch_agg("invoice_number", THETA_LG_K).alias("_invoices"),
        F.sum("sales_amount").alias("amount"),
    )
    place = star.places(enrich_customers(cleaned))
    mult = F.col("multiplicity").cast("decimal(10,0)")
    return days.join(place, "customerkey").select(
        customer_key("customerkey").alias("key_cliente"),
        time_key("invoice_date").alias("key_tempo"),
        location_key(*star.LOCATION_PARTS).alias("key_localidade"),
        to_cents(F.col("amount") * mult).alias("amount"),
        F.theta_sketch_estimate("_invoices").alias("approx_invoices"),
    )


def heavy_hitter_customers(spark: SparkSession, folder: str,
                           min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the stage's rows.

    A customer's stage rows are its sales lines times its enriched customer
    rows, so lines are counted per key (partial aggregation) and multiplied,
    without building the line-level stage. Counts are exact.
    """
    cleaned = latest_cleaned(spark, folder)
    lines = cleaned.sales.groupBy("customerkey").agg(F.count(F.lit(1)).alias("_lines"))
    rows = enrich_customers(cleaned).groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_key = lines.join(rows, "customerkey").select(
        "customerkey", (F.col("_lines") * F.col("_rows")).alias("approx_lines"))
    total = per_key.agg(F.sum("approx_lines")).scalar()
    return (per_key.filter(F.col("approx_lines") >= F.lit(min_share) * total)
            .select("customerkey", "approx_lines",
                    (F.col("approx_lines") / total).cast("double").alias("approx_share")))


HEAVY_HITTER_CUSTOMERS_SQL = STAGE_CTES + """,
c AS (SELECT customerkey, count(*) AS n FROM stage GROUP BY customerkey)
SELECT customerkey, n AS approx_lines, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c)
  AS approx_share
FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)"""


def customer_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys grouped by shared phone or address, transitively.

    cluster_id is the smallest key of the cluster; cluster_size counts its
    distinct keys. Keys with no shared token form clusters of one.
    """
    _, ex = read_latest(spark, folder)
    rows = ex.customers.select(
        parse_int("customerkey").alias("key"),
        trim_whitespace("phone").alias("phone"),
        parse_int("address_number").alias("address"),
    ).filter(F.col("key").isNotNull())
    phones = rows.filter(F.col("phone").isNotNull() & (F.col("phone") != "")).select(
        "key", F.concat(F.lit("p:"), "phone").alias("token"))
    addresses = rows.filter(F.col("address").isNotNull()).select(
        "key", F.concat(F.lit("a:"), F.col("address").cast("string")).alias("token"))
    # Each key is linked with the smallest key that shares its token.
    tokens = phones.unionByName(addresses).distinct()
    links = tokens.join(tokens.groupBy("token").agg(F.min("key").alias("first")), "token")
    return entity_clusters(rows.select("key").distinct(), links)


def entity_clusters(keys: DataFrame, links: DataFrame) -> DataFrame:
    """(customerkey, cluster_id, cluster_size) of distinct ``keys`` under links (key, first)."""
    components = connected_components(links, "key", "first").withColumnRenamed("node", "key")
    clusters = keys.join(components, "key", "left").select(
        "key", F.coalesce("component", "key").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select(F.col("key").alias("customerkey"), "cluster_id", "cluster_size")


CUSTOMER_ENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {LATEST_SQL},
k AS (SELECT {int_sql('customerkey')} AS key, {trim_sql('phone')} AS phone,
        {int_sql('address_number')} AS addr
      FROM customer_master WHERE dt_foto = (SELECT d FROM latest)),
nodes AS (SELECT DISTINCT key FROM k WHERE key IS NOT NULL),
links AS (SELECT DISTINCT key, 'p:' || phone AS tok FROM k
          WHERE key IS NOT NULL AND phone IS NOT NULL AND phone <> ''
          UNION SELECT DISTINCT key, 'a:' || CAST(addr AS VARCHAR) FROM k
          WHERE key IS NOT NULL AND addr IS NOT NULL),
adj AS (SELECT DISTINCT a.key AS x, b.key AS y FROM links a JOIN links b USING (tok)),
reach(x, y) AS (SELECT key, key FROM nodes
                UNION SELECT r.x, adj.y FROM reach r JOIN adj ON r.y = adj.x)
SELECT x AS customerkey, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size
FROM reach GROUP BY x"""

"""The joined sales stage and its customer-side half.

Joins run customer-side first: customers meet their region and division
(small lookups, broadcast after a size check) and their optional address
(customer-sized, a shuffle join), giving the *enriched customers*. Sales then
meet enriched customers once, on ``customerkey``. Repeated customer, lookup or
address rows multiply sales lines, as the star's rules require.

The sales join is the only line-grain join; it salts customer keys that
carry more than a partition's share of the lines. The customer-address join
is customer-grain and many-to-one; a hot address there is split by adaptive
query execution's skew-join handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import customer_key, location_key, time_key
from starmart.functions.parsing import fill_text
from starmart.operators.clean import (
    clean_addresses,
    clean_customers,
    clean_divisions,
    clean_regions,
    clean_sales,
)
from starmart.operators.joins import checked_broadcasts, join_salted, skew_aware_join
from starmart.sources.tables import Extracts

STAGE_COLUMNS = (
    "customerkey", "customer", "business_family", "division", "division_name",
    "line_of_business", "region_code", "region_name", "search_type", "datekey",
    "actual_delivery_date", "discount_amount", "invoice_date", "invoice_number",
    "item_class", "item_number", "item", "line_number", "list_price",
    "order_number", "promised_delivery_date", "sales_amount",
    "sales_amount_based_on_list_price", "sales_cost_amount",
    "sales_margin_amount", "sales_price", "sales_quantity", "sales_rep", "u_m",
    "address_number", "city", "country", "state", "dt_foto",
    "Ano", "Mes", "Dia", "Trimestre", "key_cliente", "key_tempo", "key_localidade",
)

# Text columns of the enriched customers, filled with the sentinel in the stage.
CUSTOMER_TEXT = (
    "customer", "business_family", "division_name", "line_of_business",
    "region_name", "search_type", "city", "country", "state", "dt_foto",
)
SALES_TEXT = ("item_class", "item", "u_m")

ENRICHED_COLUMNS = (
    "customerkey", "customer", "business_family", "division", "division_name",
    "line_of_business", "region_code", "region_name", "search_type",
    "address_number", "city", "country", "state", "dt_foto",
)


@dataclass(frozen=True)
class Cleaned:
    """The five cleaned tables of one delivery.

    With ``salts``, sales are stored with a salt that spreads the customers in it.
    """

    sales: DataFrame
    customers: DataFrame
    addresses: DataFrame
    regions: DataFrame
    divisions: DataFrame
    salts: dict | None = None


def clean_all(extracts: Extracts) -> Cleaned:
    return Cleaned(
        sales=clean_sales(extracts.sales),
        customers=clean_customers(extracts.customers),
        addresses=clean_addresses(extracts.addresses),
        regions=clean_regions(extracts.regions),
        divisions=clean_divisions(extracts.divisions),
    )


def enrich_customers(cleaned: Cleaned) -> DataFrame:
    """Customer rows with region name, division name and address attributes.

    Customers with an unknown region or division drop out; a customer without
    an address keeps NULL address columns. ``address_number`` and ``dt_foto``
    come from the address row. Text is not yet filled.
    """
    regions, divisions = checked_broadcasts(
        cleaned.regions.select("region_code", "region_name"),
        cleaned.divisions.select("division", "division_name"))
    customers = (
        cleaned.customers.drop("dt_foto")
        .withColumnRenamed("address_number", "_address_ref")
        .join(regions, "region_code", "inner")
        .join(divisions, "division", "inner")
    )
    addresses = (cleaned.addresses.withColumnRenamed("address_number", "_address_ref")
                 .withColumn("_has_address", F.lit(True)))
    joined = customers.join(addresses, "_address_ref", "left")
    return joined.select(
        "customerkey", "customer", "business_family", "division", "division_name",
        "line_of_business", "region_code", "region_name", "search_type",
        F.when(F.col("_has_address"), F.col("_address_ref")).alias("address_number"),
        "city", "country", "state", "dt_foto",
    )


def build_stage(cleaned: Cleaned, enriched: DataFrame | None = None) -> DataFrame:
    """One row per sales line and matching enriched customer row.

    Adds the calendar parts of ``invoice_date``, fills every '' or NULL text
    with the sentinel, and adds the three surrogate keys.
    """
    enriched = enriched if enriched is not None else enrich_customers(cleaned)
    sales = cleaned.sales.drop("dt_foto")
    if cleaned.salts is None:
        joined = skew_aware_join(sales, enriched, "customerkey", salt_columns=["invoice_number", "order_number", "line_number"])
    else:
        joined = join_salted(sales, enriched, "customerkey", cleaned.salts)
    d = F.col("invoice_date")
    filled = {c: fill_text(c) for c in CUSTOMER_TEXT + SALES_TEXT}
    staged = joined.withColumns(filled).withColumns({
        "Ano": F.year(d),
        "Mes": F.month(d),
        "Dia": F.dayofmonth(d),
        "Trimestre": F.quarter(d),
        "key_cliente": customer_key("customerkey"),
        "key_tempo": time_key(d),
        "key_localidade": location_key("division", "region_code", "address_number"),
    })
    return staged.select(*STAGE_COLUMNS)


# Stage columns that come from the customer side (text filled as in the stage).
CUSTOMER_SIDE = ("customer", "business_family", "division", "division_name",
                 "line_of_business", "region_code", "region_name", "search_type",
                 "address_number", "city", "country", "state", "dt_foto")


def dated_sales(sales: DataFrame) -> DataFrame:
    """Cleaned sales with the stage's calendar parts and filled sales text."""
    d = F.col("invoice_date")
    return sales.drop("dt_foto").withColumns({
        **{c: fill_text(c) for c in SALES_TEXT},
        "Ano": F.year(d), "Mes": F.month(d), "Dia": F.dayofmonth(d), "Trimestre": F.quarter(d),
    })


def stage_aggregate(cleaned: Cleaned, by: list[str], *, sums: dict | None = None,
                    counts: dict | None = None, mins: dict | None = None,
                    maxs: dict | None = None, distinct: dict | None = None,
                    where=None, lines: str | None = None,
                    bitmaps_of: str | None = None,
                    enriched: DataFrame | None = None) -> DataFrame:
    """Aggregate over the stage's rows without building the stage line by line.

    A stage row is a sales line times each enriched row of its customer, so:

    * sales lines are first grouped per customer and the sales-side keys of
      ``by`` (plus any column counted distinct), with partial sums, counts,
      minima and maxima;
    * enriched customers are grouped per customer and the customer-side keys
      of ``by``, keeping how many rows share them (the multiplicity);
    * the two reduced sides are joined on the customer key and grouped by ``by``: sums and counts are weighted by the
      multiplicity, while distinct counts, minima and maxima are not affected.

    ``sums`` and ``mins``/``maxs`` map output names to sales-side column
    expressions, ``counts`` to sales-side conditions, ``distinct`` to a
    sales-side column name or ``customerkey``; ``where`` filters sales lines;
    ``lines`` names an output counting stage rows. The result equals grouping
    the line-level stage, with far less data shuffled.

    ``bitmaps_of`` names a whole-number sales column whose distinct values are kept for
    counting at coarser levels: each group then has one row per ``bucket`` of values,
    with those it holds as the bitmap ``values``.
    """
    sums, counts = sums or {}, counts or {}
    mins, maxs, distinct = mins or {}, maxs or {}, distinct or {}
    enriched = enriched if enriched is not None else enrich_customers(cleaned)
    sales = dated_sales(cleaned.sales)
    if where is not None:
        sales = sales.filter(where)
    sales_by = [c for c in by if c not in CUSTOMER_SIDE]
    customer_by = [c for c in by if c in CUSTOMER_SIDE]
    kept = {*distinct.values(), *([bitmaps_of] if bitmaps_of else [])}
    distinct_cols = sorted(kept - {"customerkey", *sales_by})
    pre_keys = ["customerkey", *[c for c in sales_by if c != "customerkey"], *distinct_cols]
    pre = sales.groupBy(*pre_keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(e).alias(f"_sum_{n}") for n, e in sums.items()],
        *[F.count_if(e).alias(f"_cnt_{n}") for n, e in counts.items()],
        *[F.min(e).alias(f"_min_{n}") for n, e in mins.items()],
        *[F.max(e).alias(f"_max_{n}") for n, e in maxs.items()],
    )
    side = enriched.select("customerkey", *[
        fill_text(c).alias(c) if c in CUSTOMER_TEXT else F.col(c) for c in customer_by])
    mult = side.groupBy("customerkey", *customer_by).agg(F.count(F.lit(1)).alias("_mult"))
    # Both sides are reduced; what a hot customer still has, adaptive execution splits.
    joined = pre.join(mult, "customerkey")
    m = F.col("_mult")
    aggs = []
    if lines:
        aggs.append(F.sum(F.col("_lines") * m).alias(lines))
    aggs += [F.sum(F.col(f"_sum_{n}") * m.cast("decimal(10,0)")
                   if dict(pre.dtypes)[f"_sum_{n}"].startswith("decimal")
                   else F.col(f"_sum_{n}") * m).alias(n) for n in sums]
    aggs += [F.sum(F.col(f"_cnt_{n}") * m).alias(n) for n in counts]
    aggs += [F.min(f"_min_{n}").alias(n) for n in mins]
    aggs += [F.max(f"_max_{n}").alias(n) for n in maxs]
    aggs += [F.count_distinct(c).alias(n) for n, c in distinct.items()]
    if not bitmaps_of:
        return joined.groupBy(*by).agg(*aggs)
    return joined.groupBy(*by, F.bitmap_bucket_number(bitmaps_of).alias("bucket")).agg(
        *aggs, F.bitmap_construct_agg(F.bitmap_bit_position(bitmaps_of)).alias("values"))

"""Typed, cleaned forms of the five extracts.

Each function maps a raw all-text DataFrame to its cleaned form with one
projection of built-in expressions. Nothing is collected and nothing is
trimmed or deduplicated beyond what the rules say, so the cleaned tables keep
the same grain as the extracts (customers excepted: exact repeats collapse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import (
    blank_to_sentinel,
    fill_text,
    parse_date,
    parse_int,
    parse_money,
)
from starmart.sources.tables import COLUMNS, SALES

SALES_INT_COLUMNS = (
    "customerkey", "invoice_number", "item_number", "line_number",
    "order_number", "sales_quantity", "sales_rep",
)
SALES_MONEY_COLUMNS = (
    "discount_amount", "list_price", "sales_amount",
    "sales_amount_based_on_list_price", "sales_cost_amount",
    "sales_margin_amount", "sales_price",
)
SALES_DATE_COLUMNS = (
    "actual_delivery_date", "datekey", "invoice_date", "promised_delivery_date",
)
SALES_TEXT_COLUMNS = ("item_class", "item", "u_m", "dt_foto")

CUSTOMER_DROPPED = ("business_unit", "customer_type", "phone", "regional_sales_mgr")
CUSTOMER_INT_COLUMNS = ("address_number", "customerkey", "division", "region_code")
CUSTOMER_COLUMNS = (
    "address_number", "business_family", "customerkey", "division",
    "line_of_business", "region_code", "search_type", "dt_foto", "customer",
)

ADDRESS_DROPPED = (
    "customer_address_1", "customer_address_2", "customer_address_3",
    "customer_address_4", "zip_code",
)
ADDRESS_COLUMNS = ("address_number", "city", "country", "state", "dt_foto")


def sales_value(column: str):
    """The typed expression of one raw sales column, before fills."""
    if column in SALES_INT_COLUMNS:
        return parse_int(column)
    if column in SALES_MONEY_COLUMNS:
        return parse_money(column)
    if column in SALES_DATE_COLUMNS:
        return parse_date(column)
    return F.col(column)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: ints and money filled with 0, text with the sentinel.

    Dates that do not read stay NULL. Every row is kept, repeats included.
    """
    exprs = []
    for c in COLUMNS[SALES] + ("dt_foto",):
        if c in SALES_INT_COLUMNS or c in SALES_MONEY_COLUMNS:
            expr = F.coalesce(sales_value(c), F.lit(0).cast(
                "int" if c in SALES_INT_COLUMNS else "decimal(24,6)"))
        elif c in SALES_DATE_COLUMNS:
            expr = sales_value(c)
        else:
            expr = fill_text(c)
        exprs.append(expr.alias(c))
    return raw.select(*exprs)


def customer_rows(raw: DataFrame) -> DataFrame:
    """Customer rows typed and normalised, before duplicates collapse."""
    return raw.select(
        parse_int("address_number").alias("address_number"),
        F.col("business_family"),
        parse_int("customerkey").alias("customerkey"),
        parse_int("division").alias("division"),
        blank_to_sentinel("line_of_business").alias("line_of_business"),
        parse_int("region_code").alias("region_code"),
        F.col("search_type"),
        F.col("dt_foto"),
        F.upper("customer").alias("customer"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Typed customers with exact repeats removed; no survivor is chosen.

    A customer whose rows still differ keeps one row per variant.
    """
    return customer_rows(raw).distinct()


def clean_addresses(raw: DataFrame) -> DataFrame:
    """Typed addresses; blank city and empty or NULL text become the sentinel.

    Repeated rows and repeated address numbers stay.
    """
    return raw.select(
        parse_int("address_number").alias("address_number"),
        fill_text(blank_to_sentinel("city")).alias("city"),
        fill_text("country").alias("country"),
        fill_text("state").alias("state"),
        fill_text("dt_foto").alias("dt_foto"),
    )


def clean_regions(raw: DataFrame) -> DataFrame:
    """Region lookup with a typed code; code 0 is a real region."""
    return raw.select(
        parse_int("region_code").alias("region_code"), "region_name", "dt_foto"
    )


def clean_divisions(raw: DataFrame) -> DataFrame:
    """Division lookup with a typed code."""
    return raw.select(parse_int("division").alias("division"), "division_name", "dt_foto")

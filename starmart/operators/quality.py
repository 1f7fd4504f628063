"""Data-quality checks: repeated keys, missing values, value types, quarantine.

All checks are single aggregations (or a filter) over the tables, computed on
the executors; only their small results leave Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.parsing import (
    is_blank,
    parse_date,
    parse_int,
    parse_money,
    trim_whitespace,
)
from starmart.operators.clean import SALES_DATE_COLUMNS, SALES_INT_COLUMNS, SALES_MONEY_COLUMNS
from starmart.operators.joins import checked_broadcast


def repeated_keys(raw: DataFrame, keys: dict[str, Column], extra: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Keys held by two or more rows, with their row and distinct-variant counts.

    ``keys`` maps output names to key expressions; rows whose key has a NULL
    part are left out. Variants compare every raw column exactly.
    """
    extra = extra or {}
    names = [f"_key_{n}" for n in keys]
    keyed = raw.withColumns({f"_key_{n}": e for n, e in keys.items()}).dropna(subset=names)
    # Counting reads the keys alone; whole rows are compared for repeated keys only.
    repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*raw.columns)).alias("variants")]
    return (keyed.join(repeated, names, "left_semi").groupBy(*[F.col(f"_key_{n}").alias(n) for n in keys])
            .agg(*aggs, *[e.alias(n) for n, e in extra.items()]))


def duplicate_customer_keys(customers_raw: DataFrame) -> DataFrame:
    return repeated_keys(customers_raw, {"customerkey": parse_int("customerkey")})


def duplicate_address_keys(addresses_raw: DataFrame) -> DataFrame:
    return repeated_keys(
        addresses_raw, {"address_number": parse_int("address_number")},
        {"cities": F.count_distinct("city")},
    )


def repeated_invoice_lines(sales_raw: DataFrame) -> DataFrame:
    return repeated_keys(
        sales_raw,
        {"invoice_number": parse_int("invoice_number"), "line_number": parse_int("line_number")},
    )


def _unpivot_counts(table: str, agg_row: DataFrame, columns: list[str], measures: list[str],
                    shared: list[str] = ()) -> DataFrame:
    """Turn one aggregate row of ``{col}__{measure}`` fields into one row per column."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            *[F.col(s).alias(s) for s in shared],
            *[F.col(f"{c}__{m}").alias(m) for m in measures],
        )
        for c in columns
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def profile_missing(table: str, raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and non-empty white-space-only values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in raw.columns:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.count_if(x == "").alias(f"{c}__empties"),
            F.count_if(is_blank(x)).alias(f"{c}__blanks"),
        ]
    return _unpivot_counts(table, raw.agg(*aggs), raw.columns,
                           ["nulls", "empties", "blanks"], shared=["rows"])


def profile_types(table: str, raw: DataFrame) -> DataFrame:
    """Per text column: filled values and how many read as int, money or date."""
    columns = [c for c in raw.columns if c != "dt_foto"]
    x = F.col("value")
    values = raw.unpivot([], columns, "column_name", "value").filter((x != "") & ~is_blank(x))
    # A column without values still has its row of zeros.
    every = raw.sparkSession.createDataFrame([(c, None) for c in columns], "column_name string, value string")
    # Casting text that holds such a letter or a slash always fails, which is slow.
    money = F.when(~x.rlike("[A-DF-Za-df-z/]"), parse_money(x))
    read = values.unionByName(every).select(
        "column_name", "value", parse_int(x).alias("int"), money.alias("money"), parse_date(x).alias("date"))
    return read.groupBy(F.lit(table).alias("table_name"), "column_name").agg(
        F.count("value").alias("filled"), F.count("int").alias("as_int"),
        F.count("money").alias("as_money"), F.count("date").alias("as_date"))


def unreadable_sales_values(sales_raw: DataFrame) -> DataFrame:
    """Quarantine: one row per present sales value that its column's rule cannot read.

    Only failing values are emitted (NULL entries are compacted away before
    the explode), so the output is proportional to the bad values.
    """
    entries = []
    for c in SALES_INT_COLUMNS + SALES_MONEY_COLUMNS + SALES_DATE_COLUMNS:
        rule = parse_int if c in SALES_INT_COLUMNS else (
            parse_money if c in SALES_MONEY_COLUMNS else parse_date)
        # Most values read, so the slower search for white space comes last and sees only the others.
        bad = rule(c).isNull() & F.col(c).isNotNull() & (trim_whitespace(c) != "")
        entries.append(F.when(bad, F.struct(F.lit(c).alias("column_name"),
                                            F.col(c).alias("raw_value"))))
    exploded = sales_raw.select(
        "invoice_number", "line_number",
        F.explode(F.array_compact(F.array(*entries))).alias("_bad"),
    )
    return exploded.select("invoice_number", "line_number", "_bad.column_name",
                           "_bad.raw_value")


def dropped_sales(sales: DataFrame, customers: DataFrame, regions: DataFrame,
                  divisions: DataFrame) -> DataFrame:
    """Cleaned sales lines that reach no stage row, by their first missing link.

    Sales are reduced per customer key before meeting the customer status, so
    a hot customer is one row in that join.
    """
    reg = checked_broadcast(regions.select("region_code").distinct()
                            .withColumn("_region_ok", F.lit(True)))
    div = checked_broadcast(divisions.select("division").distinct()
                            .withColumn("_division_ok", F.lit(True)))
    status = (
        customers.select("customerkey", "region_code", "division")
        .filter(F.col("customerkey").isNotNull())
        .join(reg, "region_code", "left").join(div, "division", "left")
        .groupBy("customerkey").agg(
            F.max(F.coalesce("_region_ok", F.lit(False))).alias("_has_region"),
            F.max(F.coalesce(F.col("_region_ok") & F.col("_division_ok"), F.lit(False)))
            .alias("_reaches_stage"),
        )
    )
    per_key = sales.groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount")
    )
    joined = per_key.join(status, "customerkey", "left").filter(
        ~F.coalesce(F.col("_reaches_stage"), F.lit(False))
    )
    reason = (F.when(F.col("_has_region").isNull(), "no_customer")
              .when(~F.col("_has_region"), "no_region").otherwise("no_division"))
    return joined.groupBy(reason.alias("reason")).agg(
        F.sum("lines").alias("lines"), to_cents(F.sum("amount")).alias("sales_amount")
    )


def customers_without_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (customerkey, address_number) whose address is blank or unknown."""
    pairs = customers.select("customerkey", "address_number").distinct()
    blank = pairs.filter(F.col("address_number").isNull()).withColumn("reason", F.lit("blank"))
    known = addresses.select("address_number").filter(F.col("address_number").isNotNull())
    unknown = (pairs.filter(F.col("address_number").isNotNull())
               .join(known, "address_number", "left_anti")
               .select("customerkey", "address_number")
               .withColumn("reason", F.lit("unknown")))
    return blank.unionByName(unknown)

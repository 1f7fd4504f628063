"""Audits of the extracts and of the star: profiles, repeated keys, rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.keys import (
    customer_natural,
    location_natural,
    sha256_hex,
    time_key,
    time_natural,
)
from starmart.functions.parsing import parse_int
from starmart.operators import clean, quality, star
from starmart.operators.clean import SALES_DATE_COLUMNS, SALES_INT_COLUMNS, SALES_MONEY_COLUMNS
from starmart.operators.stage import build_stage, clean_all, enrich_customers
from starmart.plans.reference_sql import (
    CLEANED_CTES,
    FACT_CTES,
    LATEST_SQL,
    STAGE_CTES,
    blank_sql,
    clean_sales_select,
    date_sql,
    int_sql,
    money_sql,
    time_natural_sql,
    trim_sql,
)
from starmart.plans.warehouse import reduced_stage
from starmart.sources.tables import (
    COLUMNS,
    DELIVERY,
    FIRST_KEY,
    SOURCES,
    read_extracts,
    read_latest,
)
from starmart.sources.workspace import run_folder


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _latest_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE dt_foto = (SELECT d FROM latest))"


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys held by several rows of the latest delivery, with variants."""
    _, ex = read_latest(spark, folder)
    return quality.duplicate_customer_keys(ex.customers)


def duplicate_address_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Address numbers held by several rows of the latest delivery."""
    _, ex = read_latest(spark, folder)
    return quality.duplicate_address_keys(ex.addresses)


def repeated_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines delivered more than once in the latest delivery."""
    _, ex = read_latest(spark, folder)
    return quality.repeated_invoice_lines(ex.sales)


def _all_cols(table: str) -> str:
    return ", ".join(COLUMNS[table] + (DELIVERY,))


DUPLICATE_CUSTOMER_KEYS_SQL = f"""WITH {LATEST_SQL}
SELECT k AS customerkey, count(*) AS rows, count(DISTINCT r) AS variants FROM (
  SELECT {int_sql('customerkey')} AS k, row({_all_cols('customer_master')}) AS r
  FROM {_latest_sql('customer_master')})
WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""

DUPLICATE_ADDRESS_KEYS_SQL = f"""WITH {LATEST_SQL}
SELECT k AS address_number, count(*) AS rows, count(DISTINCT r) AS variants,
  count(DISTINCT city) AS cities FROM (
  SELECT {int_sql('address_number')} AS k, row({_all_cols('customer_addresses')}) AS r, city
  FROM {_latest_sql('customer_addresses')})
WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""

REPEATED_INVOICE_LINES_SQL = f"""WITH {LATEST_SQL}
SELECT i AS invoice_number, l AS line_number, count(*) AS rows, count(DISTINCT r) AS variants
FROM (SELECT {int_sql('invoice_number')} AS i, {int_sql('line_number')} AS l,
  row({_all_cols('invoice_lines')}) AS r FROM {_latest_sql('invoice_lines')})
WHERE i IS NOT NULL AND l IS NOT NULL GROUP BY i, l HAVING count(*) >= 2"""


def profile_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty and white-space-only counts per column of each latest delivery."""
    _, ex = read_latest(spark, folder)
    return _union([quality.profile_missing(n, df) for n, df in ex.by_name().items()])


def profile_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column, how many filled values read as int, money or date."""
    _, ex = read_latest(spark, folder)
    return _union([quality.profile_types(n, df) for n, df in ex.by_name().items()])


def _profile_missing_sql() -> str:
    parts = []
    for t in SOURCES:
        for c in COLUMNS[t] + (DELIVERY,):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {c} = '') AS empties, "
                f"count(*) FILTER (WHERE {blank_sql(c)}) AS blanks "
                f"FROM {_latest_sql(t)}")
    return f"WITH {LATEST_SQL}\n" + "\nUNION ALL ".join(parts)


def _profile_types_sql() -> str:
    parts = []
    for t in SOURCES:
        for c in COLUMNS[t]:
            filled = f"({c} IS NOT NULL AND {c} <> '' AND NOT {blank_sql(c)})"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {filled}) AS filled, "
                f"count(*) FILTER (WHERE {filled} AND {int_sql(c)} IS NOT NULL) AS as_int, "
                f"count(*) FILTER (WHERE {filled} AND {money_sql(c)} IS NOT NULL) AS as_money, "
                f"count(*) FILTER (WHERE {filled} AND {date_sql(c)} IS NOT NULL) AS as_date "
                f"FROM {_latest_sql(t)}")
    return f"WITH {LATEST_SQL}\n" + "\nUNION ALL ".join(parts)


PROFILE_MISSING_VALUES_SQL = _profile_missing_sql()
PROFILE_COLUMN_TYPES_SQL = _profile_types_sql()


def unparseable_sales_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine of present sales values that cannot be read as their type.

    Writes two tables to the folder ``out``, by default a fresh one of this run: the
    cleaned ``sales``, where these values are zero or NULL, and the ``quarantine``
    that keeps them. Returns the quarantine.
    """
    _, ex = read_latest(spark, folder)
    out = out or run_folder(spark, "quarantine")
    clean.clean_sales(ex.sales).write.mode("overwrite").parquet(f"{out}/sales")
    quality.unreadable_sales_values(ex.sales).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _unparseable_sql() -> str:
    parts = []
    for c in SALES_INT_COLUMNS + SALES_MONEY_COLUMNS + SALES_DATE_COLUMNS:
        rule = int_sql if c in SALES_INT_COLUMNS else (
            money_sql if c in SALES_MONEY_COLUMNS else date_sql)
        parts.append(
            f"SELECT invoice_number, line_number, '{c}' AS column_name, {c} AS raw_value "
            f"FROM s WHERE {c} IS NOT NULL AND {trim_sql(c)} <> '' AND {rule(c)} IS NULL")
    return (f"WITH {LATEST_SQL}, s AS {_latest_sql('invoice_lines')}\n"
            + "\nUNION ALL ".join(parts))


UNPARSEABLE_SALES_VALUES_SQL = _unparseable_sql()


def dropped_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales lines that reach no stage row, by first missing link."""
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    return quality.dropped_sales(c.sales, c.customers, c.regions, c.divisions)


DROPPED_SALES_LINES_SQL = CLEANED_CTES + """,
status AS (
  SELECT c.customerkey,
    bool_or(r.region_code IS NOT NULL) AS has_region,
    bool_or(r.region_code IS NOT NULL AND d.division IS NOT NULL) AS reaches
  FROM customers c
  LEFT JOIN (SELECT DISTINCT region_code FROM regions) r ON c.region_code = r.region_code
  LEFT JOIN (SELECT DISTINCT division FROM divisions) d ON c.division = d.division
  WHERE c.customerkey IS NOT NULL GROUP BY c.customerkey)
SELECT CASE WHEN st.customerkey IS NULL THEN 'no_customer'
            WHEN NOT st.has_region THEN 'no_region' ELSE 'no_division' END AS reason,
  count(*) AS lines, CAST(round(sum(s.sales_amount), 2) AS DECIMAL(38,2)) AS sales_amount
FROM sales s LEFT JOIN status st ON s.customerkey = st.customerkey
WHERE st.reaches IS NULL OR NOT st.reaches
GROUP BY 1"""


def customers_without_address(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers whose address number is blank or matches no address."""
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    return quality.customers_without_address(c.customers, c.addresses)


CUSTOMERS_WITHOUT_ADDRESS_SQL = CLEANED_CTES + """
SELECT DISTINCT customerkey, address_number, 'blank' AS reason
FROM customers WHERE address_number IS NULL
UNION ALL
SELECT DISTINCT customerkey, address_number, 'unknown' AS reason
FROM customers c WHERE address_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM addresses a WHERE a.address_number = c.address_number)"""


def star_rule_violations(dim_c: DataFrame, dim_t: DataFrame, dim_l: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Eight counts, one per rule of the star; 0 when the rule holds."""
    def repeated(dim, key, rule):
        return (dim.groupBy(key).count().filter(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(rule).alias("rule"), "violations"))

    def orphans(dim, key, rule):
        return (fact.select(key).join(dim.select(key).distinct(), key, "left_anti")
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(rule).alias("rule"), "violations"))

    def count_values(frames, predicate, rule):
        parts = []
        for df, cols in frames:
            parts.append(df.agg(sum(F.count_if(predicate(F.col(c))) for c in cols)
                                .alias("v")))
        total = _union(parts).agg(F.sum("v").cast("long").alias("violations"))
        return total.select(F.lit(rule).alias("rule"), "violations")

    text = [(dim_c, ["key_cliente", "business_family", "customer", "line_of_business",
                     "search_type"]),
            (dim_t, ["key_tempo"]),
            (dim_l, ["key_localidade", "division_name", "region_name", "country", "state",
                     "city"])]
    numbers = [(dim_t, ["invoice_date", "Ano", "Mes", "Dia", "Trimestre"]),
               (fact, ["qty_vendas", "quantity", "amount", "cost", "total_amount"])]
    return _union([
        repeated(dim_c, "key_cliente", "repeated_customer_key"),
        repeated(dim_t, "key_tempo", "repeated_time_key"),
        repeated(dim_l, "key_localidade", "repeated_location_key"),
        orphans(dim_c, "key_cliente", "orphan_customer_key"),
        orphans(dim_t, "key_tempo", "orphan_time_key"),
        orphans(dim_l, "key_localidade", "orphan_location_key"),
        count_values(text, lambda c: c == "", "empty_text"),
        count_values(numbers, lambda c: c.isNull(), "null_number"),
    ])


def check_star_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the star's rules over the built dimensions and fact.

    The eight checks read the dimensions and the fact several times, so the
    reduced stage they come from is written once to the shared folder.
    """
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    enriched, days = reduced_stage(c, work=run_folder(spark, "star_rules"))
    buyers = star.buying_customers(days)
    return star_rule_violations(
        star.dim_customer(enriched, buyers),
        star.dim_time(days, enriched),
        star.dim_location(enriched, buyers),
        star.fact_from_reduced(days, star.places(enriched)),
    )


CHECK_STAR_RULES_SQL = FACT_CTES + """,
dc AS (SELECT DISTINCT key_cliente, business_family, customer, line_of_business, search_type
       FROM stage),
dt AS (SELECT DISTINCT key_tempo, invoice_date, Ano, Mes, Dia, Trimestre FROM stage),
dl AS (SELECT DISTINCT key_localidade, division_name, region_name, country, state, city
       FROM stage)
SELECT 'repeated_customer_key' AS rule, (SELECT count(*) FROM (
  SELECT key_cliente FROM dc GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_time_key', (SELECT count(*) FROM (
  SELECT key_tempo FROM dt GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'repeated_location_key', (SELECT count(*) FROM (
  SELECT key_localidade FROM dl GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'orphan_customer_key', (SELECT count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.key_cliente = f.key_cliente))
UNION ALL SELECT 'orphan_time_key', (SELECT count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dt WHERE dt.key_tempo = f.key_tempo))
UNION ALL SELECT 'orphan_location_key', (SELECT count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dl WHERE dl.key_localidade = f.key_localidade))
UNION ALL SELECT 'empty_text', CAST(
  (SELECT count(*) FILTER (WHERE key_cliente = '') + count(*) FILTER (WHERE business_family = '')
     + count(*) FILTER (WHERE customer = '') + count(*) FILTER (WHERE line_of_business = '')
     + count(*) FILTER (WHERE search_type = '') FROM dc)
  + (SELECT count(*) FILTER (WHERE key_tempo = '') FROM dt)
  + (SELECT count(*) FILTER (WHERE key_localidade = '') + count(*) FILTER (WHERE division_name = '')
     + count(*) FILTER (WHERE region_name = '') + count(*) FILTER (WHERE country = '')
     + count(*) FILTER (WHERE state = '') + count(*) FILTER (WHERE city = '') FROM dl)
  AS BIGINT)
UNION ALL SELECT 'null_number', CAST(
  (SELECT count(*) FILTER (WHERE invoice_date IS NULL) + count(*) FILTER (WHERE Ano IS NULL)
     + count(*) FILTER (WHERE Mes IS NULL) + count(*) FILTER (WHERE Dia IS NULL)
     + count(*) FILTER (WHERE Trimestre IS NULL) FROM dt)
  + (SELECT count(*) FILTER (WHERE qty_vendas IS NULL) + count(*) FILTER (WHERE quantity IS NULL)
     + count(*) FILTER (WHERE amount IS NULL) + count(*) FILTER (WHERE cost IS NULL)
     + count(*) FILTER (WHERE total_amount IS NULL) FROM fact)
  AS BIGINT)"""


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fact totals against line-level stage totals, per measure.

    The fact comes from the customer-day path and the stage totals from the
    line-level join, so this also cross-checks the two computations.
    """
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    enriched = enrich_customers(c)
    stage = build_stage(c, enriched)
    fact = star.fact_sales(c.sales, enriched)
    measures = [("quantity", "sales_quantity", "quantity"),
                ("amount", "sales_amount", "amount"),
                ("cost", "sales_cost_amount", "cost"),
                ("total_amount", "sales_margin_amount", "total_amount")]
    stage_totals = stage.agg(*[to_cents(F.sum(s)).alias(m) for m, s, _ in measures])
    fact_totals = fact.agg(*[to_cents(F.sum(f)).alias(m) for m, _, f in measures])
    names = [m for m, _, _ in measures]
    s = stage_totals.unpivot([], names, "measure", "stage_total")
    f = fact_totals.unpivot([], names, "measure", "fact_total")
    out = s.join(f, "measure")
    return out.select(
        "measure", F.col("stage_total").cast("decimal(38,2)").alias("stage_total"),
        F.col("fact_total").cast("decimal(38,2)").alias("fact_total"),
        (F.col("fact_total") - F.col("stage_total")).cast("decimal(38,2)").alias("difference"),
    )


FACT_RECONCILIATION_SQL = FACT_CTES + """,
st AS (SELECT sum(sales_quantity) AS q, sum(sales_amount) AS a, sum(sales_cost_amount) AS c,
  sum(sales_margin_amount) AS m FROM stage),
ft AS (SELECT sum(quantity) AS q, sum(amount) AS a, sum(cost) AS c, sum(total_amount) AS m
  FROM fact),
pairs AS (
  SELECT 'quantity' AS measure, CAST(round(st.q, 2) AS DECIMAL(38,2)) AS stage_total,
    CAST(round(ft.q, 2) AS DECIMAL(38,2)) AS fact_total FROM st, ft
  UNION ALL SELECT 'amount', CAST(round(st.a, 2) AS DECIMAL(38,2)),
    CAST(round(ft.a, 2) AS DECIMAL(38,2)) FROM st, ft
  UNION ALL SELECT 'cost', CAST(round(st.c, 2) AS DECIMAL(38,2)),
    CAST(round(ft.c, 2) AS DECIMAL(38,2)) FROM st, ft
  UNION ALL SELECT 'total_amount', CAST(round(st.m, 2) AS DECIMAL(38,2)),
    CAST(round(ft.m, 2) AS DECIMAL(38,2)) FROM st, ft)
SELECT measure, stage_total, fact_total,
  CAST(fact_total - stage_total AS DECIMAL(38,2)) AS difference FROM pairs"""


def delivery_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and distinct first keys per source and delivery."""
    ex = read_extracts(spark, folder)
    frames = []
    for name, df in ex.by_name().items():
        # Rows are told apart by their SHA-256, so that 32 bytes of each are shuffled. JSON keeps NULL and '' apart.
        digest = F.unhex(sha256_hex(F.to_json(F.struct(*df.columns)))).alias("digest")
        rows = df.groupBy(DELIVERY, digest).agg(F.count(F.lit(1)).alias("n")).groupBy(DELIVERY).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        keys = df.groupBy(DELIVERY).agg(F.count_distinct(parse_int(FIRST_KEY[name])).alias("distinct_keys"))
        frames.append(rows.join(keys, DELIVERY).select(
            F.lit(name).alias("table_name"), DELIVERY, "rows", "distinct_rows", "distinct_keys"))
    return _union(frames)


DELIVERY_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, dt_foto, count(*) AS rows, "
    f"count(DISTINCT row({_all_cols(t)})) AS distinct_rows, "
    f"count(DISTINCT {int_sql(FIRST_KEY[t])}) AS distinct_keys FROM {t} GROUP BY dt_foto"
    for t in SOURCES)


def read_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The latest shared delivery date and each source's row count at it."""
    date, ex = read_latest(spark, folder)
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.lit(date).alias(DELIVERY), "rows")
        for name, df in ex.by_name().items()
    ])


READ_LATEST_DELIVERY_SQL = f"WITH {LATEST_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT d FROM latest) AS dt_foto, count(*) AS rows "
    f"FROM {_latest_sql(t)}" for t in SOURCES)


def surrogate_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every natural text behind the three surrogate keys of the star."""
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    enriched, days = reduced_stage(c, run_folder(spark, "surrogate_keys"))
    buyers = star.buying_customers(days)
    kept = enriched.join(buyers, "customerkey", "left_semi")
    dates = days.join(enriched.select("customerkey").distinct(), "customerkey", "left_semi")
    parts = [
        kept.select(F.lit("cliente").alias("kind"),
                    customer_natural("customerkey").alias("natural")),
        dates.select(F.lit("tempo").alias("kind"),
                     time_natural("invoice_date").alias("natural")),
        kept.select(F.lit("localidade").alias("kind"),
                    location_natural(*star.LOCATION_PARTS).alias("natural")),
    ]
    return _union(parts).distinct().withColumn("surrogate", sha256_hex(F.col("natural")))


SURROGATE_KEY_MAP_SQL = STAGE_CTES + f""",
n AS (
  SELECT 'cliente' AS kind, CAST(customerkey AS VARCHAR) AS "natural" FROM stage
  UNION SELECT 'tempo', {time_natural_sql('invoice_date')} FROM stage
  UNION SELECT 'localidade', concat_ws('|', CAST(division AS VARCHAR),
    CAST(region_code AS VARCHAR), CAST(address_number AS VARCHAR)) FROM stage)
SELECT kind, "natural", sha256("natural") AS surrogate FROM n"""


def calendar_full_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every day between the first and last valid invoice date, keyed like dim_time.

    The day count is bounded by the calendar span, not by the data volume.
    """
    _, ex = read_latest(spark, folder)
    c = clean_all(ex)
    dates = c.sales.select("invoice_date").filter(F.col("invoice_date").isNotNull())
    days = dates.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("invoice_date")
    )
    with_sales = dates.distinct().withColumn("has_sales", F.lit(True))
    out = days.join(with_sales, "invoice_date", "left")
    d = F.col("invoice_date")
    return out.select(
        "invoice_date", F.year(d).alias("Ano"), F.month(d).alias("Mes"),
        F.dayofmonth(d).alias("Dia"), F.quarter(d).alias("Trimestre"),
        time_key(d).alias("key_tempo"),
        F.coalesce(F.col("has_sales"), F.lit(False)).alias("has_sales"),
    )


CALENDAR_FULL_RANGE_SQL = CLEANED_CTES + f""",
b AS (SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM sales),
days AS (SELECT CAST(x AS DATE) AS invoice_date FROM (
         SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS x FROM b WHERE lo IS NOT NULL))
SELECT invoice_date, CAST(year(invoice_date) AS INTEGER) AS Ano,
  CAST(month(invoice_date) AS INTEGER) AS Mes, CAST(day(invoice_date) AS INTEGER) AS Dia,
  CAST(quarter(invoice_date) AS INTEGER) AS Trimestre,
  sha256({time_natural_sql('invoice_date')}) AS key_tempo,
  invoice_date IN (SELECT invoice_date FROM sales WHERE invoice_date IS NOT NULL) AS has_sales
FROM days"""


def late_postings_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue of every delivery by how many months back they are dated.

    The lag is the number of calendar months from the invoice month to the
    delivery month: bands '0', '1', '2-3', '4-12', '13+', 'future' (dated after
    the delivery) and 'undated'. Back-dated postings show up as long lags.
    """
    ex = read_extracts(spark, folder)
    sales = clean.clean_sales(ex.sales)
    delivered = F.to_date(F.col(DELIVERY), "yyyyMMdd")
    d = F.col("invoice_date")
    lag = ((F.year(delivered) * 12 + F.month(delivered)) - (F.year(d) * 12 + F.month(d)))
    band = (F.when(d.isNull(), "undated").when(lag < 0, "future").when(lag == 0, "0")
            .when(lag == 1, "1").when(lag <= 3, "2-3").when(lag <= 12, "4-12")
            .otherwise("13+"))
    return sales.groupBy(DELIVERY, band.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("lines"),
        to_cents(F.sum("sales_amount")).alias("amount"),
    )


LATE_POSTINGS_BY_DELIVERY_SQL = f"""WITH s AS ({clean_sales_select('invoice_lines')}),
l AS (SELECT *, (year(strptime(dt_foto, '%Y%m%d')) * 12 + month(strptime(dt_foto, '%Y%m%d')))
    - (year(invoice_date) * 12 + month(invoice_date)) AS lag FROM s)
SELECT dt_foto, CASE WHEN invoice_date IS NULL THEN 'undated' WHEN lag < 0 THEN 'future'
    WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag <= 3 THEN '2-3'
    WHEN lag <= 12 THEN '4-12' ELSE '13+' END AS lag_months,
  count(*) AS lines, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
FROM l GROUP BY 1, 2"""

"""Questions about customers, products and corrections that need more than one grouping.

Sales lines are reduced to the grain of the question before any join, so joins
meet customers, days or months rather than lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.parsing import parse_date, parse_int, parse_money
from starmart.operators.clean import clean_sales
from starmart.operators.linkage import CHARS_PER_EDIT, MOST_EDITS, comparable, similar_keys
from starmart.operators.merge import delivery_index
from starmart.operators.segments import scaled, segmented
from starmart.operators.stage import stage_aggregate
from starmart.plans.reference_sql import (
    CLEANED_CTES,
    LATEST_SQL,
    SALES_ORDER,
    STAGE_CTES,
    clean_sales_select,
    date_sql,
    int_sql,
    money_sql,
)
from starmart.plans.reports import customer_purchase_summary
from starmart.plans.star_jobs import latest_cleaned
from starmart.sources.tables import CUSTOMERS, DELIVERY, SALES, read_latest, read_table, text_schema
from starmart.sources.workspace import Scratch

CUSTOMER_ARCHIVE, INVOICE_ARCHIVE = "customer_archive", "invoice_archive"
PAIR_INVOICES = 10
SEGMENTS = 5


def with_archive(spark: SparkSession, folder: str, table: str, archive: str) -> DataFrame:
    """The table's deliveries together with the older ones in its archive."""
    older = spark.read.schema(text_schema(table)).parquet(f"{folder}/{archive}.parquet")
    return read_table(spark, folder, table).unionByName(older)


def _share(part: str, whole: Column) -> Column:
    return F.when(whole != 0, F.col(part).cast("double") / whole.cast("double"))


def revenue_hidden_by_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice month, the revenue that missing sales amounts hide when they count as zero.

    It is recovered from the line's cost and margin, else from its list-price amount
    and discount, else from quantity and price.
    """
    _, extracts = read_latest(spark, folder)
    day = parse_date("invoice_date")
    recovered = F.coalesce(parse_money("sales_cost_amount") + parse_money("sales_margin_amount"),
                           parse_money("sales_amount_based_on_list_price") - parse_money("discount_amount"),
                           parse_int("sales_quantity") * parse_money("sales_price"))
    lines = extracts.sales.select(F.year(day).alias("Ano"), F.month(day).alias("Mes"),
                                  parse_money("sales_amount").alias("known"), recovered.alias("recovered"))
    hidden = F.col("known").isNull()
    out = lines.groupBy("Ano", "Mes").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(hidden).alias("hidden_lines"),
        F.count_if(hidden & F.col("recovered").isNull()).alias("unrecovered_lines"),
        to_cents(F.coalesce(F.sum("known"), F.lit(0))).alias("amount"),
        to_cents(F.coalesce(F.sum(F.when(hidden, F.col("recovered"))), F.lit(0))).alias("hidden_amount"))
    return out.withColumn("hidden_share", _share("hidden_amount", F.col("amount") + F.col("hidden_amount")))


REVENUE_HIDDEN_BY_ZERO_FILL_SQL = f"""WITH {LATEST_SQL},
v AS (SELECT {date_sql('invoice_date')} AS day, {money_sql('sales_amount')} AS known,
    coalesce({money_sql('sales_cost_amount')} + {money_sql('sales_margin_amount')},
      {money_sql('sales_amount_based_on_list_price')} - {money_sql('discount_amount')},
      {int_sql('sales_quantity')} * {money_sql('sales_price')}) AS recovered
  FROM invoice_lines WHERE dt_foto = (SELECT d FROM latest)),
m AS (SELECT CAST(year(day) AS INTEGER) AS Ano, CAST(month(day) AS INTEGER) AS Mes, count(*) AS lines,
    count(*) FILTER (known IS NULL) AS hidden_lines,
    count(*) FILTER (known IS NULL AND recovered IS NULL) AS unrecovered_lines,
    CAST(round(coalesce(sum(known), 0), 2) AS DECIMAL(38,2)) AS amount,
    CAST(round(coalesce(sum(recovered) FILTER (known IS NULL), 0), 2) AS DECIMAL(38,2)) AS hidden_amount
  FROM v GROUP BY ALL)
SELECT *, CASE WHEN amount + hidden_amount <> 0
  THEN CAST(hidden_amount AS DOUBLE) / CAST(amount + hidden_amount AS DOUBLE) END AS hidden_share FROM m"""


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items on at least ``PAIR_INVOICES`` invoices, with how much more often than by chance.

    An item on fewer invoices can't be in such a pair, so it goes before pairs are
    formed. Pairs form within an invoice, which has few lines; number 0 stands for a
    missing invoice or item and takes no part.
    """
    _, extracts = read_latest(spark, folder)
    lines = (clean_sales(extracts.sales).filter("sales_quantity > 0 and invoice_number != 0 and item_number != 0")
             .select("invoice_number", "item_number").distinct())
    lines = Scratch(spark, "baskets").save(lines, "lines")
    held = lines.groupBy("item_number").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= PAIR_INVOICES)
    often = lines.join(held, "item_number")
    a, b = (often.select("invoice_number", F.col("item_number").alias(f"item_{x}"), F.col("n").alias(f"invoices_{x}"))
            for x in "ab")
    pairs = (a.join(b, "invoice_number").filter("item_a < item_b")
             .groupBy("item_a", "item_b", "invoices_a", "invoices_b").agg(F.count(F.lit(1)).alias("invoices"))
             .filter(F.col("invoices") >= PAIR_INVOICES))
    total = lines.agg(F.count_distinct("invoice_number")).scalar()
    lift = F.col("invoices").cast("double") * total / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return pairs.select("item_a", "item_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = CLEANED_CTES + f""",
l AS (SELECT DISTINCT invoice_number AS inv, item_number AS item FROM sales
      WHERE sales_quantity > 0 AND invoice_number <> 0 AND item_number <> 0),
n AS (SELECT item, count(*) AS n FROM l GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS invoices
      FROM l a JOIN l b ON a.inv = b.inv AND a.item < b.item GROUP BY ALL HAVING count(*) >= {PAIR_INVOICES})
SELECT item_a, item_b, invoices, na.n AS invoices_a, nb.n AS invoices_b,
  CAST(invoices AS DOUBLE) * (SELECT count(DISTINCT inv) FROM l) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month they first bought in: how many buy again how many months later."""
    months = stage_aggregate(latest_cleaned(spark, folder), ["customerkey", "Ano", "Mes"],
                             where=F.col("invoice_date").isNotNull(), sums={"amount": F.col("sales_amount")})
    bought = months.withColumn("month", F.col("Ano") * 12 + F.col("Mes") - 1)
    first = F.min("month").over(Window.partitionBy("customerkey"))
    cells = bought.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), to_cents(F.sum("amount")).alias("amount"))
    # All customers of a cohort buy in its first month; there is one row per cohort and month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return cells.withColumn("cohort_size", size).select(
        F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_size", "customers",
        (F.col("customers").cast("double") / F.col("cohort_size")).alias("retention"), "amount")


CUSTOMER_COHORT_RETENTION_SQL = STAGE_CTES + """,
b AS (SELECT customerkey, date_trunc('month', invoice_date) AS m, sales_amount FROM stage WHERE invoice_date IS NOT NULL),
f AS (SELECT customerkey, min(m) AS cohort FROM b GROUP BY customerkey),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_since, cohort_size,
  count(DISTINCT customerkey) AS customers, CAST(count(DISTINCT customerkey) AS DOUBLE) / cohort_size AS retention,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
FROM b JOIN f USING (customerkey) JOIN s USING (cohort) GROUP BY cohort, m, cohort_size"""


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in ``SEGMENTS`` groups by recency, frequency and revenue; segment 1 buys for the most.

    Invoices and revenue count by their logarithm, so a few large customers don't
    take up the segments. Customers without a dated purchase are left out.
    """
    values = {"recency": F.col("days_since_last").cast("double"), "frequency": F.ln("invoices"),
              "revenue": F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))}
    customers = customer_purchase_summary(spark, folder).filter("last_date is not null").withColumns(values)
    points = Scratch(spark, "segments").save(scaled(customers, list(values)), "points")
    return segmented(points, list(values), SEGMENTS, F.col("amount")).select(
        "customerkey", "segment", "days_since_last", "invoices", "amount")


def customer_churn_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that a delivery no longer holds, with what they bought in the year before it."""
    rows = with_archive(spark, folder, CUSTOMERS, CUSTOMER_ARCHIVE)
    # One row per delivery, so this side is broadcast and the year's total per delivery stays small.
    order = delivery_index(rows)
    nexts = F.broadcast(order.select(DELIVERY, F.lead(DELIVERY).over(Window.orderBy("_idx")).alias("gone_at")))
    present = rows.select(parse_int("customerkey").alias("customerkey"), DELIVERY).filter("customerkey is not null").distinct()
    lost = (present.join(nexts, DELIVERY).filter("gone_at is not null").select("customerkey", F.col("gone_at").alias(DELIVERY))
            .join(present, ["customerkey", DELIVERY], "left_anti"))
    _, extracts = read_latest(spark, folder)
    bought = (clean_sales(extracts.sales).filter("invoice_date is not null")
              .groupBy("customerkey", "invoice_date", "invoice_number").agg(F.sum("sales_amount").alias("amount")))
    until = F.to_date(DELIVERY, "yyyyMMdd")
    in_year = (F.col("invoice_date") <= until) & (F.col("invoice_date") > F.add_months(until, -12))
    own = (bought.join(lost, "customerkey").filter(in_year).groupBy(DELIVERY, "customerkey")
           .agg(F.count_distinct("invoice_number").alias("invoices"), F.sum("amount").alias("amount")))
    days = bought.groupBy("invoice_date").agg(F.sum("amount").alias("amount"))
    totals = days.join(F.broadcast(order.select(DELIVERY)), in_year).groupBy(DELIVERY).agg(
        to_cents(F.sum("amount")).alias("total"))
    return (lost.join(own, [DELIVERY, "customerkey"], "left").join(F.broadcast(totals), DELIVERY, "left")
            .select(DELIVERY, "customerkey", F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                    to_cents(F.coalesce("amount", F.lit(0))).alias("amount"), "total")
            .select(DELIVERY, "customerkey", "invoices", "amount", _share("amount", F.col("total")).alias("share")))


CUSTOMER_CHURN_REVENUE_SQL = CLEANED_CTES + f""",
c AS (SELECT DISTINCT {int_sql('customerkey')} AS k, dt_foto AS dt FROM
      (SELECT customerkey, dt_foto FROM customer_master UNION ALL SELECT customerkey, dt_foto FROM customer_archive)),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS before, CAST(strptime(dt, '%Y%m%d') AS DATE) AS day
      FROM (SELECT dt_foto AS dt FROM customer_master UNION SELECT dt_foto FROM customer_archive)),
lost AS (SELECT d.dt, d.day, p.k FROM d JOIN c p ON p.dt = d.before
         WHERE p.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c n WHERE n.dt = d.dt AND n.k = p.k)),
total AS (SELECT d.dt, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS total FROM d JOIN sales
          ON invoice_date <= day AND invoice_date > day - INTERVAL 1 YEAR GROUP BY d.dt),
own AS (SELECT dt, k, count(DISTINCT invoice_number) AS invoices,
          CAST(round(coalesce(sum(sales_amount), 0), 2) AS DECIMAL(38,2)) AS amount
        FROM lost LEFT JOIN sales ON customerkey = k AND invoice_date <= day AND invoice_date > day - INTERVAL 1 YEAR
        GROUP BY dt, k)
SELECT dt AS dt_foto, k AS customerkey, invoices, amount,
  CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM own LEFT JOIN total USING (dt)"""


def corrections_by_invoice_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that each sales delivery changes in months already reported.

    Each line is compared with its version in the latest earlier delivery that holds
    it; a line whose invoice date moved changes two months.
    """
    raw = with_archive(spark, folder, SALES, INVOICE_ARCHIVE)
    readable = raw.filter(parse_int("invoice_number").isNotNull() & parse_int("line_number").isNotNull())
    line = ["invoice_number", "line_number"]
    months = (clean_sales(readable).distinct()
              .groupBy(*line, DELIVERY, F.year("invoice_date").alias("Ano"), F.month("invoice_date").alias("Mes"))
              .agg(F.sum("sales_amount").alias("amount")))
    months = Scratch(spark, "corrections").save(months, "months")
    by_line = Window.partitionBy(*line).orderBy(DELIVERY)
    held = months.select(*line, DELIVERY).distinct().withColumns(
        {"earlier": F.lag(DELIVERY).over(by_line), "later": F.lead(DELIVERY).over(by_line)})
    sides = months.join(held, [*line, DELIVERY])
    none = F.lit(0).cast("decimal(34,6)")
    after = sides.filter("earlier is not null").select(*line, DELIVERY, "Ano", "Mes", none.alias("before"), F.col("amount").alias("after"))
    before = sides.filter("later is not null").select(*line, F.col("later").alias(DELIVERY), "Ano", "Mes",
                                                      F.col("amount").alias("before"), none.alias("after"))
    changed = after.unionByName(before).groupBy(*line, DELIVERY, "Ano", "Mes").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")).filter("before != after")
    return changed.groupBy(DELIVERY, "Ano", "Mes").agg(
        F.count(F.lit(1)).alias("lines"), to_cents(F.sum("before")).alias("amount_before"),
        to_cents(F.sum("after")).alias("amount_after")).withColumn(
        "amount_change", (F.col("amount_after") - F.col("amount_before")).cast("decimal(38,2)"))


_ALL_SALES = f"""(SELECT {', '.join(SALES_ORDER)} FROM invoice_lines UNION ALL
  SELECT {', '.join(SALES_ORDER)} FROM invoice_archive)"""
CORRECTIONS_BY_INVOICE_MONTH_SQL = f"""WITH r AS (SELECT * FROM {_ALL_SALES}
  WHERE {int_sql('invoice_number')} IS NOT NULL AND {int_sql('line_number')} IS NOT NULL),
v AS (SELECT DISTINCT * FROM ({clean_sales_select('r')})),
l AS (SELECT invoice_number AS i, line_number AS n, dt_foto AS dt,
        lag(dt_foto) OVER (PARTITION BY invoice_number, line_number ORDER BY dt_foto) AS prev
      FROM (SELECT DISTINCT invoice_number, line_number, dt_foto FROM v)),
x AS (SELECT i, n, dt, year(invoice_date) AS y, month(invoice_date) AS m,
        coalesce(sum(sales_amount) FILTER (dt_foto = prev), 0) AS b, coalesce(sum(sales_amount) FILTER (dt_foto = dt), 0) AS a
      FROM l JOIN v ON i = invoice_number AND n = line_number AND dt_foto IN (dt, prev)
      WHERE prev IS NOT NULL GROUP BY ALL)
SELECT dt AS dt_foto, CAST(y AS INTEGER) AS Ano, CAST(m AS INTEGER) AS Mes, count(*) AS lines,
  CAST(round(sum(b), 2) AS DECIMAL(38,2)) AS amount_before, CAST(round(sum(a), 2) AS DECIMAL(38,2)) AS amount_after,
  CAST(round(sum(a), 2) - round(sum(b), 2) AS DECIMAL(38,2)) AS amount_change
FROM x WHERE a <> b GROUP BY dt, y, m"""


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer keys whose names are equal or differ in a few characters, as duplicates under a second key do."""
    _, extracts = read_latest(spark, folder)
    names = extracts.customers.select(parse_int("customerkey").alias("key"), comparable(F.col("customer")).alias("name"))
    return similar_keys(names, "key", "name")


SIMILAR_CUSTOMER_NAMES_SQL = f"""WITH {LATEST_SQL},
n AS (SELECT DISTINCT {int_sql('customerkey')} AS k,
    trim(regexp_replace(regexp_replace(strip_accents(lower(customer)), '\\p{{M}}+', '', 'g'), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) AS t
  FROM customer_master WHERE dt_foto = (SELECT d FROM latest)),
p AS (SELECT a.k AS key_a, b.k AS key_b, levenshtein(a.t, b.t) AS distance, greatest(len(a.t), len(b.t)) AS size
  FROM n a JOIN n b ON a.k < b.k AND abs(len(a.t) - len(b.t)) <= {MOST_EDITS} WHERE a.t <> '' AND b.t <> '')
SELECT key_a, key_b, CAST(min(distance) AS INTEGER) AS distance FROM p
WHERE distance <= least({MOST_EDITS}, size // {CHARS_PER_EDIT}) GROUP BY key_a, key_b"""

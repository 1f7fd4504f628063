"""Sales reports over the joined stage of the latest delivery.

Every report groups the stage's rows, computed with ``stage_aggregate``:
sales lines are reduced per customer before they meet the customer side,
so no report shuffles line-level rows through a join; Catalyst prunes the
columns a report does not use from the scans.
Money sums are exact decimals rounded half away from zero to cents after
summing. Ratios are doubles computed from the rounded outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.parsing import SENTINEL, fill_text, trim_whitespace
from starmart.operators.ranking import global_rank_running_sum, top_n, top_n_per_group
from starmart.plans.reference_sql import STAGE_CTES, trim_sql
from starmart.operators import star
from starmart.operators.stage import enrich_customers, stage_aggregate
from starmart.plans.star_jobs import latest_cleaned, reduced_stage
from starmart.sources.workspace import Scratch, run_folder


def _ratio(num: str, den: str):
    d = F.col(den).cast("double")
    return F.when(d != 0, F.col(num).cast("double") / d)


def _dated():
    return F.col("invoice_date").isNotNull()


def _money() -> dict:
    return {"amount": F.col("sales_amount"), "cost": F.col("sales_cost_amount"),
            "margin": F.col("sales_margin_amount")}


def _cents(*names: str) -> list:
    return [to_cents(n).alias(n) for n in names]


def _aggregate(spark: SparkSession, folder: str, by: list[str], **kwargs) -> DataFrame:
    """Aggregate over the latest delivery's stage rows (see ``stage_aggregate``)."""
    return stage_aggregate(latest_cleaned(spark, folder), by, **kwargs)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, lines, units, revenue, cost and margin per invoice year and month."""
    out = _aggregate(spark, folder, ["Ano", "Mes"], lines="lines",
                     distinct={"invoices": "invoice_number"},
                     sums={"quantity": F.col("sales_quantity"), **_money()})
    return out.select("Ano", "Mes", "invoices", "lines", "quantity", *_cents("amount", "cost",
                                                                             "margin"))


MONTHLY_SALES_SQL = STAGE_CTES + """
SELECT Ano, Mes, count(DISTINCT invoice_number) AS invoices, count(*) AS lines,
  CAST(sum(sales_quantity) AS BIGINT) AS quantity,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_cost_amount), 2) AS DECIMAL(38,2)) AS cost,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY Ano, Mes"""


def sales_by_region_division(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost, margin, invoices and customers per division and region."""
    out = _aggregate(spark, folder, ["division_name", "region_name"],
                     distinct={"invoices": "invoice_number", "customers": "customerkey"},
                     sums={"quantity": F.col("sales_quantity"), **_money()})
    return out.select("division_name", "region_name", "invoices", "customers", "quantity",
                      *_cents("amount", "cost", "margin"))


SALES_BY_REGION_DIVISION_SQL = STAGE_CTES + """
SELECT division_name, region_name, count(DISTINCT invoice_number) AS invoices,
  count(DISTINCT customerkey) AS customers,
  CAST(sum(sales_quantity) AS BIGINT) AS quantity,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_cost_amount), 2) AS DECIMAL(38,2)) AS cost,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY division_name, region_name"""


def sales_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and margin per country, state and city, compared exactly."""
    out = _aggregate(spark, folder, ["country", "state", "city"], lines="lines",
                     sums={"amount": F.col("sales_amount"),
                           "margin": F.col("sales_margin_amount")})
    return out.select("country", "state", "city", "lines", *_cents("amount", "margin"))


SALES_BY_PLACE_SQL = STAGE_CTES + """
SELECT country, state, city, count(*) AS lines,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY country, state, city"""


def sales_by_business_family(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and customers per business family and year."""
    out = _aggregate(spark, folder, ["business_family", "Ano"],
                     distinct={"customers": "customerkey"},
                     sums={"amount": F.col("sales_amount"),
                           "margin": F.col("sales_margin_amount")})
    return out.select("business_family", "Ano", "customers", *_cents("amount", "margin"))


SALES_BY_BUSINESS_FAMILY_SQL = STAGE_CTES + """
SELECT business_family, Ano, count(DISTINCT customerkey) AS customers,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY business_family, Ano"""


def sales_by_line_of_business(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and margin per line of business, year and quarter."""
    out = _aggregate(spark, folder, ["line_of_business", "Ano", "Trimestre"], lines="lines",
                     sums={"amount": F.col("sales_amount"),
                           "margin": F.col("sales_margin_amount")})
    return out.select("line_of_business", "Ano", "Trimestre", "lines",
                      *_cents("amount", "margin"))


SALES_BY_LINE_OF_BUSINESS_SQL = STAGE_CTES + """
SELECT line_of_business, Ano, Trimestre, count(*) AS lines,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY line_of_business, Ano, Trimestre"""


def margin_by_item_class(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost, margin and margin rate per product class."""
    out = _aggregate(spark, folder, ["item_class"], lines="lines",
                     distinct={"items": "item_number"}, sums=_money())
    return out.select("item_class", "lines", "items", *_cents("amount", "cost", "margin")
                      ).withColumn("margin_rate", _ratio("margin", "amount"))


MARGIN_BY_ITEM_CLASS_SQL = STAGE_CTES + """
SELECT *, CASE WHEN amount <> 0 THEN CAST(margin AS DOUBLE) / CAST(amount AS DOUBLE) END
  AS margin_rate
FROM (SELECT item_class, count(*) AS lines, count(DISTINCT item_number) AS items,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_cost_amount), 2) AS DECIMAL(38,2)) AS cost,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY item_class)"""


def sales_rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, customers, revenue, discount and margin per sales rep and year."""
    out = _aggregate(spark, folder, ["sales_rep", "Ano"],
                     distinct={"invoices": "invoice_number", "customers": "customerkey"},
                     sums={"amount": F.col("sales_amount"),
                           "discount": F.col("discount_amount"),
                           "margin": F.col("sales_margin_amount")})
    return out.select("sales_rep", "Ano", "invoices", "customers",
                      *_cents("amount", "discount", "margin"))


SALES_REP_PERFORMANCE_SQL = STAGE_CTES + """
SELECT sales_rep, Ano, count(DISTINCT invoice_number) AS invoices,
  count(DISTINCT customerkey) AS customers,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(discount_amount), 2) AS DECIMAL(38,2)) AS discount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY sales_rep, Ano"""


def discount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Discount against list-price revenue per month."""
    out = _aggregate(spark, folder, ["Ano", "Mes"], where=_dated(),
                     sums={"list_amount": F.col("sales_amount_based_on_list_price"),
                           "discount": F.col("discount_amount")},
                     counts={"discounted_lines": F.col("discount_amount") > 0})
    return out.select("Ano", "Mes", *_cents("list_amount", "discount"), "discounted_lines"
                      ).withColumn("discount_rate", _ratio("discount", "list_amount"))


DISCOUNT_BY_MONTH_SQL = STAGE_CTES + """
SELECT *, CASE WHEN list_amount <> 0
  THEN CAST(discount AS DOUBLE) / CAST(list_amount AS DOUBLE) END AS discount_rate
FROM (SELECT Ano, Mes,
  CAST(round(sum(sales_amount_based_on_list_price), 2) AS DECIMAL(38,2)) AS list_amount,
  CAST(round(sum(discount_amount), 2) AS DECIMAL(38,2)) AS discount,
  count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines
FROM stage WHERE invoice_date IS NOT NULL GROUP BY Ano, Mes)"""


def delivery_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, late and undelivered lines and mean days late per invoice month."""
    actual, promised = F.col("actual_delivery_date"), F.col("promised_delivery_date")
    late = actual.isNotNull() & promised.isNotNull() & (actual > promised)
    out = _aggregate(spark, folder, ["Ano", "Mes"], where=_dated(), lines="lines",
                     counts={"undelivered": actual.isNull(),
                             "unknown_promise": actual.isNotNull() & promised.isNull(),
                             "late": late},
                     sums={"_days_late": F.when(late, F.datediff(actual, promised))})
    avg = F.when(F.col("late") > 0, F.col("_days_late").cast("double") / F.col("late"))
    return out.select("Ano", "Mes", "lines", "undelivered", "unknown_promise", "late",
                      avg.alias("avg_days_late"))


DELIVERY_DELAY_BY_MONTH_SQL = STAGE_CTES + """
SELECT Ano, Mes, count(*) AS lines,
  count(*) FILTER (WHERE actual_delivery_date IS NULL) AS undelivered,
  count(*) FILTER (WHERE actual_delivery_date IS NOT NULL
                   AND promised_delivery_date IS NULL) AS unknown_promise,
  count(*) FILTER (WHERE actual_delivery_date > promised_delivery_date) AS late,
  CAST(avg(CASE WHEN actual_delivery_date > promised_delivery_date
    THEN date_diff('day', promised_delivery_date, actual_delivery_date) END) AS DOUBLE)
    AS avg_days_late
FROM stage WHERE invoice_date IS NOT NULL GROUP BY Ano, Mes"""


def daily_sales_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, margin and invoices with a seven-day moving revenue.

    The moving sum spreads each day's amount to itself and the six following
    days and groups by target day, so no window spans the whole series.
    """
    daily = _aggregate(spark, folder, ["invoice_date"], where=_dated(),
                       distinct={"invoices": "invoice_number"},
                       sums={"amount": F.col("sales_amount"),
                             "margin": F.col("sales_margin_amount")}
                       ).select("invoice_date", "invoices", *_cents("amount", "margin"))
    spread = daily.select(
        "invoice_date", "amount", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k")
    ).select(F.date_add("invoice_date", F.col("_k")).alias("invoice_date"), "amount")
    moving = spread.groupBy("invoice_date").agg(
        F.sum("amount").cast("decimal(38,2)").alias("moving_amount_7d")
    )
    return daily.join(moving, "invoice_date", "left").select(
        "invoice_date", "invoices", "amount", "margin", "moving_amount_7d"
    )


DAILY_SALES_SERIES_SQL = STAGE_CTES + """,
daily AS (SELECT invoice_date, count(DISTINCT invoice_number) AS invoices,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
  FROM stage WHERE invoice_date IS NOT NULL GROUP BY invoice_date)
SELECT d.invoice_date, d.invoices, d.amount, d.margin,
  (SELECT CAST(sum(e.amount) AS DECIMAL(38,2)) FROM daily e
   WHERE e.invoice_date BETWEEN d.invoice_date - INTERVAL 6 DAY AND d.invoice_date)
   AS moving_amount_7d
FROM daily d"""


def quarterly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and margin rate per region, year and quarter."""
    out = _aggregate(spark, folder, ["region_name", "Ano", "Trimestre"], where=_dated(),
                     sums={"amount": F.col("sales_amount"),
                           "margin": F.col("sales_margin_amount")})
    return out.select("region_name", "Ano", "Trimestre", *_cents("amount", "margin")
                      ).withColumn("margin_rate", _ratio("margin", "amount"))


QUARTERLY_SALES_BY_REGION_SQL = STAGE_CTES + """
SELECT *, CASE WHEN amount <> 0 THEN CAST(margin AS DOUBLE) / CAST(amount AS DOUBLE) END
  AS margin_rate
FROM (SELECT region_name, Ano, Trimestre,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage WHERE invoice_date IS NOT NULL GROUP BY region_name, Ano, Trimestre)"""


def invoices_per_customer_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by number of distinct invoices per customer."""
    per_customer = _aggregate(spark, folder, ["customerkey"],
                              distinct={"invoices": "invoice_number"},
                              sums={"revenue": F.col("sales_amount")})
    return per_customer.groupBy("invoices").agg(
        F.count(F.lit(1)).alias("customers"),
        to_cents(F.sum("revenue")).alias("amount"),
    )


INVOICES_PER_CUSTOMER_HISTOGRAM_SQL = STAGE_CTES + """
SELECT invoices, count(*) AS customers,
  CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS amount
FROM (SELECT customerkey, count(DISTINCT invoice_number) AS invoices,
  sum(sales_amount) AS revenue FROM stage GROUP BY customerkey)
GROUP BY invoices"""


def yearly_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region and year with the previous year's and the growth."""
    yearly = _aggregate(spark, folder, ["region_name", "Ano"], where=_dated(),
                        sums={"amount": F.col("sales_amount")}
                        ).select("region_name", "Ano", *_cents("amount"))
    previous = yearly.select(
        "region_name", (F.col("Ano") + 1).alias("Ano"),
        F.col("amount").alias("previous_amount"),
    )
    out = yearly.join(previous, ["region_name", "Ano"], "left")
    growth = F.when(
        F.col("previous_amount") != 0,
        (F.col("amount") - F.col("previous_amount")).cast("double")
        / F.col("previous_amount").cast("double"),
    )
    return out.select("region_name", "Ano", "amount", "previous_amount",
                      growth.alias("growth"))


YEARLY_GROWTH_BY_REGION_SQL = STAGE_CTES + """,
y AS (SELECT region_name, Ano, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage WHERE Ano IS NOT NULL GROUP BY region_name, Ano)
SELECT y.region_name, y.Ano, y.amount, p.amount AS previous_amount,
  CASE WHEN p.amount <> 0 THEN CAST(y.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE)
  END AS growth
FROM y LEFT JOIN y p ON p.region_name = y.region_name AND p.Ano = y.Ano - 1"""


def running_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with its running total and share within the year.

    The window is per year over at most twelve monthly rows.
    """
    months = _aggregate(spark, folder, ["Ano", "Mes"], where=_dated(),
                        sums={"amount": F.col("sales_amount")}
                        ).select("Ano", "Mes", *_cents("amount"))
    year = Window.partitionBy("Ano")
    ytd = year.orderBy("Mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("amount").over(year)
    return months.select(
        "Ano", "Mes", "amount",
        F.sum("amount").over(ytd).cast("decimal(38,2)").alias("year_to_date"),
        F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
        .alias("share_of_year"),
    )


RUNNING_REVENUE_BY_YEAR_SQL = STAGE_CTES + """,
m AS (SELECT Ano, Mes, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage WHERE invoice_date IS NOT NULL GROUP BY Ano, Mes)
SELECT Ano, Mes, amount,
  CAST(sum(amount) OVER (PARTITION BY Ano ORDER BY Mes) AS DECIMAL(38,2)) AS year_to_date,
  CASE WHEN sum(amount) OVER (PARTITION BY Ano) <> 0
    THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY Ano) AS DOUBLE)
  END AS share_of_year
FROM m"""


def customer_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by revenue with their cumulative share of all revenue."""
    per_customer = _aggregate(spark, folder, ["customerkey"],
                              sums={"amount": F.col("sales_amount")}
                              ).select("customerkey", *_cents("amount"))
    ranked = global_rank_running_sum(
        per_customer, [F.col("amount").desc(), F.col("customerkey").asc()], "amount",
        running_name="_cumulative",
    )
    total = ranked.agg(F.sum("amount")).scalar()
    share = F.when(total != 0, F.col("_cumulative").cast("double") / total.cast("double"))
    return ranked.select("customerkey", "rank", "amount", share.alias("cumulative_share"))


CUSTOMER_REVENUE_PARETO_SQL = STAGE_CTES + """,
c AS (SELECT customerkey, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage GROUP BY customerkey),
r AS (SELECT customerkey, amount,
  row_number() OVER (ORDER BY amount DESC, customerkey ASC) AS rank,
  sum(amount) OVER (ORDER BY amount DESC, customerkey ASC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM c)
SELECT customerkey, CAST(rank AS BIGINT) AS rank, amount,
  CASE WHEN (SELECT sum(amount) FROM c) <> 0
    THEN CAST(cum AS DOUBLE) / CAST((SELECT sum(amount) FROM c) AS DOUBLE) END
    AS cumulative_share
FROM r"""


def top_items_by_revenue(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The ``n`` products with the highest revenue, units sold and returned."""
    q = F.col("sales_quantity")
    items = _aggregate(spark, folder, ["item_number"], mins={"item": F.col("item")},
                       sums={"_sold": F.when(q > 0, q), "_returned": F.when(q < 0, q),
                             "amount": F.col("sales_amount")})
    items = items.select(
        "item_number", "item",
        F.coalesce(F.col("_sold"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(-F.col("_returned"), F.lit(0)).cast("long").alias("units_returned"),
        *_cents("amount"))
    ranked = top_n(items, [F.col("amount").desc(), F.col("item_number").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "item_number", "item", "units_sold",
                         "units_returned", "amount")


TOP_ITEMS_BY_REVENUE_SQL = STAGE_CTES + """,
i AS (SELECT item_number, min(item) AS item,
  CAST(coalesce(sum(sales_quantity) FILTER (WHERE sales_quantity > 0), 0) AS BIGINT)
    AS units_sold,
  CAST(coalesce(-sum(sales_quantity) FILTER (WHERE sales_quantity < 0), 0) AS BIGINT)
    AS units_returned,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage GROUP BY item_number)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, item_number ASC) AS INTEGER) AS rank,
    item_number, item, units_sold, units_returned, amount FROM i)
WHERE rank <= 50"""


def top_customers_by_year(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue in each invoice year.

    The name (smallest text among the customer's rows) is looked up for the
    ranked rows only.
    """
    cleaned = latest_cleaned(spark, folder)
    enriched = enrich_customers(cleaned)
    per = stage_aggregate(cleaned, ["Ano", "customerkey"], where=_dated(), enriched=enriched,
                          sums={"amount": F.col("sales_amount")}
                          ).select("Ano", "customerkey", *_cents("amount"))
    ranked = top_n_per_group(per, ["Ano"], [F.col("amount").desc(), F.col("customerkey").asc()], n)
    ranked = Scratch(spark, "top_customers").save(ranked, "ranked")  # a few rows per year
    names = enriched.join(F.broadcast(ranked), "customerkey", "left_semi").groupBy("customerkey").agg(F.min(fill_text("customer")).alias("customer"))
    return ranked.join(names, "customerkey").select(
        "Ano", F.col("rank").cast("int"), "customerkey", "customer", "amount")


TOP_CUSTOMERS_BY_YEAR_SQL = STAGE_CTES + """,
p AS (SELECT Ano, customerkey, min(customer) AS customer,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage WHERE Ano IS NOT NULL GROUP BY Ano, customerkey)
SELECT Ano, rank, customerkey, customer, amount FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Ano ORDER BY amount DESC, customerkey ASC)
    AS INTEGER) AS rank FROM p)
WHERE rank <= 10"""


def top_cities_by_revenue(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` cities (country, state, city) with the highest revenue."""
    cities = (_aggregate(spark, folder, ["country", "state", "city"],
                         sums={"amount": F.col("sales_amount")})
              .filter(F.col("city") != F.lit(SENTINEL))
              .select("country", "state", "city", *_cents("amount")))
    order = [F.col("amount").desc(), F.col("country").asc(), F.col("state").asc(),
             F.col("city").asc()]
    ranked = top_n(cities, order, n)
    return ranked.select(F.col("rank").cast("int"), "country", "state", "city", "amount")


TOP_CITIES_BY_REVENUE_SQL = STAGE_CTES + """,
c AS (SELECT country, state, city, CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage WHERE city <> 'Não Informado' GROUP BY country, state, city)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, country, state, city) AS INTEGER)
    AS rank, country, state, city, amount FROM c)
WHERE rank <= 20"""


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last invoice date, invoices, revenue and recency per customer."""
    per = _aggregate(spark, folder, ["customerkey"],
                     mins={"first_date": F.col("invoice_date")},
                     maxs={"last_date": F.col("invoice_date")},
                     distinct={"invoices": "invoice_number"},
                     sums={"amount": F.col("sales_amount")}
                     ).select("customerkey", "first_date", "last_date", "invoices",
                              *_cents("amount"))
    per = Scratch(spark, "purchases").save(per, "customers")
    latest = per.agg(F.max("last_date")).scalar()
    return per.select(
        "customerkey", "first_date", "last_date", "invoices", "amount",
        (F.col("amount").cast("double") / F.col("invoices")).alias("avg_invoice"),
        F.datediff(latest, F.col("last_date")).alias("days_since_last"),
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = STAGE_CTES + """,
p AS (SELECT customerkey, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
  count(DISTINCT invoice_number) AS invoices,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
  FROM stage GROUP BY customerkey)
SELECT customerkey, first_date, last_date, invoices, amount,
  CAST(amount AS DOUBLE) / invoices AS avg_invoice,
  CAST(date_diff('day', last_date, (SELECT max(invoice_date) FROM stage)) AS INTEGER)
    AS days_since_last
FROM p"""


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, first-time and returning buyers and the first-timers' revenue.

    The stage is reduced to customer-months; a customer's first month is then
    a window over its own months only, so no group grows with the lines.
    """
    months = _aggregate(spark, folder, ["customerkey", "Ano", "Mes"], where=_dated(),
                        sums={"amount": F.col("sales_amount")},
                        mins={"_first_day": F.col("invoice_date")})
    first = F.min("_first_day").over(Window.partitionBy("customerkey"))
    tagged = months.withColumn(
        "_is_new", (F.year(first) == F.col("Ano")) & (F.month(first) == F.col("Mes"))
    )
    out = tagged.groupBy("Ano", "Mes").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("_is_new").alias("new_customers"),
        to_cents(F.coalesce(F.sum(F.when(F.col("_is_new"), F.col("amount"))),
                            F.lit(0))).alias("new_amount"),
    )
    return out.select("Ano", "Mes", "active", "new_customers",
                      (F.col("active") - F.col("new_customers")).alias("returning"),
                      "new_amount")


NEW_VS_RETURNING_CUSTOMERS_SQL = STAGE_CTES + """,
d AS (SELECT * FROM stage WHERE invoice_date IS NOT NULL),
f AS (SELECT customerkey, min(invoice_date) AS first FROM d GROUP BY customerkey),
t AS (SELECT d.*, (year(f.first) = d.Ano AND month(f.first) = d.Mes) AS is_new
      FROM d JOIN f USING (customerkey))
SELECT Ano, Mes, count(DISTINCT customerkey) AS active,
  count(DISTINCT customerkey) FILTER (WHERE is_new) AS new_customers,
  count(DISTINCT customerkey) - count(DISTINCT customerkey) FILTER (WHERE is_new) AS returning,
  CAST(round(coalesce(sum(sales_amount) FILTER (WHERE is_new), 0), 2) AS DECIMAL(38,2))
    AS new_amount
FROM t GROUP BY Ano, Mes"""


def average_invoice_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest invoice value and mean lines per invoice, per month."""
    invoices = _aggregate(spark, folder, ["Ano", "Mes", "invoice_number"], where=_dated(),
                          lines="lines", sums={"value": F.col("sales_amount")})
    return invoices.groupBy("Ano", "Mes").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("value").cast("double").alias("avg_value"),
        to_cents(F.max("value")).alias("max_value"),
        F.avg("lines").cast("double").alias("avg_lines"),
    )


AVERAGE_INVOICE_VALUE_BY_MONTH_SQL = STAGE_CTES + """,
i AS (SELECT Ano, Mes, invoice_number, sum(sales_amount) AS value, count(*) AS lines
  FROM stage WHERE invoice_date IS NOT NULL GROUP BY Ano, Mes, invoice_number)
SELECT Ano, Mes, count(*) AS invoices, CAST(avg(value) AS DOUBLE) AS avg_value,
  CAST(round(max(value), 2) AS DECIMAL(38,2)) AS max_value,
  CAST(avg(lines) AS DOUBLE) AS avg_lines
FROM i GROUP BY Ano, Mes"""


def sales_rollup_region_division(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and invoices per division and region, with subtotals.

    An invoice can be in several regions, so counts don't add up. Each level keeps its
    invoices as exact bitmaps, and the next level merges those instead of reading
    invoices again.
    """
    names = ["division_name", "region_name"]
    sums = [F.sum(c).alias(c) for c in ("amount", "margin")]
    rows = _aggregate(spark, folder, names, bitmaps_of="invoice_number",
                      sums={"amount": F.col("sales_amount"), "margin": F.col("sales_margin_amount")})
    scratch, out = Scratch(spark, "rollup"), None
    for level in (2, 1, 0):
        if level < 2:
            rows = rows.groupBy(*names[:level], "bucket").agg(*sums, F.bitmap_or_agg("values").alias("values"))
        rows = scratch.save(rows, f"level_{level}")
        total = rows.groupBy(*names[:level]).agg(
            F.sum(F.bitmap_count("values")).alias("invoices"), *[to_cents(F.sum(c)).alias(c) for c in ("amount", "margin")])
        if level == 0:
            total = total.withColumn("invoices", F.coalesce("invoices", F.lit(0)))
        total = total.select(F.lit(level).alias("level"), *[F.col(n) if n in names[:level] else F.lit(None).cast("string").alias(n)
                                                            for n in names], "invoices", "amount", "margin")
        out = total if out is None else out.unionByName(total)
    return out


SALES_ROLLUP_REGION_DIVISION_SQL = STAGE_CTES + """
SELECT CAST(CASE grouping(division_name, region_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
    AS INTEGER) AS level,
  division_name, region_name, count(DISTINCT invoice_number) AS invoices,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount,
  CAST(round(sum(sales_margin_amount), 2) AS DECIMAL(38,2)) AS margin
FROM stage GROUP BY ROLLUP (division_name, region_name)"""


def sales_cube_year_division(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines for every combination of year and division, with totals.

    Sums roll up, so the cube runs over the (year, division) aggregate.
    """
    base = _aggregate(spark, folder, ["Ano", "division_name"], lines="lines",
                      sums={"amount": F.col("sales_amount")})
    cubed = base.cube("Ano", "division_name").agg(
        F.grouping("Ano").alias("_gy"), F.grouping("division_name").alias("_gd"),
        F.sum("lines").alias("lines"), to_cents(F.sum("amount")).alias("amount"),
    )
    return cubed.select(
        "Ano", "division_name", (F.col("_gy") == 1).alias("year_total"),
        (F.col("_gd") == 1).alias("division_total"), "lines", "amount",
    )


SALES_CUBE_YEAR_DIVISION_SQL = STAGE_CTES + """
SELECT Ano, division_name, grouping(Ano) = 1 AS year_total,
  grouping(division_name) = 1 AS division_total, count(*) AS lines,
  CAST(round(sum(sales_amount), 2) AS DECIMAL(38,2)) AS amount
FROM stage GROUP BY CUBE (Ano, division_name)"""


TIME_ATTRIBUTES = ("invoice_date", "Ano", "Mes", "Dia", "Trimestre")
CUSTOMER_ATTRIBUTES = ("business_family", "customer", "line_of_business", "search_type")
LOCATION_ATTRIBUTES = ("division_name", "region_name", "country", "state", "city")


def star_report(fact: DataFrame, dim_customer: DataFrame, dim_time: DataFrame,
                dim_location: DataFrame, by: list[str]) -> DataFrame:
    """Fact measures grouped by attributes picked from the three dimensions.

    Only the dimensions holding a picked attribute are joined, each reduced
    first to its distinct (key, picked attributes) rows: a key with several
    variants then adds its fact rows once to each distinct picked value, and
    variants that differ only in attributes not picked cannot double count.
    """
    unknown = [a for a in by if a not in TIME_ATTRIBUTES + CUSTOMER_ATTRIBUTES
               + LOCATION_ATTRIBUTES]
    if unknown:
        raise ValueError(f"not a dimension attribute: {unknown}")
    out = fact
    for dim, key, attrs in ((dim_time, "key_tempo", TIME_ATTRIBUTES),
                            (dim_customer, "key_cliente", CUSTOMER_ATTRIBUTES),
                            (dim_location, "key_localidade", LOCATION_ATTRIBUTES)):
        picked = [a for a in by if a in attrs]
        if picked:
            out = out.join(dim.select(key, *picked).distinct(), key)
    return out.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("qty_vendas").alias("qty_vendas"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.sum("cost").cast("decimal(38,2)").alias("cost"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def sales_report_by_attributes(spark: SparkSession, folder: str,
                               by: tuple[str, ...] = ("Ano", "region_name", "business_family")
                               ) -> DataFrame:
    """The star's measures grouped by dimension attributes (default: year,
    region and business family)."""
    enriched, days = reduced_stage(latest_cleaned(spark, folder), run_folder(spark, "report"))
    buyers = star.buying_customers(days)
    fact = star.fact_from_reduced(days, star.places(enriched))
    return star_report(fact, star.dim_customer(enriched, buyers), star.dim_time(days, enriched),
                       star.dim_location(enriched, buyers), list(by))


SALES_REPORT_BY_ATTRIBUTES_SQL = STAGE_CTES + """,
fact AS (SELECT key_cliente, key_tempo, key_localidade,
    count(DISTINCT invoice_number) AS qty_vendas, sum(sales_quantity) AS quantity,
    round(sum(sales_amount), 2) AS amount, round(sum(sales_cost_amount), 2) AS cost,
    round(sum(sales_margin_amount), 2) AS total_amount
  FROM stage GROUP BY key_cliente, key_tempo, key_localidade),
dt AS (SELECT DISTINCT key_tempo, Ano FROM stage),
dc AS (SELECT DISTINCT key_cliente, business_family FROM stage),
dl AS (SELECT DISTINCT key_localidade, region_name FROM stage)
SELECT Ano, region_name, business_family, count(*) AS fact_rows,
  CAST(sum(qty_vendas) AS BIGINT) AS qty_vendas, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM fact JOIN dt USING (key_tempo) JOIN dc USING (key_cliente) JOIN dl USING (key_localidade)
GROUP BY Ano, region_name, business_family"""


def sales_by_unit_of_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per unit of measure, case and padding folded.

    ``variants`` counts the distinct raw spellings folded into each unit
    (such as 'EA', 'Ea', ' ea'), which sizes the cleaning the column needs.
    """
    per_spelling = _aggregate(spark, folder, ["u_m"], lines="lines",
                              sums={"quantity": F.col("sales_quantity"),
                                    "amount": F.col("sales_amount")})
    unit = F.upper(trim_whitespace("u_m"))
    return per_spelling.groupBy(unit.alias("unit")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        to_cents(F.sum("amount")).alias("amount"),
    )


SALES_BY_UNIT_OF_MEASURE_SQL = STAGE_CTES + f""",
s AS (SELECT u_m, count(*) AS lines, sum(sales_quantity) AS quantity,
  sum(sales_amount) AS amount FROM stage GROUP BY u_m)
SELECT upper({trim_sql('u_m')}) AS unit, count(*) AS variants,
  CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS amount
FROM s GROUP BY 1"""

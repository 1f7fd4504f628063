"""Questions about products: returns, what drives revenue, and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.operators.clean import clean_sales
from starmart.operators.joins import skew_aware_join
from starmart.operators.ranking import top_n_per_group
from starmart.operators.stage import stage_aggregate
from starmart.operators.tracing import traced_returns
from starmart.plans.insights import PAIR_INVOICES, items_bought_together
from starmart.plans.reference_sql import CLEANED_CTES, STAGE_CTES
from starmart.plans.star_jobs import latest_cleaned
from starmart.sources.tables import read_latest
from starmart.sources.workspace import Scratch

RECOMMENDED = 10


def returns_traced_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units by the day they were bought, oldest purchases first, to see which months' sales returns undo.

    Units of an unnamed customer or item (number 0), and returns beyond what was bought,
    have no purchase date.
    """
    _, extracts = read_latest(spark, folder)
    lines = clean_sales(extracts.sales).filter("invoice_date is not null")
    named = (F.col("customerkey") != 0) & (F.col("item_number") != 0)
    return traced_returns(lines, ["customerkey", "item_number"], "invoice_date", "sales_quantity", named)


RETURNS_TRACED_TO_PURCHASES_SQL = CLEANED_CTES + """,
d AS (SELECT customerkey AS k, item_number AS i, invoice_date AS day,
    coalesce(sum(sales_quantity) FILTER (sales_quantity > 0 AND customerkey <> 0 AND item_number <> 0), 0) AS p,
    coalesce(-sum(sales_quantity) FILTER (sales_quantity < 0), 0) AS r
  FROM sales WHERE invoice_date IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS pe, sum(r) OVER w AS re FROM d WINDOW w AS (PARTITION BY k, i ORDER BY day)),
t AS (SELECT *, re + least(0, min(pe - re) OVER (PARTITION BY k, i ORDER BY day)) AS te FROM c),
b AS (SELECT *, coalesce(lag(te) OVER (PARTITION BY k, i ORDER BY day), 0) AS ts FROM t),
m AS (SELECT b.k, b.i, b.day AS return_date, c.day AS purchase_date, least(te, c.pe) - greatest(ts, c.pe - c.p) AS units
  FROM b JOIN c ON b.k = c.k AND b.i = c.i AND te > c.pe - c.p AND c.pe > ts WHERE te > ts AND c.p > 0)
SELECT k AS customerkey, i AS item_number, return_date, purchase_date, CAST(units AS BIGINT) AS units FROM m
UNION ALL SELECT k, i, day, NULL, CAST(r - (te - ts) AS BIGINT) FROM b WHERE r > te - ts"""


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's revenue change from year to year, split into quantities, prices, new and dropped products.

    An item sold in both years changes by quantity at the old price and by price at the
    new quantity; without a positive quantity in both it has no price and counts as
    other change.
    """
    items = stage_aggregate(latest_cleaned(spark, folder), ["region_name", "Ano", "item_number"],
                            where=F.col("invoice_date").isNotNull(),
                            sums={"amount": F.col("sales_amount"), "quantity": F.col("sales_quantity")})
    # Each year's row also stands as the year before the next one, so both meet in one grouping without a join.
    sides = items.select("region_name", "item_number", F.inline(F.array(*[
        F.struct((F.col("Ano") + later).alias("Ano"), F.lit(later).alias("before"), "amount", "quantity") for later in (0, 1)])))

    def side(column: str, before: int):
        return F.max(F.when(F.col("before") == before, F.col(column)))

    pairs = sides.groupBy("region_name", "Ano", "item_number").agg(
        side("amount", 1).alias("a0"), side("amount", 0).alias("a1"),
        side("quantity", 1).alias("q0"), side("quantity", 0).alias("q1"))
    a0, a1, q0, q1 = (F.col(c).cast("double") for c in ("a0", "a1", "q0", "q1"))
    both, priced = a0.isNotNull() & a1.isNotNull(), (q0 > 0) & (q1 > 0)

    def cents(total):
        # Six digits first, which takes away what floating point adds around half a cent.
        return to_cents(F.coalesce(total, F.lit(0)).cast("decimal(38,6)")).cast("double")

    out = pairs.groupBy("region_name", "Ano").agg(
        F.count("a0").alias("_before"), F.count("a1").alias("_now"),
        cents(F.sum("a0")).alias("amount_before"), cents(F.sum("a1")).alias("amount"),
        cents(F.sum(F.when(priced, (q1 - q0) * a0 / q0))).alias("quantity_effect"),
        cents(F.sum(F.when(priced, a1 - a0 * q1 / q0))).alias("price_effect"),
        cents(F.sum(F.when(a0.isNull(), F.col("a1")))).alias("new_items"),
        cents(-F.sum(F.when(a1.isNull(), F.col("a0")))).alias("dropped_items"),
        cents(F.sum(F.when(both & ~priced, F.col("a1") - F.col("a0")))).alias("other_change"))
    return out.filter("_before > 0 and _now > 0").drop("_before", "_now")


REVENUE_CHANGE_DRIVERS_SQL = STAGE_CTES + """,
g AS (SELECT region_name AS r, Ano AS y, item_number AS i, sum(sales_amount) AS a, sum(sales_quantity) AS q
      FROM stage WHERE Ano IS NOT NULL GROUP BY ALL),
y AS (SELECT DISTINCT r, y FROM g),
p AS (SELECT n.r, n.y FROM y n JOIN y b ON n.r = b.r AND b.y = n.y - 1),
s AS (SELECT p.r, p.y, g.i, sum(a) FILTER (g.y = p.y - 1) AS a0, sum(a) FILTER (g.y = p.y) AS a1,
        CAST(sum(q) FILTER (g.y = p.y - 1) AS DOUBLE) AS q0, CAST(sum(q) FILTER (g.y = p.y) AS DOUBLE) AS q1
      FROM p JOIN g ON g.r = p.r AND g.y IN (p.y, p.y - 1) GROUP BY ALL)
SELECT r AS region_name, CAST(y AS INTEGER) AS Ano,
""" + ",\n".join(f"  CAST(round(CAST(coalesce({total}, 0) AS DECIMAL(38,6)), 2) AS DOUBLE) AS {name}" for name, total in {
    "amount_before": "sum(a0)", "amount": "sum(a1)",
    "quantity_effect": "sum((q1 - q0) * (CAST(a0 AS DOUBLE) / q0)) FILTER (q0 > 0 AND q1 > 0)",
    "price_effect": "sum((CAST(a1 AS DOUBLE) / q1 - CAST(a0 AS DOUBLE) / q0) * q1) FILTER (q0 > 0 AND q1 > 0)",
    "new_items": "sum(a1) FILTER (a0 IS NULL)", "dropped_items": "-sum(a0) FILTER (a1 IS NULL)",
    "other_change": "sum(a1 - a0) FILTER (a0 IS NOT NULL AND a1 IS NOT NULL AND NOT (q0 > 0 AND q1 > 0))",
}.items()) + "\nFROM s GROUP BY r, y"


def nearest_items(bought: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """(customerkey, item_number, best): items each customer hasn't bought, with their ``distance`` to the nearest bought one.

    The customer's ``n`` best are among them with their true distance. An item that comes
    after n new items in the list of a bought one can't be among the n best, and bought items
    take up as many places at most as the customer has. So of each list only a head is read
    whose length follows the customer, not the number of items that go together.
    """
    place = F.row_number().over(Window.partitionBy("item_a").orderBy(F.desc("similarity"), "item_b"))

    def section(item: str, number: Column) -> Column:
        """Lists are cut after 1, 3, 7, 15 and so on places."""
        return F.col(item).cast("long") * 32 + number

    lists = pairs.withColumn("key", section("item_a", F.floor(F.log2(place)))).withColumnRenamed("item_a", "because_of")
    listed = bought.join(pairs.select("item_a").distinct(), "item_a")
    held = F.count(F.lit(1)).over(Window.partitionBy("customerkey"))
    wanted = listed.withColumn("last", F.floor(F.log2(held + n)).cast("int")).select(
        "customerkey", F.explode(F.transform(F.sequence(F.lit(0), "last"), lambda i: section("item_a", i))).alias("key"))
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), "because_of"))
    found = (skew_aware_join(wanted, lists, "key")
             .groupBy("customerkey", F.col("item_b").alias("item_number")).agg(best.alias("best")))
    return found.join(bought.withColumnRenamed("item_a", "item_number"), ["customerkey", "item_number"], "left_anti")


def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ``RECOMMENDED`` items that go best with what each customer buys already.

    Items count as similar if they are often on the same invoices; an item is
    recommended for the most similar one that the customer has bought.
    """
    scratch = Scratch(spark, "recommendations")
    shared = F.round(F.col("invoices") / F.sqrt(F.col("invoices_a").cast("double") * F.col("invoices_b")), 9)
    pairs = scratch.save(items_bought_together(spark, folder).select("item_a", "item_b", shared.alias("similarity")), "pairs")
    both_ways = pairs.unionByName(pairs.toDF("item_b", "item_a", "similarity"))
    _, extracts = read_latest(spark, folder)
    bought = scratch.save(
        clean_sales(extracts.sales).filter("sales_quantity > 0 and invoice_number != 0 and item_number != 0 and customerkey != 0")
        .select("customerkey", F.col("item_number").alias("item_a")).distinct(), "bought")
    new = nearest_items(bought, both_ways, RECOMMENDED)
    ranked = top_n_per_group(new, ["customerkey"], [F.col("best.distance"), F.col("item_number")], RECOMMENDED)
    return ranked.select("customerkey", "rank", "item_number", "best.because_of", (-F.col("best.distance")).alias("similarity"))


RECOMMEND_ITEMS_SQL = CLEANED_CTES + f""",
l AS (SELECT DISTINCT invoice_number AS inv, item_number AS item FROM sales
      WHERE sales_quantity > 0 AND invoice_number <> 0 AND item_number <> 0),
n AS (SELECT item, count(*) AS n FROM l GROUP BY item),
p AS (SELECT a.item AS old, b.item AS new, count(*) AS both_on
      FROM l a JOIN l b ON a.inv = b.inv AND a.item <> b.item GROUP BY ALL HAVING count(*) >= {PAIR_INVOICES}),
s AS (SELECT old, new, round(both_on / sqrt(CAST(x.n AS DOUBLE) * y.n), 9) AS similarity
      FROM p JOIN n x ON x.item = old JOIN n y ON y.item = new),
c AS (SELECT DISTINCT customerkey AS k, item_number AS item FROM sales
      WHERE sales_quantity > 0 AND invoice_number <> 0 AND item_number <> 0 AND customerkey <> 0),
b AS (SELECT k, new, old, similarity FROM c JOIN s ON old = c.item
      WHERE NOT EXISTS (SELECT 1 FROM c h WHERE h.k = c.k AND h.item = new)
      QUALIFY row_number() OVER (PARTITION BY k, new ORDER BY similarity DESC, old) = 1)
SELECT k AS customerkey, CAST(row_number() OVER (PARTITION BY k ORDER BY similarity DESC, new) AS INTEGER) AS rank,
  new AS item_number, old AS because_of, similarity
FROM b QUALIFY row_number() OVER (PARTITION BY k ORDER BY similarity DESC, new) <= {RECOMMENDED}"""

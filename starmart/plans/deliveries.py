"""Jobs over successive deliveries: current tables, history, diffs, refreshes.

Merges into current tables and histories can be repeated and restarted: a
delivery that was merged before changes nothing, and one that stopped on the way
leaves no trace that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.formatting import to_cents
from starmart.functions.parsing import parse_int, trim_whitespace
from starmart.operators import star
from starmart.operators.clean import clean_sales, customer_rows
from starmart.operators.merge import changed_keys, dated_versions, delivery_diff, delivery_index, history_changes
from starmart.operators.stage import clean_all, enrich_customers
from starmart.plans.reference_sql import (
    CUSTOMER_ROWS_SELECT,
    FACT_CTES,
    clean_sales_select,
    int_sql,
    trim_sql,
)
from starmart.sources.current_table import CurrentTable
from starmart.sources.tables import (
    COLUMNS,
    DELIVERY,
    Extracts,
    at_delivery,
    read_extracts,
    read_table,
)
from starmart.sources.workspace import Scratch, path_exists, run_folder

CUSTOMER_KEY = ["customerkey"]
CUSTOMER_ATTRS = ["address_number", "business_family", "customer", "division",
                  "line_of_business", "region_code", "search_type"]
LINE_KEYS = ["invoice_number", "line_number"]
LINE_COLUMNS = ["invoice_number", "line_number", "customerkey", "invoice_date", "item_number",
                "sales_quantity", "sales_amount", "sales_cost_amount", "sales_margin_amount",
                DELIVERY]


def delivery_dates(df: DataFrame) -> list[str]:
    """Distinct delivery dates of a table, oldest first (one value per delivery)."""
    return [r[DELIVERY] for r in df.select(DELIVERY).distinct().orderBy(DELIVERY).collect()]


def shared_dates(extracts: Extracts) -> list[str]:
    """Delivery dates present in all five tables, oldest first."""
    common = None
    for df in extracts.by_name().values():
        d = df.select(DELIVERY).distinct()
        common = d if common is None else common.join(d, DELIVERY, "left_semi")
    return [r[DELIVERY] for r in common.orderBy(DELIVERY).collect()]


def keyed_customers(raw: DataFrame) -> DataFrame:
    """Customer rows in cleaned form, rows without a readable key skipped."""
    rows = customer_rows(raw).filter(F.col("customerkey").isNotNull())
    return rows.select("customerkey", *CUSTOMER_ATTRS, DELIVERY)


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Invoice lines typed as cleaned sales, rows without readable keys skipped."""
    readable = raw.filter(parse_int("invoice_number").isNotNull()
                          & parse_int("line_number").isNotNull())
    return clean_sales(readable).select(*LINE_COLUMNS)


def merged_table(spark: SparkSession, rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Merge all deliveries in ``rows`` into the current table in ``folder`` and read it.

    Running it again, with these or with older deliveries, changes nothing.
    """
    table = CurrentTable(spark, folder, keys)
    table.merge(rows)
    current = table.read()
    return rows.limit(0) if current is None else current


def current_customers_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Customer deliveries merged into the current customer table in the folder ``table``.

    By default the table is a fresh one of this run.
    """
    raw = read_table(spark, folder, "customer_master")
    return merged_table(spark, keyed_customers(raw), CUSTOMER_KEY, table or run_folder(spark, "current_customers"))


def invoice_lines_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Sales deliveries merged into the current invoice-line table in the folder ``table``.

    By default the table is a fresh one of this run.
    """
    raw = read_table(spark, folder, "invoice_lines")
    return merged_table(spark, keyed_lines(raw), LINE_KEYS, table or run_folder(spark, "current_lines"))


def record_history(spark: SparkSession, rows: DataFrame, dates: list[str], key: str, attrs: list[str],
                   table: str) -> DataFrame:
    """Append the deliveries of ``dates`` to the history in the folder ``table`` and read it.

    ``rows`` has their rows; a delivery without any ends all that is open.

    Each delivery writes what it changes into a folder of its own, which counts once
    it is complete. Deliveries that are there already are skipped, so a run that
    stopped goes on where it was. Deliveries must come in date order.
    """
    schema = (rows.select(key, *attrs).withColumns({c: F.lit(None).cast("string") for c in ("valid_from", "valid_to")})
              .limit(0).schema)
    done: list[str] = []

    def history() -> DataFrame | None:
        # Nullable, since a version's end carries no attributes.
        return spark.read.schema(schema).parquet(*done) if done else None

    for date in dates:
        path = f"{table}/v{date}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            delivery = rows.filter(F.col(DELIVERY) == date)
            history_changes(history(), delivery, key, attrs, date).write.mode("overwrite").parquet(path)
        done.append(path)
    found = history()
    return dated_versions(spark.createDataFrame([], schema) if found is None else found, key, attrs)


def customer_attribute_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Dated versions of each customer's attributes across deliveries, kept in the folder ``table``.

    By default the history is a fresh one of this run.
    """
    raw = read_table(spark, folder, "customer_master")
    return record_history(spark, keyed_customers(raw), delivery_dates(raw), "customerkey", CUSTOMER_ATTRS, table or run_folder(spark, "customer_history"))


def delivery_diff_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added, removed, changed or unchanged between the last two sales deliveries."""
    raw = read_table(spark, folder, "invoice_lines")
    *_, old_date, new_date = delivery_dates(raw)
    cols = list(COLUMNS["invoice_lines"])
    keys = {"invoice_number": trim_whitespace("invoice_number"),
            "line_number": trim_whitespace("line_number")}
    return delivery_diff(at_delivery(raw, old_date), at_delivery(raw, new_date), keys, cols,
                         scope_key="invoice_number")


def _keyed_customers_sql() -> str:
    return (f"SELECT * FROM ({CUSTOMER_ROWS_SELECT} FROM customer_master) "
            "WHERE customerkey IS NOT NULL")


CURRENT_CUSTOMERS_UPSERT_SQL = f"""WITH k AS ({_keyed_customers_sql()}),
last AS (SELECT customerkey, max(dt_foto) AS d FROM k GROUP BY customerkey)
SELECT DISTINCT k.customerkey, address_number, business_family, customer, division,
  line_of_business, region_code, search_type, dt_foto
FROM k JOIN last ON k.customerkey = last.customerkey AND k.dt_foto = last.d"""

_LINE_SELECT = clean_sales_select(
    "(SELECT * FROM invoice_lines WHERE "
    f"{int_sql('invoice_number')} IS NOT NULL AND {int_sql('line_number')} IS NOT NULL)")

INVOICE_LINES_UPSERT_SQL = f"""WITH k AS (SELECT DISTINCT {', '.join(LINE_COLUMNS)}
  FROM ({_LINE_SELECT})),
last AS (SELECT invoice_number, line_number, max(dt_foto) AS d FROM k
         GROUP BY invoice_number, line_number)
SELECT k.* FROM k JOIN last USING (invoice_number, line_number) WHERE k.dt_foto = last.d"""

CUSTOMER_ATTRIBUTE_HISTORY_SQL = f"""WITH k AS (SELECT DISTINCT * FROM ({_keyed_customers_sql()})),
d AS (SELECT dt_foto, row_number() OVER (ORDER BY dt_foto) AS i
      FROM (SELECT DISTINCT dt_foto FROM customer_master)),
n AS (SELECT max(i) AS n FROM d),
st AS (SELECT customerkey, k.dt_foto, d.i,
         list_sort(list(row(address_number, business_family, customer, division,
           line_of_business, region_code, search_type)::VARCHAR)) AS s
       FROM k JOIN d USING (dt_foto) GROUP BY customerkey, k.dt_foto, d.i),
ch AS (SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(s) OVER w = s THEN 0 ELSE 1 END
         AS is_new FROM st WINDOW w AS (PARTITION BY customerkey ORDER BY i)),
v AS (SELECT *, sum(is_new) OVER (PARTITION BY customerkey ORDER BY i
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM ch),
b AS (SELECT customerkey, ver, min(i) AS start_i, max(i) AS last_i FROM v
      GROUP BY customerkey, ver)
SELECT k.customerkey, k.address_number, k.business_family, k.customer, k.division,
  k.line_of_business, k.region_code, k.search_type, ds.dt_foto AS valid_from,
  CASE WHEN b.last_i < (SELECT n FROM n) THEN de.dt_foto END AS valid_to,
  NOT (b.last_i < (SELECT n FROM n)) AS is_current
FROM b JOIN d ds ON ds.i = b.start_i
LEFT JOIN d de ON de.i = b.last_i + 1
JOIN k ON k.customerkey = b.customerkey AND k.dt_foto = ds.dt_foto"""

_RAW_LINE_COLS = ", ".join(COLUMNS["invoice_lines"])

DELIVERY_DIFF_INVOICE_LINES_SQL = f"""WITH dates AS (
  SELECT dt_foto, row_number() OVER (ORDER BY dt_foto DESC) AS r
  FROM (SELECT DISTINCT dt_foto FROM invoice_lines)),
o AS (SELECT DISTINCT {trim_sql('invoice_number')} AS inv, {trim_sql('line_number')} AS ln,
        {_RAW_LINE_COLS} FROM invoice_lines
      WHERE dt_foto = (SELECT dt_foto FROM dates WHERE r = 2)),
w AS (SELECT DISTINCT {trim_sql('invoice_number')} AS inv, {trim_sql('line_number')} AS ln,
        {_RAW_LINE_COLS} FROM invoice_lines
      WHERE dt_foto = (SELECT dt_foto FROM dates WHERE r = 1)),
ws AS (SELECT * FROM w WHERE EXISTS (SELECT 1 FROM o WHERE o.inv IS NOT DISTINCT FROM w.inv)),
ov AS (SELECT inv, ln, list_sort(list(row({_RAW_LINE_COLS})::VARCHAR)) AS s
       FROM o GROUP BY inv, ln),
wv AS (SELECT inv, ln, list_sort(list(row({_RAW_LINE_COLS})::VARCHAR)) AS s
       FROM ws GROUP BY inv, ln),
keys AS (SELECT inv, ln FROM ov UNION SELECT inv, ln FROM wv),
st AS (
  SELECT keys.inv, keys.ln,
    CASE WHEN wv.s IS NULL THEN 'removed' WHEN ov.s IS NULL THEN 'added'
         WHEN ov.s = wv.s THEN 'unchanged' ELSE 'changed' END AS status
  FROM keys
  LEFT JOIN ov ON ov.inv IS NOT DISTINCT FROM keys.inv AND ov.ln IS NOT DISTINCT FROM keys.ln
  LEFT JOIN wv ON wv.inv IS NOT DISTINCT FROM keys.inv AND wv.ln IS NOT DISTINCT FROM keys.ln),
ocols AS (SELECT inv, ln, c.col, list_sort(list(DISTINCT c.val)) AS vals
  FROM (SELECT inv, ln, unnest([{', '.join(f"{{'col': '{c}', 'val': coalesce({c}, chr(0))}}"
                                          for c in COLUMNS['invoice_lines'])}]) AS c FROM o)
  GROUP BY inv, ln, c.col),
wcols AS (SELECT inv, ln, c.col, list_sort(list(DISTINCT c.val)) AS vals
  FROM (SELECT inv, ln, unnest([{', '.join(f"{{'col': '{c}', 'val': coalesce({c}, chr(0))}}"
                                          for c in COLUMNS['invoice_lines'])}]) AS c FROM ws)
  GROUP BY inv, ln, c.col),
diff AS (SELECT ocols.inv, ocols.ln, list_sort(list(ocols.col)) AS cols
  FROM ocols JOIN wcols ON ocols.inv IS NOT DISTINCT FROM wcols.inv
    AND ocols.ln IS NOT DISTINCT FROM wcols.ln AND ocols.col = wcols.col
  WHERE ocols.vals <> wcols.vals GROUP BY ocols.inv, ocols.ln)
SELECT st.inv AS invoice_number, st.ln AS line_number, st.status,
  CASE WHEN st.status = 'changed' THEN coalesce(diff.cols, []::VARCHAR[])
       ELSE []::VARCHAR[] END AS changed_columns
FROM st LEFT JOIN diff ON diff.inv IS NOT DISTINCT FROM st.inv
  AND diff.ln IS NOT DISTINCT FROM st.ln"""


PARTITION = "fact_month"


def invoice_month(c: str = "invoice_date"):
    """First day of the invoice month (NULL for undated lines)."""
    return F.trunc(F.col(c), "month")


def write_fact_months(fact: DataFrame, table: str) -> None:
    """Write fact rows into ``table`` partitioned by invoice month.

    Only the months present in ``fact`` are replaced (dynamic partition
    overwrite). Rows are range-partitioned by (month, customer key) first, so
    each task writes few files and one large month is still spread over
    several tasks.
    """
    (fact.repartitionByRange(PARTITION, "key_cliente")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(table))


def refresh_fact(spark: SparkSession, table: str, new: Extracts) -> None:
    """Rewrite only the month partitions of ``table`` that the new delivery changes.

    ``table`` holds the fact partitioned by ``fact_month``. The new fact is reduced
    from the new delivery alone and compared with the stored one, so the older
    delivery's lines aren't read again. Months whose rows differ are replaced (at
    most twelve per year of invoices, so the driver receives a calendar-bounded
    list); a month left without rows is overwritten empty. A rerun changes nothing.
    """
    cleaned = clean_all(new)
    fresh = Scratch(spark, "fresh_fact").save(monthly_fact(cleaned.sales, enrich_customers(cleaned)), "fact")
    stored = (spark.read.option("basePath", table).parquet(table)
              .withColumn(PARTITION, F.col(PARTITION).cast("date")))
    months = changed_keys(stored, fresh, [PARTITION], list(star.FACT_COLUMNS)).collect()
    # Months with new rows are written together; NULL is the month of undated lines.
    written = [r[PARTITION] for r in months if r["_new"]]
    if written:
        wanted = F.col(PARTITION).isin([m for m in written if m is not None])
        if None in written:
            wanted = F.coalesce(wanted, F.lit(True))
        write_fact_months(fresh.filter(wanted), table)
    for month in (r[PARTITION] for r in months if not r["_new"]):
        part = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
        fresh.limit(0).drop(PARTITION).write.mode("overwrite").parquet(f"{table}/{PARTITION}={part}")


def monthly_fact(sales: DataFrame, enriched: DataFrame) -> DataFrame:
    """The numeric fact of ``sales`` with ``fact_month`` = its invoice month."""
    fact = star.fact_from_reduced(star.customer_days(sales), star.places(enriched),
                                  date_column="_invoice_date")
    return fact.withColumn(PARTITION, invoice_month("_invoice_date")).drop("_invoice_date")


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of the previous delivery, refreshed with the latest one.

    Builds the fact of the second-latest shared delivery into a month-
    partitioned table, applies the latest delivery with ``refresh_fact``
    and returns the stored result; it equals a full rebuild on the latest.
    """
    extracts = read_extracts(spark, folder)
    *_, old_date, new_date = shared_dates(extracts)
    old = extracts.map(lambda _, df: at_delivery(df, old_date))
    new = extracts.map(lambda _, df: at_delivery(df, new_date))
    table = f"{run_folder(spark, 'fact_refresh')}/ft_vendas"
    co = clean_all(old)
    write_fact_months(monthly_fact(co.sales, enrich_customers(co)), table)
    refresh_fact(spark, table, new)
    stored = spark.read.option("basePath", table).parquet(table)
    return stored.select(*star.FACT_COLUMNS)


INCREMENTAL_FACT_REFRESH_SQL = FACT_CTES + "\nSELECT * FROM fact"


def customer_churn_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Customers lost, gained and kept between consecutive customer deliveries.

    A customer is present in a delivery when it has a row with a readable
    key there. Presence in each delivery is joined with presence in the next
    one (by delivery number, so the join is on the customer key and the
    number, never a cross product).
    """
    raw = read_table(spark, folder, "customer_master")
    present = keyed_customers(raw).select("customerkey", DELIVERY).distinct()
    idx = delivery_index(present)
    last = idx.agg(F.max("_idx")).scalar()
    numbered = present.join(F.broadcast(idx), DELIVERY).select("customerkey", "_idx")
    current = numbered.withColumn("_here", F.lit(True))
    following = numbered.select("customerkey", (F.col("_idx") - 1).alias("_idx"),
                                F.lit(True).alias("_next"))
    pairs = (current.join(following, ["customerkey", "_idx"], "full")
             .filter((F.col("_idx") >= 1) & (F.col("_idx") < last)))
    counts = pairs.groupBy("_idx").agg(
        F.count_if(F.col("_here") & F.col("_next").isNull()).alias("lost"),
        F.count_if(F.col("_here").isNull() & F.col("_next")).alias("gained"),
        F.count_if(F.col("_here") & F.col("_next")).alias("kept"),
    )
    dates = idx.select(F.col("_idx"), F.col(DELIVERY).alias("from_delivery"))
    nexts = idx.select((F.col("_idx") - 1).alias("_idx"), F.col(DELIVERY).alias("to_delivery"))
    return (counts.join(dates, "_idx").join(nexts, "_idx")
            .select("from_delivery", "to_delivery", "lost", "gained", "kept"))


CUSTOMER_CHURN_BY_DELIVERY_SQL = f"""WITH k AS (SELECT DISTINCT customerkey, dt_foto
  FROM ({_keyed_customers_sql()})),
d AS (SELECT dt_foto, row_number() OVER (ORDER BY dt_foto) AS i
      FROM (SELECT DISTINCT dt_foto FROM k)),
p AS (SELECT k.customerkey, d.i FROM k JOIN d USING (dt_foto)),
pairs AS (SELECT a.i AS i, b.i AS j FROM d a JOIN d b ON b.i = a.i + 1)
SELECT da.dt_foto AS from_delivery, db.dt_foto AS to_delivery,
  (SELECT count(*) FROM p x WHERE x.i = pairs.i AND NOT EXISTS
     (SELECT 1 FROM p y WHERE y.i = pairs.j AND y.customerkey = x.customerkey)) AS lost,
  (SELECT count(*) FROM p y WHERE y.i = pairs.j AND NOT EXISTS
     (SELECT 1 FROM p x WHERE x.i = pairs.i AND x.customerkey = y.customerkey)) AS gained,
  (SELECT count(*) FROM p x JOIN p y ON x.customerkey = y.customerkey
     WHERE x.i = pairs.i AND y.i = pairs.j) AS kept
FROM pairs JOIN d da ON da.i = pairs.i JOIN d db ON db.i = pairs.j"""


CORRECTION_MEASURES = ["sales_quantity", "sales_amount", "sales_cost_amount",
                       "sales_margin_amount"]


def corrected_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of both of the last two sales deliveries whose measures changed.

    A line (invoice and line number read by the integer rule) is corrected
    when its set of distinct (quantity, amount, cost, margin) versions differs
    between the deliveries. Before and after values sum the distinct versions
    of each delivery; amount_change is after minus before, in cents.
    """
    raw = read_table(spark, folder, "invoice_lines")
    *_, old_date, new_date = delivery_dates(raw)

    def lines(date: str) -> DataFrame:
        # The raw table is filtered, so the date reaches the scan.
        return keyed_lines(at_delivery(raw, date)).select(*LINE_KEYS, *CORRECTION_MEASURES).distinct()

    def sums(date: str, suffix: str) -> DataFrame:
        return lines(date).groupBy(*LINE_KEYS).agg(F.sum("sales_quantity").alias(f"quantity_{suffix}"),
                                                   F.sum("sales_amount").alias(f"_amount_{suffix}"))

    corrected = changed_keys(lines(old_date), lines(new_date), LINE_KEYS, CORRECTION_MEASURES).filter("_old and _new")
    changed = (sums(old_date, "before").join(sums(new_date, "after"), LINE_KEYS)
               .join(corrected, LINE_KEYS, "left_semi"))
    return changed.select(
        *LINE_KEYS, "quantity_before", "quantity_after",
        to_cents("_amount_before").alias("amount_before"),
        to_cents("_amount_after").alias("amount_after"),
        to_cents(F.col("_amount_after") - F.col("_amount_before")).alias("amount_change"))


CORRECTED_INVOICE_LINES_SQL = f"""WITH k AS (SELECT DISTINCT invoice_number, line_number, dt_foto,
    sales_quantity, sales_amount, sales_cost_amount, sales_margin_amount
  FROM ({_LINE_SELECT})),
dates AS (SELECT dt_foto, row_number() OVER (ORDER BY dt_foto DESC) AS r
          FROM (SELECT DISTINCT dt_foto FROM invoice_lines)),
p AS (SELECT invoice_number, line_number, dt_foto, sum(sales_quantity) AS q,
    sum(sales_amount) AS a,
    list_sort(list(row(sales_quantity, sales_amount, sales_cost_amount,
      sales_margin_amount)::VARCHAR)) AS s
  FROM k GROUP BY invoice_number, line_number, dt_foto),
o AS (SELECT * FROM p WHERE dt_foto = (SELECT dt_foto FROM dates WHERE r = 2)),
n AS (SELECT * FROM p WHERE dt_foto = (SELECT dt_foto FROM dates WHERE r = 1))
SELECT o.invoice_number, o.line_number, CAST(o.q AS BIGINT) AS quantity_before,
  CAST(n.q AS BIGINT) AS quantity_after,
  CAST(round(o.a, 2) AS DECIMAL(38,2)) AS amount_before,
  CAST(round(n.a, 2) AS DECIMAL(38,2)) AS amount_after,
  CAST(round(n.a - o.a, 2) AS DECIMAL(38,2)) AS amount_change
FROM o JOIN n USING (invoice_number, line_number) WHERE o.s <> n.s"""

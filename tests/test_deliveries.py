"""Jobs over successive deliveries against their reference SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reference_checks import assert_same_rows, data_dir, multiset, rows_of
from starmart.plans import deliveries
from starmart.sources.tables import COLUMNS, read_table

NAMES = ["current_customers_upsert", "invoice_lines_upsert", "customer_attribute_history",
         "delivery_diff_invoice_lines", "incremental_fact_refresh", "customer_churn_by_delivery",
         "corrected_invoice_lines"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_delivery_job_matches_reference(spark, folder, name):
    path = data_dir(folder)
    job = getattr(deliveries, name)
    sql = getattr(deliveries, name.upper() + "_SQL")
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("job, source, rows", [
    (deliveries.current_customers_upsert, "customer_master", deliveries.keyed_customers),
    (deliveries.invoice_lines_upsert, "invoice_lines", deliveries.keyed_lines)])
def test_merging_the_first_delivery_again_changes_nothing(spark, tmp_path, job, source, rows):
    folder, table = data_dir("odd"), str(tmp_path / "table")
    first = multiset(rows_of(job(spark, folder, table)))
    raw = read_table(spark, folder, source)
    oldest = rows(raw).filter(F.col("dt_foto") == deliveries.delivery_dates(raw)[0])
    keys = deliveries.CUSTOMER_KEY if source == "customer_master" else deliveries.LINE_KEYS
    assert multiset(rows_of(deliveries.merged_table(spark, oldest, keys, table))) == first
    assert multiset(rows_of(job(spark, folder, table))) == first


def test_refresh_rerun_is_stable(spark, tmp_path):
    from starmart.sources.tables import at_delivery, read_extracts
    from starmart.operators.stage import clean_all, enrich_customers
    extracts = read_extracts(spark, data_dir("sf0.001"))
    *_, old_date, new_date = deliveries.shared_dates(extracts)
    old = extracts.map(lambda _, df: at_delivery(df, old_date))
    new = extracts.map(lambda _, df: at_delivery(df, new_date))
    table = str(tmp_path / "fact")
    co = clean_all(old)
    deliveries.write_fact_months(deliveries.monthly_fact(co.sales, enrich_customers(co)), table)
    deliveries.refresh_fact(spark, table, new)
    first = multiset(rows_of(spark.read.parquet(table)))
    deliveries.refresh_fact(spark, table, new)
    assert multiset(rows_of(spark.read.parquet(table))) == first


def test_refresh_empties_a_vanished_month(spark, tmp_path):
    from starmart.operators import star
    from starmart.operators.stage import clean_all, enrich_customers
    from starmart.plans.deliveries import invoice_month
    from starmart.sources.tables import SALES, at_delivery, read_extracts
    extracts = read_extracts(spark, data_dir("sf0.001"))
    *_, old_date, new_date = deliveries.shared_dates(extracts)
    old = extracts.map(lambda _, df: at_delivery(df, old_date))
    new = extracts.map(lambda _, df: at_delivery(df, new_date))
    # Drop every line of the old delivery's months from the new delivery, so
    # those month partitions must end up empty.
    old_months = [r[0] for r in clean_all(old).sales.select(invoice_month()).distinct()
                  .collect() if r[0] is not None]
    assert old_months
    from starmart.functions.parsing import parse_date
    keep = ~F.trunc(parse_date("invoice_date"), "month").isin(old_months)
    new = new.map(lambda name, df: df.filter(F.coalesce(keep, F.lit(True)))
                  if name == SALES else df)
    table = str(tmp_path / "fact")
    co = clean_all(old)
    deliveries.write_fact_months(deliveries.monthly_fact(co.sales, enrich_customers(co)), table)
    deliveries.refresh_fact(spark, table, new)
    cn = clean_all(new)
    want = multiset(rows_of(star.fact_sales(cn.sales, enrich_customers(cn))))
    got = multiset(rows_of(spark.read.parquet(table).drop("fact_month")))
    assert got == want


def test_refresh_rewrites_only_the_changed_month(spark, tmp_path):
    from starmart.functions.parsing import parse_date
    from starmart.operators import star
    from starmart.operators.stage import clean_all, enrich_customers
    from starmart.sources.tables import SALES, latest_extracts, read_extracts
    _, latest = latest_extracts(read_extracts(spark, data_dir("sf0.001")))
    # The same delivery twice, with one line's amount changed in the second.
    target = (latest.sales.filter(parse_date("invoice_date").isNotNull())
              .orderBy("invoice_number", "line_number").first())
    changed = ((F.col("invoice_number") == target["invoice_number"])
               & (F.col("line_number") == target["line_number"]))
    new = latest.map(lambda name, df: df.withColumn(
        "sales_amount", F.when(changed, F.lit("999999,99")).otherwise(F.col("sales_amount")))
        if name == SALES else df)
    table = tmp_path / "fact"
    co = clean_all(latest)
    deliveries.write_fact_months(deliveries.monthly_fact(co.sales, enrich_customers(co)),
                                 str(table))
    before = {p.parent.name: p.stat().st_mtime_ns for p in table.glob("*/*.parquet")}
    deliveries.refresh_fact(spark, str(table), new)
    after = {p.parent.name: p.stat().st_mtime_ns for p in table.glob("*/*.parquet")}
    month = parse_date(F.lit(target["invoice_date"]))
    month_dir = "fact_month=" + spark.range(1).select(F.trunc(month, "month")).first()[0].isoformat()
    rewritten = {name for name in before if after.get(name) != before[name]}
    assert rewritten == {month_dir}
    cn = clean_all(new)
    assert multiset(rows_of(spark.read.parquet(str(table)).drop("fact_month"))) == multiset(
        rows_of(star.fact_sales(cn.sales, enrich_customers(cn))))


HISTORY = "k int, a int, b int, dt_foto string"


def test_history_of_hand_made_deliveries(spark, tmp_path):
    """A value that moves to a neighbouring empty column is a change; so is a missing delivery."""
    rows = spark.createDataFrame([
        (1, 5, None, "d1"), (1, None, 5, "d2"), (1, None, 5, "d3"), (2, 7, 7, "d1"), (2, 7, 7, "d3"),
        (3, 1, 1, "d1"), (3, 1, 1, "d2"), (3, 1, 1, "d2"), (3, 1, 1, "d3"), (3, 2, 2, "d3")], HISTORY)
    want = {(1, 5, None, "d1", "d2", False), (1, None, 5, "d2", None, True), (2, 7, 7, "d1", "d2", False),
            (2, 7, 7, "d3", None, True), (3, 1, 1, "d1", "d3", False), (3, 1, 1, "d3", None, True),
            (3, 2, 2, "d3", None, True)}
    table, dates = tmp_path / "history", ["d1", "d2", "d3"]
    for _ in range(2):  # the second run finds all deliveries applied
        found = deliveries.record_history(spark, rows, dates, "k", ["a", "b"], str(table)).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want
    # A delivery whose write stopped on the way is taken up again.
    (table / "vd3/_SUCCESS").unlink()
    assert set(map(tuple, deliveries.record_history(spark, rows, dates, "k", ["a", "b"], str(table)).collect())) == want


@pytest.mark.parametrize("empty", ["d2", "d3"])
def test_delivery_without_readable_keys_closes_all_rows(spark, tmp_path, empty):
    """Made-up customers: one delivery holds only rows whose key can't be read."""
    columns = [c for c in COLUMNS["customer_master"] if c != "customerkey"]
    rows = [{"customerkey": "x" if d == empty else "7", "dt_foto": d} | dict.fromkeys(columns, "1") for d in ("d1", "d2", "d3")]
    schema = ", ".join(f"{c} string" for c in (*COLUMNS["customer_master"], "dt_foto"))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "customer_master.parquet"))
    for t in set(COLUMNS) - {"customer_master"}:
        spark.createDataFrame([], ", ".join(f"{c} string" for c in (*COLUMNS[t], "dt_foto"))).write.parquet(str(tmp_path / f"{t}.parquet"))
    found = deliveries.customer_attribute_history(spark, str(tmp_path))
    assert sorted((r.valid_from, r.valid_to) for r in found.collect()) == (
        [("d1", "d2"), ("d3", None)] if empty == "d2" else [("d1", "d3")])


def test_diff_of_hand_made_deliveries(spark):
    from starmart.operators.merge import delivery_diff

    schema = "inv string, ln string, a string, b string"
    old = spark.createDataFrame([("1", "1", "5", None), (None, "1", "x", "x"), ("2", "1", "y", "y"), ("2", "2", "z", "z"),
                                 ("3", "1", "q", None)], schema)
    new = spark.createDataFrame([("1", "1", None, "5"), (None, "1", "x", "x"), ("2", "1", "y", "y"), ("2", "1", "y", "y"),
                                 ("2", "3", "n", "n"), ("9", "1", "far", "far"), ("3", "1", "q", None), ("3", "1", "r", None)], schema)
    keys = {"inv": F.col("inv"), "ln": F.col("ln")}
    got = {(r.inv, r.ln): (r.status, r.changed_columns) for r in
           delivery_diff(old, new, keys, ["a", "b"], scope_key="inv").collect()}
    assert got == {("1", "1"): ("changed", ["a", "b"]), (None, "1"): ("unchanged", []), ("2", "1"): ("unchanged", []),
                   ("2", "2"): ("removed", []), ("2", "3"): ("added", []), ("3", "1"): ("changed", ["a"])}


def test_diff_of_many_lines_does_not_sort_the_new_delivery(spark, monkeypatch):
    from starmart.operators import merge

    plans, save = [], merge.Scratch.save

    def saved(scratch, df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(scratch, df, name)

    monkeypatch.setattr(merge.Scratch, "save", saved)
    lines = spark.createDataFrame([("1", "a"), ("2", "b")], "inv string, a string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = merge.delivery_diff(lines, lines, {"inv": F.col("inv")}, ["a"], scope_key="inv").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.inv, r.status) for r in found) == [("1", "unchanged"), ("2", "unchanged")]
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]

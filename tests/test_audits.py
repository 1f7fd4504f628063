"""Audits of the extracts and of the star against their reference SQL."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir, rows_of
from starmart.operators import quality
from starmart.plans import audits
from starmart.sources.tables import COLUMNS, SALES, text_schema

NAMES = [
    "duplicate_customer_keys", "duplicate_address_keys", "repeated_invoice_lines",
    "profile_missing_values", "profile_column_types", "unparseable_sales_values",
    "dropped_sales_lines", "customers_without_address", "check_star_rules",
    "fact_reconciliation", "delivery_row_counts", "read_latest_delivery",
    "surrogate_key_map", "calendar_full_range", "late_postings_by_delivery",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_reference(spark, folder, name):
    path = data_dir(folder)
    job = getattr(audits, name)
    sql = getattr(audits, name.upper() + "_SQL")
    assert_same_rows(job(spark, path), sql, path)


def test_fact_totals_reconcile(spark):
    rows = rows_of(audits.fact_reconciliation(spark, data_dir("sf0.01")))
    assert len(rows) == 4
    for measure, stage_total, fact_total, difference in rows:
        assert difference == 0, measure


def test_star_rules_hold_except_the_undated_member(spark):
    got = dict(rows_of(audits.check_star_rules(spark, data_dir("sf0.001"))))
    assert set(got) == {
        "repeated_customer_key", "repeated_time_key", "repeated_location_key",
        "orphan_customer_key", "orphan_time_key", "orphan_location_key",
        "empty_text", "null_number"}
    assert got["orphan_customer_key"] == got["orphan_time_key"] == got["orphan_location_key"] == 0
    assert got["empty_text"] == 0
    assert got["repeated_time_key"] == 0


def test_row_counts_tell_rows_apart_without_shuffling_them(spark, tmp_path):
    """Made-up rows that differ only in NULL, '' and where a separator stands."""
    for table, columns in COLUMNS.items():
        first, second, *rest = columns
        rows = [dict.fromkeys(rest, "x") | {first: a, second: b, "dt_foto": "20240701"}
                for a, b in ((None, "1"), ("", "1"), ("1", None), ("1", ""), ('1","', "2"), ("1", '","2'), ("1", ""))]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*columns, "dt_foto"))).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    found = audits.delivery_row_counts(spark, str(tmp_path))
    assert {(r.rows, r.distinct_rows) for r in found.collect()} == {(7, 6)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "item_class" in line.partition("], [")[0]]


def test_white_space_is_searched_only_in_values_that_do_not_read(spark):
    rows = spark.createDataFrame([], text_schema(SALES))
    plan = quality.unreadable_sales_values(rows)._jdf.queryExecution().analyzed().toString()
    assert plan.index("regexp_extract(customerkey") < plan.index("btrim(customerkey")

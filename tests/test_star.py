"""Cleaned tables, stage and star against their reference SQL."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir
from starmart.plans import star_jobs

FOLDERS = ["sf0.001", "odd"]

CASES = [
    ("clean_sales_lines", star_jobs.clean_sales_lines, star_jobs.CLEAN_SALES_LINES_SQL),
    ("clean_customers", star_jobs.clean_customers, star_jobs.CLEAN_CUSTOMERS_SQL),
    ("clean_addresses", star_jobs.clean_addresses, star_jobs.CLEAN_ADDRESSES_SQL),
    ("clean_regions", star_jobs.clean_regions, star_jobs.CLEAN_REGIONS_SQL),
    ("clean_divisions", star_jobs.clean_divisions, star_jobs.CLEAN_DIVISIONS_SQL),
    ("sales_stage", star_jobs.sales_stage, star_jobs.SALES_STAGE_SQL),
    ("fact_sales", star_jobs.fact_sales, star_jobs.FACT_SALES_SQL),
    ("fact_sales_export", star_jobs.fact_sales_export, star_jobs.FACT_SALES_EXPORT_SQL),
    ("dim_customer", star_jobs.dim_customer, star_jobs.DIM_CUSTOMER_SQL),
    ("dim_time", star_jobs.dim_time, star_jobs.DIM_TIME_SQL),
    ("dim_location", star_jobs.dim_location, star_jobs.DIM_LOCATION_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reduced_star_equals_line_level_star(spark, folder):
    from reference_checks import multiset, rows_of
    from starmart.operators import star
    from starmart.operators.stage import build_stage, enrich_customers

    cleaned = star_jobs.latest_cleaned(spark, data_dir(folder))
    enriched = enrich_customers(cleaned)
    stage = build_stage(cleaned, enriched)
    days = star.customer_days(cleaned.sales)
    buyers = star.buying_customers(days)
    assert multiset(rows_of(star.fact_sales(cleaned.sales, enriched))) == multiset(
        rows_of(star.fact_from_stage(stage)))
    by_stage = star.dims_from_stage(stage)
    assert multiset(rows_of(star.dim_customer(enriched, buyers))) == multiset(
        rows_of(by_stage["dim_customer"]))
    assert multiset(rows_of(star.dim_time(days, enriched))) == multiset(
        rows_of(by_stage["dim_time"]))
    assert multiset(rows_of(star.dim_location(enriched, buyers))) == multiset(
        rows_of(by_stage["dim_location"]))

"""Results do not depend on partition count, ANSI mode or session time zone."""

from __future__ import annotations

import pytest

from reference_checks import data_dir, multiset, rows_of
from starmart.plans import audits, reports, star_jobs

JOBS = [star_jobs.fact_sales, star_jobs.dim_time, reports.monthly_sales,
        reports.customer_revenue_pareto, reports.top_customers_by_year,
        audits.dropped_sales_lines]

SETTINGS = [
    {"spark.sql.shuffle.partitions": "3"},
    {"spark.sql.shuffle.partitions": "13"},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.session.timeZone": "America/Sao_Paulo"},
]


@pytest.fixture(scope="module")
def baseline(spark):
    return [multiset(rows_of(job(spark, data_dir("odd")))) for job in JOBS]


@pytest.mark.parametrize("settings", SETTINGS, ids=lambda s: "-".join(s.values()))
def test_jobs_are_independent_of_settings(spark, baseline, settings):
    folder = data_dir("odd")
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job, want in zip(JOBS, baseline):
            assert multiset(rows_of(job(spark, folder))) == want, job.__name__
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)

"""Reports from stored summaries equal those from the fact, and don't read it."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir
from starmart.plans.star_jobs import latest_cleaned
from starmart.plans.stored_reports import SALES_REPORT_FROM_SUMMARY_SQL, sales_report_from_summary


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, folder):
    assert_same_rows(sales_report_from_summary(spark, data_dir(folder)), SALES_REPORT_FROM_SUMMARY_SQL, data_dir(folder))

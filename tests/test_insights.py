"""Customer, product and correction questions against their reference SQL."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir
from starmart.plans import insights
from starmart.sources.tables import SOURCES

TABLES = (*SOURCES, insights.CUSTOMER_ARCHIVE, insights.INVOICE_ARCHIVE)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["revenue_hidden_by_zero_fill", "items_bought_together", "customer_cohort_retention",
                                  "customer_churn_revenue", "corrections_by_invoice_month", "similar_customer_names"])
def test_matches_reference(spark, folder, name):
    job, sql = getattr(insights, name), getattr(insights, f"{name.upper()}_SQL")
    found = job(spark, data_dir(folder)).cache()
    assert name in ("items_bought_together", "similar_customer_names") or found.count() > 0
    assert_same_rows(found, sql, data_dir(folder), TABLES)

"""Sales reports against their reference SQL."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir
from starmart.plans import reports

NAMES = [
    "monthly_sales", "sales_by_region_division", "sales_by_place",
    "sales_by_business_family", "sales_by_line_of_business", "margin_by_item_class",
    "sales_rep_performance", "discount_by_month", "delivery_delay_by_month",
    "daily_sales_series", "quarterly_sales_by_region", "invoices_per_customer_histogram",
    "yearly_growth_by_region", "running_revenue_by_year", "customer_revenue_pareto",
    "top_items_by_revenue", "top_customers_by_year", "top_cities_by_revenue",
    "customer_purchase_summary", "new_vs_returning_customers",
    "average_invoice_value_by_month", "sales_rollup_region_division",
    "sales_cube_year_division", "sales_report_by_attributes", "sales_by_unit_of_measure",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, folder, name):
    path = data_dir(folder)
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(job(spark, path), sql, path)

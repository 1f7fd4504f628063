"""Jobs give the same rows from a stored delivery as from its folder, without shuffling its sales lines."""

from __future__ import annotations

import pytest

from reference_checks import data_dir, multiset, rows_of
from starmart.operators.joins import SALT
from starmart.plans import reports, star_jobs
from starmart.sources.stored_delivery import store_delivery


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    cleaned = star_jobs.latest_cleaned(spark, data_dir("sf0.001"))
    for _ in range(2):  # the second call replaces what the first wrote
        found = store_delivery(cleaned, "starmart_stored_test", str(tmp_path_factory.mktemp("stored") / "tables"))
    return found


@pytest.mark.parametrize("job", [star_jobs.sales_stage, star_jobs.fact_sales, star_jobs.dim_customer, reports.monthly_sales,
                                 reports.sales_rep_performance, reports.customer_revenue_pareto])
def test_same_rows(spark, stored, job):
    found, want = job(spark, stored), job(spark, data_dir("sf0.001"))
    assert found.columns == want.columns
    assert multiset(rows_of(found)) == multiset(rows_of(want))


def test_stage_does_not_shuffle_the_sales_lines(spark, stored):
    assert spark.table("starmart_stored_test.sales").agg({SALT: "max"}).first()[0] > 0  # a hot customer is spread
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = star_jobs.sales_stage(spark, stored)._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set(key, before)
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "sales_cost_amount" in line)
    assert "Bucketed: true" in plan[scan]
    # What stands above the scan in the tree, up to the join.
    depth, above = plan[scan].index("FileScan"), []
    for line in reversed(plan[:scan]):
        start = len(line) - len(line.lstrip(" :+-"))
        if start < depth:
            above.append(line)
            depth = start
        if "SortMergeJoin" in line and start <= depth:
            break
    assert "SortMergeJoin" in above[-1] and not any("Exchange" in line for line in above)

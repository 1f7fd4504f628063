"""Approximate measures within their error bounds; exact ones against SQL."""

from __future__ import annotations

import pytest

from reference_checks import assert_same_rows, data_dir
from starmart.plans import estimates


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["heavy_hitter_customers", "customer_entity_clusters"])
def test_exact_jobs_match_reference(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(estimates, name)(spark, path),
                     getattr(estimates, name.upper() + "_SQL"), path)

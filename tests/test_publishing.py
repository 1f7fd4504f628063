"""Customer versions, and stars that are published only if they are sound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reference_checks import assert_same_rows, data_dir
from starmart.operators.versions import attribute_versions, with_version_at
from starmart.plans.customer_versions import STAR_WITH_CUSTOMER_HISTORY_SQL, star_with_customer_history
from starmart.plans.insights import CUSTOMER_ARCHIVE
from starmart.plans.publishing import NO_SALES, publish_star
from starmart.sources.published import PublishedTables
from starmart.sources.tables import SOURCES, latest_extracts, read_extracts


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sales_per_customer_version(spark, folder, scratch_dir):
    found = star_with_customer_history(spark, data_dir(folder), scratch_dir)
    assert_same_rows(found, STAR_WITH_CUSTOMER_HISTORY_SQL, data_dir(folder), (*SOURCES, CUSTOMER_ARCHIVE))
    dimension = spark.read.parquet(f"{scratch_dir}/dim_clientes")
    assert dimension.count() == dimension.select("customerkey", "valid_from").distinct().count()


def test_version_of_the_day(spark):
    """Made-up deliveries: key 1 changes and changes back, and is missing from one; key 2 repeats with two values."""
    rows = spark.createDataFrame([
        (1, "a", "20240101"), (1, "b", "20240201"), (1, "b", "20240401"), (1, "a", "20240501"),
        (2, None, "20240201"), (2, "z", "20240201")], "k int, v string, dt_foto string")
    versions = attribute_versions(rows, "k", ["v"])
    assert sorted(map(tuple, versions.collect())) == [
        (1, "a", "20240101", "20240201"), (1, "a", "20240501", None), (1, "b", "20240201", "20240501"), (2, "z", "20240201", None)]
    sales = spark.createDataFrame([(1, "2023-05-05"), (1, "2024-02-01"), (1, "2024-03-31"), (1, "2024-06-01"), (1, None),
                                   (2, "2024-01-01"), (3, "2024-01-01")], "k int, day string").withColumn("day", F.to_date("day"))
    found = {(r.k, str(r.day)): (r.valid_from, r.v) for r in with_version_at(sales, versions, "k", "day", ["v"]).collect()}
    assert found == {(1, "2023-05-05"): ("20240101", "a"), (1, "2024-02-01"): ("20240201", "b"), (1, "2024-03-31"): ("20240201", "b"),
                     (1, "2024-06-01"): ("20240501", "a"), (1, "None"): ("20240101", "a"), (2, "2024-01-01"): ("20240201", "z"),
                     (3, "2024-01-01"): (None, None)}


def test_broken_delivery_leaves_the_published_star(spark, scratch_dir):
    day, delivery = latest_extracts(read_extracts(spark, data_dir("sf0.001")))
    broken = delivery.map(lambda name, rows: rows.limit(0) if name == "division_codes" else rows)
    store = PublishedTables(spark, scratch_dir)
    assert publish_star(spark, broken, day, scratch_dir) == {NO_SALES: 1} and store.read() == {}
    assert publish_star(spark, delivery, day, scratch_dir) == {}
    before = store.read()["ft_vendas"]
    assert publish_star(spark, broken, "later", scratch_dir) == {NO_SALES: 1}
    tables = store.read()
    assert tables["ft_vendas"].inputFiles() == before.inputFiles() and before.count() > 0
    assert tables["delivery"].first().dt_foto == day


def test_stopped_publication_shows_nothing(spark, scratch_dir):
    store = PublishedTables(spark, scratch_dir)
    good = {"a": spark.range(3), "b": spark.range(4)}
    assert store.publish(good, lambda written: {"rows": 0}) == {}
    broken = {"a": spark.range(5), "b": spark.range(4).select(F.raise_error(F.lit("stopped")).alias("id"))}
    with pytest.raises(Exception, match="stopped"):
        store.publish(broken, lambda written: {})
    assert store.read()["a"].count() == 3
    assert store.publish({"a": spark.range(7)}, lambda written: {"rows": written["a"].count() - 7}) == {}
    assert {name: t.count() for name, t in store.read().items()} == {"a": 7}

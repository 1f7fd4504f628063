"""Delimited reading, CSV export and snapshot loads, as round trips on small files."""

from __future__ import annotations

import csv
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reference_checks import data_dir, rows_of
from starmart.plans import audits
from starmart.sources.delimited import read_delimited
from starmart.sources.snapshots import (
    create_snapshot_tables,
    load_delivery,
    load_rows,
    partition_dates,
    replaced_loads,
    snapshot_counts,
    snapshot_scan,
)
from starmart.sources.workspace import join_files


def _write(path, text: str, newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.replace("\n", newline).encode("utf-8"))


def test_positional_read(spark, tmp_path):
    _write(tmp_path / "x" / "part.csv", 'A;B;C\n3\n4;a;b;c\n2;"a;b"\n;;\n', newline="\r\n")
    rows = rows_of(read_delimited(spark, str(tmp_path / "x"), ["p", "q", "r"]))
    assert sorted(rows, key=str) == sorted([
        ("3", None, None), ("4", "a", "b"), ("2", '"a', 'b"'), (None, None, None)], key=str)


def test_quarantine_is_kept_beside_the_cleaned_sales(spark, tmp_path):
    found = audits.unparseable_sales_values(spark, data_dir("odd"), str(tmp_path / "out"))
    assert found.count() == spark.read.parquet(str(tmp_path / "out/quarantine")).count() > 0
    assert spark.read.parquet(str(tmp_path / "out/sales")).count() > 0


def test_reload_replaces_only_its_date(spark, tmp_path):
    db = "starmart_reload_test"
    loc = str(tmp_path / "snap")
    create_snapshot_tables(spark, db, loc, tables=["region_codes"])
    _write(tmp_path / "d1" / "f.csv", "code;name\n0;A\n1;B\n")
    _write(tmp_path / "d2" / "f.csv", "code;name\n0;A\n1;B\n2;C\n")
    _write(tmp_path / "empty" / "f.csv", "code;name\n")
    load_delivery(spark, db, "region_codes", str(tmp_path / "d1"), "20240701")
    load_delivery(spark, db, "region_codes", str(tmp_path / "d2"), "20240702")
    load_delivery(spark, db, "region_codes", str(tmp_path / "d2"), "20240702")
    counts = dict((r[1], r[2]) for r in rows_of(snapshot_counts(spark, db, ["region_codes"])))
    assert counts == {"20240701": 2, "20240702": 3}
    load_delivery(spark, db, "region_codes", str(tmp_path / "empty"), "20240702")
    assert snapshot_scan(spark, db, "region_codes", "20240702").count() == 0
    assert snapshot_scan(spark, db, "region_codes", "20240701").count() == 2
    # The emptied date no longer counts as the latest, also for a session that attaches to the folder anew.
    for _ in range(2):
        assert partition_dates(spark, f"{db}.region_codes") == {"20240701"}
        assert snapshot_scan(spark, db, "region_codes").count() == 2
        spark.sql(f"DROP TABLE {db}.region_codes")
        create_snapshot_tables(spark, db, loc, tables=["region_codes"])
    assert len(replaced_loads(spark, loc, "region_codes")) == 2
    with pytest.raises(ValueError):
        load_delivery(spark, db, "region_codes", str(tmp_path / "d1"), "2024-07-01")


def test_stopped_reload_keeps_the_old_rows(spark, tmp_path):
    db, loc = "starmart_stopped_reload_test", str(tmp_path / "snap")
    create_snapshot_tables(spark, db, loc, tables=["region_codes"])
    rows = spark.range(100).selectExpr("string(id) region_code", "'old' region_name")
    load_rows(spark, db, "region_codes", rows, "20240701")
    stop = F.when(F.col("region_code") == "99", F.raise_error(F.lit("stopped"))).otherwise("new")
    with pytest.raises(PySparkException, match="stopped"):
        load_rows(spark, db, "region_codes", rows.repartition(4).withColumn("region_name", stop), "20240701")
    for _ in range(2):
        assert [tuple(r) for r in snapshot_scan(spark, db, "region_codes").groupBy("region_name").count().collect()] == [("old", 100)]
        spark.sql(f"DROP TABLE {db}.region_codes")
        create_snapshot_tables(spark, db, loc, tables=["region_codes"])


def test_lines_with_a_wrong_number_of_fields_are_kept_whole(spark, tmp_path):
    db = "starmart_malformed_test"
    create_snapshot_tables(spark, db, str(tmp_path / "snap"), tables=["region_codes"])
    _write(tmp_path / "f" / "f.csv", 'code;name\n0;A\n1;"B;C"\n2\n\n3;\n;;\n')
    load_delivery(spark, db, "region_codes", str(tmp_path / "f"), "20240701")
    assert snapshot_scan(spark, db, "region_codes").count() == 5
    found = snapshot_scan(spark, db, "region_codes_malformed").select("fields", "expected", "line")
    assert sorted(rows_of(found)) == [(1, 2, "2"), (3, 2, '1;"B;C"'), (3, 2, ";;")]


def test_file_systems_that_can_join_files_do_it_themselves(spark, tmp_path, monkeypatch):
    from starmart.sources import workspace

    class Joining:
        """A local file system that notes what it is asked to join."""
        joined: list[str] = []

        def __init__(self, fs):
            self.create = fs.create

        def concat(self, target, parts):
            self.joined.extend(p.toString() for p in parts)

    plain = workspace._file_system
    monkeypatch.setattr(workspace, "_file_system", lambda *a: (Joining(plain(*a)[0]), plain(*a)[1]))
    join_files(spark, ["/made/up/1", "/made/up/2"], str(tmp_path / "all.csv"), "head\n")
    assert Joining.joined == ["/made/up/1", "/made/up/2"] and (tmp_path / "all.csv").read_text() == "head\n"


def test_columns_with_few_repeats_are_stored_without_a_dictionary(spark, scratch_dir):
    """Each code comes twice, each name 4,000 times."""
    database = "starmart_" + uuid.uuid4().hex[:12]
    create_snapshot_tables(spark, database, f"{scratch_dir}/snapshots")
    rows = spark.range(0, 20_000, 1, 1).selectExpr(
        "cast(id div 2 as string) AS region_code", "cast(id % 5 as string) AS region_name")
    load_rows(spark, database, "region_codes", rows, "20240701")
    stored, jvm = spark.table(f"{database}.region_codes").inputFiles()[0], spark.sparkContext._jvm
    options = jvm.org.apache.orc.OrcFile.readerOptions(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.orc.OrcFile.createReader(jvm.org.apache.hadoop.fs.Path(stored), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    assert [footer.getColumns(i).getKind().toString() for i in (1, 2)] == ["DIRECT_V2", "DICTIONARY_V2"]

"""A hand-sized set of extracts run through the whole star, values checked by hand.

All rows below are made up for the test. Customer 1 comes twice (name case
and phone differ), customer 3 has no address, customer 4 an unknown region,
customer 5 no sales; one sale has an unknown customer and one is blank.
"""

from __future__ import annotations

import hashlib

import pytest

from reference_checks import rows_of
from starmart.plans import star_jobs
from starmart.sources.tables import COLUMNS

DAY = "20240702"


def H(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _table(spark, name, lines):
    cols = COLUMNS[name]
    rows = []
    for line in lines:
        values = line.split(";")
        values += [""] * (len(cols) - len(values))
        rows.append(tuple(v if v != "" else "" for v in values) + (DAY,))
    schema = ", ".join(f"`{c}` string" for c in cols + ("dt_foto",))
    return spark.createDataFrame(rows, schema)


def _sale(customer, date, invoice, qty, amount, cost, margin):
    values = {c: "" for c in COLUMNS["invoice_lines"]}
    values.update(customerkey=customer, invoice_date=date, invoice_number=invoice,
                  sales_quantity=qty, sales_amount=amount, sales_cost_amount=cost,
                  sales_margin_amount=margin)
    return ";".join(values[c] for c in COLUMNS["invoice_lines"])


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    tables = {
        "division_codes": ["1;International", "2;Domestic"],
        "region_codes": ["0;Canada", "1;Western", "2;Southern", "3;Northeast", "4;Central",
                         "5;International"],
        "customer_master": [
            "100;R1;1;Acme;1;G2;2;M1;555-01;1;S1;C",
            "100;R1;1;ACME;1;G2;2;M1;555-99;1;S1;C",
            "200;R2;1;Açaí;2;G2;1;   ;555-02;5;S2;C",
            "999;R3;1;Cedar;3;G2;2;;555-03;4;S3;C",
            "100;R1;1;Delta;4;G2;2;M1;555-04;9;S1;C",
            "100;R1;1;Echo;5;G2;2;M1;555-05;1;S1;C",
        ],
        "customer_addresses": ["100;Reno;US;a;;;;NV;89501", "200;  ;BR;b;;;;;"],
        "invoice_lines": [
            _sale("1", "28/04/2018", "10", "2", "100,50", "60,25", "40,25"),
            _sale("1", "28/04/2018", "10", "1", "49,50", "20", "29,50"),
            _sale("1", "28/04/2018", "11", "3", "10", "4,5", "5,5"),
            _sale("2", "5/1/2019", "12", "", "1.234,56", "7,10", "-7,10"),
            _sale("3", "31/02/2018", "13", "1.9", "20", "5", "15"),
            _sale("4", "28/04/2018", "14", "1", "9", "1", "8"),
            _sale("77", "28/04/2018", "15", "1", "9", "1", "8"),
            _sale("", "", "", "", "", "", ""),
        ],
    }
    for name, lines in tables.items():
        _table(spark, name, lines).write.parquet(f"{folder}/{name}.parquet")
    return folder


D1 = H("2018-04-28 00:00:00|2018|4|28")
D2 = H("2019-01-05 00:00:00|2019|1|5")


def test_stage_rows(spark, golden_dir):
    assert star_jobs.sales_stage(spark, golden_dir).count() == 5


def test_dimensions(spark, golden_dir):
    assert set(rows_of(star_jobs.dim_customer(spark, golden_dir))) == {
        (H("1"), "R1", "ACME", "M1", "C"),
        (H("2"), "R2", "AÇAÍ", "Não Informado", "C"),
        (H("3"), "R3", "CEDAR", "Não Informado", "C"),
    }
    times = {(r[0], r[2], r[3], r[4], r[5]) for r in rows_of(star_jobs.dim_time(spark, golden_dir))}
    assert times == {(D1, 2018, 4, 28, 2), (D2, 2019, 1, 5, 1), (H(""), None, None, None, None)}
    assert set(rows_of(star_jobs.dim_location(spark, golden_dir))) == {
        (H("2|1|100"), "Domestic", "Western", "US", "NV", "Reno"),
        (H("1|5|200"), "International", "International", "BR", "Não Informado",
         "Não Informado"),
        (H("2|4"), "Domestic", "Central", "Não Informado", "Não Informado", "Não Informado"),
    }


def test_fact_export(spark, golden_dir):
    assert set(rows_of(star_jobs.fact_sales_export(spark, golden_dir))) == {
        (H("1"), D1, H("2|1|100"), 2, "6", "160,0", "84,75", "75,25"),
        (H("2"), D2, H("1|5|200"), 1, "0", "0,0", "7,1", "-7,1"),
        (H("3"), H(""), H("2|4"), 1, "1", "20,0", "5,0", "15,0"),
    }
    assert H("1").startswith("6b86b273") and D1.startswith("f31786bd")
    assert H("2|1|100").startswith("3838942d") and H("").startswith("e3b0c442")


def _write_tables(spark, folder, tables, days=(DAY,)):
    for name, lines in tables.items():
        frames = []
        for day in days:
            cols = COLUMNS[name]
            rows = []
            for line in lines:
                values = line.split(";")
                values += [""] * (len(cols) - len(values))
                rows.append(tuple(values) + (day,))
            schema = ", ".join(f"`{c}` string" for c in cols + ("dt_foto",))
            frames.append(spark.createDataFrame(rows, schema))
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        df.write.parquet(f"{folder}/{name}.parquet")


def _line(**values):
    base = {c: "" for c in COLUMNS["invoice_lines"]}
    base.update(values)
    return ";".join(base[c] for c in COLUMNS["invoice_lines"])


LOOKUPS = {"division_codes": ["1;International", "2;Domestic"],
           "region_codes": ["0;Canada", "1;Western"]}


def test_line_number_and_walk_in_customer(spark, tmp_path):
    folder = str(tmp_path)
    _write_tables(spark, folder, {
        **LOOKUPS,
        "customer_master": ["100;R1;1;Walk-in;0;G2;2;M1;555;0;S1;C"],
        "customer_addresses": ["100;Reno;US;a;;;;NV;1"],
        "invoice_lines": [_line(customerkey="", invoice_date="1/2/2020", invoice_number="5",
                                item_number="7", line_number="2", sales_amount="10,5")],
    })
    cleaned = rows_of(star_jobs.clean_sales_lines(spark, folder).select(
        "customerkey", "item_number", "line_number"))
    assert cleaned == [(0, 7, 2)]
    stage = rows_of(star_jobs.sales_stage(spark, folder).select("customerkey", "customer"))
    assert stage == [(0, "WALK-IN")]


def test_conflicting_customer_rows_double_sales(spark, tmp_path):
    from decimal import Decimal
    from starmart.plans import audits
    folder = str(tmp_path)
    _write_tables(spark, folder, {
        **LOOKUPS,
        "customer_master": ["100;R1;1;Ann;1;G2;2;M1;555;1;S1;C",
                            "100;R2;1;Ann;1;G2;2;M1;555;1;S1;C"],
        "customer_addresses": ["100;Reno;US;a;;;;NV;1"],
        "invoice_lines": [_line(customerkey="1", invoice_date="1/2/2020", invoice_number="5",
                                sales_quantity="2", sales_amount="10,5")],
    })
    assert star_jobs.sales_stage(spark, folder).count() == 2
    fact = rows_of(star_jobs.fact_sales(spark, folder).select("qty_vendas", "quantity",
                                                              "amount"))
    assert fact == [(1, 4, Decimal("21"))]
    assert rows_of(audits.duplicate_customer_keys(spark, folder)) == [(1, 2, 2)]


def test_identical_deliveries_give_one_star(spark, tmp_path):
    tables = {
        **LOOKUPS,
        "customer_master": ["100;R1;1;Ann;1;G2;2;M1;555;1;S1;C"],
        "customer_addresses": ["100;Reno;US;a;;;;NV;1"],
        "invoice_lines": [_line(customerkey="1", invoice_date="1/2/2020", invoice_number="5",
                                sales_quantity="2", sales_amount="10,5")],
    }
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    _write_tables(spark, once, tables)
    _write_tables(spark, twice, tables, days=("20240701", DAY))
    for job in (star_jobs.fact_sales_export, star_jobs.dim_customer, star_jobs.dim_time,
                star_jobs.dim_location):
        assert sorted(rows_of(job(spark, once))) == sorted(rows_of(job(spark, twice)))

"""Reports answered from stored summaries of the star instead of its fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.reference_sql import STAGE_CTES
from starmart.plans.reports import star_report
from starmart.plans.star_jobs import latest_cleaned, materialize
from starmart.plans.warehouse import UNIQUE_CUSTOMERS_CTES, unique_star
from starmart.sources.workspace import folder_bytes, path_exists, run_folder, subfolders

MEASURES = ("fact_rows", "qty_vendas", "quantity", "amount", "cost", "total_amount")


class StoredReports:
    """Summaries of one star in ``folder``, each by some attributes of its dimensions.

    ``star`` holds the four gold tables by name, with one row per dimension key, as
    ``unique_star`` makes them: only then do finer summaries add up to coarser ones.
    Another star needs another folder.
    """

    def __init__(self, spark: SparkSession, star: dict[str, DataFrame], folder: str):
        self.spark, self.star, self.folder = spark, star, folder

    def _smallest(self, by: list[str]) -> str | None:
        """Path of the smallest complete summary that holds all of ``by``."""
        paths = [p for p in subfolders(self.spark, self.folder)
                 if set(by) <= set(p.rpartition("/")[2].split("-")) and path_exists(self.spark, f"{p}/_SUCCESS")]
        return min(paths, key=lambda p: (folder_bytes(self.spark, p), p), default=None)

    def report(self, by: list[str]) -> DataFrame:
        """The star's measures by dimension attributes, from the smallest summary that can tell, else from the fact."""
        path = self._smallest(by)
        if path is None:
            return star_report(self.star["ft_vendas"], self.star["dim_clientes"], self.star["dim_tempo"],
                               self.star["dim_localidade"], by)
        return self.spark.read.parquet(path).groupBy(*by).agg(
            *[F.sum(m).cast("decimal(38,2)" if m in ("amount", "cost", "total_amount") else "long").alias(m) for m in MEASURES])

    def store(self, by: list[str]) -> None:
        """Keep the report by ``by`` as a summary for later reports over some of these attributes."""
        self.report(by).write.mode("overwrite").parquet(f"{self.folder}/{'-'.join(sorted(by))}")


def sales_report_from_summary(spark: SparkSession, folder: str, by: tuple[str, ...] = ("Ano", "region_name"),
                              summary: tuple[str, ...] = ("Ano", "region_name", "business_family")) -> DataFrame:
    """Sales by ``by``, read from a stored summary by ``summary`` that serves other reports as well."""
    work = run_folder(spark, "stored_reports")
    star = {name: materialize(table, f"{work}/gold/{name}")
            for name, table in unique_star(latest_cleaned(spark, folder), work).items()}
    reports = StoredReports(spark, star, f"{work}/summaries")
    reports.store(list(summary))
    return reports.report(list(by))


SALES_REPORT_FROM_SUMMARY_SQL = STAGE_CTES + UNIQUE_CUSTOMERS_CTES + """,
f AS (SELECT k, invoice_date, region_name, count(DISTINCT invoice_number) AS n, sum(sales_quantity) AS q,
        round(sum(sales_amount), 2) AS a, round(sum(sales_cost_amount), 2) AS c, round(sum(sales_margin_amount), 2) AS m
      FROM sales JOIN u ON k = customerkey GROUP BY ALL)
SELECT CAST(year(invoice_date) AS INTEGER) AS Ano, region_name, count(*) AS fact_rows, CAST(sum(n) AS BIGINT) AS qty_vendas,
  CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(a) AS DECIMAL(38,2)) AS amount, CAST(sum(c) AS DECIMAL(38,2)) AS cost,
  CAST(sum(m) AS DECIMAL(38,2)) AS total_amount
FROM f GROUP BY ALL"""

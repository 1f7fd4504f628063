"""Publishing the star only when it passes its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stage import clean_all
from starmart.plans.audits import star_rule_violations
from starmart.plans.warehouse import unique_star
from starmart.sources.published import PublishedTables
from starmart.sources.tables import DELIVERY, Extracts
from starmart.sources.workspace import run_folder

KEY_RULES = ("repeated_customer_key", "repeated_time_key", "repeated_location_key",
             "orphan_customer_key", "orphan_time_key", "orphan_location_key")
NO_SALES = "fact_without_rows"


def star_breaches(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Breaches of the rules that a star must keep before anyone reads it.

    The fact has rows, every dimension key occurs once, and every key in the fact has
    its dimension row.
    """
    fact = tables["ft_vendas"]
    rules = star_rule_violations(tables["dim_clientes"], tables["dim_tempo"], tables["dim_localidade"], fact)
    found = {r.rule: r.violations for r in rules.filter(F.col("rule").isin(*KEY_RULES)).collect()}
    return found | {NO_SALES: int(fact.isEmpty())}


def publish_star(spark: SparkSession, delivery: Extracts, date: str, folder: str) -> dict[str, int]:
    """Build the star of one delivery beside the published one in ``folder``, and let it take its place if it is sound.

    Returns the breaches by rule; if there are any, readers keep the star they have.
    ``date`` is the delivery's date, published along as the table ``delivery``.
    """
    tables = unique_star(clean_all(delivery), run_folder(spark, "publish_star"))
    stamp = spark.range(1).select(F.lit(date).alias(DELIVERY))
    return PublishedTables(spark, folder).publish(tables | {"delivery": stamp}, star_breaches)

"""Named SQL views over the cleaned tables and the stage, for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = {
    "sales": "tb_vendas",
    "customers": "tb_clientes",
    "addresses": "tb_endereco",
    "regions": "tb_regiao",
    "divisions": "tb_divisao",
    "stage": "tb_stage",
}


def register_views(frames: dict[str, DataFrame]) -> dict[str, str]:
    """Register each DataFrame as a temporary view; returns role -> view name."""
    names = {}
    for role, df in frames.items():
        name = VIEW_NAMES.get(role, role)
        df.createOrReplaceTempView(name)
        names[role] = name
    return names


def sql_over_views(spark: SparkSession, frames: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register the views and run ``sql`` against them."""
    register_views(frames)
    return spark.sql(sql)

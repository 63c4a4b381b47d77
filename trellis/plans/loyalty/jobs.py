"""Loyalty jobs over the restaurant tables under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.plans.loyalty import joining, statements
from trellis.sources.tables import read_table


def _restaurant(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"restaurant_{name}") for name in ("sales", "menu", "members")]


def loyalty_points_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.points_statement(*_restaurant(spark, data_dir))


def loyalty_join_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return joining.join_effect(*_restaurant(spark, data_dir))

"""Epidemic jobs over ``covid_deaths`` and ``covid_vaccinations`` under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.plans.epidemic import forecast, series
from trellis.sources.tables import read_table


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_deaths")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_vaccinations")


def epi_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.core_columns(_deaths(spark, data_dir))


def epi_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.death_pct(_deaths(spark, data_dir))


def epi_infected_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.infected_pct(_deaths(spark, data_dir))


def epi_top_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.top_infection(_deaths(spark, data_dir))


def epi_top_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.top_death_rate(_deaths(spark, data_dir))


def epi_continent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.continent_deaths(_deaths(spark, data_dir))


def epi_continent_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.continent_death_rate(_deaths(spark, data_dir), as_written=True)


def epi_continent_death_rate_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.continent_death_rate(_deaths(spark, data_dir))


def epi_global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.global_daily(_deaths(spark, data_dir))


def epi_rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def epi_vaccination_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.publish_vaccination_view(spark, _deaths(spark, data_dir), _vaccinations(spark, data_dir))


def epi_vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each country's first case to its first vaccinations and to 10% with a first dose."""
    return series.vaccination_milestones(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def epi_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly_incidence(_deaths(spark, data_dir))


def epi_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.case_forecast(_deaths(spark, data_dir))

"""Epidemic series: per-capita rates, regional roll-ups and running vaccine totals.

Rows with a NULL continent are pre-aggregated groups (world, continents, income groups)
and are excluded everywhere. Ratios are NULL when a denominator is 0 or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.functions.numbers import safe_pct
from trellis.operators.cohorts import running_total

VACCINATION_VIEW = "population_vaccinated"
TOP_K = 5


def country_rows(deaths: DataFrame) -> DataFrame:
    """Daily rows of countries only (continent present)."""
    return deaths.where(F.col("continent").isNotNull())


def core_columns(deaths: DataFrame) -> DataFrame:
    return country_rows(deaths).select("location", "date", "total_cases", "new_cases", "total_deaths", "population")


def death_pct(deaths: DataFrame) -> DataFrame:
    return country_rows(deaths).select(
        "location", "date", "total_cases", "total_deaths", safe_pct("total_deaths", "total_cases").alias("death_percentage")
    )


def infected_pct(deaths: DataFrame) -> DataFrame:
    return country_rows(deaths).select(
        "location",
        "date",
        "population",
        "total_cases",
        safe_pct("total_cases", "population").alias("percent_population_infected"),
    )


def _top(df: DataFrame, measure: str, k: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col("location").asc()).limit(k)


def top_infection(deaths: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the highest peak share of population infected."""
    peaks = country_rows(deaths).groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infectioncount")
    )
    rated = peaks.withColumn("percent_population_infected", safe_pct("highest_infectioncount", "population"))
    return _top(rated, "percent_population_infected", k)


def top_death_rate(deaths: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the highest peak deaths per population."""
    peaks = country_rows(deaths).groupBy("location", "population").agg(F.max("total_deaths").alias("death_count"))
    rated = peaks.withColumn("death_count_per_population", safe_pct("death_count", "population"))
    return _top(rated, "death_count_per_population", k)


def continent_deaths(deaths: DataFrame) -> DataFrame:
    """Sum of each country's peak cumulative deaths per continent."""
    peaks = country_rows(deaths).groupBy("continent", "location").agg(F.max("total_deaths").alias("_peak"))
    return peaks.groupBy("continent").agg(F.sum("_peak").alias("death_count_of_continent"))


def continent_death_rate(deaths: DataFrame, as_written: bool = False) -> DataFrame:
    """Sum of country peak deaths over the sum of country populations, in percent.

    As written, each country's population is summed over all its daily rows, so the rate
    comes out too small by about the number of days.
    """
    population = F.sum("population") if as_written else F.max("population")
    peaks = country_rows(deaths).groupBy("continent", "location").agg(
        F.max("total_deaths").alias("_peak"), population.alias("_pop")
    )
    totals = peaks.groupBy("continent").agg(F.sum("_peak").alias("_deaths"), F.sum("_pop").alias("_pop"))
    return totals.select("continent", safe_pct("_deaths", "_pop").alias("death_count_rate"))


def global_daily(deaths: DataFrame) -> DataFrame:
    """Worldwide new cases and deaths per day from country rows, and their ratio in percent."""
    per_day = country_rows(deaths).groupBy("date").agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    return per_day.select("date", "total_cases", "total_deaths", safe_pct("total_deaths", "total_cases").alias("deathpercentage"))


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of vaccine doses per country by day, and its share of population.

    Repeated vaccination rows are taken once. The running sum counts doses, so it can
    exceed the population. Each country's series is bounded by its number of days, so
    the window per location stays small however large the table grows.
    """
    doses = vaccinations.select("location", "date", "new_vaccinations").distinct()
    joined = country_rows(deaths).select("continent", "location", "date", "population").join(
        doses, ["location", "date"], "inner"
    )
    rolled = running_total(joined, ["location"], "date", "new_vaccinations", "rolling_people_vaccinated")
    return rolled.select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        "rolling_people_vaccinated",
        safe_pct("rolling_people_vaccinated", "population").alias("percent_vaccinated"),
    )


def publish_vaccination_view(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame, name: str = VACCINATION_VIEW) -> DataFrame:
    """Publish the running dose totals (without the percentage) as view ``name``; returns the view."""
    rolling_vaccinations(deaths, vaccinations).drop("percent_vaccinated").createOrReplaceTempView(name)
    return spark.table(name)


def vaccination_milestones(deaths: DataFrame, vaccinations: DataFrame, share_pct: int = 10) -> DataFrame:
    """Per country: first case, first vaccination, first day ``share_pct``% had a first dose.

    ``days_to_first_vaccination`` runs from the first reported case to the first day with
    doses given; ``days_to_share`` from that day to the first day on which people with at
    least one dose reach ``share_pct`` percent of the population. Each milestone is a
    per-country minimum (partial aggregation before the shuffle), and the only row-level
    join pairs vaccination days with their population, on (location, date). Countries
    never reaching a milestone get NULL there.
    """
    countries = country_rows(deaths)
    first_case = countries.groupBy("location").agg(
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date")
    )
    doses = vaccinations.where(F.col("continent").isNotNull())
    gave_doses = (F.coalesce(F.col("total_vaccinations"), F.lit(0.0)) > 0) | (
        F.coalesce(F.col("new_vaccinations"), F.lit(0.0)) > 0
    )
    first_dose = doses.groupBy("location").agg(F.min(F.when(gave_doses, F.col("date"))).alias("first_vaccination_date"))
    population = countries.where(F.col("population") > 0).select("location", "date", "population").distinct()
    covered = (
        doses.where(F.col("people_vaccinated").isNotNull())
        .select("location", "date", "people_vaccinated")
        .join(population, ["location", "date"], "inner")
        .where(F.col("people_vaccinated") * 100 >= F.col("population") * share_pct)
        .groupBy("location")
        .agg(F.min("date").alias("share_date"))
    )
    joined = first_case.join(first_dose, "location", "left").join(covered, "location", "left")
    return joined.select(
        "location",
        "first_case_date",
        "first_vaccination_date",
        F.datediff("first_vaccination_date", "first_case_date").alias("days_to_first_vaccination"),
        "share_date",
        F.datediff("share_date", "first_vaccination_date").alias("days_to_share"),
    )


def weekly_incidence(deaths: DataFrame) -> DataFrame:
    """Cases of the last seven days per country and day, per 100,000 people, and their change in percent.

    Weeks are calendar days, so days without a row add nothing but still pass. The week before
    is the seven days before those. A change needs a positive earlier sum.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    series = Window.partitionBy("location").orderBy("_day")
    rows = country_rows(deaths).select("location", "date", "population", "new_cases", day.alias("_day"))
    sums = rows.withColumns({"cases_7d": F.sum("new_cases").over(series.rangeBetween(-6, 0)), "_earlier": F.sum("new_cases").over(series.rangeBetween(-13, -7))})
    incidence = F.when(F.col("population") != 0, F.col("cases_7d") / F.col("population") * 100000)
    change = F.when(F.col("_earlier") > 0, (F.col("cases_7d") - F.col("_earlier")) / F.col("_earlier") * 100)
    return sums.select("location", "date", "cases_7d", incidence.alias("incidence_7d"), change.alias("change_pct"))

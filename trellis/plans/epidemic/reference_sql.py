"""Reference SQL (DuckDB dialect) for the epidemic jobs.

Each constant states, over the raw tables registered as views under their own names,
what the job of the same (lower-case) name returns.
"""

from __future__ import annotations

COUNTRY = "(SELECT * FROM covid_deaths WHERE continent IS NOT NULL)"


def pct(num: str, den: str) -> str:
    return f"(CASE WHEN {den} <> 0 THEN {num} / {den} * 100 END)"


EPI_COUNTRY_ROWS = f"SELECT location, date, total_cases, new_cases, total_deaths, population FROM {COUNTRY}"
EPI_DEATH_PCT = f"""SELECT location, date, total_cases, total_deaths, {pct('total_deaths', 'total_cases')} AS death_percentage
FROM {COUNTRY}"""
EPI_INFECTED_PCT = f"""SELECT location, date, population, total_cases,
  {pct('total_cases', 'population')} AS percent_population_infected FROM {COUNTRY}"""
EPI_TOP_INFECTION = f"""SELECT location, population, max(total_cases) AS highest_infectioncount,
  {pct('max(total_cases)', 'population')} AS percent_population_infected
FROM {COUNTRY} GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST, location ASC LIMIT 5"""
EPI_TOP_DEATH_RATE = f"""SELECT location, population, max(total_deaths) AS death_count,
  {pct('max(total_deaths)', 'population')} AS death_count_per_population
FROM {COUNTRY} GROUP BY location, population
ORDER BY death_count_per_population DESC NULLS LAST, location ASC LIMIT 5"""
EPI_CONTINENT_DEATHS = f"""SELECT continent, sum(peak) AS death_count_of_continent FROM (
  SELECT continent, location, max(total_deaths) AS peak FROM {COUNTRY} GROUP BY 1, 2) GROUP BY continent"""


def _rate(population: str) -> str:
    return f"""SELECT continent, {pct('sum(peak)', 'sum(pop)')} AS death_count_rate FROM (
  SELECT continent, location, max(total_deaths) AS peak, {population}(population) AS pop FROM {COUNTRY} GROUP BY 1, 2)
GROUP BY continent"""


EPI_CONTINENT_DEATH_RATE = _rate("sum")
EPI_CONTINENT_DEATH_RATE_FIXED = _rate("max")
EPI_GLOBAL_DAILY = f"""SELECT date, sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
  {pct('sum(new_deaths)', 'sum(new_cases)')} AS deathpercentage FROM {COUNTRY} GROUP BY date"""
ROLLING = f"""SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
  sum(v.new_vaccinations) OVER (PARTITION BY d.location ORDER BY d.date) AS rolling_people_vaccinated
FROM {COUNTRY} d JOIN (SELECT DISTINCT location, date, new_vaccinations FROM covid_vaccinations) v
  ON v.location = d.location AND v.date = d.date"""
EPI_ROLLING_VACCINATIONS = f"""SELECT *, {pct('rolling_people_vaccinated', 'population')} AS percent_vaccinated
FROM ({ROLLING})"""
EPI_VACCINATION_VIEW = ROLLING
EPI_VACCINATION_MILESTONES = f"""WITH first_case AS (
  SELECT location, min(CASE WHEN total_cases > 0 THEN date END) AS first_case_date FROM {COUNTRY} GROUP BY location),
doses AS (SELECT * FROM covid_vaccinations WHERE continent IS NOT NULL),
first_dose AS (
  SELECT location, min(CASE WHEN coalesce(total_vaccinations, 0) > 0 OR coalesce(new_vaccinations, 0) > 0 THEN date END)
    AS first_vaccination_date FROM doses GROUP BY location),
covered AS (
  SELECT d.location, min(d.date) AS share_date
  FROM doses d JOIN (SELECT DISTINCT location, date, population FROM {COUNTRY} WHERE population > 0) p
    ON d.location = p.location AND d.date = p.date
  WHERE d.people_vaccinated IS NOT NULL AND d.people_vaccinated * 100 >= p.population * 10
  GROUP BY d.location)
SELECT c.location, c.first_case_date, f.first_vaccination_date,
  CAST(f.first_vaccination_date - c.first_case_date AS INTEGER) AS days_to_first_vaccination,
  v.share_date, CAST(v.share_date - f.first_vaccination_date AS INTEGER) AS days_to_share
FROM first_case c LEFT JOIN first_dose f ON c.location = f.location LEFT JOIN covered v ON c.location = v.location"""

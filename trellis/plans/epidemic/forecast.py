"""Forecasts of new cases, made at the start of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.plans.epidemic.series import country_rows

#: Most that one week's growth or decline is trusted.
GROWTH_LIMIT = 4.0


def case_forecast(deaths: DataFrame) -> DataFrame:
    """Cases of the 14 days from each month's first day on, per country, and a forecast from the days before.

    The last week's cases repeat twice, changed by the factor by which they differ from the week
    before. A day belongs to at most two forecasts, so one grouping makes them all.
    """
    rows = country_rows(deaths).select("location", "date", "new_cases")
    month = F.trunc("date", "month")
    following = F.add_months(month, 1)
    since = F.datediff("date", "forecast_date")
    sums = {"actual_cases": since.between(0, 13), "_week": since.between(-7, -1), "_week_before": since.between(-14, -8)}
    near = rows.where("new_cases is not null").withColumn("forecast_date", F.explode(F.array(month, following))).where(since.between(-14, 13))
    near = near.groupBy("location", "forecast_date").agg(*[F.sum(F.when(c, F.col("new_cases"))).alias(n) for n, c in sums.items()])
    span = rows.groupBy("location").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    first_days = F.sequence(F.add_months(F.trunc("_first", "month"), 1), F.add_months(F.trunc("_last", "month"), 1), F.expr("interval 1 month"))
    forecasts = span.select("location", F.explode(first_days).alias("forecast_date")).join(near, ["location", "forecast_date"], "left")
    growth = F.when((F.col("_week") > 0) & (F.col("_week_before") > 0), F.col("_week") / F.col("_week_before"))
    bounded = F.greatest(F.lit(1 / GROWTH_LIMIT), F.least(F.lit(GROWTH_LIMIT), F.coalesce(growth, F.lit(1.0))))
    predicted = F.greatest(F.lit(0.0), F.coalesce(F.col("_week") * 2 * bounded, F.lit(0.0)))
    return forecasts.select("location", "forecast_date", "actual_cases", predicted.alias("predicted_cases"))

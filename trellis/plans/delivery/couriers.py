"""Courier performance, and the references that hold the delivery tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.functions.times import period_week
from trellis.operators.references import Reference
from trellis.plans.delivery.cleaning import delivered
from trellis.plans.delivery.metrics import SIGNUP_PERIOD_ORIGIN

REFERENCES = (
    Reference("customer_orders", "order_id", "runner_orders", "order_id"),
    Reference("customer_orders", "pizza_id", "pizza_recipes", "pizza_id"),
    Reference("customer_orders", "exclusions", "pizza_toppings", "topping_id", listed=True),
    Reference("customer_orders", "extras", "pizza_toppings", "topping_id", listed=True),
    Reference("runner_orders", "order_id", "customer_orders", "order_id"),
    Reference("runner_orders", "runner_id", "runners", "runner_id"),
    Reference("pizza_recipes", "toppings", "pizza_toppings", "topping_id", listed=True),
    Reference("order_ratings", "order_id", "runner_orders", "order_id"),
    Reference("order_ratings", "order_id", "customer_orders", "order_id"),
)


def runner_leaderboard(runners: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Couriers ranked within their sign-up week by punctuality, then by rating, each with missing last.

    ``runs`` are cleaned courier records. Couriers equal in both share a position, and the
    next ones are skipped. Couriers without deliveries take part.
    """
    promised = ratings.distinct()
    arrival = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    late = arrival > F.col("promised_time")
    minutes = F.when(F.col("duration") > 0, F.col("duration"))
    per_runner = delivered(runs).join(promised, "order_id", "left").groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg((~late).cast("int")).alias("on_time_share"),
        F.avg(F.col("distance") / minutes * 60).alias("mean_speed"),
        F.avg("rating").alias("mean_rating"),
    )
    week = period_week("registration_date", SIGNUP_PERIOD_ORIGIN)
    ranked = Window.partitionBy("week").orderBy(F.desc_nulls_last("on_time_share"), F.desc_nulls_last("mean_rating"))
    rows = runners.select("runner_id", week.alias("week")).join(per_runner, "runner_id", "left")
    return rows.select("runner_id", "week", F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "on_time_share", "mean_speed", "mean_rating", F.rank().over(ranked).alias("position"))

"""Delivery metrics over cleaned orders (one row per pizza) and runs (one row per order).

Orders and runs are both keyed by ``order_id``; joins between them shuffle on that key.
Where a metric needs one value per order, the pizza rows are aggregated per order before
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.numbers import round_2dp
from trellis.functions.times import minutes_crossed, monday_week_of_year, period_week, weekday_name
from trellis.plans.delivery.cleaning import delivered

SIGNUP_PERIOD_ORIGIN = "2021-01-01"


def _delivered_items(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Pizza rows of delivered runs (inner join on order_id)."""
    return delivered(runs).join(orders, "order_id", "inner")


def _runs_with_items(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered runs left-joined to their pizza rows; ``_item`` is NULL for runs without any."""
    return delivered(runs).join(orders.withColumn("_item", F.lit(1)), "order_id", "left")


def item_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).cast("bigint").alias("total_pizza_ordered"))


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("order_id").cast("bigint").alias("unique_orders"))


def runner_successes(runs: DataFrame) -> DataFrame:
    return delivered(runs).groupBy("runner_id").agg(F.count(F.lit(1)).cast("bigint").alias("successful_orders"))


def items_by_type(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza id; delivered runs without pizza rows form a NULL group of 0."""
    return _runs_with_items(orders, runs).groupBy("pizza_id").agg(
        F.count("_item").cast("bigint").alias("amount_of_delivered_pizza")
    )


def customer_mix(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and pizza name (pizzas off the menu drop out)."""
    menu = recipes.select("pizza_id", "pizza_name")
    return orders.join(menu, "pizza_id", "inner").groupBy("customer_id", "pizza_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("amount_pizza")
    )


def largest_order(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """The delivered order with the most pizzas; ties go to the smallest order id."""
    per_order = _delivered_items(orders, runs).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("number_order")
    )
    return per_order.orderBy(F.col("number_order").desc(), F.col("order_id").asc()).limit(1)


def change_status(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with ('CHANGE') and without ('NOT CHANGE') a recipe change."""
    rows = _runs_with_items(orders, runs)
    status = (
        F.when(F.col("_item").isNull(), F.lit(None).cast("string"))
        .when(F.col("exclusions").isNotNull() | F.col("extras").isNotNull(), F.lit("CHANGE"))
        .otherwise(F.lit("NOT CHANGE"))
    )
    return rows.groupBy("customer_id", status.alias("status")).agg(F.count("_item").cast("bigint").alias("count"))


def both_changes(orders: DataFrame, runs: DataFrame) -> DataFrame:
    return _delivered_items(orders, runs).agg(
        F.count_if(F.col("exclusions").isNotNull() & F.col("extras").isNotNull())
        .cast("bigint")
        .alias("both_exclusions_extras")
    )


def by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.hour("order_time").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pizza_count")
    )


def by_weekday(orders: DataFrame) -> DataFrame:
    return orders.groupBy(weekday_name("order_time").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pizza_count")
    )


def weekly_signups(runners: DataFrame, as_written: bool = False) -> DataFrame:
    """Courier sign-ups per week.

    Corrected: 7-day periods counted from 2021-01-01. As written: Monday weeks numbered
    within each year (week 1 holds 1 January), with equal numbers of different years merged.
    """
    d = F.col("registration_date")
    week = monday_week_of_year(d) if as_written else period_week(d, SIGNUP_PERIOD_ORIGIN)
    return runners.groupBy(week.alias("week")).agg(F.count(F.lit(1)).cast("bigint").alias("runner_count"))


def pickup_time(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes (minute boundaries crossed) from order to pickup per courier, each order once."""
    per_order = (
        _delivered_items(orders, runs).select("runner_id", "order_id", "order_time", "pickup_time").distinct()
    )
    return per_order.groupBy("runner_id").agg(
        F.avg(minutes_crossed("order_time", "pickup_time")).cast("double").alias("average_time")
    )


def prep_time(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean pickup delay by the number of pizzas in a delivered order, per order and per pizza."""
    per_order = _delivered_items(orders, runs).groupBy("order_id", "order_time", "pickup_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("pizza_order")
    )
    per_size = per_order.groupBy("pizza_order").agg(
        F.avg(minutes_crossed("order_time", "pickup_time")).cast("double").alias("avg_time_per_order")
    )
    return per_size.select(
        "pizza_order", "avg_time_per_order", (F.col("avg_time_per_order") / F.col("pizza_order")).alias("avg_time_per_pizza")
    )


def customer_distance(orders: DataFrame, runs: DataFrame, as_written: bool = False) -> DataFrame:
    """Mean delivered distance per customer.

    Corrected, each order counts once; as written, the mean runs over pizza rows so
    larger orders weigh more.
    """
    items = orders.select("customer_id", "order_id")
    if not as_written:
        items = items.distinct()
    joined = delivered(runs).join(items, "order_id", "inner")
    return joined.groupBy("customer_id").agg(F.avg("distance").cast("double").alias("average_distance"))


def duration_range(runs: DataFrame) -> DataFrame:
    stats = delivered(runs).agg(F.max("duration").alias("longest"), F.min("duration").alias("shortest"))
    return stats.select(
        F.col("longest").cast("int"),
        F.col("shortest").cast("int"),
        (F.col("longest") - F.col("shortest")).cast("int").alias("dif_longest_shortest"),
    )


def speed_kmh(distance: str = "distance", duration: str = "duration"):
    """Average speed in km/h, rounded half away from zero to 2 decimals; NULL for a 0 duration."""
    d = F.col(duration)
    return F.when(d != 0, round_2dp(F.col(distance) / d * 60.0))


def speed(runs: DataFrame) -> DataFrame:
    return delivered(runs).select("runner_id", "order_id", speed_kmh().alias("avg_speed"))


def success_rate(runs: DataFrame) -> DataFrame:
    """Whole-number percentage of each courier's runs that were delivered, truncated."""
    per_runner = runs.groupBy("runner_id").agg(
        F.count_if(F.col("cancellation").isNull()).alias("_ok"), F.count(F.lit(1)).alias("_all")
    )
    return per_runner.select("runner_id", F.expr("(100 * _ok) div _all").cast("int").alias("success_perc"))

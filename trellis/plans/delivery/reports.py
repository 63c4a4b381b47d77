"""Per-order report for orders that were not cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.times import minute_field_of_difference, minutes_crossed
from trellis.plans.delivery.metrics import speed_kmh


def order_report(orders: DataFrame, runs: DataFrame, ratings: DataFrame, as_written: bool = False) -> DataFrame:
    """One row per (customer, order, order time) whose run was delivered or is missing.

    Pizza rows are counted per order first, then joined to the order's run and rating.
    The pickup delay is the whole minutes crossed from order to pickup; as written, it is
    the minutes field of the elapsed time, which wraps at 60.
    """
    per_order = orders.groupBy("customer_id", "order_id", "order_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("pizza_count")
    )
    joined = per_order.join(runs, "order_id", "left").join(ratings, "order_id", "left")
    kept = joined.where(F.col("cancellation").isNull())
    if as_written:
        delay = minute_field_of_difference("order_time", "pickup_time")
    else:
        delay = minutes_crossed("order_time", "pickup_time")
    return kept.select(
        "customer_id",
        "order_id",
        "runner_id",
        F.col("rating").cast("int"),
        "order_time",
        "pickup_time",
        delay.cast("int").alias("time__order_pickup"),
        "duration",
        speed_kmh().alias("avg_speed"),
        "pizza_count",
    )

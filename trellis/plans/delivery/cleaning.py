"""Delivery staging: clean ordered pizzas and courier records, number items, bridge toppings.

``customer_orders`` has one row per ordered pizza and no key (identical pizzas repeat).
``runner_orders`` has one row per dispatched order, sometimes sent twice. Topping lists
are comma text with several spellings of "missing"; distances and durations carry units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.text import id_list, leading_minutes, null_if_missing, strip_distance_unit
from trellis.operators.clean import normalize_nulls
from trellis.operators.keys import surrogate_key
from trellis.sources.tables import write_table

PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def clean_orders(customer_orders: DataFrame) -> DataFrame:
    """Ordered pizzas with NULL, '', 'null' and 'NULL' topping lists all turned into NULL."""
    return normalize_nulls(customer_orders, ["exclusions", "extras"])


def clean_runs(runner_orders: DataFrame) -> DataFrame:
    """One typed row per dispatched order.

    Exact resends collapse; missing spellings become NULL; ``pickup_time`` becomes a
    timestamp, ``distance`` km as a double and ``duration`` whole minutes as an int.
    A run is delivered when its cleaned ``cancellation`` is NULL.
    """
    runs = runner_orders.distinct()
    pickup = F.trim(null_if_missing("pickup_time"))
    return runs.select(
        "order_id",
        "runner_id",
        F.when(pickup.rlike(PICKUP_PATTERN), pickup.try_cast("timestamp_ntz")).alias("pickup_time"),
        strip_distance_unit(null_if_missing("distance")).alias("distance"),
        leading_minutes(null_if_missing("duration")).alias("duration"),
        null_if_missing("cancellation").alias("cancellation"),
    )


def delivered(runs: DataFrame) -> DataFrame:
    """Cleaned runs that were not cancelled."""
    return runs.where(F.col("cancellation").isNull())


def numbered_orders(orders: DataFrame) -> DataFrame:
    """Cleaned ordered pizzas, each with a ``record_id`` from 1 to n, stable across reruns."""
    return surrogate_key(orders, "record_id", order=orders.columns)


def item_options(numbered: DataFrame) -> DataFrame:
    """One row per topping id in each item's extras and exclusions: record_id, option, topping_id."""
    extras = numbered.select(
        "record_id", F.lit("extra").alias("option"), F.explode(id_list("extras")).alias("topping_id")
    )
    exclusions = numbered.select(
        "record_id", F.lit("exclusion").alias("option"), F.explode(id_list("exclusions")).alias("topping_id")
    )
    return extras.unionByName(exclusions)


def write_option_bridges(spark: SparkSession, options: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the ``extras`` and ``exclusions`` bridge tables (record_id, topping_id)."""
    out = []
    for option, name in (("extra", "extras"), ("exclusion", "exclusions")):
        bridge = options.where(F.col("option") == option).select("record_id", "topping_id")
        write_table(bridge, f"{target}/{name}")
        out.append(spark.read.parquet(f"{target}/{name}"))
    return out[0], out[1]


def staging_load(spark: SparkSession, customer_orders: DataFrame, runner_orders: DataFrame, target: str) -> DataFrame:
    """Clean, retype and number the delivery staging tables and write them under ``target``.

    Writes ``orders`` (with record_id), ``runs``, ``extras`` and ``exclusions``; returns
    one row per table with its row count. A rerun replaces the tables with the same
    contents.
    """
    numbered = numbered_orders(clean_orders(customer_orders))
    write_table(numbered, f"{target}/orders")
    write_table(clean_runs(runner_orders), f"{target}/runs")
    stored = spark.read.parquet(f"{target}/orders")
    extras, exclusions = write_option_bridges(spark, item_options(stored), target)
    tables = {
        "orders": stored,
        "runs": spark.read.parquet(f"{target}/runs"),
        "extras": extras,
        "exclusions": exclusions,
    }
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        out = c if out is None else out.unionByName(c)
    return out

"""Delivery jobs: each reads the raw exports under ``data_dir`` and returns one result.

Cleaning lives in :mod:`cleaning`, metrics in :mod:`metrics`, menu texts in
:mod:`recipes`, money in :mod:`pricing`. Jobs that save tables write them under
:func:`trellis.sources.target_dir` for the given ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.references import broken_rows, check_references
from trellis.plans.delivery import arrival, cleaning, couriers, metrics, pricing, recipes
from trellis.sources.tables import read_if_exists, read_table, target_dir, write_table

MENU_SCHEMA = "pizza_id int, pizza_name string, toppings string"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, data_dir, "customer_orders"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_runs(read_table(spark, data_dir, "runner_orders"))


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_recipes")


def _toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_toppings")


def _bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.recipe_bridge(_recipes(spark, data_dir), _toppings(spark, data_dir))


# ---------------------------------------------------------------- staging


def delivery_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir)


def delivery_clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _runs(spark, data_dir)


def delivery_item_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every ordered pizza, write the extras and exclusions bridges, return both."""
    numbered = cleaning.numbered_orders(_orders(spark, data_dir))
    extras, exclusions = cleaning.write_option_bridges(spark, cleaning.item_options(numbered), target_dir(spark, data_dir, "options"))
    return extras.select("record_id", F.lit("extra").alias("option"), "topping_id").unionByName(
        exclusions.select("record_id", F.lit("exclusion").alias("option"), "topping_id")
    )


def delivery_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging_load(
        spark,
        read_table(spark, data_dir, "customer_orders"),
        read_table(spark, data_dir, "runner_orders"),
        target_dir(spark, data_dir, "staging"),
    )


# ---------------------------------------------------------------- order and courier metrics


def delivery_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.item_count(read_table(spark, data_dir, "customer_orders"))


def delivery_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_count(read_table(spark, data_dir, "customer_orders"))


def delivery_runner_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.runner_successes(_runs(spark, data_dir))


def delivery_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.items_by_type(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_mix(read_table(spark, data_dir, "customer_orders"), _recipes(spark, data_dir))


def delivery_largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.largest_order(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_change_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.change_status(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.both_changes(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.by_hour(read_table(spark, data_dir, "customer_orders"))


def delivery_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.by_weekday(read_table(spark, data_dir, "customer_orders"))


def delivery_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_signups(read_table(spark, data_dir, "runners"), as_written=True)


def delivery_weekly_signups_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_signups(read_table(spark, data_dir, "runners"))


def delivery_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pickup_time(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_prep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prep_time(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_distance(_orders(spark, data_dir), _runs(spark, data_dir), as_written=True)


def delivery_customer_distance_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_distance(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duration_range(_runs(spark, data_dir))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.speed(_runs(spark, data_dir))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.success_rate(_runs(spark, data_dir))


# ---------------------------------------------------------------- menu and ingredients


def delivery_recipe_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bridge(spark, data_dir)


def delivery_standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.standard_ingredients(_bridge(spark, data_dir))


def delivery_common_extras_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.common_extras(_orders(spark, data_dir), _toppings(spark, data_dir))


def delivery_common_exclusions_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.common_exclusions(_orders(spark, data_dir), _toppings(spark, data_dir))


def delivery_item_label(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = cleaning.numbered_orders(_orders(spark, data_dir))
    return recipes.item_label(numbered, _recipes(spark, data_dir), _toppings(spark, data_dir))


def _ingredient_list(spark: SparkSession, data_dir: str, include_outside_extras: bool) -> DataFrame:
    numbered = cleaning.numbered_orders(_orders(spark, data_dir))
    return recipes.ingredient_list(
        numbered, _recipes(spark, data_dir), _toppings(spark, data_dir), _bridge(spark, data_dir), include_outside_extras
    )


def delivery_ingredient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_list(spark, data_dir, include_outside_extras=False)


def delivery_ingredient_list_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_list(spark, data_dir, include_outside_extras=True)


def _ingredient_usage(spark: SparkSession, data_dir: str, include_outside_extras: bool) -> DataFrame:
    delivered_orders = cleaning.delivered(_runs(spark, data_dir)).select("order_id")
    items = _orders(spark, data_dir).join(delivered_orders, "order_id", "left_semi")
    return recipes.ingredient_usage(
        items, _recipes(spark, data_dir), _toppings(spark, data_dir), _bridge(spark, data_dir), include_outside_extras
    )


def delivery_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_usage(spark, data_dir, include_outside_extras=False)


def delivery_ingredient_usage_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_usage(spark, data_dir, include_outside_extras=True)


def delivery_add_product(spark: SparkSession, data_dir: str, pizza_name: str = "Supreme", topping_list: str | None = None) -> DataFrame:
    """Insert-if-absent a new pizza into the stored menu table; returns the stored menu.

    The first run seeds the menu from the raw recipes; later runs only append a row
    whose name is not yet on the stored menu, so reruns add nothing.
    """
    path = f"{target_dir(spark, data_dir, "menu")}/menu"
    stored = read_if_exists(spark, path, MENU_SCHEMA)
    if stored is None:
        raw = _recipes(spark, data_dir)
        new = recipes.add_product(raw, _toppings(spark, data_dir), pizza_name, topping_list)
        write_table(raw.unionByName(new), path)
    else:
        write_table(recipes.add_product(stored, _toppings(spark, data_dir), pizza_name, topping_list), path, mode="append")
    return spark.read.schema(MENU_SCHEMA).parquet(path)


# ---------------------------------------------------------------- money


def delivery_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.revenue(_orders(spark, data_dir), _runs(spark, data_dir), _recipes(spark, data_dir))


def delivery_revenue_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.revenue_with_extras_as_written(_orders(spark, data_dir), _runs(spark, data_dir))


def delivery_revenue_extras_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.revenue_with_extras(_orders(spark, data_dir), _runs(spark, data_dir), _recipes(spark, data_dir))


def delivery_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.profit(_orders(spark, data_dir), _runs(spark, data_dir), _recipes(spark, data_dir))


# ---------------------------------------------------------------- references and couriers


def delivery_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every reference between the delivery tables; rows with a broken one are written apart."""
    names = sorted({name for ref in couriers.REFERENCES for name in (ref.child, ref.parent)})
    tables = {name: read_table(spark, data_dir, name) for name in names}
    target = target_dir(spark, data_dir, "broken-references")
    for name, rows in broken_rows(tables, couriers.REFERENCES).items():
        write_table(rows, f"{target}/{name}")
    return check_references(tables, couriers.REFERENCES)


def delivery_runner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return couriers.runner_leaderboard(read_table(spark, data_dir, "runners"), _runs(spark, data_dir), read_table(spark, data_dir, "order_ratings"))


# ---------------------------------------------------------------- planning


def delivery_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how long each order takes to arrive from what checkout knows."""
    return arrival.arrival_prediction(_orders(spark, data_dir), _runs(spark, data_dir), read_table(spark, data_dir, "order_ratings"))


def delivery_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival.peak_load(_runs(spark, data_dir))

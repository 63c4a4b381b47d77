"""Revenue and profit of delivered pizzas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import id_list
from trellis.plans.delivery.cleaning import delivered

#: Menu prices: the premium pizza and every other pizza.
PREMIUM_PIZZA = "Meatlovers"
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
#: Courier pay per kilometre.
COST_PER_KM = 0.30


def pizza_price(name: Column | str = "pizza_name") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name == PREMIUM_PIZZA, F.lit(PREMIUM_PRICE)).otherwise(F.lit(STANDARD_PRICE))


def _delivered_menu_items(orders: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    menu = recipes.select("pizza_id", "pizza_name")
    return delivered(runs).join(orders, "order_id", "inner").join(menu, "pizza_id", "inner")


def revenue(orders: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered revenue at menu prices, no charge for changes."""
    return _delivered_menu_items(orders, runs, recipes).agg(
        F.sum(pizza_price()).cast("bigint").alias("total_revenue")
    )


def revenue_with_extras(orders: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered revenue at menu prices plus 1 per extra topping requested."""
    items = _delivered_menu_items(orders, runs, recipes)
    extras = F.coalesce(F.array_size(id_list("extras")), F.lit(0))
    return items.agg(F.sum(pizza_price() + extras).cast("bigint").alias("total_earn"))


def revenue_with_extras_as_written(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """The original extras pricing: base price by pizza id 1 and 2 only, extras charged by text length.

    Pizza 1 costs 12 and pizza 2 costs 10; other ids add nothing. A missing extras list
    adds 0, a one-byte list adds 1 and any longer text adds 2.
    """
    items = delivered(runs).join(orders, "order_id", "inner")
    base = F.when(F.col("pizza_id") == 1, F.lit(PREMIUM_PRICE)).when(F.col("pizza_id") == 2, F.lit(STANDARD_PRICE))
    charge = (
        F.when(F.col("extras").isNull(), F.lit(0)).when(F.octet_length("extras") == 1, F.lit(1)).otherwise(F.lit(2))
    )
    return items.agg(F.sum(base + charge).cast("bigint").alias("total_earn"))


def profit(orders: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered revenue less courier pay per km, each order's distance counted once.

    Pizza rows are priced and summed per order before meeting the runs, so the join
    carries one row per order.
    """
    menu = recipes.select("pizza_id", "pizza_name")
    per_order = orders.join(menu, "pizza_id", "inner").groupBy("order_id").agg(
        F.sum(pizza_price()).alias("pizza_cost")
    )
    joined = delivered(runs).join(per_order, "order_id", "inner")
    totals = joined.agg(
        F.sum("pizza_cost").cast("bigint").alias("revenue"),
        (F.lit(COST_PER_KM) * F.sum("distance")).alias("total_cost"),
    )
    return totals.select("revenue", "total_cost", (F.col("revenue") - F.col("total_cost")).alias("profit"))

"""Loyalty analyses over sales, a product menu and a membership table.

Inputs: ``sales(customer_id, order_date, product_id)``, ``menu(product_id, product_name,
price)`` and ``members(customer_id, join_date)``. All three grow with the business, so
nothing here is broadcast blindly; per-customer extremes and ranks are computed on
pre-aggregated rows and joined back. ``as_written`` variants reproduce the original
queries' defects for comparison with the corrected defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.ranking import (
    first_rank_rows_global,
    nearest_to_anchor,
    rank_with_gaps,
    rows_at_extreme,
    top_per_group,
)
from trellis.sources.tables import write_table

#: Defaults of the original programme: the bonus product earns double points, as does
#: product 1 and the first week of membership, up to the end of the promotion month.
BONUS_PRODUCT = "sushi"
PROMO_PRODUCT_ID = 1
PROMO_DAYS = 7
PROMO_CUTOFF = "2021-01-31"
POINTS_PER_UNIT = 10
DOUBLE_POINTS = 20


def wide_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each sale with product name, price and membership flag ('Y' from the join date on)."""
    joined = sales.join(members, "customer_id", "left").join(menu, "product_id", "left")
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), F.lit("Y")
    ).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


def save_wide_sales(spark: SparkSession, wide: DataFrame, path: str) -> DataFrame:
    """Write the wide table at ``path`` (replacing it) and return the stored table."""
    write_table(wide, path)
    return spark.read.parquet(path)


def total_spent(wide: DataFrame) -> DataFrame:
    return wide.groupBy("customer_id").agg(F.sum("price").cast("bigint").alias("total_spent"))


def visit_days(wide: DataFrame) -> DataFrame:
    return wide.groupBy("customer_id").agg(F.count_distinct("order_date").cast("bigint").alias("countdays"))


def first_items(wide: DataFrame, as_written: bool = False) -> DataFrame:
    """Products bought on each customer's first purchase date.

    As written, the rank is not partitioned by customer, so only the rows of the whole
    table's lowest rank (NULL dates first, else the overall first date) appear.
    """
    if as_written:
        first = first_rank_rows_global(wide, "order_date")
    else:
        first = rows_at_extreme(wide, ["customer_id"], "order_date", earliest=True)
    return first.select("customer_id", "product_name").distinct()


def top_item(wide: DataFrame) -> DataFrame:
    """The most purchased product name and its purchase count (ties: smallest name, NULL last)."""
    counts = wide.groupBy("product_name").agg(F.count("order_date").cast("bigint").alias("purchased_time"))
    best = counts.orderBy(F.col("purchased_time").desc(), F.col("product_name").asc_nulls_last()).limit(1)
    return best.select(F.col("product_name").alias("most_purchased_item"), "purchased_time")


def favourite_items(wide: DataFrame) -> DataFrame:
    """Each customer's most purchased product(s), ties kept."""
    counts = wide.groupBy("customer_id", "product_name").agg(
        F.count("product_name").cast("bigint").alias("number_order")
    )
    return top_per_group(counts, ["customer_id"], "number_order")


def _member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return sales.join(menu, "product_id", "inner").join(members, "customer_id", "inner")


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's purchases on their first purchase date on or after joining."""
    rows = sales.join(menu, "product_id", "inner")
    first = nearest_to_anchor(rows, members, "customer_id", "order_date", "join_date", "on_or_after")
    return first.select("customer_id", "product_name")


def last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame, as_written: bool = False) -> DataFrame:
    """Each member's purchases on the last purchase date before joining.

    As written, the purchases are ranked ascending, returning the earliest date instead.
    """
    rows = sales.join(menu, "product_id", "inner")
    direction = "before_earliest" if as_written else "before_latest"
    picked = nearest_to_anchor(rows, members, "customer_id", "order_date", "join_date", direction)
    return picked.select("customer_id", "product_name")


def spend_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    before = _member_sales(sales, menu, members).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.count("product_name").cast("bigint").alias("total_item"),
        F.sum("price").cast("bigint").alias("total_amount_spent"),
    )


def points(sales: DataFrame, menu: DataFrame, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """10 points per unit of price, 20 for the bonus product."""
    rows = sales.join(menu, "product_id", "inner")
    rate = F.when(F.col("product_name") == bonus_product, F.lit(DOUBLE_POINTS)).otherwise(F.lit(POINTS_PER_UNIT))
    return rows.groupBy("customer_id").agg(F.sum(F.col("price") * rate).cast("bigint").alias("total_point"))


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: str = PROMO_CUTOFF,
    promo_product_id: int = PROMO_PRODUCT_ID,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """Members' points up to ``cutoff``: double on the promo product and in the first week, never stacking."""
    rows = _member_sales(sales, menu, members).where(F.col("order_date") <= F.lit(cutoff).cast("date"))
    in_week = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1))
    doubled = (F.col("product_id") == promo_product_id) | in_week
    rate = F.when(doubled, F.lit(DOUBLE_POINTS)).otherwise(F.lit(POINTS_PER_UNIT))
    return rows.groupBy("customer_id").agg(F.sum(F.col("price") * rate).cast("bigint").alias("total_points"))


def member_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with product and membership flag; member purchases ranked by date, others NULL."""
    rows = sales.join(menu, "product_id", "inner").join(members, "customer_id", "left")
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), F.lit("Y")
    ).otherwise(F.lit("N"))
    flagged = rows.select("customer_id", "order_date", "product_name", "price", member.alias("member"))
    ranked = rank_with_gaps(flagged.where(F.col("member") == "Y"), ["customer_id"], "order_date", "ranking")
    others = flagged.where(F.col("member") != "Y").withColumn("ranking", F.lit(None).cast("int"))
    return ranked.unionByName(others)

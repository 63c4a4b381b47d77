"""Monthly points statements of programme members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.cohorts import running_total
from trellis.plans.loyalty.analysis import DOUBLE_POINTS, POINTS_PER_UNIT, PROMO_DAYS, PROMO_PRODUCT_ID


def points_statement(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Points earned per member and month with a sale, and the balance carried to the month's last day.

    Product 1 and the first week of membership earn double, never more. Sales before joining
    count; sales of customers who are no members or of products off the menu do not.
    """
    sold = sales.join(members, "customer_id").join(menu.select("product_id", "price"), "product_id")
    first_week = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", PROMO_DAYS - 1))
    rate = F.when((F.col("product_id") == PROMO_PRODUCT_ID) | first_week, DOUBLE_POINTS).otherwise(POINTS_PER_UNIT)
    months = sold.groupBy("customer_id", F.last_day("order_date").alias("statement_date")).agg(F.sum(F.col("price").cast("bigint") * rate).alias("points_earned"))
    return running_total(months, ["customer_id"], "statement_date", "points_earned", "points_balance")

"""What joining the programme does to spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.joins import attach_one_row

PERIOD_DAYS = 56


def join_effect(sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Mean spending of members ``days`` before and after joining, beside that of customers who never joined.

    One row per month of joining. Members count if the sales cover both of their periods. The
    others' spending is added up by day once, and every join date reads its two periods from that
    series, whose length is the calendar's.
    """
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    spent = sales.join(menu.select("product_id", "price"), "product_id").groupBy("customer_id", "order_date").agg(F.sum(F.col("price").cast("bigint")).alias("spent"))
    covered = sales.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    counted = attach_one_row(members, covered).where((F.date_sub("join_date", days) >= F.col("_first")) & (F.date_add("join_date", days - 1) <= F.col("_last"))).select("customer_id", "join_date")

    since = F.datediff("order_date", "join_date")
    periods = {"before": since.between(-days, -1), "after": since.between(0, days - 1)}
    own = counted.join(spent, "customer_id", "left").groupBy("customer_id", "join_date").agg(*[F.coalesce(F.sum(F.when(c, F.col("spent"))), F.lit(0)).alias(f"member_{n}") for n, c in periods.items()])

    others = sales.select("customer_id").where("customer_id is not null").distinct().join(members, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("_others"))
    daily = spent.where("customer_id is not null").join(members, "customer_id", "left_anti").select("order_date", "spent").unionByName(counted.select(F.col("join_date").alias("order_date"), F.lit(0).cast("bigint").alias("spent")))
    calendar = Window.orderBy("_day")
    series = daily.groupBy("order_date").agg(F.sum("spent").alias("spent")).withColumn("_day", day)
    series = series.select(
        F.col("order_date").alias("join_date"),
        F.coalesce(F.sum("spent").over(calendar.rangeBetween(-days, -1)), F.lit(0)).alias("_before"),
        F.sum("spent").over(calendar.rangeBetween(0, days - 1)).alias("_after"),
    )
    rows = attach_one_row(own.join(series, "join_date"), others)
    each = F.nullif(F.col("_others"), F.lit(0))
    months = rows.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"), F.avg("member_before").alias("member_before"), F.avg("member_after").alias("member_after"), F.avg(F.col("_before") / each).alias("other_before"), F.avg(F.col("_after") / each).alias("other_after")
    )
    effect = (F.col("member_after") - F.col("member_before")) - (F.col("other_after") - F.col("other_before"))
    return months.withColumn("effect", effect)

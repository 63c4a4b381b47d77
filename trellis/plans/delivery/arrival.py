"""Delivery times that checkout can promise, and how busy the road is."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.functions.text import id_list
from trellis.functions.times import epoch_seconds, minutes_between
from trellis.plans.delivery.cleaning import delivered
from trellis.session import checkpointed

HELD_OUT_FROM = dt.date(2026, 4, 1)
#: Prediction where there is no past delivery to learn from.
USUAL_MINUTES = 45.0
_HOUR = 3600


def _checkout_features() -> dict[str, F.Column]:
    """What checkout knows of an order, as inputs of the model; missing values are zero, with a mark."""
    out = {
        "items": F.log1p("item_count"),
        "changes": F.log1p("change_count"),
        "km": F.coalesce("distance", F.lit(0.0)),
        "no_km": F.col("distance").isNull(),
        "promised": F.coalesce(minutes_between("order_time", "promised_time"), F.lit(0.0)),
        "no_promise": F.col("promised_time").isNull(),
    }
    out |= {f"hour_{h}": F.hour("order_time") == h for h in range(24)}
    out |= {f"weekday_{d}": F.weekday("order_time") == d for d in range(7)}
    return {name: c.cast("double") for name, c in out.items()}


def arrival_prediction(orders: DataFrame, runs: DataFrame, ratings: DataFrame, held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Minutes from order to arrival of every delivery, and what a model says from checkout's knowledge.

    ``orders`` and ``runs`` are cleaned. A linear model with Huber's loss, which a few very late
    deliveries do not bend, learns from orders placed before ``held_out_from``.
    """
    changes = F.size(F.coalesce(id_list("exclusions"), F.array())) + F.size(F.coalesce(id_list("extras"), F.array()))
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("item_count"), F.sum(changes).alias("change_count"))
    promises = ratings.groupBy("order_id").agg(F.max("promised_time").alias("promised_time"))
    arrived = delivered(runs).where("pickup_time is not null and duration is not null").join(placed.where("order_time is not null"), "order_id")
    features = _checkout_features()
    rows = checkpointed(
        arrived.join(promises, "order_id", "left").select(
            "order_id", (F.col("order_time") >= F.lit(held_out_from)).alias("held_out"), (minutes_between("order_time", "pickup_time") + F.col("duration")).alias("actual_minutes"), *[c.alias(name) for name, c in features.items()]
        )
    )
    past = rows.where("not held_out")
    count, shortest, longest = past.agg(F.count(F.lit(1)), F.min("actual_minutes"), F.max("actual_minutes")).first()
    if count and shortest < longest:
        vectors = VectorAssembler(inputCols=list(features), outputCol="features")
        model = LinearRegression(labelCol="actual_minutes", predictionCol="predicted_minutes", loss="huber", regParam=0.001).fit(vectors.transform(past))
        rows = model.transform(vectors.transform(rows))
    else:
        rows = rows.withColumn("predicted_minutes", F.lit(shortest if count else USUAL_MINUTES))
    return rows.select("order_id", "held_out", "actual_minutes", "predicted_minutes")


def peak_load(runs: DataFrame) -> DataFrame:
    """Per clock hour: most couriers and most orders on the road at once, and minutes that couriers spent there.

    Runs are cut at full hours. Within an hour, starts and ends are first added up by second, so
    no task sorts more than an hour's seconds, however many runs there are. A courier's
    overlapping runs count once.
    """
    start = epoch_seconds("pickup_time")
    under_way = delivered(runs).where("pickup_time is not null and duration > 0").select("runner_id", start.alias("start"), (start + F.col("duration").cast("bigint") * 60).alias("end"))
    first, last = F.floor(F.col("start") / _HOUR), F.floor((F.col("end") - 1) / _HOUR)
    hourly = under_way.withColumn("hour", F.explode(F.sequence(first, last))).select(
        "runner_id", "hour", F.greatest("start", F.col("hour") * _HOUR).alias("start"), F.least("end", (F.col("hour") + 1) * _HOUR).alias("end")
    )
    pieces = hourly.groupBy("hour", "runner_id", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("hour", "runner_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    def turns(df: DataFrame, orders: int, couriers: int) -> DataFrame:
        seconds = F.col("end") - F.col("start") if couriers else F.lit(0).cast("bigint")
        begin = F.struct(F.col("start").alias("at"), F.lit(orders).alias("orders"), F.lit(couriers).alias("couriers"), seconds.alias("seconds"))
        finish = F.struct(F.col("end").alias("at"), F.lit(-orders).alias("orders"), F.lit(-couriers).alias("couriers"), F.lit(0).cast("bigint").alias("seconds"))
        return df.select("hour", F.inline(F.array(begin, finish)))

    moments = turns(hourly, 1, 0).unionByName(turns(pieces, 0, 1)).groupBy("hour", "at").agg(*[F.sum(c).alias(c) for c in ("orders", "couriers", "seconds")])
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.withColumns({"orders": F.sum("orders").over(so_far), "couriers": F.sum("couriers").over(so_far)})
    hours = levels.groupBy("hour").agg(F.max("couriers").alias("most_couriers"), F.max("orders").alias("most_orders"), (F.sum("seconds") / 60).alias("courier_minutes"))
    hour_start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return hours.select(hour_start.alias("hour_start"), "most_couriers", "most_orders", "courier_minutes")

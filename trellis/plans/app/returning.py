"""Who comes back in the second week, foretold from the first two days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.plans.app.star import Star
from trellis.session import checkpointed

HELD_OUT_FROM = dt.date(2026, 5, 15)
RETURN_DAYS = (7, 14)
_MEASURES = ("sessions", "seconds", "steps", "toys")


def first_days(star: Star) -> DataFrame:
    """Per user, what happened up to the install date and on the day after, and whether the user returned.

    Facts are counted per user and day before they meet the users, so a device with a large
    share of all launches is one row a day by then. Users without activity have zeros.
    """
    day = F.to_date("event_time").alias("day")
    finished = F.count_if(F.col("ftue_stage") == "finish").alias("steps")
    daily = star.fact_sessions.groupBy("usr_id", day).agg(F.count(F.lit(1)).alias("sessions"), F.sum("time_spent").alias("seconds"))
    daily = daily.unionByName(star.fact_ftue.groupBy("usr_id", day).agg(finished), allowMissingColumns=True)
    daily = daily.unionByName(star.fact_toy_unlock.groupBy("usr_id", day).agg(F.count(F.lit(1)).alias("toys")), allowMissingColumns=True)
    offset = F.datediff("day", "install_date")
    sums = [F.coalesce(F.sum(F.when(when, F.col(m))), F.lit(0)).alias(f"{m}_{name}") for m in _MEASURES for name, when in (("first", offset <= 0), ("second", offset == 1))]
    returned = F.coalesce(F.max((offset.between(*RETURN_DAYS) & (F.col("sessions") > 0)).cast("int")), F.lit(0))
    return star.dim_users.join(daily, "usr_id", "left").groupBy("usr_id", "platform", "install_date").agg(returned.alias("returned"), *sums)


def _features() -> dict[str, F.Column]:
    """Inputs of the model, all from the first two days."""
    logs = {f"log_{m}_{d}": F.log1p(F.col(f"{m}_{d}").cast("double")) for m in _MEASURES for d in ("first", "second")}
    sessions = F.col("sessions_first") + F.col("sessions_second")
    return logs | {
        "played_first": (F.col("sessions_first") > 0).cast("double"),
        "played_second": (F.col("sessions_second") > 0).cast("double"),
        "one_session": (sessions == 1).cast("double"),
        "second_share": F.coalesce(F.try_divide(F.col("sessions_second"), sessions), F.lit(0.0)),
        "ios": F.coalesce((F.col("platform") == "ios").cast("double"), F.lit(0.0)),
        "weekend": (F.weekday("install_date") >= 5).cast("double"),
    }


def return_prediction(star: Star, held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Each user's probability of a session 7 to 14 days after the install, and whether there was one.

    A logistic regression learns from users who installed before ``held_out_from``. If those all
    returned, or none did, everyone gets their smoothed share instead. Probabilities have six
    decimals, so the order in which partitions are summed does not show.
    """
    features = _features()
    held_out = F.col("install_date") >= F.lit(held_out_from)
    users = checkpointed(first_days(star).select("usr_id", held_out.alias("held_out"), "returned", *[c.alias(name) for name, c in features.items()]))
    known = users.where("not held_out")
    count, returners = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0))).first()
    if 0 < returners < count:
        rows = VectorAssembler(inputCols=list(features), outputCol="features")
        model = LogisticRegression(labelCol="returned", regParam=0.001).fit(rows.transform(known))
        scored = model.transform(rows.transform(users)).withColumn("_p", vector_to_array("probability")[1])
    else:
        scored = users.withColumn("_p", F.lit((returners + 1) / (count + 2)))
    return scored.select("usr_id", "held_out", "returned", F.round("_p", 6).alias("return_probability"))

"""Price index from parcels that were sold more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.plans.property.cleaning import sale_date
from trellis.session import checkpointed


def _levels(links: list) -> dict:
    """Level of each quarter that is linked to the earliest one, whose level is 0.

    ``links`` holds, for two quarters each, the weight that their parcels give the pair and the
    sum of weighted log price differences; the levels solve the least-squares equations.
    """
    neighbours: dict = {}
    for link in links:
        neighbours.setdefault(link.quarter, []).append(link)
    if not neighbours:
        return {}
    found, queue = [min(neighbours)], [min(neighbours)]
    seen = set(found)
    while queue:
        for link in neighbours[queue.pop()]:
            if link.other not in seen:
                seen.add(link.other)
                found.append(link.other)
                queue.append(link.other)
    place = {quarter: i for i, quarter in enumerate(found)}
    left, right = np.zeros((len(found), len(found))), np.zeros(len(found))
    for quarter, i in place.items():
        for link in neighbours[quarter]:
            left[i, i] += link.weight
            left[i, place[link.other]] -= link.weight
            right[i] += link.difference
    return dict(zip(found, [0.0, *np.linalg.solve(left[1:, 1:], right[1:]).tolist()]))


def price_index(sales: DataFrame) -> DataFrame:
    """Quarterly index of prices, with what kind of parcels sold in a quarter taken out.

    ``sales`` are de-duplicated. Every parcel and quarter has a level, and the levels together fit
    the log prices by least squares. A parcel's own level cancels out of the equations, which leaves
    one unknown per quarter: Spark adds up the equations over all parcels, and the driver solves
    a system as large as the calendar. Quarters that no chain of parcels links to the base have
    no index.
    """
    price = F.col("sale_price")
    priced = sales.where((price > 0) & (price < float("inf"))).select("parcel_id", F.trunc(sale_date(), "quarter").alias("quarter"), F.ln(price).alias("log_price")).where("quarter is not null")
    cells = checkpointed(priced.groupBy("parcel_id", "quarter").agg(F.count(F.lit(1)).alias("n"), F.avg("log_price").alias("mean")))
    parcels = cells.where("parcel_id is not null").groupBy("parcel_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("quarter", "n", "mean")).alias("cells")).where(F.size("cells") > 1)
    one = parcels.select("total", "cells", F.inline("cells"))
    pairs = one.select("total", "quarter", "n", "mean", F.explode("cells").alias("o")).where("quarter != o.quarter")
    weight = F.col("n") * F.col("o.n") / F.col("total")
    links = pairs.groupBy("quarter", F.col("o.quarter").alias("other")).agg(F.sum(weight).alias("weight"), F.sum(weight * (F.col("mean") - F.col("o.mean"))).alias("difference"))
    levels = sales.sparkSession.createDataFrame(list(_levels(links.collect()).items()), "quarter date, level double")
    repeated = parcels.select(F.inline("cells")).groupBy("quarter").agg(F.sum("n").alias("repeat_sales"))
    quarters = cells.groupBy("quarter").agg(F.sum("n").alias("sales")).join(repeated, "quarter", "left").join(levels, "quarter", "left")
    return quarters.select(F.col("quarter").alias("quarter_start"), "sales", F.coalesce("repeat_sales", F.lit(0)).alias("repeat_sales"), (F.exp("level") * 100).alias("price_index"))

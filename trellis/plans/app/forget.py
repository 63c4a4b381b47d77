"""Removal of players who have been away for long from the stored star tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.plans.app.star import FACTS, STAR_TABLES, read_star
from trellis.session import saved
from trellis.sources.tables import write_table

INACTIVE_SINCE = dt.date(2026, 5, 1)


def active_users(spark: SparkSession, target: str, since: dt.date) -> DataFrame:
    """Users who installed the app, or did anything in it, on ``since`` or later."""
    star = read_star(spark, target)
    active = star.dim_users.where(F.col("install_date") >= F.lit(since)).select("usr_id")
    for name in FACTS:
        active = active.unionByName(getattr(star, name).where(F.to_date("event_time") >= F.lit(since)).select("usr_id"))
    return active.distinct()


def forget_inactive(spark: SparkSession, target: str, since: dt.date = INACTIVE_SINCE) -> DataFrame:
    """Take users without activity since ``since`` out of the star under ``target``; returns rows removed and kept per table.

    Rejected rows of these users go too. What stays of every table is stored in the checkpoint
    folder before the first table is replaced, and only what stays: no copy of a forgotten user
    remains there. The user table is replaced last, so a run that broke off can be repeated.
    """
    active = saved(active_users(spark, target, since))
    inactive = spark.read.parquet(f"{target}/dim_users").select("usr_id").join(active, "usr_id", "left_anti")
    before, kept = {}, {}
    for name in [*FACTS, *[f"rejected/{name}" for name in FACTS], "dim_users"]:
        stored = spark.read.parquet(f"{target}/{name}")
        before[name] = stored.count()
        kept[name] = saved(stored.join(inactive, "usr_id", "left_anti").select(*stored.columns))
    for name, rows in kept.items():
        write_table(rows, f"{target}/{name}")
    counts = []
    for name in STAR_TABLES:
        left = spark.read.parquet(f"{target}/{name}").count()
        counts.append((name, before.get(name, left) - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")

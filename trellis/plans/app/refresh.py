"""Monthly refresh of the stored star tables.

Each export adds to what the tables hold: users, tutorial steps and events whose keys are not
there yet. An event of a user who has not installed yet waits, and is loaded with the export
that brings the user; one that lacks a required value is kept as rejected. So loading all
exports in order ends where one load of everything would end.

Every table keeps an export's rows in a folder of their own, and a log lists finished exports.
An export that failed half-way replaces its own folders when it is loaded again; a finished
one is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.times import parse_client_time
from trellis.operators.keys import insert_new_keys
from trellis.operators.quality import failed_rule
from trellis.plans.app import star
from trellis.sources.tables import SCHEMAS, read_if_exists

#: The time that decides which export a raw row belongs to.
EXPORT_TIMES = {"installs": "install_time", "launch_resume": "client_time", "ftue": "client_time", "toy_unlock": "client_time"}
#: Up to so many rows, an export's keys are sent to every task instead of shuffling all stored keys.
SMALL_EXPORT = 500_000
_DIMENSIONS = {"dim_users": star.DIM_USERS_SCHEMA, "dim_ftue_steps": star.DIM_FTUE_STEPS_SCHEMA}


def export_month(raw_name: str) -> F.Column:
    """First day of the month that a raw row's time lies in; NULL where it has no valid time."""
    return F.trunc(F.to_date(parse_client_time(EXPORT_TIMES[raw_name])), "month")


def _stored(spark: SparkSession, target: str, table: str, schema: str) -> DataFrame:
    found = read_if_exists(spark, f"{target}/{table}", f"{schema}, load_month date")
    return found if found is not None else spark.createDataFrame([], f"{schema}, load_month date")


def _events(spark: SparkSession, target: str, name: str) -> DataFrame:
    """All events of a fact with their ``state``: loaded, waiting or rejected."""
    raw = spark.createDataFrame([], SCHEMAS[star.FACTS[name].raw])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw.select(*star.FACTS[name].columns()).schema)
    return _stored(spark, target, name, f"{schema}, failed_rule string, state string")


def load_export(spark: SparkSession, month: dt.date, raw: Mapping[str, DataFrame], target: str) -> bool:
    """Add one export of the four raw tables to the tables under ``target``; False if it was loaded before."""
    log = _stored(spark, target, "exports", "finished boolean")
    if log.where(F.col("load_month") == F.lit(month)).count():
        return False

    def save(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{target}/{table}/load_month={month}")

    def earlier(df: DataFrame) -> DataFrame:
        return df.where(F.col("load_month") != F.lit(month))

    users, steps = (earlier(_stored(spark, target, table, schema)) for table, schema in _DIMENSIONS.items())
    save(star.dim_users(raw["installs"], users), "dim_users")
    save(star.dim_ftue_steps(raw["ftue"], steps), "dim_ftue_steps")
    users = _stored(spark, target, "dim_users", star.DIM_USERS_SCHEMA)
    new_users = users.where(F.col("load_month") == F.lit(month)).select("usr_id")
    for name, fact in star.FACTS.items():
        rows = fact.clean(raw[fact.raw]).select(*fact.columns(), failed_rule(fact.missing()).alias("failed_rule"))
        before = earlier(_events(spark, target, name))
        few = raw[fact.raw].count() <= SMALL_EXPORT
        fresh = insert_new_keys(before, rows, fact.key, few).join(users.select("usr_id", F.lit(True).alias("_known")), "usr_id", "left")
        state = F.when(F.col("failed_rule").isNotNull(), "rejected").when(F.col("_known"), "loaded").otherwise("waiting")
        released = before.where("state = 'waiting'").join(new_users, "usr_id", "left_semi").withColumn("state", F.lit("loaded"))
        save(fresh.withColumn("state", state).drop("_known").unionByName(released.drop("load_month")), name)
    save(spark.range(1).select(F.lit(True).alias("finished")), "exports")
    return True


def refreshed_star(spark: SparkSession, target: str) -> star.Star:
    """The star tables as the exports loaded so far have made them."""
    dimensions = [_stored(spark, target, table, schema).drop("load_month") for table, schema in _DIMENSIONS.items()]
    facts = [_events(spark, target, name).where("state = 'loaded'").drop("load_month", "state", "failed_rule") for name in star.FACTS]
    return star.Star(*dimensions, *facts)


def rows_by_export(spark: SparkSession, target: str) -> DataFrame:
    """Rows that each export added to each star table: ``load_month``, ``table_name``, ``rows_added``."""
    added = None
    for name in star.STAR_TABLES:
        rows = _stored(spark, target, name, _DIMENSIONS[name]) if name in _DIMENSIONS else _events(spark, target, name).where("state = 'loaded'")
        part = rows.groupBy("load_month").agg(F.count(F.lit(1)).alias("rows_added")).withColumn("table_name", F.lit(name))
        added = part if added is None else added.unionByName(part)
    tables = F.explode(F.array(*[F.lit(name) for name in star.STAR_TABLES])).alias("table_name")
    every = _stored(spark, target, "exports", "finished boolean").select("load_month", tables)
    return every.join(added, ["load_month", "table_name"], "left").select("load_month", "table_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"))


def load_by_month(spark: SparkSession, raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Load whole raw tables month by month; rows without a valid time belong to no export."""
    months = None
    for name, df in raw.items():
        part = df.select(export_month(name).alias("month")).distinct()
        months = part if months is None else months.unionByName(part)
    for (month,) in months.where("month is not null").distinct().orderBy("month").collect():
        load_export(spark, month, {name: df.where(export_month(name) == F.lit(month)) for name, df in raw.items()}, target)
    return rows_by_export(spark, target)

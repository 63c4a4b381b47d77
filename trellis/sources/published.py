"""Results stored under lasting names, all replaced in one step.

Every publication writes its results into a folder of its own and, when all are there, adds
one row to the log. Readers take the last row's results, so they see either the old ones or
the new ones, and a publication that fails changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources.tables import read_if_exists

_LOG = "version string, names array<string>"


def publish(spark: SparkSession, results: Mapping[str, DataFrame], store: str) -> None:
    """Store ``results`` by name below ``store``, in place of those published before."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in results.items():
        df.write.parquet(f"{store}/versions/{version}/{name}")
    row = spark.range(1).select(F.lit(version).alias("version"), F.array(*[F.lit(name) for name in results]).alias("names"))
    row.coalesce(1).write.mode("append").parquet(f"{store}/log")


def published(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The results published last, by name; none before the first publication."""
    log = read_if_exists(spark, f"{store}/log", _LOG)
    last = None if log is None else log.orderBy(F.desc("version")).first()
    return {name: spark.read.parquet(f"{store}/versions/{last.version}/{name}") for name in last.names} if last else {}


def register_published(spark: SparkSession, store: str) -> list[str]:
    """Make the published results readable by name in this session's SQL; returns the names."""
    results = published(spark, store)
    for name, df in results.items():
        df.createOrReplaceTempView(name)
    return list(results)

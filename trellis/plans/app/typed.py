"""Typed staging tables with a report of the times that were missing or unreadable."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from trellis.operators.conform import conform, reading_report
from trellis.plans.app import staging
from trellis.sources.tables import write_table


def _times(**required: bool) -> StructType:
    return StructType([StructField(name, TimestampNTZType(), not must) for name, must in required.items()])


#: Per raw table: how its rows are cleaned, and the columns to retype.
STAGED: dict[str, tuple[Callable[[DataFrame], DataFrame], StructType]] = {
    "installs": (staging.valid_installs, _times(install_time=True)),
    "launch_resume": (staging.dedupe_launches, _times(client_time=True, event_client_time_local=False)),
    "ftue": (staging.dedupe_ftue, _times(client_time=True)),
    "toy_unlock": (staging.dedupe_unlocks, _times(client_time=True)),
}


def typed_staging(spark: SparkSession, raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the four cleaned tables with real timestamps under ``target`` and report on each time column.

    ``missing`` and ``unreadable`` count raw rows; ``converted``, ``earliest`` and ``latest``
    describe the written table.
    """
    out = None
    for name, (clean, times) in STAGED.items():
        write_table(conform(clean(raw[name]), times), f"{target}/{name}")
        written = spark.read.parquet(f"{target}/{name}")
        columns = [F.struct(F.lit(c).alias("_name"), F.count(c).alias("converted"), F.min(c).alias("earliest"), F.max(c).alias("latest")) for c in times.fieldNames()]
        values = written.agg(F.array(*columns).alias("_all")).select(F.inline("_all"))
        report = reading_report(raw[name], times).join(values, F.col("column_name") == F.col("_name")).drop("_name")
        report = report.select(F.lit(name).alias("table_name"), "*")
        out = report if out is None else out.unionByName(report)
    return out

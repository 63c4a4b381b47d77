"""Places of rows within their groups, numbered without bringing any group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.workspace import Workspace


def placed(rows: DataFrame, group: Sequence[str], order: Sequence[str], workspace: Workspace, name: str) -> DataFrame:
    """``rows`` with ``group_id``, ``place`` and ``group_size``.

    ``place`` counts a group's rows from 0 in ascending ``order``, nulls first; equal rows are
    interchangeable. Group ids ascend as the groups do; null values are a group. Rows are
    sorted by range, so a group with most of the rows spreads over many tasks, and what moves
    between them is one count per partition and group.
    """
    by = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    ordered = rows.withColumn("__tie", F.monotonically_increasing_id()).orderBy(*by, "__tie").drop("__tie")
    ordered = ordered.withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    ordered = workspace.save(ordered, name)
    runs = ordered.groupBy("__part", *group).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("__rows").over(whole.orderBy("__part")) - F.col("__rows") - F.col("__first")
    runs = runs.select(
        F.col("__part").alias("__run"),
        *[F.col(c).alias(f"__run_{c}") for c in group],
        F.min("__first").over(whole).alias("group_id"),
        before.alias("__before"),
        F.sum("__rows").over(whole).alias("group_size"),
    )
    same = F.col("__part") == F.col("__run")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"__run_{c}"))
    return ordered.join(runs, same).select(*rows.columns, "group_id", (F.col("__at") + F.col("__before")).alias("place"), "group_size")

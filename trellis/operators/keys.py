"""Key loading: consecutive surrogate ids and insert-if-absent dimension loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.session import checkpointed


def surrogate_key(
    df: DataFrame,
    name: str = "record_id",
    order: Sequence[str] | None = None,
    start: int = 1,
) -> DataFrame:
    """Number the rows ``start .. start + n - 1`` without funnelling them through one task.

    Rows are range-sorted on ``order`` (default: every column), so identical inputs get
    identical ids on a rerun; identical rows are interchangeable. A random salt is the
    last sort field so that a huge group of identical rows still spreads over several
    range partitions. Each row gets its position within its sorted partition; the
    sorted frame is checkpointed so the counts and the positions come from the same
    materialisation, then a tiny table of per-partition offsets (one row per partition)
    is broadcast to turn positions into global ids.
    """
    order = list(order) if order is not None else list(df.columns)
    sorted_df = (
        df.withColumn("_salt", F.rand(20240611))
        .orderBy(*[F.col(c).asc_nulls_first() for c in order], "_salt")
        .drop("_salt")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Positions within a partition are monotonically_increasing_id minus the
    # partition's base (partition index in the upper 31 bits).
    sorted_df = sorted_df.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sorted_df = checkpointed(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )


def insert_new_keys(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str], few: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``existing`` (NULL keys compare equal).

    ``few`` says that the keys of ``incoming`` are few enough to send to every task. Existing
    rows are then compared where they are read, and only those with an incoming key are shuffled.
    """
    if existing is None:
        return incoming
    present = existing.select(*[F.col(k).alias(f"_e_{k}") for k in keys])
    if few:
        wanted = incoming.select(*[F.col(k).alias(f"_w_{k}") for k in keys]).distinct()
        present = present.join(F.broadcast(wanted), _same_key(present, "_e_", wanted, "_w_", keys), "left_semi")
    return incoming.join(present, _same_key(incoming, "", present, "_e_", keys), "left_anti")


def _same_key(left: DataFrame, left_prefix: str, right: DataFrame, right_prefix: str, keys: Sequence[str]) -> Column:
    return reduce(and_, [left[f"{left_prefix}{k}"].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys])


def first_free_id(existing: DataFrame | None, id_col: str) -> int:
    """The id after the current maximum of ``existing`` (1 for an empty or missing table)."""
    if existing is None:
        return 1
    current = existing.agg(F.max(id_col)).first()[0]
    return 1 if current is None else int(current) + 1

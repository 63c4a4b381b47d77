"""Ranking operators: best rows per group, rows nearest an anchor, ranks with gaps.

Best rows are picked by a rank that Spark applies before the shuffle too, so a hot key is
reduced where its rows are read. Full ranks are computed on counted values and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.joins import attach_one_row
from trellis.session import checkpointed


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str, largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the best value of their group, keeping ties.

    The input is read once. Each task first drops the rows that others of the same group in
    it already beat, so only candidates are shuffled.
    """
    order = F.desc(measure) if largest else F.asc(measure)
    ranked = df.where(F.col(measure).isNotNull()).withColumn("_rank", F.rank().over(Window.partitionBy(*keys).orderBy(order)))
    return ranked.where("_rank = 1").select(*df.columns)


def rows_at_extreme(df: DataFrame, keys: Sequence[str], order_col: str, earliest: bool = True) -> DataFrame:
    """All rows on each group's earliest (or latest) non-null ``order_col``, duplicates kept."""
    return top_per_group(df.where(F.col(order_col).isNotNull()), keys, order_col, largest=not earliest)


def nearest_to_anchor(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    fact_date: str,
    anchor_date: str,
    direction: str,
) -> DataFrame:
    """Fact rows on the date nearest an anchor date per key.

    ``direction`` is ``'on_or_after'`` (earliest date on or after the anchor),
    ``'before_latest'`` (latest date strictly before it) or ``'before_earliest'`` (the
    earliest date strictly before it).
    """
    joined = facts.join(anchors, key, "inner")
    if direction == "on_or_after":
        kept = joined.where(F.col(fact_date) >= F.col(anchor_date))
        return rows_at_extreme(kept, [key], fact_date, earliest=True)
    kept = joined.where(F.col(fact_date) < F.col(anchor_date))
    if direction == "before_latest":
        return rows_at_extreme(kept, [key], fact_date, earliest=False)
    if direction == "before_earliest":
        return rows_at_extreme(kept, [key], fact_date, earliest=True)
    raise ValueError(f"unknown direction {direction!r}")


def rank_with_gaps(df: DataFrame, keys: Sequence[str], order_col: str, name: str = "rank") -> DataFrame:
    """Add ``rank()`` over (partition by ``keys`` order by ``order_col``), NULLs first.

    Rows are first counted per (key, value); the window runs over those counts, whose
    size per key is the number of distinct values, and the rank is joined back. The rows are
    stored in between, so that whatever made them runs once.
    """
    df = checkpointed(df)
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
    ranks = counts.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys],
        F.col(order_col).alias("_g_order"),
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c") + 1).cast("int").alias(name),
    )
    cond = _null_safe_on(df, ranks, keys, "_g_") & df[order_col].eqNullSafe(ranks["_g_order"])
    return df.join(ranks, cond, "left").select(*df.columns, name)


def first_rank_rows_global(df: DataFrame, order_col: str) -> DataFrame:
    """Rows holding the lowest rank of one unpartitioned ascending order, NULLs first.

    That is the rows with a NULL ``order_col`` if any exist, else the rows on its
    smallest value. Computed from a one-row aggregate rather than a single-partition
    window.
    """
    stats = df.agg(
        F.max(F.col(order_col).isNull().cast("int")).alias("_any_null"),
        F.min(order_col).alias("_min"),
    )
    joined = attach_one_row(df, stats)
    return joined.where(
        F.when(F.col("_any_null") == 1, F.col(order_col).isNull()).otherwise(F.col(order_col) == F.col("_min"))
    ).select(*df.columns)

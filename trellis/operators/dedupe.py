"""Deduplication operators.

Both operators aggregate per key (with map-side partial aggregation) instead of running
a window over each key, so a single hot key -- a shared test device, one corporate
customer -- is combined on the map side rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: Column | str) -> list[Column]:
    """Sort fields for an ascending order with NULLs first."""
    c = F.col(c) if isinstance(c, str) else c
    return [c]


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort fields for an ascending order with NULLs last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` tuple.

    ``order`` is a list of sort fields (see :func:`asc_nulls_last`); every column of the
    row is appended as a final tiebreaker, so the survivor is fully determined and exact
    repeats collapse to one row. NULL key values form their own group.
    """
    columns = df.columns
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    for c in columns:
        if c not in keys:
            fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._v_{c}").alias(c) for c in columns])


def delete_duplicates_as_written(
    df: DataFrame,
    keys: Sequence[Column | str],
    time: Column,
) -> DataFrame:
    """Delete duplicates the way a delete-join on (key, earliest time) behaves.

    Rows with any NULL key part all remain. For the other keys: if some row of the group
    has no time, exactly the rows without a time remain; otherwise the row with the
    earliest time remains alone when no other row shares that time, and no row of the
    group remains when the earliest time is shared. Remaining rows keep their columns and
    their multiplicity.
    """
    columns = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"_k{i}" for i in range(len(key_cols))]
    tagged = df.select(*columns, *[k.alias(n) for k, n in zip(key_cols, names)], time.alias("_t"))
    has_null_key = F.lit(False)
    for n in names:
        has_null_key = has_null_key | F.col(n).isNull()

    keyed = tagged.where(~has_null_key)
    per_time = keyed.groupBy(*names, "_t").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_time.groupBy(*names).agg(
        F.max(F.col("_t").isNull().cast("int")).alias("_has_untimed"),
        F.min(F.when(F.col("_t").isNotNull(), F.struct(F.col("_t"), F.col("_c")))).alias("_first"),
    )
    decision = per_key.select(
        *names,
        (F.col("_has_untimed") == 1).alias("_keep_untimed"),
        F.when((F.col("_has_untimed") == 0) & (F.col("_first._c") == 1), F.col("_first._t")).alias("_keep_t"),
    ).where(F.col("_keep_untimed") | F.col("_keep_t").isNotNull())

    kept = keyed.join(decision, names, "inner").where(
        (F.col("_keep_untimed") & F.col("_t").isNull())
        | (~F.col("_keep_untimed") & (F.col("_t") == F.col("_keep_t")))
    )
    return tagged.where(has_null_key).select(*columns).unionByName(kept.select(*columns))

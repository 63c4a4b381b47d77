"""Data-quality operators: rule profiling, duplicate keys, invalid-row removal, constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row counting, per named rule, the rows where the rule's predicate is true.

    A NULL predicate counts as false. All counts are 0 on an empty table. The whole
    profile is a single aggregation pass with map-side partial counts.
    """
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint").alias(name) for name, pred in rules.items()]
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Keys occurring in more than one row, with their row counts. NULL forms its own key value."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "duplicate_keys") -> DataFrame:
    """One row holding the number of keys that occur in more than one row."""
    return duplicate_keys(df, keys, "_n").agg(F.count(F.lit(1)).alias(name))


def any_rule(rules: Mapping[str, Column] | Sequence[Column]) -> Column:
    """True when any predicate is true; NULL predicates count as false."""
    preds = list(rules.values()) if isinstance(rules, Mapping) else list(rules)
    combined = F.lit(False)
    for pred in preds:
        combined = combined | F.coalesce(pred, F.lit(False))
    return combined


def drop_invalid(df: DataFrame, rules: Mapping[str, Column] | Sequence[Column]) -> DataFrame:
    """Remove the rows breaking any rule; a rule that evaluates to NULL does not remove a row."""
    return df.where(~any_rule(rules))


def failed_rule(rules: Mapping[str, Column]) -> Column:
    """Name of the first rule a row breaks, or NULL when it breaks none."""
    expr = None
    for name, pred in rules.items():
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> Column:
    """Aggregate counting rows with a NULL in any of ``columns`` (each row once)."""
    return F.count_if(any_rule([F.col(c).isNull() for c in columns])).cast("bigint")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` has no parent row (a NULL key is an orphan too)."""
    parent_keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(parent_keys, child[key] == parent_keys["_parent_key"], "left_anti")

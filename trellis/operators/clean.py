"""Cleaning operators: sentinels, units, imputation, splitting, recoding, frequencies, lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import MISSING_SPELLINGS, id_list, null_if_missing


def normalize_nulls(df: DataFrame, columns: Sequence[str], spellings: tuple[str, ...] = MISSING_SPELLINGS) -> DataFrame:
    """Turn the missing-value spellings of ``columns`` into NULL; other values pass unchanged."""
    return df.withColumns({c: null_if_missing(c, spellings) for c in columns})


def fill_from_group(df: DataFrame, key: str, column: str, output: str | None = None) -> DataFrame:
    """Fill a NULL ``column`` with the smallest non-null value among rows sharing ``key``.

    A NULL key never matches. Only rows without a value are joined, with one value per key
    that lacks any; all other rows pass without a shuffle.
    """
    output = output or column
    columns = [*df.columns, *([output] if output not in df.columns else [])]
    missing = df.where(F.col(column).isNull())
    wanted = missing.select(key).where(F.col(key).isNotNull()).distinct()
    donors = df.where(F.col(column).isNotNull()).select(key, column).join(wanted, key, "left_semi").groupBy(key).agg(F.min(column).alias("_donor"))
    filled = missing.join(donors, key, "left").withColumn(output, F.col("_donor")).select(*columns)
    return df.where(F.col(column).isNotNull()).withColumn(output, F.col(column)).select(*columns).unionByName(filled)


def recode_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map listed values (matched ignoring case and trailing spaces); others pass through."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.rtrim(c))
    expr = None
    for source, target in mapping.items():
        cond = key == source.lower().rstrip()
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(c) if expr is not None else c


def value_counts(df: DataFrame, column: str, value_name: str = "value", count_name: str = "count") -> DataFrame:
    """Frequency of each value; the NULL group counts its non-null values, hence 0."""
    return df.groupBy(F.col(column).alias(value_name)).agg(F.count(column).alias(count_name))


def explode_list(
    df: DataFrame,
    list_col: str,
    id_name: str = "topping_id",
    keep: Sequence[str] = (),
    with_position: bool = False,
) -> DataFrame:
    """One row per integer id of a comma list column, in list order, repeats kept."""
    ids = id_list(list_col)
    cols = [F.col(c) for c in keep]
    if with_position:
        return df.select(*cols, F.posexplode(ids).alias("_pos", id_name))
    return df.select(*cols, F.explode(ids).alias(id_name))

"""Retyping by a target schema, with a report of the values that could not be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from trellis.functions.times import parse_client_time


def readable(c: Column | str, kind: DataType) -> Column:
    """The text as a value of ``kind``, or NULL where it is none; times follow the client time format."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(kind, StringType):
        return c
    if isinstance(kind, TimestampNTZType):
        return parse_client_time(c)
    return F.trim(c.cast("string")).try_cast(kind)


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` with the columns of ``target`` in their types; other columns pass unchanged.

    A field that is not nullable is required: rows where it is missing or unreadable are left
    out. Elsewhere unreadable values become NULL.
    """
    typed = df.withColumns({field.name: readable(field.name, field.dataType) for field in target})
    for field in target:
        if not field.nullable:
            typed = typed.where(F.col(field.name).isNotNull())
    return typed


def reading_report(df: DataFrame, target: StructType) -> DataFrame:
    """Per field of ``target``: ``column_name``, ``required``, and rows ``missing`` or ``unreadable`` in ``df``.

    All fields are counted in one pass. Both counts are 0 on an empty table.
    """
    counts = []
    for i, field in enumerate(target):
        absent = F.col(field.name).isNull()
        counts += [F.count_if(absent).alias(f"_missing{i}"), F.count_if(~absent & readable(field.name, field.dataType).isNull()).alias(f"_unreadable{i}")]
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(not field.nullable).alias("required"),
            F.col(f"_missing{i}").alias("missing"),
            F.col(f"_unreadable{i}").alias("unreadable"),
        )
        for i, field in enumerate(target)
    ]
    return df.agg(*counts).select(F.inline(F.array(*rows)))

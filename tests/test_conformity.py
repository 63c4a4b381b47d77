"""Retyping by schema and reference checks, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, TimestampNTZType

from trellis.operators.conform import conform, reading_report
from trellis.operators.references import Reference, broken_rows, check_references

TARGET = StructType([StructField("at", TimestampNTZType(), False), StructField("n", IntegerType()), StructField("price", DoubleType(), False)])
ROWS = [("a", "2026-03-01T08:00:00.1234567", " 7 ", "1.5"), ("b", "2026-02-30 08:00:00", "x", "2"), ("c", None, None, "3"), ("d", "2026-03-01 08:00:00", "seven", "4"), ("e", "2026-03-01 08:00:00", None, "-")]


def test_required_values_are_never_null_and_losses_are_reported(spark):
    raw = spark.createDataFrame(ROWS, "name string, at string, n string, price string")
    typed = conform(raw, TARGET)
    assert [(f.name, f.dataType.simpleString()) for f in typed.schema] == [("name", "string"), ("at", "timestamp_ntz"), ("n", "int"), ("price", "double")]
    assert sorted(map(tuple, typed.collect())) == [("a", dt.datetime(2026, 3, 1, 8, 0, 0, 123456), 7, 1.5), ("d", dt.datetime(2026, 3, 1, 8), None, 4.0)]
    report = [("at", True, 1, 1), ("n", False, 2, 2), ("price", True, 0, 1)]
    assert sorted(map(tuple, reading_report(raw, TARGET).collect())) == report
    assert sorted(map(tuple, reading_report(raw.limit(0), TARGET).collect())) == [(*r[:2], 0, 0) for r in report]


def test_references_of_ids_and_of_lists(spark):
    tables = {
        "orders": spark.createDataFrame([(1, "1, 5"), (1, "5,5 , 9"), (2, "null"), (3, None), (None, "x"), (3, None)], "item int, extras string"),
        "items": spark.createDataFrame([(1,), (2,), (2,), (None,)], "item bigint"),
        "toppings": spark.createDataFrame([(1,), (5,)], "topping int"),
        "empty": spark.createDataFrame([], "item int"),
    }
    references = [Reference("orders", "item", "items", "item"), Reference("orders", "extras", "toppings", "topping", listed=True), Reference("empty", "item", "items", "item"), Reference("items", "item", "empty", "item")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in check_references(tables, references).collect()}
    assert found == {("orders", "item", "items"): (5, 2), ("orders", "extras", "toppings"): (5, 1), ("empty", "item", "items"): (0, 0), ("items", "item", "empty"): (3, 3)}
    broken = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in broken_rows(tables, references).items()}
    item, extras = "orders.item > items.item", "orders.extras > toppings.topping"
    assert broken == {
        "orders": [(1, "5,5 , 9", extras), (3, None, item), (3, None, item)],
        "empty": [],
        "items": [(1, "items.item > empty.item"), (2, "items.item > empty.item"), (2, "items.item > empty.item")],
    }

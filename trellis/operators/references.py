"""Reference checks between tables, for single ids and for ids inside comma lists.

All references are checked by one aggregation: the ids that child rows hold and the keys
that parent tables have are counted together per reference and id. An id that most rows
hold is one row before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import id_list, null_if_missing


@dataclass(frozen=True)
class Reference:
    """Every id in ``child.column`` must occur in ``parent.key``; ``listed`` columns hold comma lists of ids."""

    child: str
    column: str
    parent: str
    key: str
    listed: bool = False

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} > {self.parent}.{self.key}"


def _held(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """Per reference and distinct column text: its ids and the rows that hold it."""
    out = None
    for i, ref in enumerate(references):
        texts = tables[ref.child].groupBy(F.col(ref.column).cast("string").alias("text")).agg(F.count(F.lit(1)).alias("rows"))
        ids = (id_list(null_if_missing("text")) if ref.listed else F.array("text")).cast("array<bigint>")
        part = texts.where("text is not null").select(F.lit(i).alias("ref"), "text", "rows", F.explode(ids).alias("id"))
        out = part if out is None else out.unionByName(part)
    return out


def _judged(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """Per reference and id that children hold or parents have: ``held`` (how often) and ``known``."""
    ids = _held(tables, references).select("ref", "id", F.col("rows").alias("held"), F.lit(False).alias("known"))
    for i, ref in enumerate(references):
        keys = tables[ref.parent].select(F.lit(i).alias("ref"), F.col(ref.key).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("held"), F.lit(True).alias("known"))
        ids = ids.unionByName(keys)
    return ids.where("id is not null").groupBy("ref", "id").agg(F.sum("held").alias("held"), F.max("known").alias("known"))


def check_references(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """One row per reference: ids checked (repeats included) and those that the parent lacks.

    A NULL id or missing list holds no reference; both counts are 0 on an empty child table.
    """
    names = [F.struct(F.lit(i).alias("ref"), F.lit(r.child).alias("child_table"), F.lit(r.column).alias("child_column"), F.lit(r.parent).alias("parent_table")) for i, r in enumerate(references)]
    spark = next(iter(tables.values())).sparkSession
    every = spark.range(1).select(F.inline(F.array(*names)))
    counts = _judged(tables, references).groupBy("ref").agg(F.sum("held").alias("n"), F.sum(F.when(~F.col("known"), F.col("held"))).alias("bad"))
    return every.join(counts, "ref", "left").select(
        "child_table", "child_column", "parent_table", F.coalesce("n", F.lit(0)).alias("references_checked"), F.coalesce("bad", F.lit(0)).alias("violations")
    )


def broken_rows(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> dict[str, DataFrame]:
    """Per child table, its rows with a broken reference and the ``failed_check`` they fail.

    A row that fails several checks appears once for each.
    """
    bad = _judged(tables, references).where("held > 0 and not known").select("ref", "id")
    texts = _held(tables, references).join(bad, ["ref", "id"], "left_semi").select("ref", "text").distinct()
    out: dict[str, DataFrame] = {}
    for i, ref in enumerate(references):
        child = tables[ref.child]
        mine = texts.where(F.col("ref") == i).select(F.col("text").alias("_text"))
        rows = child.join(mine, child[ref.column].cast("string") == mine["_text"], "left_semi").withColumn("failed_check", F.lit(ref.name))
        out[ref.child] = out[ref.child].unionByName(rows) if ref.child in out else rows
    return out

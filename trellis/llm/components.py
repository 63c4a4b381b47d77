"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.workspace import Workspace


def components(links: DataFrame, workspace: Workspace, name: str = "links") -> DataFrame:
    """Smallest node reachable from each linked node, from links (``a``, ``b``) of longs.

    Alternates two steps that point every node at ever smaller neighbours until all point at
    their component's smallest node; the number of rounds grows with the logarithm of a
    component's size. Each round is a written table, and nodes are aggregated before they are
    joined, so a node with very many links is combined on the map side. Returns ``node`` and
    ``root`` for every node with a link to another one.
    """
    current = workspace.save(_pointing_down(links), f"{name}-0")
    before, turn = None, 0
    while (now := tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())) != before and now[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _pointing_down(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))
        turn += 1
        larger = workspace.save(larger, f"{name}-{turn}-wide")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        following = workspace.save(_pointing_down(smaller), f"{name}-{turn}")
        workspace.drop(f"{name}-{turn - 1}", f"{name}-{turn}-wide")
        before, current = now, following
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

"""Shards of near-equal bytes through a fixed number of virtual slots.

Every record hashes into one of thousands of slots, and a small versioned table says which
shard owns each slot. Rebalancing edits that table and moves few slots; it never rehashes a
record. Copies of a text share a slot, unless together they outgrow half a shard: then they
are spread over several slots by document id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.workspace import Workspace

SLOTS = 4096
#: Each slot is numbered in this many parts, so a crowded slot is not one task's work.
_PARTS = 8


def rebalance(owners: np.ndarray, loads: np.ndarray, shards: int) -> np.ndarray:
    """New owner of each slot: moves slots from fuller to emptier shards while that evens them out.

    A shard that can give nothing away, such as one filled by a single large text, is set
    aside, and the others go on.
    """
    owners = owners % shards
    filled = np.bincount(owners, weights=loads, minlength=shards)
    gives = np.ones(shards, bool)
    while gives.any():
        full, empty = int(np.where(gives, filled, -1).argmax()), int(filled.argmin())
        gap = filled[full] - filled[empty]
        own = np.flatnonzero((owners == full) & (loads > 0) & (loads < gap))
        if not len(own):
            gives[full] = False
            continue
        slot = own[np.abs(loads[own] - gap / 2).argmin()]
        owners[slot] = empty
        filled[full] -= loads[slot]
        filled[empty] += loads[slot]
        gives[empty] = True
    return owners


def _listed(spark: SparkSession, values: list, name: str, kind: str) -> DataFrame:
    """A table of (``id``, value) from one value per slot or part of a slot."""
    items = F.split(F.lit(",".join(map(str, values))), ",")
    return spark.range(1).select(F.posexplode(items).alias("id", name)).select("id", F.col(name).cast(kind))


def store_map(workspace: Workspace, owners: np.ndarray, version: int) -> DataFrame:
    """Write one version of the slot map: ``version``, ``virtual_slot``, ``shard``."""
    rows = _listed(workspace.spark, owners.tolist(), "shard", "int")
    return workspace.save(rows.select(F.lit(version).alias("version"), F.col("id").alias("virtual_slot"), "shard"), f"map-{version}")


def sharded(docs: DataFrame, workspace: Workspace, shards: int = 40, overhead: int = 16, slot_map: DataFrame | None = None) -> DataFrame:
    """Every row's shard and its place in it.

    ``size`` is the text's UTF-8 length plus ``overhead`` (a null text has length 0). Returns
    ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``map_version``, ``shard`` and
    ``slot``, which counts each shard's rows from 0 without gaps. Repeated rows each get a
    place; null ids sort first. With an earlier ``slot_map`` (``version``, ``virtual_slot``,
    ``shard``) the new one is its next version, and only the slots that even out shards move. Only per-slot totals and at most two texts per shard that
    need spreading reach the driver.
    """
    spark, data = docs.sparkSession, F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = workspace.save(
        docs.select("doc_id", (F.octet_length(data) + overhead).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64("text").alias("copy")),
        "rows",
    )
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    heavy = rows.groupBy("copy").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > even / 2)
    heavy = heavy.select(F.col("copy").alias("__copy"), F.ceil(F.col("bytes") * 8 / max(even, 1)).alias("spread"))
    spread = rows.join(F.broadcast(heavy), rows["copy"] == F.col("__copy"), "left")
    salt = F.when(F.col("spread").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("spread"))).otherwise(0)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(_PARTS))
    placed = workspace.save(
        spread.select("doc_id", "size", "text_crc32", (F.pmod(F.xxhash64("copy", salt), F.lit(SLOTS)) * _PARTS + part).cast("int").alias("cell")), "placed"
    )
    counts, loads = np.zeros(SLOTS * _PARTS, np.int64), np.zeros(SLOTS)
    for cell, n, size in placed.groupBy("cell").agg(F.count("*"), F.sum("size")).collect():
        counts[cell] = n
        loads[cell // _PARTS] += size
    first, version = np.arange(SLOTS) % shards, 0
    if slot_map is None:
        store_map(workspace, first, version)
    else:
        for version, slot, shard in slot_map.select("version", "virtual_slot", "shard").collect():
            first[slot] = shard
    owners = rebalance(first, loads, shards)
    current = store_map(workspace, owners, version + 1)
    by_cell = np.repeat(owners, _PARTS)
    order = np.argsort(by_cell, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    begins = np.zeros(len(order), np.int64)
    starts = np.searchsorted(by_cell[order], np.arange(shards))
    begins[order] = before - np.append(before, before[-1])[starts][by_cell[order]]
    offsets = _listed(spark, begins.tolist(), "begin", "long").withColumnRenamed("id", "__cell")
    numbered = placed.selectExpr("*", "row_number() over (partition by cell order by doc_id, text_crc32) - 1 as place")
    found = numbered.join(F.broadcast(offsets), F.col("cell") == F.col("__cell"))
    found = found.withColumn("virtual_slot", F.floor(F.col("cell") / _PARTS).cast("int")).join(F.broadcast(current), "virtual_slot")
    return found.select(
        "doc_id", "size", "text_crc32", "virtual_slot", F.col("version").alias("map_version"), "shard", (F.col("begin") + F.col("place")).alias("slot")
    )

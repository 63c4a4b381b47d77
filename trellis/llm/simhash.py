"""SimHash near-dedup: documents whose 64-bit fingerprints differ in a few bits.

Covering locality-sensitive hashing finds the pairs: with radius r, every bit gets an
(r+1)-bit label, and each of the 2^(r+1)-1 tables leaves out the bits whose label is
orthogonal to the table's own number. Some number is orthogonal to any r labels, so every
pair within the radius meets in the table that leaves out all its differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import components
from trellis.llm.texts import words
from trellis.llm.workspace import Workspace

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    Shingles are runs of ``shingle`` words joined by spaces, repeats included. A shorter text
    is one shingle; a text without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    ends = list(accumulate(len(x) + 1 for x in tokens))
    starts = [0, *ends[:-1]]
    n = max(1, len(tokens) - shingle + 1)
    last = min(shingle, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[starts[i] : ends[i + last] - 1], 42) for i in range(n)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        part = hashes[i : i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` as a signed long."""

    @F.pandas_udf("long")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return made(text)


def covering_masks(radius: int, seed: int = 11) -> np.ndarray:
    """Bit masks such that any ``radius`` bits lie outside at least one of them."""
    labels = np.random.default_rng(seed).permutation(np.arange(64) % (2 ** (radius + 1) - 1)) + 1
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    tables = np.arange(1, 2 ** (radius + 1))
    kept = np.bitwise_count(labels[None, :] & tables[:, None]) % 2 == 1
    return np.array([np.bitwise_or.reduce(bits[row]) for row in kept], np.uint64)


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs within ``radius`` do, fewer than one a value.

    Breadth-first: each value reached is compared once with those not reached yet.
    """
    links = []
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            if near.any():
                found = rest[near]
                links += [(int(value), int(x)) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _bucket_links(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of sorted buckets; one bucket is held at a time."""
    held, key = [], None
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[["slot", "bucket"]].to_numpy()
        values = frame["print"].to_numpy().view(np.uint64)
        bounds = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        links: list[tuple[int, int]] = []
        if key != tuple(keys[0]):
            links += spanning_links(np.concatenate(held), radius) if held else []
            held = []
        held.append(values[: bounds[1]].copy())
        if len(bounds) > 2:
            links += spanning_links(np.concatenate(held), radius)
            for i in np.flatnonzero(np.diff(bounds[1:-1]) > 1) + 1:
                links += spanning_links(values[bounds[i] : bounds[i + 1]], radius)
            held = [values[bounds[-2] :].copy()]
        key = tuple(keys[-1])
        yield _signed(links)
    yield _signed(spanning_links(np.concatenate(held), radius) if held else [])


def _signed(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def _placed(prints: DataFrame, row: str, workspace: Workspace, radius: int) -> DataFrame:
    """Every distinct ``fingerprint`` with the ``root`` of its group and its ``first``, the smallest ``row``."""
    nodes = workspace.save(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "nodes")
    masks = F.array(*[F.lit(int(x)) for x in covering_masks(radius).view(np.int64)])
    tables = nodes.select(F.col("fingerprint").alias("print"), F.posexplode(masks).alias("slot", "mask"))
    keyed = tables.select("slot", F.col("print").bitwiseAND(F.col("mask")).alias("bucket"), "print")
    crowded = keyed.repartition("slot", "bucket").sortWithinPartitions("slot", "bucket", "print")
    links = crowded.mapInPandas(lambda frames: _bucket_links(frames, radius), "a long, b long")
    groups = components(links, workspace, "prints")
    return nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_copies(docs: DataFrame, workspace: Workspace, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every row.

    Fingerprints link when at most ``radius`` bits differ; ``component_id`` is the smallest id
    reachable. Equal fingerprints are one node, so copies cost nothing. Null and empty texts
    share fingerprint 0. A null id is never a component's smallest unless all its ids are null.
    """
    prints = workspace.save(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "prints")
    placed = _placed(prints, "doc_id", workspace, radius)
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = workspace.save(placed.join(least, "root").select(F.col("fingerprint").alias("__print"), "component_id"), "named")
    return prints.join(named, prints["fingerprint"] == F.col("__print")).drop("__print")


def without_copies(docs: DataFrame, workspace: Workspace, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with its smallest id.

    Rows are told apart by id and text, so rows without an id or with a repeated one replace
    each other only within a group. A row without an id stands for a group that has no ids.
    """
    text = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", text.alias("text"))
    prints = workspace.save(docs.select(row.alias("row"), fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "prints")
    keepers = _placed(prints, "row", workspace, radius).groupBy("root").agg(F.min("first").alias("row"))
    keepers = keepers.select(F.col("row.doc_id").alias("__id"), F.col("row.text").alias("__kept"))
    marked = docs.withColumn("__text", text)
    kept = marked.join(keepers, marked["doc_id"].eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__kept")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")

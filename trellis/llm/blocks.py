"""Blocks of documents that ask a distributed index about their own keys.

Counting or matching needs facts about the whole corpus, yet no task can hold them. So texts
are packed into blocks of a few megabytes; each block sends its distinct 64-bit keys, cut into
buckets of the key range, and gets back only what other blocks changed. Keys are combined
within a block before they move, so a key that a third of all texts share costs one entry a
block, not one a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block long, doc_ids array<long>, sizes array<int>, data binary"


def packed(docs: DataFrame, payload: Callable[[str | None], bytes], limit: int) -> DataFrame:
    """Rows of ``BLOCK``: ids and payloads of about ``limit`` bytes of texts, compressed."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list = []
        parts: list[bytes] = []
        size, number = 0, TaskContext.get().partitionId() << 33

        def block() -> pd.DataFrame:
            data = zstandard.compress(b"".join(parts), 3)
            return pd.DataFrame({"block": [number], "doc_ids": [ids], "sizes": [list(map(len, parts))], "data": [data]})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(payload(text))
                size += len(parts[-1]) + 16
                if size >= limit:
                    yield block()
                    ids, parts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, BLOCK)


def cut(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Buckets of the key range and the part of the sorted keys that lies in each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        yield int(b), slice(int(bounds[b]), int(bounds[b + 1]))


def to_planes(values: np.ndarray) -> bytes:
    """An array byte by byte: all first bytes, then all second ones, and so on.

    The high bytes of sorted keys and of small counts then stand in runs, which compress to
    almost nothing.
    """
    if not len(values):
        return b""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def from_planes(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The arrays that ``to_planes`` wrote, end to end."""
    width = np.dtype(kind).itemsize
    arrays = [np.ascontiguousarray(np.frombuffer(zstandard.decompress(x), np.uint8).reshape(width, -1).T).view(kind).ravel() for x in parts if len(x)]
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def length_of(part: bytes, kind: type) -> int:
    """Number of values in an array that ``to_planes`` wrote."""
    return zstandard.frame_content_size(part) // np.dtype(kind).itemsize if part else 0


def to_bits(flags: np.ndarray) -> bytes:
    """Flags as compressed bits."""
    return zstandard.compress(np.packbits(flags).tobytes(), 1)


def from_bits(data: bytes, size: int) -> np.ndarray:
    """The flags that ``to_bits`` wrote."""
    return np.unpackbits(np.frombuffer(zstandard.decompress(data), np.uint8), count=size).astype(bool)

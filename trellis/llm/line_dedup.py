"""Line dedup: drop lines that several documents share, but for one copy.

A line's key is the line stripped of ASCII white space, with A-Z lower-cased. The distinct
(key, document) pairs are range-partitioned and sorted by key, then by document from the
largest id down, so one streaming pass meets the copy to keep first. Runs that reach over a
partition's edge, as those of a very common line do, are settled from one summary per edge.
The result is one compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.workspace import shared_folder

_BLANKS = " \t\n\x0b\x0c\r"
_PAIRS = "key binary, doc_id long, text_hash long, lines binary"


def line_key(line: str, min_length: int) -> bytes | None:
    """128-bit key of a line, or None for lines under ``min_length`` code points."""
    line = line.strip(_BLANKS)
    if len(line) < min_length:
        return None
    return hashlib.md5(line.encode().lower(), usedforsecurity=False).digest()


def _keyed(frames: Iterator[pd.DataFrame], min_length: int) -> Iterator[pd.DataFrame]:
    """One row per document and distinct long line, with the places where it stands."""
    for frame in frames:
        rows = []
        for doc_id, text_hash, text in zip(frame["doc_id"], frame["text_hash"], frame["text"], strict=True):
            places: dict[bytes, list[int]] = {}
            for i, line in enumerate((text or "").split("\n")):
                if (key := line_key(line, min_length)) is not None:
                    places.setdefault(key, []).append(i)
            rows += [(k, doc_id, text_hash, np.array(v, "<u4").tobytes()) for k, v in places.items()]
        yield pd.DataFrame(rows, columns=["key", "doc_id", "text_hash", "lines"])


def _runs(keys: np.ndarray) -> np.ndarray:
    """Bounds of runs of equal neighbours."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last run of this partition: key, documents in it, largest document."""
    first = last = None
    for frame in frames:
        keys, ids = frame["key"].to_numpy(), frame["doc_id"].to_numpy()
        bounds = _runs(keys)
        for at in dict.fromkeys((0, len(bounds) - 2)) if len(keys) else ():
            a, b = bounds[at], bounds[at + 1]
            if last is not None and last[0] == keys[a]:
                last[1] += len(np.unique(ids[a:b])) - int(last[3] == ids[a])
                last[3] = ids[b - 1]
            else:
                last = [keys[a], len(np.unique(ids[a:b])), ids[a], ids[b - 1]]
                first = first or last
    part = TaskContext.get().partitionId()
    found = [] if first is None else [first] if first is last else [first, last]
    yield pd.DataFrame([(part, i, *x) for i, x in enumerate(found)], columns=["part", "place", "key", "documents", "largest", "smallest"])


def _dropped(frames: Iterator[pd.DataFrame], shared: dict[bytes, tuple[int, int]], min_docs: int) -> Iterator[pd.DataFrame]:
    """Rows of lines to drop. Only the run at a batch's end is held back, as counts of at most ``min_docs`` rows."""
    key, keeper, seen, held = None, None, 0, []
    for frame in frames:
        out = []
        for row in zip(frame["key"], frame["doc_id"], frame["text_hash"], frame["lines"], strict=True):
            if row[0] != key:
                key, held, previous = row[0], [], None
                seen, keeper = shared.get(key, (0, row[1]))
                counted = key in shared
            if not counted and row[1] != previous:
                seen, previous = seen + 1, row[1]
            if row[1] == keeper:
                continue
            held.append(row[1:])
            if seen >= min_docs:
                out += held
                held = []
        yield pd.DataFrame(out, columns=["doc_id", "text_hash", "lines"])


def _bitmap(rows: np.ndarray) -> bytes:
    """Compressed bitmap of kept lines from the places of dropped ones."""
    dropped = np.frombuffer(b"".join(rows), "<u4")
    flags = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
    flags[dropped] = False
    return zlib.compress(np.packbits(flags).tobytes())


def _bitmaps(lines: pd.Series) -> pd.Series:
    return lines.map(_bitmap)


def keep_bitmaps(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of kept lines for the documents that lose lines.

    Lines are those between ``\\n``; a null text is one empty line. Keys of at least
    ``min_length`` code points in at least ``min_docs`` documents stay only in the largest
    ``doc_id`` holding them. Returns ``doc_id``, ``text_hash`` and ``keep``: a compressed
    bitmap up to the last dropped line; later lines stay. Rows with the same id count as one
    document, and each gets the bitmap of its own text. A null id is below all others.
    Other columns are ignored.
    """
    smallest = F.lit(-(2**63)).cast("long")
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    pairs = source.mapInPandas(lambda frames: _keyed(frames, min_length), _PAIRS)
    shared_folder(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("key"), F.col("doc_id").desc(), F.col("text_hash")]
    ordered = pairs.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint()
    shared = _merged_edges(ordered.mapInPandas(_edges, "part int, place int, key binary, documents long, largest long, smallest long"))
    drops = ordered.mapInPandas(lambda frames: _dropped(frames, shared, min_docs), "doc_id long, text_hash long, lines binary")
    bitmaps = F.pandas_udf(_bitmaps, "binary")
    found = drops.groupBy("doc_id", "text_hash").agg(F.collect_set("lines").alias("lines")).select("doc_id", "text_hash", bitmaps("lines").alias("keep"))
    return found.withColumn("doc_id", F.when(F.col("doc_id") != smallest, F.col("doc_id")))


def _merged_edges(edges: DataFrame) -> dict[bytes, tuple[int, int]]:
    """Documents and largest id of each key at a partition's edge: two rows a partition at most."""
    shared: dict[bytes, list[int]] = {}
    for row in sorted(edges.collect(), key=lambda r: (r.part, r.place)):
        key = bytes(row.key)
        if key in shared:
            count, largest, smallest = shared[key]
            shared[key] = [count + row.documents - int(smallest == row.largest), largest, row.smallest]
        else:
            shared[key] = [row.documents, row.largest, row.smallest]
    return {k: (v[0], v[1]) for k, v in shared.items()}


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str = "keep") -> DataFrame:
    """Every row of ``docs`` with the bitmap of its document, null where all lines stay."""
    found = bitmaps.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("keep").alias(name))
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left").drop("__id", "__hash")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its number of lines before, and how many went."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    stay = [x for i, x in enumerate(lines) if i >= len(flags) or flags[i]]
    return "\n".join(stay), len(lines), len(lines) - len(stay)


def cleaned(text: Column, keep: Column) -> Column:
    """Struct of the kept ``text``, ``n_lines`` before and ``n_dropped``."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def apply(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        rows = [kept_lines(t, k) for t, k in zip(texts, keeps, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return apply(text, keep)

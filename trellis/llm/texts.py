"""Words and folds that several operators share."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: A-Z lower-cased, split at ASCII white space; none for null."""
    return text.encode().lower().split() if text else []


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds`` (null id: fold of '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def fold_of(doc_id, folds: int) -> int:
    """``id_fold`` for one value inside a task."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds


def chunks(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts holding about ``limit`` characters each, so work stays small."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size + 16
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)

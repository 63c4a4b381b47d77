"""Suffix dedup: remove byte strings that a document with a smaller id already holds.

Every suffix of every text is known by a fingerprint of its first ``length`` bytes, and a
sorted array of them is a block's suffix array. Per range of fingerprints, the blocks' arrays
enter a logarithmic index family: levels of sorted arrays, equal-sized ones merged as they
meet, from which each block learns the smallest document that holds each of its suffixes.

Two shortcuts keep nearly all suffixes out of the exchange and lose none. Equal strings have
equal smallest 24-byte pieces, so a first pass exchanges only those pieces, about one for every
14 bytes, and suffixes go on only if their piece occurs in several documents. The same pass
exchanges 128-byte stretches that start where a hash of the text says so; a stretch that a
smaller document holds goes whole, and with it all suffixes within. The places that a block asks
about travel along as bits, so the last pass need not find them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from trellis.llm.blocks import cut, from_bits, from_planes, packed, to_bits, to_planes
from trellis.llm.workspace import Workspace

#: Longer pieces are more to exchange, but fewer of them are common phrases.
_PIECE = 24
_STRETCH = 128
#: Stretches start at pieces whose hash has these bits clear: one in 16.
_STARTS = np.uint64(15)
_BASE = 0x9E3779B97F4A7C15
_NO_ID = -(2**63)
#: What keys are hashes of. Rows of ``_PLACES`` hold what a block found out about its own places instead.
_PIECES, _STRETCHES, _STRINGS, _PLACES = range(4)
_ASKED = "block long, kind int, bucket int, keys binary, docs binary"
_KEPT = "doc_id long, n_bytes long, starts array<long>, stops array<long>, kept binary"


class SuffixLevels:
    """Sorted suffix arrays of doubling size, each with the smallest document per suffix."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Add a sorted array; levels of no greater size are merged into it."""
        while self.levels and len(self.levels[-1][0]) <= len(keys):
            keys, docs = self._merge(*self.levels.pop(), keys, docs)
        self.levels.append((keys, docs))

    @staticmethod
    def _merge(keys: np.ndarray, docs: np.ndarray, more: np.ndarray, their: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, docs = np.concatenate([keys, more]), np.concatenate([docs, their])
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.minimum.reduceat(docs, first)

    def smallest(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Smallest document per key over all levels, scanning each with the sorted keys; ``docs`` where none is smaller."""
        out = docs.copy()
        for known, theirs in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            out = np.where(known[at] == keys, np.minimum(out, theirs[at]), out)
        return out


class _Suffixes:
    """A block's texts in order of id, and all strings of ``length`` bytes within them."""

    def __init__(self, doc_ids: list, sizes: list, data: bytes, length: int):
        raw = zstandard.decompress(data)
        stops = np.cumsum(sizes)
        ids = np.array([_NO_ID if i is None else i for i in doc_ids], np.int64)
        order = np.argsort(ids, kind="stable")
        self.texts = [raw[stops[i] - sizes[i] : stops[i]] for i in order]
        self.ids, self.length, self.piece = ids[order], length, min(_PIECE, length)
        self.sizes = np.array(sizes, np.int64)[order]
        self.begins = np.cumsum(self.sizes) - self.sizes
        counts = np.maximum(self.sizes - length + 1, 0)
        self.starts = np.repeat(self.begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        self.doc = np.repeat(np.arange(len(ids)), counts)
        self.values = np.frombuffer(b"".join(self.texts), np.uint8).astype(np.uint64) + np.uint64(1)
        self.runs = {1: self.values}

    def _run(self, size: int) -> np.ndarray:
        """Polynomial hash of every run of ``size`` bytes, a power of two, by doubling; short runs are kept."""
        done = max(x for x in self.runs if x <= size)
        run = self.runs[done]
        while done < size:
            longer = run[:-done] * np.uint64(pow(_BASE, done, 2**64))
            longer += run[done:]
            run, done = longer, done * 2
            if done in (2, 8, 16):
                self.runs[done] = run
        return run

    def _hashes(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hash of the run of ``length`` bytes at each place, or at those of ``at``, put together from shorter runs."""
        out, done = None, 0
        while done < length:
            size = 1 << min(4, (length - done).bit_length() - 1)
            run = self._run(size)
            if at is not None:
                run = run[at + done]
            else:
                run = run[done : max(done, len(self.values) - length + 1 + done)]
            if out is None:
                out = run.copy()
            else:
                out *= np.uint64(pow(_BASE, size, 2**64))
                out += run
            done += size
        mixed = out >> np.uint64(31)
        mixed ^= out
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed

    @cached_property
    def _piece_hashes(self) -> np.ndarray:
        return self._hashes(self.piece)

    def pieces(self) -> np.ndarray:
        """Smallest piece hash within each string."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lowest, span, width = self._piece_hashes, 1, self.length - self.piece + 1
        while span * 2 <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        return np.minimum(lowest[self.starts], lowest[self.starts + width - span])

    def string_hashes(self, at: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings at these places."""
        return self._hashes(self.length, at)

    def piece_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring strings of one text mostly share their piece: where each such run starts, and its piece."""
        pieces = self.pieces()
        new = np.flatnonzero(np.r_[True, (pieces[1:] != pieces[:-1]) | (self.doc[1:] != self.doc[:-1])]) if len(pieces) else np.zeros(0, np.int64)
        return new, pieces[new]

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of stretches within one text."""
        if len(self.values) < _STRETCH or self.length > _STRETCH:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self._piece_hashes[: len(self.values) - _STRETCH + 1] & _STARTS == 0)
        at = at[at + _STRETCH <= (self.begins + self.sizes)[self.text_at(at)]]
        return at, self._hashes(_STRETCH, at)

    def text_at(self, places: np.ndarray) -> np.ndarray:
        """Number of the text that holds each place."""
        return np.searchsorted(self.begins + self.sizes, places, "right")

    def gone_stretches(self, told: np.ndarray) -> np.ndarray:
        """Places of stretches that a smaller document holds, here or, by the hashes ``told``, elsewhere."""
        at, hashes = self.stretches()
        return at[_distinct(hashes, self.ids[self.text_at(at)])[2] | _among(told, hashes)]

    def open_strings(self, told: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """Places of strings with a shared piece and outside all ``gone`` stretches; ``told`` are pieces shared with other blocks."""
        new, found = self.piece_runs()
        later = _distinct(found, self.ids[self.doc[new]])[2]
        shared = np.sort(np.concatenate([found[later], told]))
        some = self.starts[np.repeat(_among(shared, found), np.diff(np.r_[new, len(self.starts)]))]
        if self.length <= _STRETCH and len(gone):
            some = some[~covered(gone, _STRETCH - self.length + 1, len(self.values))[some]]
        return some


def _distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the smallest id of each, and which places repeat one of a smaller id; ids must ascend."""
    order = np.argsort(hashes, kind="stable")
    ordered, owners = hashes[order], ids[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    later = np.empty(len(hashes), bool)
    later[order] = owners > np.repeat(owners[first], np.diff(np.r_[first, len(ordered)]))
    return ordered[first], owners[first], later


def _among(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie within ``length`` of a start; no start comes twice."""
    change = np.zeros(size + length + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change, dtype=np.int32)[:size] > 0


def _each(frame: pd.DataFrame, length: int) -> Iterator[tuple[int, _Suffixes]]:
    for block, ids, sizes, data in zip(frame["block"], frame["doc_ids"], frame["sizes"], frame["data"], strict=True):
        yield block, _Suffixes(list(ids), list(sizes), data, length)


def _rows(block: int, kind: int, keys: np.ndarray, docs: np.ndarray, buckets: int) -> list[tuple]:
    return [(block, kind, b, to_planes(keys[part]), to_planes(docs[part])) for b, part in cut(keys, buckets)]


def _told(frame: pd.DataFrame, kind: int) -> np.ndarray:
    """The hashes of one kind that a block was told of, sorted."""
    return np.sort(from_planes(frame["keys"][frame["kind"] == kind], np.uint64))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["block", "kind", "bucket", "keys", "docs"])


def _answered(frame: pd.DataFrame) -> pd.DataFrame:
    kind = frame["kind"].iloc[0]
    if kind == _PLACES:
        return frame
    return _shared_pieces(frame) if kind == _PIECES else _smallest_holders(frame)


def _shared_pieces(frame: pd.DataFrame) -> pd.DataFrame:
    """For one bucket, each block's pieces that other blocks hold too."""
    asked = [from_planes([keys], np.uint64) for keys in frame["keys"]]
    every = np.sort(np.concatenate(asked))
    shared = every[1:][every[1:] == every[:-1]]
    rows = []
    for block, keys in zip(frame["block"], asked, strict=True):
        found = keys[_among(shared, keys)]
        if len(found):
            rows.append((block, _PIECES, int(frame["bucket"].iloc[0]), to_planes(found), b""))
    return _frame(rows)


def _smallest_holders(frame: pd.DataFrame) -> pd.DataFrame:
    """For one bucket, each block's strings that a document elsewhere holds whose id is below all of the block's own holders."""
    levels, kind = SuffixLevels(), int(frame["kind"].iloc[0])
    batches = [(b, from_planes([k], np.uint64), from_planes([d], np.int64)) for b, k, d in zip(frame["block"], frame["keys"], frame["docs"], strict=True)]
    for _, keys, docs in batches:
        levels.add(keys, docs)
    rows = []
    for block, keys, docs in batches:
        less = levels.smallest(keys, docs) < docs
        if less.any():
            rows.append((block, kind, int(frame["bucket"].iloc[0]), to_planes(keys[less]), b""))
    return _frame(rows)


def _cleaned(texts: _Suffixes, places: bytes, repeated: bytes, told: np.ndarray) -> Iterator[tuple]:
    """Texts without their repeated strings: those known from this block or by the hashes ``told``."""
    size = len(texts.values)
    asked, gone = from_bits(places, 2 * size).reshape(2, size)
    at = np.flatnonzero(asked)
    strings = at[from_bits(repeated, len(at)) | _among(told, texts.string_hashes(at))]
    gone = gone | covered(strings, texts.length, size)
    for doc_id, text, begin, size in zip(texts.ids.tolist(), texts.texts, texts.begins.tolist(), texts.sizes.tolist(), strict=True):
        here = gone[begin : begin + size]
        edges, kept = np.zeros(0, np.int64), text
        if here.any():
            flags = np.concatenate([[False], here, [False]])
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            kept = np.frombuffer(text, np.uint8)[~here].tobytes()
        yield (None if doc_id == _NO_ID else doc_id, size, edges[::2], edges[1::2], kept)


def without_repeats(docs: DataFrame, workspace: Workspace, length: int = 50, block: int = 2 << 20) -> DataFrame:
    """Texts without the bytes covered by a ``length``-byte string of a smaller document.

    Strings are judged on the input and never cross documents. Returns ``doc_id``,
    ``n_bytes``, the removed runs as ``starts`` and ``stops`` (byte offsets), and ``kept``, the
    bytes that stay. Null texts are empty. A null id is below all others; rows with the same
    id do not remove each other's strings. Other columns are ignored. Strings are compared by
    64-bit fingerprints.
    """
    blocks = workspace.save(packed(docs, lambda text: (text or "").encode(), block), "blocks")
    buckets = max(256, blocks.count() // 4)

    def ask_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, texts in _each(frame, length):
                keys = np.sort(texts.piece_runs()[1])
                keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
                at, hashes = texts.stretches()
                stretches, ids, _ = _distinct(hashes, texts.ids[texts.text_at(at)])
                yield _frame(_rows(number, _PIECES, keys, keys[:0], buckets) + _rows(number, _STRETCHES, stretches, ids, buckets))

    def ask_strings(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for number, texts in _each(own, length):
            gone = texts.gone_stretches(_told(told, _STRETCHES))
            at = texts.open_strings(_told(told, _PIECES), gone)
            keys, ids, repeated = _distinct(texts.string_hashes(at), texts.ids[texts.text_at(at)])
            places = np.zeros((2, len(texts.values)), bool)
            places[0, at], places[1] = True, covered(gone, _STRETCH, len(texts.values))
            rows += _rows(number, _STRINGS, keys, ids, buckets)
            rows.append((number, _PLACES, number % buckets, to_bits(places), to_bits(repeated)))
        return _frame(rows)

    def clean(own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        known = told[told["kind"] == _PLACES].iloc[0] if len(own) else None
        rows = [x for _, texts in _each(own, length) for x in _cleaned(texts, known["keys"], known["docs"], _told(told, _STRINGS))]
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "starts", "stops", "kept"]).astype({"doc_id": "Int64"})

    first = workspace.save(blocks.mapInPandas(ask_pieces, _ASKED).groupBy("kind", "bucket").applyInPandas(_answered, _ASKED), "pieces")
    workspace.release()
    second = workspace.save(
        blocks.groupBy("block").cogroup(first.groupBy("block")).applyInPandas(ask_strings, _ASKED).groupBy("kind", "bucket").applyInPandas(_answered, _ASKED),
        "strings",
    )
    workspace.release()
    return blocks.groupBy("block").cogroup(second.groupBy("block")).applyInPandas(clean, _KEPT)

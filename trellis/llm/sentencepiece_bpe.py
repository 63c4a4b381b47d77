"""SentencePiece encoding and decoding with a trained byte-fallback BPE model.

Encoding is a Viterbi pass over characters. Words advance together, each until it ends; hashes
of their substrings probe the sorted piece keys, and each position stores the piece that ends
there. Byte-pair merging leaves exactly one such piece per position: the one that merging
would leave beside the piece before it. So the pass gives the same ids as merging pair by pair.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trellis.llm.texts import chunks

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_TOP = np.uint64(44)
_NEVER = np.int64(1 << 40)
_NONE = np.int64(-(1 << 40))
#: Longer words are encoded in overlapping spans of this many characters.
_SPAN = 64
#: So many characters advance together.
_TOGETHER = 1 << 18
#: A word: the space marks before it and what follows up to the next; line ends stand alone.
_WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c) + 1) & (2**64 - 1)
    return value


@dataclass
class Vocabulary:
    """Pieces of a model, sorted by hash, and how merging builds each of them."""

    keys: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    bytes_of: list[bytes]
    byte_ids: list[int]
    longest: int

    def __post_init__(self) -> None:
        buckets = (self.keys >> _TOP).astype(np.int64)
        self.first = np.searchsorted(buckets, np.arange(1 << 20)).astype(np.int32)
        self.filled = np.bincount(buckets, minlength=1 << 20) > 0
        self.depth = int(np.bincount(buckets).max())
        self.keys = np.r_[self.keys, np.zeros(self.depth, np.uint64)]
        self.ids = np.r_[self.ids, np.full(self.depth, -1)]

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that belong to a piece, and the pieces' ids.

        A hash's top bits say where its few possible neighbours start in the sorted keys;
        for most hashes there are none.
        """
        hashes = hashes * _SPREAD
        buckets = (hashes >> _TOP).view(np.int64)
        places = np.flatnonzero(self.filled[buckets])
        wanted, at = hashes[places], self.first[buckets[places]]
        ids = np.full(len(places), -1, np.int64)
        for _ in range(self.depth):
            ids = np.where(self.keys[at] == wanted, self.ids[at], ids)
            at = at + 1
        known = ids >= 0
        return places[known], ids[known]


def _merged(text: str, rank: dict[str, int]) -> list[tuple[str, str, str]]:
    """Symbols that merging leaves of a text, each with the two parts it was made of last."""
    parts = [(c, "", "") for c in text]
    while len(parts) > 1:
        options = [(rank.get(parts[i][0] + parts[i + 1][0], _NEVER), i) for i in range(len(parts) - 1)]
        best, i = min(options)
        if best == _NEVER:
            break
        left, right = parts[i][0], parts[i + 1][0]
        parts[i : i + 2] = [(left + right, left, right)]
    return parts


def load(model_file: str) -> Vocabulary:
    """Read a byte-fallback BPE model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = {}
    bytes_of, byte_ids = [b""] * size, [0] * 256
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)], bytes_of[i] = i, bytes([int(piece[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i)):
            plain[piece], bytes_of[i] = i, piece.replace(SPACE, " ").encode()
    order = sorted(plain, key=lambda p: (-model.get_score(plain[p]), plain[p]))
    rank = {p: n for n, p in enumerate(order)}
    ranks, lefts, rights = (np.full(size, -1, np.int64) for _ in range(3))
    hashes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    usable = []
    for piece, i in plain.items():
        hashes[i], lengths[i] = _hash(piece), len(piece)
        made = _merged(piece, rank)
        if len(made) == 1:
            usable.append(i)
            if made[0][1]:
                ranks[i], lefts[i], rights[i] = rank[piece], plain[made[0][1]], plain[made[0][2]]
    keys = hashes[usable] * _SPREAD
    order = np.argsort(keys)
    return Vocabulary(keys[order], np.array(usable)[order], hashes, lengths, ranks, lefts, rights, bytes_of, byte_ids, int(lengths.max()))


def _stand_apart(v: Vocabulary, powers: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether merging the joined text of two pieces would leave those two pieces.

    Undoes merges from the last to the first. Whenever the pieces that touch at the border
    could have merged before the merge just undone, merging would have crossed the border.
    """
    apart = np.ones(len(left), bool)
    rows = np.arange(len(left))
    limit = np.full(len(left), _NEVER)
    while len(rows):
        joined, both = v.probe(v.hashes[left] * powers[v.lengths[right]] + v.hashes[right])
        crossed = joined[v.ranks[both] < limit[joined]]
        apart[rows[crossed]] = False
        left_rank, right_rank = v.ranks[left], v.ranks[right]
        on = (left_rank >= 0) | (right_rank >= 0)
        on[crossed] = False
        rows, left, right, left_rank, right_rank = rows[on], left[on], right[on], left_rank[on], right_rank[on]
        undo_left = left_rank > right_rank
        # Of equal merges the leftmost comes first, so one at the border precedes one to its right.
        limit = np.where(undo_left, left_rank, right_rank + 1)
        left, right = np.where(undo_left, v.rights[left], left), np.where(undo_left, right, v.lefts[right])
    return apart


def _last_pieces(v: Vocabulary, words: list[str], known: np.ndarray | None = None) -> np.ndarray:
    """For each place in each word, the piece that ends there (-1: none); words run from long to short.

    All words advance together by one character, and each drops out at its end. Pieces at the
    first places may be ``known``.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    count, size = len(words), int(lengths[0])
    codes = np.zeros((size, count), np.uint32)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes[places, np.repeat(np.arange(count), lengths)] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(v.longest + 1, _BASE)])
    prefix = np.zeros((size + 1, count), np.uint64)
    for i in range(size):
        prefix[i + 1] = prefix[i] * _BASE + codes[i] + np.uint64(1)
    last = np.full((size + 1, count), -1, np.int32)
    still = np.searchsorted(-lengths, -np.arange(size + 1), "right")
    begin = 0 if known is None else len(known)
    if begin:
        last[1 : begin + 1] = known[:, None]
    for end in range(begin + 1, size + 1):
        undecided = np.arange(still[end])
        for length in range(min(end, v.longest), 0, -1):
            start = end - length
            hit, piece = v.probe(prefix[end][undecided] - prefix[start][undecided] * powers[length])
            if not len(hit):
                continue
            before = last[start][undecided[hit]] if start else np.full(len(hit), -1)
            free = before < 0
            free[~free] = _stand_apart(v, powers, before[~free], piece[~free])
            last[end][undecided[hit[free]]] = piece[free]
            open_rows = np.ones(len(undecided), bool)
            open_rows[hit[free]] = False
            undecided = undecided[open_rows]
            if not len(undecided):
                break
    return last


def _short_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words from long to short, end to end, and how many each has."""
    last = _last_pieces(v, words)
    ends = np.fromiter(map(len, words), np.int64, len(words))
    found, rows = np.full((len(words), len(last) - 1), _NONE, np.int64), np.arange(len(words))
    for step in range(len(last) - 2, -1, -1):
        piece = last[ends, rows].astype(np.int64)
        found[rows, step] = np.where(piece >= 0, piece, -1)
        ends = ends - np.where(piece >= 0, v.lengths[piece], 1)
        rows, ends = rows[ends > 0], ends[ends > 0]
        if not len(rows):
            break
    kept = found != _NONE
    sizes = kept.sum(axis=1)
    return _with_codes(v, found[kept], words), sizes


def _with_codes(v: Vocabulary, ids: np.ndarray, words: list[str]) -> np.ndarray:
    """Put -1 - code point where a character belongs to no piece (-1)."""
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        at = np.cumsum(np.where(ids < 0, 1, v.lengths[ids]))[unknown] - 1
        ids[unknown] = -1 - np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)[at].astype(np.int64)
    return ids


def _long_words(v: Vocabulary, words: list[str]) -> list[np.ndarray]:
    """Ids of words longer than ``_SPAN``, from overlapping spans of them that advance together.

    The piece at a place follows from those at the ``longest`` places before it. So once a
    span agrees with the span before at that many places, it agrees for good; one that does
    not is encoded again from where the span before ends.
    """
    cuts = [(w, cut, min(cut + _SPAN, len(word))) for w, word in enumerate(words) for cut in range(0, len(word), _SPAN)]
    texts = [words[w][max(0, cut - _SPAN) : stop] for w, cut, stop in cuts]
    found: list[np.ndarray] = [np.zeros(0)] * len(cuts)
    order = sorted(range(len(cuts)), key=lambda i: -len(texts[i]))
    for k in range(0, len(order), _TOGETHER // (2 * _SPAN)):
        part = order[k : k + _TOGETHER // (2 * _SPAN)]
        last = _last_pieces(v, [texts[i] for i in part])
        for row, i in enumerate(part):
            found[i] = last[1 : len(texts[i]) + 1, row].copy()
    again: dict[tuple, np.ndarray] = {}
    for i, (w, cut, stop) in enumerate(cuts):
        if cut and (found[i][_SPAN - v.longest : _SPAN] != found[i - 1][-v.longest :]).any():
            key = (found[i - 1][-v.longest :].tobytes(), words[w][cut - v.longest : stop])
            if key not in again:
                again[key] = _last_pieces(v, [key[1]], found[i - 1][-v.longest :])[1:, 0]
            found[i] = again[key]
    out, at, lengths = [], 0, v.lengths.tolist()
    for word in words:
        spans = range(at, at := at + -(-len(word) // _SPAN))
        pieces = np.concatenate([found[i][cuts[i][1] - cuts[i][2] :] for i in spans]).tolist()
        end, ids = len(word), []
        while end:
            ids.append(pieces[end - 1])
            end -= lengths[ids[-1]] if ids[-1] >= 0 else 1
        out.append(_with_codes(v, np.array(ids[::-1], np.int64), [word]))
    return out


def _with_bytes(v: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Replace characters outside the vocabulary, given as -1 - code point, by their bytes."""
    single = np.flatnonzero((ids < 0) & (ids >= -128))
    ids[single] = np.array(v.byte_ids)[-1 - ids[single]]
    if not (ids < 0).any():
        return ids.astype(np.int32)
    spelled = ([i] if i >= 0 else [v.byte_ids[b] for b in chr(-1 - i).encode()] for i in ids.tolist())
    return np.fromiter((i for x in spelled for i in x), np.int32)


def encode(texts: list, v: Vocabulary) -> list[np.ndarray]:
    """Ids of every text; null and empty texts have none."""
    number: dict[str, int] = defaultdict(lambda: len(number))
    split = [np.fromiter(map(number.__getitem__, _WORD.findall(SPACE + x.replace(" ", SPACE)) if x else ()), np.int64) for x in texts]
    distinct = np.array(list(number), dtype=object)
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    starts, sizes = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    order = np.argsort(-lengths, kind="stable")
    long = order[: np.count_nonzero(lengths > _SPAN)]
    pool = _long_words(v, distinct[long].tolist())
    sizes[long] = [len(x) for x in pool]
    at = len(long)
    while at < len(order):
        part = order[at : at + _TOGETHER // int(lengths[order[at]])]
        ids, sizes[part] = _short_words(v, distinct[part].tolist())
        pool.append(ids)
        at += len(part)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    pieces = np.concatenate(pool) if pool else np.zeros(0, np.int64)
    out = []
    for text in split:
        size = sizes[text]
        at = np.repeat(starts[text] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out.append(_with_bytes(v, pieces[at]))
    return out


def decode(ids: np.ndarray | list[int], v: Vocabulary) -> str:
    """The text that a row of ids stands for."""
    return b"".join(map(v.bytes_of.__getitem__, np.asarray(ids, np.int64).tolist())).decode(errors="replace").removeprefix(" ")


def encoded(text: Column, v: Vocabulary) -> Column:
    """``encode`` as an array column; a null text gives an empty array."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        runs = chunks([len(x or "") for x in rows], 4 << 20)
        return pd.Series([ids for a, b in runs for ids in encode(rows[a:b], v)], dtype=object)

    return ids(text)


def pieces(docs: DataFrame, v: Vocabulary, run: int = 4 << 20) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and the text ``decoded`` from the ids, of every row.

    A null text has no ids and decodes to an empty one. Texts are encoded and decoded in runs
    of about ``run`` characters, so that only one run is held at a time.
    """
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL("ids array<int>, n_ids int, decoded string")])
    names = out.fieldNames()

    def encoded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in chunks(pc.utf8_length(texts).fill_null(0).to_pylist(), run):
                ids = encode(texts[a:b].to_pylist(), v)
                sizes = np.fromiter(map(len, ids), np.int32, len(ids))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists, pa.array(sizes), pa.array([decode(x, v) for x in ids], pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(encoded_batches, out)

"""Benchmark decontamination: find training passages that hold a test item.

Test items form a BM25 index whose scores are shares of an item's score against itself, so
one threshold fits all. Every passage of every document is a query: vectorised bounds over
its distinct terms, first for all items and then for each section of them, rule most out;
block-max WAND retrieves every item above the threshold for the rest, and an item counts only
if both its question and its answer stand there. Items of a few words count only where all of
them stand in a row. Case and punctuation at word edges are ignored; where a script has no
spaces, every character is a word.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.texts import chunks, words

#: Sections of an index whose largest impacts bound a passage before it is searched.
SECTIONS = 32
_SIGNS = "$+<=>^`|~"
_MARKS = "".join(c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] == "P")
_ASCII_MARKS = "".join(filter(str.isascii, _MARKS)).encode()
_EDGES, _ASCII_EDGES = _MARKS + _SIGNS, _ASCII_MARKS + _SIGNS.encode()
#: Characters of scripts without spaces: from Thai to Khmer and Tai letters, kana and Han.
_SPACELESS = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
)
MATCH = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def bare_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text without the marks at their edges.

    Signs that stand alone, such as a plus, are words; punctuation that does is none. Each
    character of a script without spaces is a word.
    """
    if not text:
        return []
    if text.isascii():
        return [bare for x in words(text) if (bare := x.strip(_ASCII_EDGES) or x.strip(_ASCII_MARKS))]
    return [bare.encode() for x in _SPACELESS.sub(r" \1 ", text.lower()).split() if (bare := x.strip(_EDGES) or x.strip(_MARKS))]


@dataclass
class Item:
    """A test item: the words of its question and of its answer."""

    item_id: int
    question: list[bytes]
    answer: list[bytes]

    @property
    def tokens(self) -> list[bytes]:
        return self.question + self.answer


def item_of(item_id: int, text: str | None) -> Item:
    """An item given as one text: its last quarter, one word at least, is the answer."""
    tokens = bare_words(text)
    cut = len(tokens) - max(1, len(tokens) // 4)
    return Item(item_id, tokens[:cut], tokens[cut:])


def _in_order(part: list[bytes], passage: list[bytes]) -> int:
    """Words of ``part`` less the fewest changed, missing or added ones at any place of ``passage``.

    This is Myers' bit-parallel search: bit i of ``up`` and ``down`` tells whether the edit
    distance rises or falls from the first i words of ``part`` to the first i + 1.
    """
    spots: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(part):
        spots[word] |= 1 << i
    full, last = (1 << len(part)) - 1, 1 << (len(part) - 1)
    up, down, distance = full, 0, len(part)
    least = distance
    for word in passage:
        same = spots.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & last) - bool(less & last)
        least = min(least, distance)
        same |= down
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(same | more)), more & same
    return len(part) - least


def overlap(part: list[bytes], passage: list[bytes], n: int) -> float:
    """Share of the words of ``part`` that stand in ``passage``, in runs of ``n`` or all at one place."""
    n = min(n, len(part))
    runs = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}
    covered: set[int] = set()
    for i in range(len(part) - n + 1):
        if tuple(part[i : i + n]) in runs:
            covered.update(range(i, i + n))
    return max(len(covered), _in_order(part, passage)) / len(part)


def _enough(share: float, least: float, size: int) -> bool:
    """Whether a part of ``size`` words stands there; one changed word never decides against it."""
    return share >= min(least, (size - 1) / size) - 1e-9


@dataclass
class ItemIndex:
    """BM25 postings of items of similar length, with the largest impact per term and block."""

    items: list[Item]
    terms: dict[bytes, int]
    window: int
    block: int = 32
    numbers: list[list[int]] = field(default_factory=list)
    impacts: list[list[float]] = field(default_factory=list)
    maxima: list[dict[int, float]] = field(default_factory=list)
    bounds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sections: np.ndarray = field(default_factory=lambda: np.zeros((0, SECTIONS), np.float32))

    def fill(self, idf: dict[bytes, float], k1: float = 1.2, b: float = 0.75) -> ItemIndex:
        """Add all postings; item numbers ascend within each term."""
        self.numbers, self.impacts = [[] for _ in self.terms], [[] for _ in self.terms]
        mean = sum(len(x.tokens) for x in self.items) / len(self.items)
        for number, item in enumerate(self.items):
            norm = k1 * (1 - b + b * len(item.tokens) / mean)
            impact = {t: idf[t] * n * (k1 + 1) / (n + norm) for t, n in Counter(item.tokens).items()}
            own = sum(impact.values())
            for term, value in impact.items():
                self.numbers[self.terms[term]].append(number)
                self.impacts[self.terms[term]].append(value / own)
        self.maxima = [defaultdict(float) for _ in self.terms]
        for blocks, numbers, impacts in zip(self.maxima, self.numbers, self.impacts, strict=True):
            for number, value in zip(numbers, impacts, strict=True):
                blocks[number // self.block] = max(blocks[number // self.block], value)
        self.bounds = np.array([max(x, default=0.0) for x in self.impacts])
        self.sections = np.zeros((len(self.terms), SECTIONS), np.float32)
        for row, numbers, impacts in zip(self.sections, self.numbers, self.impacts, strict=True):
            np.maximum.at(row, np.array(numbers, np.int64) * SECTIONS // len(self.items), np.array(impacts, np.float32))
        return self

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Numbers and scores of all items at or above ``threshold``, by block-max WAND."""
        lists = [(self.numbers[t], self.impacts[t], self.maxima[t], self.bounds[t]) for t in terms if self.numbers[t]]
        at = [0] * len(lists)
        found = []
        while True:
            here = sorted((lists[k][0][at[k]], k) for k in range(len(lists)) if at[k] < len(lists[k][0]))
            total, pivot = 0.0, None
            for number, k in here:
                total += lists[k][3]
                if total >= threshold - 1e-9:
                    pivot = number
                    break
            if pivot is None:
                return found
            block = pivot // self.block
            behind = [(number, k) for number, k in here if number <= pivot]
            if sum(lists[k][2].get(block, 0.0) for _, k in behind) < threshold - 1e-9:
                # No item before the next block, or before the next term sets in, can reach it.
                beyond = min([(block + 1) * self.block, *[n for n, _ in here if n > pivot]])
                for _, k in behind:
                    at[k] = bisect_left(lists[k][0], beyond, at[k])
            elif here[0][0] == pivot:
                score = sum(lists[k][1][at[k]] for _, k in behind)
                if score >= threshold - 1e-9:
                    found.append((pivot, score))
                for _, k in behind:
                    at[k] += 1
            else:
                for number, k in behind:
                    if number < pivot:
                        at[k] = bisect_left(lists[k][0], pivot, at[k])


class ShortItems:
    """A tree of the word sequences of short items; it finds those that stand whole in a text."""

    def __init__(self, items: list[Item], terms: dict[bytes, int]):
        self.terms, self.width = terms, len(terms)
        nodes: dict[int, int] = {}
        self.ends: dict[int, list[int]] = defaultdict(list)
        for item in items:
            node = 0
            for word in item.tokens:
                node = nodes.setdefault(node * self.width + terms[word], len(nodes) + 1)
            self.ends[node].append(item.item_id)
        self.arcs = np.array(sorted(nodes), np.int64)
        self.nodes = np.array([nodes[x] for x in self.arcs.tolist()], np.int64)
        self.final = np.zeros(len(nodes) + 1, bool)
        self.final[list(self.ends)] = True

    def search(self, terms: np.ndarray, document: np.ndarray, position: np.ndarray) -> Iterator[tuple[int, int]]:
        """Documents and the items in them, given the terms found with their document and position."""
        at, node, depth = np.arange(len(terms)), np.zeros(len(terms), np.int64), 0
        while len(at):
            keys = node * self.width + terms[at + depth]
            place = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
            known = self.arcs[place] == keys
            at, node = at[known], self.nodes[place[known]]
            last = self.final[node]
            for pair in np.unique(document[at[last]] * len(self.final) + node[last]).tolist():
                d, end = divmod(pair, len(self.final))
                yield from ((d, item_id) for item_id in self.ends[end])
            depth += 1
            inside = at + depth < len(terms)
            at, node = at[inside], node[inside]
            follows = (document[at + depth] == document[at]) & (position[at + depth] == position[at] + depth)
            at, node = at[follows], node[follows]


def build(items: list[Item], min_words: int = 8) -> list[ItemIndex | ShortItems]:
    """One index per length class (up to 16, 32, 64 ... words); passages are twice as long.

    Items under ``min_words`` words are too short to tell a near copy from chance; the last
    index finds them word for word. Items without words hold nothing to find.
    """
    terms = {t: i for i, t in enumerate(dict.fromkeys(t for x in items for t in x.tokens))}
    short = [x for x in items if 0 < len(x.tokens) < min_words]
    items = [x for x in items if len(x.tokens) >= min_words]
    seen = Counter(t for x in items for t in set(x.tokens))
    idf = {t: float(np.log(1 + (len(items) - n + 0.5) / (n + 0.5))) for t, n in seen.items()}
    classes: dict[int, list[Item]] = defaultdict(list)
    for item in items:
        classes[max(16, 1 << (len(item.tokens) - 1).bit_length())].append(item)
    long = [ItemIndex(group, terms, 2 * size).fill(idf) for size, group in sorted(classes.items())]
    return [*long, ShortItems(short, terms)] if short else long


def _passages(index: ItemIndex, spots: np.ndarray, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, list[int]]]:
    """Half-window numbers and distinct terms of passages whose bound reaches the threshold.

    ``spots`` are the half-windows that hold the terms; a passage is two neighbours.
    """
    if not len(spots):
        return
    keys = spots * len(index.terms) + terms
    keys = np.sort(np.concatenate([keys, keys - len(index.terms)]))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    place, term = np.divmod(keys, len(index.terms))
    edges = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True])
    likely = np.add.reduceat(index.bounds[term], edges[:-1]) >= threshold - 1e-9
    for k in np.flatnonzero(likely):
        distinct = term[edges[k] : edges[k + 1]]
        # Single precision adds up to less than a thousandth of error.
        if index.sections[distinct].sum(axis=0).max() >= threshold - 1e-3:
            yield int(place[edges[k]]), distinct.tolist()


def leaks(texts: list, indexes: list[ItemIndex | ShortItems], threshold: float, question: float, answer: float) -> list[list[tuple]]:
    """For each text, the items found in it: id, best score, question and answer overlap."""
    out: list[list[tuple]] = [[] for _ in texts]
    if not indexes:
        return out
    known = indexes[0].terms
    for start, stop in chunks([len(x or "") for x in texts], 2 << 20):
        tokens = [bare_words(x) for x in texts[start:stop]]
        sizes = [len(x) for x in tokens]
        terms = np.fromiter(map(known.get, chain.from_iterable(tokens), repeat(-1)), np.int64, sum(sizes))
        inside = np.flatnonzero(terms >= 0)
        terms = terms[inside]
        offsets = np.r_[0, np.cumsum(sizes)]
        document = np.searchsorted(offsets, inside, "right") - 1
        position = inside - offsets[document]
        best: dict[tuple[int, int], tuple] = {}
        for index in indexes:
            if isinstance(index, ShortItems):
                best.update(dict.fromkeys(index.search(terms, document, position), (1.0, 1.0, 1.0)))
                continue
            half = index.window // 2
            firsts = np.r_[0, np.cumsum([n // half + 2 for n in sizes])]
            for spot, distinct in _passages(index, firsts[document] + position // half + 1, terms, threshold):
                d = int(np.searchsorted(firsts, spot, "right")) - 1
                candidates = index.search(distinct, threshold)
                if not candidates:
                    continue
                begin = max(0, (spot - int(firsts[d]) - 1) * half)
                passage = tokens[d][begin : begin + 2 * half]
                for number, score in candidates:
                    item = index.items[number]
                    overlaps = overlap(item.question, passage, 5), overlap(item.answer, passage, 3)
                    if _enough(overlaps[0], question, len(item.question)) and _enough(overlaps[1], answer, len(item.answer)):
                        row = (score, *overlaps)
                        best[d, item.item_id] = max(best.get((d, item.item_id), row), row)
        for (d, item_id), row in sorted(best.items()):
            out[start + d].append((item_id, *row))
    return out


def item_blocks(benchmark: DataFrame, limit: int = 32 << 20) -> Iterator[list[Item]]:
    """Test items (``item_id``, ``text``) in blocks of about ``limit`` characters.

    Null texts and ids hold nothing to find and are left out; repeated rows count once.
    """
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    for row in rows.toLocalIterator():
        block.append(item_of(row.item_id, row.text))
        size += len(row.text)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks_column(text: Column, items: list[Item], threshold: float = 0.6, question: float = 0.6, answer: float = 0.6) -> Column:
    """Array of the items of one block that each text holds; null and empty texts hold none."""
    indexes = build(items)

    @F.pandas_udf(MATCH)
    def found(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        rows = leaks(texts.tolist(), indexes, threshold, question, answer)
        return pd.Series([[dict(zip(names, x, strict=True)) for x in row] for row in rows], dtype=object)

    return found(text)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (``doc_id``, ``item_id``) where the document holds the test item, with its scores.

    The benchmark is read block by block, each block one pass over the documents, so what is
    sent to the executors never outgrows a block.
    """
    out = None
    for items in item_blocks(benchmark):
        part = docs.select("doc_id", F.explode(leaks_column(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")
        out = part if out is None else out.unionByName(part)
    nothing = "item_id long, score double, question_overlap double, answer_overlap double"
    empty = docs.select("doc_id").limit(0).select("doc_id", *[F.lit(None).cast(x.split()[1]).alias(x.split()[0]) for x in nothing.split(", ")])
    return out if out is not None else empty


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(leaks_column(F.col("text"), items)) == 0)
    return docs

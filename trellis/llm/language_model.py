"""Language-model scores from a weighted backoff automaton.

N-gram counts cover every training document. Documents are packed into blocks; each block
asks for the counts of its own distinct n-grams and so gets just the slice of the model that
its texts can reach. Short n-grams go first: a longer one is asked about only if another block
holds both shorter ones within it, since no other can hold it. In the block the smoothed
n-grams become an automaton: a state per context, an arc per seen next word, and a weighted
failure arc to the next shorter context. One pass carries the state over the texts and adds up
log-probabilities.

A word w after context h has probability (c(hw) + m * p(w|h')) / (c(h) + m), where h' is h
without its first word; the shortest form is (c(w) + 1) / (N + V + 1), which leaves one part
for unseen words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.blocks import cut, from_bits, from_planes, length_of, to_bits, to_planes
from trellis.llm.texts import fold_of, words
from trellis.llm.workspace import Workspace

#: Stand for a text's start and end; no word holds a space.
_START, _END = b" start", b" end"
_BLOCK = "block long, doc_ids array<long>, sizes array<int>, tokens binary, hashes binary"
_ASKED = "block long, size int, bucket int, keys binary, counts binary"
_TOLD = "block long, size int, bucket int, shared binary, counts binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _numbered(docs: DataFrame, limit: int) -> DataFrame:
    """Rows of ``_BLOCK``: texts of about ``limit`` bytes as numbered words, with the words' hashes."""

    def packed(block: int, ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        number: dict[bytes, int] = defaultdict(count().__next__)
        sizes = list(map(len, texts))
        tokens = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.uint32, sum(sizes))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
        return pd.DataFrame([(block, ids, sizes, to_planes(tokens), to_planes(hashes))], columns=["block", "doc_ids", "sizes", "tokens", "hashes"])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size, ids, texts = TaskContext.get().partitionId() << 33, 0, [], []
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append([_START, *words(text), _END])
                size += len(text or "") + 16
                if size >= limit:
                    yield packed(block, ids, texts)
                    block, size, ids, texts = block + 1, 0, [], []
        if ids:
            yield packed(block, ids, texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, _BLOCK)


class _Grams:
    """Distinct n-grams of a block by length, numbered within it."""

    def __init__(self, row, order: int, buckets: int, folds: int, fold: int):
        self.buckets, self.known = buckets, {}
        self.doc_ids = list(row.doc_ids)
        self.held_out = np.array([fold_of(None if pd.isna(i) else int(i), folds) == fold for i in self.doc_ids])
        self.tokens = from_planes([row.tokens], np.uint32).astype(np.int64)
        sizes = np.asarray(row.sizes, np.int64)
        self.ends = np.cumsum(sizes)
        self.learns = np.repeat(~self.held_out, sizes)
        self.place = np.arange(len(self.tokens)) - np.repeat(self.ends - sizes, sizes)
        self.hashes = from_planes([row.hashes], np.uint64)
        self.words = len(self.hashes)
        self.keys, self.own = [self.hashes], [np.bincount(self.tokens[self.learns], minlength=self.words)]
        self.of_token, self.first = [self.tokens], [np.zeros(0, np.int64)]
        for n in range(1, order):
            at = np.flatnonzero(self.place >= n)
            found, distinct = pd.factorize(self.of_token[-1][at - 1] * self.words + self.tokens[at])
            numbers = np.full(len(self.tokens), -1)
            numbers[at] = found
            first = np.empty(len(distinct), np.int64)
            first[found[::-1]] = at[::-1]
            before = self.keys[-1][self.of_token[-1][first - 1]]
            mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + self.hashes[self.tokens[first]]
            self.keys.append((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))
            self.own.append(np.bincount(found[self.learns[at]], minlength=len(distinct)))
            self.of_token.append(numbers)
            self.first.append(first)

    def asked(self, answers: pd.DataFrame | None, n: int) -> np.ndarray:
        """Numbers of the n-grams of length n + 1 that another block may hold, in order of their keys.

        It can hold one only if it holds both shorter ones within it.
        """
        numbers = np.arange(len(self.keys[n]))
        if n:
            shared = np.zeros(len(self.keys[n - 1]), bool)
            shared[self.told(answers, n - 1)[0]] = True
            numbers = numbers[shared[self.of_token[n - 1][self.first[n] - 1]] & shared[self.of_token[n - 1][self.first[n]]]]
        return numbers[np.argsort(self.keys[n][numbers])]

    def told(self, answers: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the n-grams of length n + 1 that other blocks hold too, and their counts in the corpus."""
        if n not in self.known:
            rows = answers[answers["size"] == n]
            by_bucket = dict(zip(rows["bucket"], zip(rows["shared"], rows["counts"], strict=True), strict=True))
            numbers = self.asked(answers, n)
            found = [(numbers[part][from_bits(by_bucket[b][0], part.stop - part.start)], by_bucket[b][1]) for b, part in cut(self.keys[n][numbers], self.buckets) if b in by_bucket]
            self.known[n] = np.concatenate([x for x, _ in found] or [numbers[:0]]), from_planes([x for _, x in found], np.int64)
        return self.known[n]

    def rows(self, block: int, answers: pd.DataFrame | None, n: int) -> pd.DataFrame:
        """The keys to ask about with this block's own counts, by bucket."""
        numbers = self.asked(answers, n)
        keys, own = self.keys[n][numbers], self.own[n][numbers].astype(np.uint32)
        return pd.DataFrame([(block, n, b, to_planes(keys[part]), to_planes(own[part])) for b, part in cut(keys, self.buckets)], columns=["block", "size", "bucket", "keys", "counts"])


def _answered(frame: pd.DataFrame) -> pd.DataFrame:
    """For one bucket, which of each block's keys other blocks hold too, and those keys' counts in the corpus.

    The blocks know the order in which they asked, so one bit a key says which. One more row, for block -1, holds the bucket's training tokens and distinct words.
    """
    keys, own = from_planes(frame["keys"], np.uint64), from_planes(frame["counts"], np.uint32)
    distinct, place, holders = np.unique(keys, return_inverse=True, return_counts=True)
    total = np.bincount(place, weights=own).astype(np.int64)
    size, bucket = int(frame["size"].iloc[0]), int(frame["bucket"].iloc[0])
    ends = np.cumsum([length_of(x, np.uint64) for x in frame["keys"]])
    rows, start = [], 0
    for block, end in zip(frame["block"], ends, strict=True):
        shared = holders[place[start:end]] > 1
        if shared.any():
            rows.append((block, size, bucket, to_bits(shared), to_planes(total[place[start:end]][shared])))
        start = end
    if size == 0:
        real = distinct != np.uint64(xxhash.xxh64_intdigest(_START))
        rows.append((-1, size, bucket, b"", to_planes(np.array([total[real].sum(), (total[real] > 0).sum()]))))
    return pd.DataFrame(rows, columns=["block", "size", "bucket", "shared", "counts"])


class Automaton:
    """States with arcs per next word and weighted failure arcs, for the n-grams of a block.

    The state after some words is their longest end that training has seen. Its arcs are the
    seen n-grams that go on from there, its failure arc leads to the state without the first
    word; so states and arcs are addressed by the numbers of n-grams.
    """

    def __init__(self, grams: _Grams, counts: list[np.ndarray], tokens: int, types: int, weight: float):
        self.unseen = float(-np.log10(tokens + types + 1))
        chance = (counts[0] + 1) / (tokens + types + 1)
        self.arcs, self.failures = [np.where(counts[0] > 0, np.log10(chance), np.nan)], []
        for n in range(1, len(counts)):
            at = grams.first[n]
            context, suffix = grams.of_token[n - 1][at - 1], grams.of_token[n - 1][at]
            chance = (counts[n] + weight * chance[suffix]) / (counts[n - 1][context] + weight)
            self.arcs.append(np.where(counts[n] > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(weight / (counts[n - 1] + weight)))

    def score(self, grams: _Grams) -> np.ndarray:
        """Log10 probability of each text's tokens after the first, which is the start mark.

        The way runs from left to right; each word is read in the state that the words before
        it lead to. Words that have no arc there follow failure arcs, all of them together.
        """
        total = np.zeros(len(grams.tokens))
        still = np.flatnonzero(grams.place > 0)
        for n in range(len(self.arcs) - 1, -1, -1):
            here = still[grams.place[still] >= n]
            arc = self.arcs[n][grams.of_token[n][here]]
            found = ~np.isnan(arc)
            total[here[found]] += arc[found]
            if n:
                lost = here[~found]
                total[lost] += self.failures[n - 1][grams.of_token[n - 1][lost - 1]]
                going = np.zeros(len(total), bool)
                going[still] = True
                going[here[found]] = False
                still = np.flatnonzero(going)
            else:
                total[here[~found]] += self.unseen
        return np.add.reduceat(total, np.r_[0, grams.ends[:-1]])


def _scored(blocks: pd.DataFrame, answers: pd.DataFrame, order: int, buckets: int, folds: int, fold: int, tokens: int, types: int, weight: float) -> pd.DataFrame:
    """Scores of one block's texts from its own counts and the answers that differ from them."""
    rows = []
    for row in blocks.itertuples():
        grams = _Grams(row, order, buckets, folds, fold)
        counts = [x.copy() for x in grams.own]
        for n in range(order):
            numbers, totals = grams.told(answers, n)
            counts[n][numbers] = totals
        known = counts[0][grams.tokens] * (grams.place > 0)
        base = np.where(grams.place > 0, np.log10((known + 1) / (tokens + types + 1)), 0.0)
        starts = np.r_[0, grams.ends[:-1]]
        score = Automaton(grams, counts, tokens, types, weight).score(grams)
        told = (grams.ends - starts - 1, np.add.reduceat((known > 0).astype(np.int64), starts), np.full(len(starts), tokens), np.add.reduceat(base, starts), score)
        rows += zip(grams.doc_ids, grams.held_out.tolist(), *[x.tolist() for x in told], strict=True)
    out = pd.DataFrame(rows, columns=[x.split()[0] for x in _SCORES.split(", ")])
    return out.astype({"doc_id": "Int64"})


def scores(docs: DataFrame, workspace: Workspace, order: int = 2, folds: int = 7, fold: int = 2, weight: float = 200.0, block: int = 3 << 20) -> DataFrame:
    """Score every text with a model of the texts outside ``fold``.

    Words are split at ASCII white space with A-Z lower-cased; each text ends with one end
    token, so null and empty texts have one token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    add-one unigram score) and ``score``. Repeated rows count and score once each; other
    columns are ignored. N-grams are known by 64-bit hashes.
    """
    blocks = workspace.save(_numbered(docs, block), "blocks")
    buckets = max(256, blocks.count() // 4)

    def ask_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield _Grams(row, 1, buckets, folds, fold).rows(row.block, None, 0)

    answers = workspace.save(blocks.mapInPandas(ask_words, _ASKED).groupBy("size", "bucket").applyInPandas(_answered, _TOLD), "answers-0")
    tokens = types = 0
    for row in answers.where("block = -1").select("counts").toLocalIterator():
        part = from_planes([row.counts], np.int64)
        tokens, types = tokens + int(part[0]), types + int(part[1])
    told = answers.where("block >= 0")

    def asks(n: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def ask(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([_Grams(row, n + 1, buckets, folds, fold).rows(row.block, known, n) for row in own.itertuples()])

        return ask

    for n in range(1, order):
        workspace.release()
        shorter = told.where(F.col("size") < n).groupBy("block")
        longer = workspace.save(blocks.groupBy("block").cogroup(shorter).applyInPandas(asks(n), _ASKED).groupBy("size", "bucket").applyInPandas(_answered, _TOLD), f"answers-{n}")
        told = told.unionByName(longer)
    workspace.release()

    def scored(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return _scored(own, known, order, buckets, folds, fold, tokens, types, weight)

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(scored, _SCORES)

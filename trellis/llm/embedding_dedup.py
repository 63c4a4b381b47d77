"""Embedding near-dedup: all pairs of vectors above a cosine, by cover trees.

Vectors are dealt into blocks, and each pair of blocks is one task. There every block is a
cover tree, whose nodes' radii halve from level to level, and two trees are walked together: a
pair of nodes whose covering radii cannot bring two vectors within reach is dropped whole, a
pair wholly within reach is linked whole, and the rest is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import components
from trellis.llm.workspace import Workspace

_LEAF = 64
_SLACK = 1e-7


@dataclass
class Node:
    """Vectors ``members`` within ``radius`` of the vector ``center``."""

    members: np.ndarray
    center: int
    radius: float
    level: float
    children: list[Node] | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Cover tree over unit vectors; children are made when a walk first needs them.

    Nodes right below the root have radius ``top``. Wider ones would only cost time: with the
    linking distance as ``top``, unrelated vectors already stand alone there.
    """

    def __init__(self, vectors: np.ndarray, top: float):
        self.vectors = vectors
        away = _distances(vectors, vectors[:1])[:, 0]
        self.root = Node(np.arange(len(vectors)), 0, float(away.max()), 2 * top)

    def children(self, node: Node) -> list[Node]:
        """Nodes of half the level's radius whose centers lie further apart than that."""
        if node.children is None:
            reach, rest, node.children = node.level / 2, node.members, []
            while len(rest):
                tried = rest[:256]
                near = _distances(self.vectors[tried], self.vectors[tried]) <= reach
                free, chosen = np.ones(len(tried), bool), []
                for i in range(len(tried)):
                    if free[i]:
                        chosen.append(i)
                        free &= ~near[i]
                centers = tried[chosen]
                away = _distances(self.vectors[rest], self.vectors[centers])
                nearest = away.argmin(axis=1)
                least = away[np.arange(len(rest)), nearest]
                covered = (least <= reach) | np.isin(rest, centers)
                order = np.argsort(nearest[covered], kind="stable")
                members, owner, least = rest[covered][order], nearest[covered][order], least[covered][order]
                bounds = np.searchsorted(owner, np.arange(len(centers) + 1))
                for i, center in enumerate(centers):
                    part = slice(bounds[i], bounds[i + 1])
                    if part.start < part.stop:
                        node.children.append(Node(members[part], int(center), float(least[part].max()), reach))
                rest = rest[~covered]
        return node.children


class _Links:
    """Links per vector, and a forest that joins what they join."""

    def __init__(self, size: int):
        self.counts, self.parents = np.zeros(size, np.int64), list(range(size))

    def root(self, i: int) -> int:
        while self.parents[i] != i:
            self.parents[i] = self.parents[self.parents[i]]
            i = self.parents[i]
        return i

    def join(self, nodes: np.ndarray) -> None:
        roots = {self.root(i) for i in nodes.tolist()}
        least = min(roots)
        for i in roots:
            self.parents[i] = least


def _dual(a: CoverTree, b: CoverTree, shift: int, cosine: float, links: _Links) -> None:
    """Record all links between two trees, or within one if ``a`` is ``b``; ids in ``b`` start at ``shift``."""
    reach, same = float(np.sqrt(2 - 2 * cosine)), a is b
    pairs = [(a.root, b.root)]
    while pairs:
        x, y = pairs.pop()
        if len(x.members) * len(y.members) <= _LEAF**2 or x.level < 1e-3:
            for i in range(0, len(x.members), 1024):
                rows = x.members[i : i + 1024]
                near = a.vectors[rows] @ b.vectors[y.members].T >= cosine
                if same and x is y:
                    near &= rows[:, None] != y.members[None, :]
                once = same and x is y
                links.counts[rows] += near.sum(axis=1)
                if not once:
                    np.add.at(links.counts, y.members + shift, near.sum(axis=0))
                for k in np.flatnonzero(near.any(axis=1)):
                    links.join(np.r_[rows[k], y.members[near[k]] + shift])
            continue
        left, right = a.children(x), b.children(y)
        away = _distances(a.vectors[[n.center for n in left]], b.vectors[[n.center for n in right]])
        radii = np.array([n.radius for n in left])[:, None] + np.array([n.radius for n in right])[None, :]
        near = away <= reach + radii + _SLACK
        whole = away + radii < reach - _SLACK
        for i, j in zip(*np.nonzero(near), strict=True):
            if same and x is y and j < i:
                continue
            p, q = left[i], right[j]
            if not whole[i, j]:
                pairs.append((p, q))
            elif p is q:
                links.counts[p.members] += len(p.members) - 1
                links.join(p.members)
            else:
                links.counts[p.members] += len(q.members)
                links.counts[q.members + shift] += len(p.members)
                links.join(np.r_[p.members, q.members + shift])


def linked(ids: np.ndarray, blocks: np.ndarray, vectors: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links within one block, or between two: ``id``, ``n_links`` and ``root`` of each linked vector."""
    order = np.argsort(blocks, kind="stable")
    ids, blocks, vectors = ids[order], blocks[order], vectors[order]
    cut = int(np.searchsorted(blocks, blocks[0], "right"))
    top = float(np.sqrt(2 - 2 * cosine))
    links, first = _Links(len(ids)), CoverTree(vectors[:cut], top)
    if cut == len(ids):
        _dual(first, first, 0, cosine, links)
    else:
        _dual(first, CoverTree(vectors[cut:], top), cut, cosine, links)
    some = np.flatnonzero(links.counts)
    return pd.DataFrame({"id": ids[some], "n_links": links.counts[some], "root": ids[[links.root(i) for i in some.tolist()]]})


def _unit(vector: Column) -> Column:
    """The vector scaled to length 1 in double precision; null if that cannot be done."""

    @F.pandas_udf("array<double>")
    def scaled(rows: pd.Series) -> pd.Series:
        out = []
        for row in rows:
            values = np.array([] if row is None else row, dtype=float)
            largest = np.abs(values).max(initial=0)
            usable = 0 < largest < np.inf
            values = values / largest if usable else values
            out.append(values / np.linalg.norm(values) if usable else None)
        return pd.Series(out, dtype=object)

    return scaled(vector)


def near_vectors(vectors: DataFrame, workspace: Workspace, cosine: float = 0.9, block: int = 4096) -> DataFrame:
    """Links and components of all vectors (``vec_id``, ``embedding``) at ``cosine`` or more.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``
    (whether it is its component's own). A vector that is null, zero or has a null or
    non-finite component links with nothing; vectors of different length do not link. Rows
    that repeat an id are one vector, the smallest. All pairs of blocks are compared, so work
    grows with the square of the number of vectors that no tree node can group.
    """
    given = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    ready = workspace.save(given.select("vec_id", _unit(F.col("embedding")).alias("unit")), "units")
    usable = ready.where(F.col("unit").isNotNull() & F.col("vec_id").isNotNull()).withColumn("length", F.size("unit"))
    blocks = max(1, -(-usable.count() // block))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = usable.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    paired = dealt.select("vec_id", "unit", "length", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        if frame["low"].iloc[0] != frame["high"].iloc[0] and frame["own"].nunique() == 1:
            return pd.DataFrame({"id": [], "n_links": [], "root": []}, dtype=np.int64)
        return linked(frame["vec_id"].to_numpy(), frame["own"].to_numpy(), np.stack(frame["unit"].to_numpy()), cosine)

    found = workspace.save(paired.groupBy("length", "low", "high").applyInPandas(compare, "id long, n_links long, root long"), "links")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), workspace, "vectors")
    out = ready.select("vec_id").join(counts, F.col("vec_id") == F.col("id"), "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))

"""The dataset manifest against trees built node by node.

All records are made up for these tests. They include null groups, repeated rows and a
group with most of the rows.
"""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from trellis.llm import manifest
from trellis.llm.workspace import Workspace

ROWS = [(i, "big" if i % 7 else None, f"text {i % 50}", 0) for i in range(400)] + [(5, "big", "text 5", 0)] * 30 + [(None, "one", None, 1), (900, "é", "", 1)]
SCHEMA = "doc_id long, source string, text string, leaves int"


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(row) -> str:
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Root, and per leaf the siblings before and after it on each level."""
    paths, covered = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for number, run in enumerate(runs):
            for k in range(len(run)):
                for leaf in covered[number * fanout + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        covered = [sum(covered[k : k + fanout], []) for k in range(0, len(nodes), fanout)]
        nodes = [_sha(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [3, 16])
def test_paths_are_those_of_the_whole_tree(spark, fanout):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    leaf = manifest.record_digest([F.col(c) for c in ("doc_id", "source", "text")])
    found = manifest.with_paths(docs.withColumn("digest", leaf), "source", "doc_id", "digest", Workspace(spark, "test"), fanout)
    got = sorted((r.digest, r.subroot, r.root, tuple(map(tuple, r.path)), r.leaves) for r in found.collect())

    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, _record(row)))
        trees[name] = _tree([_record(row) for row in groups[name]], fanout)
    root, above = _tree([trees[name][0] for name in names], fanout)
    want = [
        (_record(row), trees[name][0], root, tuple(path + upper), row[3])
        for name, upper in zip(names, above, strict=True)
        for row, path in zip(groups[name], trees[name][1], strict=True)
    ]
    assert got == sorted(want)


def test_a_changed_record_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(ROWS[:60], SCHEMA)
    record = lambda text: manifest.record_digest([F.col("doc_id"), F.col("source"), text])
    leaves = docs.select("doc_id", "source", record(F.col("text")).alias("leaf"), record(F.lit("other")).alias("wrong"))
    found = manifest.with_paths(leaves, "source", "doc_id", "leaf", Workspace(spark, "test"))
    path = F.col("path")
    folded = found.select((manifest.folded(F.col("leaf"), path) == F.col("root")).alias("right"), (manifest.folded(F.col("wrong"), path) == F.col("root")).alias("wrong"))
    assert {tuple(r) for r in folded.collect()} == {(True, False)}


def test_an_empty_table_and_a_single_record(spark):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA).withColumn("digest", F.lit("d"))
    (only,) = manifest.with_paths(docs, "source", "doc_id", "digest", Workspace(spark, "test")).collect()
    assert (only.subroot, only.root, only.path) == ("d", "d", [])
    assert manifest.with_paths(docs.limit(0), "source", "doc_id", "digest", Workspace(spark, "test")).count() == 0

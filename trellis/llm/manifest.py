"""Merkle manifest of a dataset: one root digest, and for every record the proof that it belongs.

Records are leaves of one tree per group, and the groups' roots are leaves of a tree above.
Every node is labelled with the interval of leaf ranks that it covers. On each level a node
joins the one parent whose interval contains its own; the parent's other children, told
apart by their intervals, are its siblings. Trees with fewer levels pass their root up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.ordering import placed
from trellis.llm.workspace import Workspace


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and the value; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _above(nodes: DataFrame, width: int, fanout: int, *more: str) -> DataFrame:
    """Parents of nodes that cover ``width`` leaves each, with their children in order."""
    start = F.floor(F.col("start") / (width * fanout)) * (width * fanout)
    runs = nodes.groupBy("tree", "leaves", start.alias("start")).agg(F.sort_array(F.collect_list(F.struct("start", "stop", "digest", *more))).alias("children"))
    only = F.col("leaves") <= width
    digest = F.when(only, F.col("children")[0]["digest"]).otherwise(F.sha2(_joined(F.col("children")), 256))
    return runs.withColumns({"stop": F.least(F.col("leaves"), F.col("start") + width * fanout), "digest": digest})


def _step(node: Column | None, children: Column, width: int) -> Column:
    """The siblings before and after a node, as one step of its path; no step for a tree's only node."""
    start, stop = (node["start"], node["stop"]) if node is not None else (F.col("start"), F.col("stop"))
    before = _joined(F.filter(children, lambda other: other["stop"] <= start))
    after = _joined(F.filter(children, lambda other: other["start"] >= stop))
    return F.filter(F.array(F.struct(before.alias("before"), after.alias("after"))), lambda _: F.col("leaves") > width)


def _paths(leaves: DataFrame, workspace: Workspace, name: str, fanout: int, above: bool) -> DataFrame:
    """Leaves with the ``path`` to the root of all trees, and the digests ``subroot`` and ``root``.

    ``leaves`` has ``tree``, ``leaves`` (how many the tree has), ``start`` and ``stop`` (its rank
    and the next), ``digest`` and ``row``. With ``above`` the trees' roots are leaves of one more tree.
    """
    largest = leaves.agg(F.max("leaves")).first()[0] or 1
    levels, widths = [], [1]
    nodes = leaves
    while not levels or widths[-1] < largest:
        nodes = workspace.save(_above(nodes, widths[-1], fanout, *([] if levels else ["row"])), f"{name}-{len(levels)}")
        levels.append(nodes)
        widths.append(widths[-1] * fanout)
    tops = nodes.select("tree", "digest")
    if above:
        numbered = placed(tops, [], ["tree"], workspace, f"{name}-roots")
        upper = numbered.select(
            F.lit(0).alias("tree"),
            F.col("group_size").alias("leaves"),
            F.col("place").alias("start"),
            (F.col("place") + 1).alias("stop"),
            "digest",
            F.struct("tree").alias("row"),
        )
        tops = _paths(upper, workspace, f"{name}-above", fanout, False).select("row.tree", "path", F.col("digest").alias("subroot"), "root")
    else:
        tops = tops.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    parents = levels[-1].join(tops, "tree")
    for nodes, width in zip(levels[-2::-1], widths[-2:0:-1], strict=True):
        outer = parents.select(
            F.col("tree").alias("__tree"), F.col("start").alias("__start"), F.col("children").alias("__children"), F.col("path").alias("__path"), "subroot", "root"
        )
        inside = (F.col("tree") == F.col("__tree")) & (F.floor(F.col("start") / (width * fanout)) * (width * fanout) == F.col("__start"))
        parents = nodes.join(outer, inside).select(*nodes.columns, F.concat(_step(None, F.col("__children"), width), "__path").alias("path"), "subroot", "root")
    leaf = parents.select("children", "leaves", "path", "subroot", "root", F.explode("children").alias("leaf"))
    return leaf.select("leaf.row", "leaf.digest", F.concat(_step(F.col("leaf"), F.col("children"), 1), "path").alias("path"), "subroot", "root")


def with_paths(records: DataFrame, group: str, order: str, digest: str, workspace: Workspace, fanout: int = 16) -> DataFrame:
    """``records`` with the digests ``subroot`` (of their group) and ``root``, and their ``path``.

    Within a group, leaves ascend by ``order``, then by ``digest``. While several nodes remain,
    every ``fanout`` consecutive ones become the SHA-256 of their joined digests; groups ascend
    too, nulls first. ``path`` lists the siblings ``before`` and ``after`` from leaf to root.
    Repeated rows are leaves of their own; an empty table has no root. Columns must be of
    types that can be sorted.
    """
    numbered = placed(records, [group], [order, digest], workspace, "leaves")
    leaves = numbered.select(
        F.col("group_id").alias("tree"),
        F.col("group_size").alias("leaves"),
        F.col("place").alias("start"),
        (F.col("place") + 1).alias("stop"),
        F.col(digest).alias("digest"),
        F.struct(*records.columns).alias("row"),
    )
    found = _paths(leaves, workspace, "nodes", fanout, True)
    return found.select("row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))

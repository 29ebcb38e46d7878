"""Merkle manifest of a dataset: a root digest, and for every document a proof that it belongs.

Documents are leaves in the order of their id. Every three neighbours are hashed into their
parent, level by level, to one root per source, and the sources' roots in the same way to the
root of the dataset. The leaves are appended in order, one block of a fixed size at a time: each
open subtree keeps a partial witness for its leaves, and every sibling that is completed later
extends it. The roots of the blocks are then appended in blocks of their own, until one is
left, so no task sees more than one block however large a source is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnestat.operators.ranks import numbered
from urnestat.session import materialize

ARITY = 3
# Levels of the subtree that one task appends: 2187 nodes.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's ``FIELDS``; a column given by name stands in for the field.

    Each value is preceded by its length in UTF-8 bytes, so values can't run into each
    other, and a null differs from an empty text.
    """
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


class Tree:
    """Nodes appended from left to right, with the witness of every leaf so far.

    ``left[i]`` and ``right[i]`` hold, for each level that leaf ``i`` has been folded into,
    the digests of the siblings before and after it, joined.
    """

    def __init__(self) -> None:
        self.left: list[list[str]] = []
        self.right: list[list[str]] = []
        # Per level the completed siblings that wait for their parent: digest, first leaf.
        self.open: list[list[tuple[str, int]]] = [[]]

    def append(self, node: str) -> None:
        self.left.append([])
        self.right.append([])
        self._complete(0, node, len(self.left) - 1)

    def _complete(self, level: int, node: str, first: int) -> None:
        """A subtree is complete: extend the witnesses of its open siblings, and its own."""
        run = self.open[level]
        before = "".join(sibling for sibling, _ in run)
        for leaf in range(run[0][1] if run else first, first):
            self.right[leaf][level] += node
        for leaf in range(first, len(self.left)):
            self.left[leaf].append(before)
            self.right[leaf].append("")
        run.append((node, first))
        if len(run) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        if level + 1 == len(self.open):
            self.open.append([])
        self._complete(level + 1, hashlib.sha256("".join(node for node, _ in run).encode()).hexdigest(), run[0][1])

    def finish(self, levels: int | None) -> str:
        """Close what is open up to ``levels``, or until one node is left; its digest."""
        level = 0
        while (len(self.open[level]) != 1 or any(self.open[level + 1:])) if levels is None else level < levels:
            if self.open[level]:
                self._close(level)
            level += 1
        # The root itself has no siblings.
        self.left, self.right = [x[:level] for x in self.left], [x[:level] for x in self.right]
        return self.open[level][0][0]


def witnesses(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``nodes(tree, position, node, ...)`` with their tree's root ``top`` and the siblings'
    digests ``left`` and ``right`` of each level on the way there.

    ``position`` counts from 0 in each tree. Any other columns are kept.
    """
    block_size = ARITY ** levels

    def append_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        tree = Tree()
        for node in rows["node"]:
            tree.append(node)
        top = tree.finish(None if rows["blocks"].iloc[0] == 1 else levels)
        return rows.drop(columns="blocks").assign(left=tree.left, right=tree.right, top=top)

    sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    nodes = nodes.withColumn("block", F.floor(F.col("position") / block_size))
    ready = nodes.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    placed = materialize(ready.groupBy("tree", "block").applyInPandas(
        append_block, f"{fields}, left array<string>, right array<string>, top string"))
    if placed.where("block > 0").isEmpty():
        return placed.drop("block")
    # The roots of the blocks are the nodes of a smaller tree of the same kind.
    above = witnesses(placed.where(F.col("position") % block_size == 0)
                      .select("tree", F.col("block").alias("position"), F.col("top").alias("node")), levels)
    above = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("left").alias("_left"),
                         F.col("right").alias("_right"), F.col("top").alias("_top"))
    return (placed.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
            .withColumns({"left": F.concat("left", "_left"), "right": F.concat("right", "_right"), "top": F.col("_top")})
            .drop("block", "_tree", "_block", "_left", "_right", "_top"))


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``leaves(source, doc_id, leaf, ...)``: each row with ``subroot``, the
    root of its source, ``root``, that of the dataset, and its witness ``left``, ``right``.

    Sources come in the order of their UTF-8 bytes, null first, and documents in that of their
    ids, null first. Repeated ids are ordered by their digests; equal rows are leaves of their
    own. An empty table has an empty manifest. Other columns are kept, unless they have the name
    of an added one.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "left", "right")]
    rows = numbered(leaves.select("source", "doc_id", "leaf", F.struct(*kept).alias("row")), ["source"], ["doc_id", "leaf"])
    placed = witnesses(rows.select(F.col("source").alias("tree"), "position", F.col("leaf").alias("node"), "row"), levels)
    subroots = placed.where("position = 0").select(F.col("tree").alias("source"), F.col("top").alias("node"))
    tops = witnesses(numbered(subroots.withColumn("tree", F.lit(0)), ["tree"], ["source"]), levels)
    tops = tops.select("source", F.col("left").alias("_left"), F.col("right").alias("_right"), F.col("top").alias("_top"))
    return (placed.join(tops, F.col("tree").eqNullSafe(F.col("source")))
            .select("row.*", F.col("top").alias("subroot"), F.col("_top").alias("root"),
                    F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right")))


def folded(leaf: str, left: str = "left", right: str = "right") -> Column:
    """The root that a leaf and its witness lead to; equal to ``root`` if the leaf is genuine."""
    return F.aggregate(F.arrays_zip(F.col(left).alias("l"), F.col(right).alias("r")), F.col(leaf),
                       lambda node, step: digest(step["l"], node, step["r"]))


def proof_digest(left: str = "left", right: str = "right") -> Column:
    """Digest of all siblings in a witness, from the leaf's up to the root's."""
    return digest(F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), ""))

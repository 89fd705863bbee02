"""A Merkle manifest of a table: one root hash for all rows, and a short proof for each of them.

Rows are hashed, and the rows of each group (say, a language) form a binary tree in key
order; the groups' roots form one more tree. Trees are built as append logs: a node is
written as soon as its subtree is complete, so it follows the nodes below it. Every aligned
block of 2 ** ``height`` leaves is built by itself and fills one segment of the log;
the segments' last nodes are the leaves of the next round. A node's position in its segment
follows from the size of the subtrees before it, so siblings are read without a search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.storage import stored

BLOCK_HEIGHT = 12
_PATH = [T.StructField(name, T.ArrayType(T.StringType())) for name in ("before", "after")]


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256, in hex, of the values as text, each after its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def node_hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where nodes stand in the log of a tree: after all nodes that are complete before their last leaf comes, and those below them.

    Before leaf i come i leaves and i - (ones in the binary form of i) nodes above them.
    """
    last = np.minimum((index + 1) << level, leaves) - 1
    return 2 * last - np.bitwise_count(last) + level


def completion_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves``, in the order in which they are complete, up to ``levels`` above the leaves."""
    log, waiting = [], []
    for i, node in enumerate(leaves):
        log.append(node)
        level, ends = 0, i == len(leaves) - 1
        while level < levels and (i >> level & 1 or ends):
            node = node_hash(waiting.pop(), node) if i >> level & 1 else node_hash(node)
            log.append(node)
            level += 1
        waiting.append(node)
    return log


def siblings(log: Sequence[str], index: np.ndarray, leaves: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The digests to put before and after the node at each level above the given leaves (leaves x levels); empty where there is none."""
    nodes = np.array([*log, ""], dtype=object)
    before, after = np.full((2, len(index), levels), "", dtype=object)
    for level in range(levels):
        node = index >> level
        other = node ^ 1
        there = other <= (leaves - 1) >> level
        found = nodes[np.where(there, position(level, other, leaves), len(log))]
        before[:, level] = np.where(other < node, found, "")
        after[:, level] = np.where(other > node, found, "")
    return before, after


def _levels(leaves: int, height: int) -> int:
    """Levels above the leaves of a tree, as far as one block reaches."""
    return min(height, (int(leaves) - 1).bit_length())


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``index`` in their ``tree`` by ``order``, from 0, and the tree's ``size``, without sorting a tree in one task."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered-rows")
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("index"), "size")


def _block(height: int) -> Column:
    return F.shiftright("index", height).alias("block")


def _build(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Log segments (tree, block, size, nodes) of the trees over ``leaves`` (tree, index, size, digest), one table per round."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["size"].iloc[0]
        log = completion_log(rows.sort_values("index")["digest"].tolist(), _levels(size, height))
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "size": [size], "nodes": [log]})

    rounds = []
    while leaves is not None:
        blocks = leaves.select("tree", "index", "size", "digest").groupBy("tree", _block(height))
        rounds.append(stored(blocks.applyInPandas(build, "tree string, block long, size long, nodes array<string>"), "log"))
        above = rounds[-1].where(F.col("size") > 1 << height)
        size = F.ceil(F.col("size") / (1 << height)).cast("long")
        leaves = above.select("tree", F.col("block").alias("index"), size.alias("size"), F.element_at("nodes", -1).alias("digest"))
        leaves = None if leaves.isEmpty() else leaves
    return rounds


def _roots(rounds: list[DataFrame], height: int) -> DataFrame:
    """(tree, digest) of every tree."""
    tops = [r.where(F.col("size") <= 1 << height).select("tree", F.element_at("nodes", -1).alias("digest")) for r in rounds]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _with_paths(rows: DataFrame, rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``rows`` (tree, index, ...) with the siblings ``before`` and ``after`` them at each level.

    ``above`` (tree, before, after) has the siblings above each tree's root.
    """
    segments = rounds[0]
    ends = segments.where(F.col("size") <= 1 << height).join(above, "tree")
    if len(rounds) > 1:
        goes_on = segments.where(F.col("size") > 1 << height)
        upper = _with_paths(goes_on.select("tree", F.col("block").alias("index")), rounds[1:], above, height)
        ends = ends.unionByName(goes_on.join(upper.withColumnRenamed("index", "block"), ["tree", "block"]))

    def find(rows: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        log, size, top = segment["nodes"].iloc[0], segment["size"].iloc[0], segment[["before", "after"]].iloc[0]
        index = rows["index"].to_numpy(np.int64) & ((1 << height) - 1)
        before, after = siblings(log, index, len(rows), _levels(size, height))
        paths = {"before": [[*b, *top["before"]] for b in before], "after": [[*a, *top["after"]] for a in after]}
        return rows.assign(**paths)

    schema = T.StructType([*rows.schema.fields, *_PATH])
    return rows.groupBy("tree", _block(height)).cogroup(ends.groupBy("tree", "block")).applyInPandas(find, schema)


@dataclass(frozen=True)
class Manifest:
    """``root``: the hash of the whole table, null for an empty one. ``rows``: one entry per row.

    An entry has the row's key, its ``leaf``, its group's ``subroot``, carried columns, and its
    proof: the digests ``before`` and ``after`` its node at each level, empty where there is none.
    """

    root: str | None
    rows: DataFrame


def build_manifest(
    table: DataFrame, *, key: str, group: str, columns: Sequence[str], carry: dict[str, Column] | None = None, height: int = BLOCK_HEIGHT
) -> Manifest:
    """The manifest of ``table``: rows are leaves by their ``columns``, in the order of ``key``, one tree per ``group``.

    ``carry`` adds columns computed from the table in the same pass. A null group is a
    group of its own and comes first; null keys come first; rows with equal keys are
    ordered by their hash, so repeated rows are separate leaves and row order never matters.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    hashed = table.select(
        F.col(key).alias("key"), tree.alias("tree"), row_hash([F.col(c) for c in columns]).alias("digest"),
        *[c.alias(f"carried_{name}") for name, c in (carry or {}).items()],
    )
    leaves = stored(_numbered(stored(hashed, "leaves"), ["key", "digest"]), "leaves")
    rounds = _build(leaves, height)
    subroots = stored(_roots(rounds, height), "subroots")
    whole = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), "subroots")
    top = _build(whole, height)
    roots = _roots(top, height)
    root = roots.first()
    nothing = F.array().cast("array<string>")
    paths = _with_paths(whole, top, roots.select("tree", nothing.alias("before"), nothing.alias("after")), height)
    entries = _with_paths(leaves, rounds, stored(paths.select(F.col("group").alias("tree"), "before", "after"), "paths"), height)
    named = entries.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "before", "after",
        *[F.col(f"carried_{name}").alias(name) for name in carry or {}],
    )
    return Manifest(root and root["digest"], named)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))

"""A hash tree over the rows of a dataset, with a witness per row that proves it belongs.

Rows are appended to the tree of their group in aligned blocks, each in its own task. Inside a
block every subtree still open holds the partial witness of the rows below it, and each run of
siblings that completes extends it. The roots of blocks are appended in turn, until one root per
group is left; the groups' roots are appended to one last tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.llm.prefix_sums import prefix_sums
from tradelens.llm.tables import settle

FAN = 8
# a block of 8^4 rows and its hashes take a few MB of a task
BLOCK_LEVELS = 4
WITNESS = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a row with this ``digest`` leads to."""
    return F.aggregate(witness, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """Hex SHA-256 of all siblings of a witness, from the row up."""
    return F.sha2(F.array_join(F.transform(witness, lambda run: F.concat(run["left"], run["right"])), ""), 256)


class Node:
    """A subtree of one block: its digest and, once its run is complete, its siblings and the subtree above."""

    __slots__ = ("digest", "left", "right", "above")

    def __init__(self, digest: str):
        self.digest, self.above = digest, None


def _complete(run: list[Node]) -> Node:
    """The subtree over a run of siblings, which extend each other's witnesses."""
    digests = [node.digest for node in run]
    above = Node(sha256("".join(digests).encode()).hexdigest())
    for i, node in enumerate(run):
        node.left, node.right, node.above = "".join(digests[:i]), "".join(digests[i + 1:]), above
    return above


def grow(digests: list[str], levels: int) -> tuple[list[Node], Node]:
    """Append ``digests`` to an empty tree of so many levels; the nodes appended and the root."""
    open_runs: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(node: Node, level: int) -> None:
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FAN:
            full, open_runs[level] = open_runs[level], []
            append(_complete(full), level + 1)

    leaves = [Node(d) for d in digests]
    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            last, open_runs[level] = open_runs[level], []
            append(_complete(last), level + 1)
    return leaves, open_runs[levels][0]


def _levels(total: int, most: int) -> int:
    """How far a block of a tree with ``total`` nodes is raised: to one node, or by ``most`` levels."""
    levels = 0
    while levels < most and FAN ** levels < total:
        levels += 1
    return levels


def _block_root(nodes: pa.Table, most: int) -> pa.Table:
    nodes = nodes.sort_by("no")
    first = nodes.slice(0, 1)
    total = first["total"][0].as_py()
    _, root = grow(nodes["digest"].to_pylist(), _levels(total, most))
    block = FAN ** most
    return pa.table({"tree": first["tree"], "no": pa.array([first["no"][0].as_py() // block]), "total": pa.array([-(-total // block)]), "digest": pa.array([root.digest])})


def _with_witnesses(nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Nodes of one block with their witnesses, which the witness of the block's root completes."""
    nodes = nodes.sort_by("no")
    leaves, _ = grow(nodes["digest"].to_pylist(), _levels(nodes["total"][0].as_py(), most))
    upper = above["witness"][0].as_py()
    upper_left, upper_right = [run["left"] for run in upper], [run["right"] for run in upper]
    left, right, ends = [], [], [0]
    for node in leaves:
        while node.above is not None:
            left.append(node.left)
            right.append(node.right)
            node = node.above
        left += upper_left
        right += upper_right
        ends.append(len(left))
    runs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    nodes = nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes


def _block(levels: int) -> Column:
    return F.floor(F.col("no") / FAN ** levels)


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    blocks = nodes.select("tree", "no", "total", "digest").groupBy("tree", _block(levels))
    return settle(blocks.applyInArrow(lambda rows: _block_root(rows, levels), "tree string, no long, total long, digest string"))


def _raised(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of those, and so on to one node per tree."""
    tables = [nodes, _block_roots(nodes, levels)]
    while tables[-1].where("total > 1").limit(1).count():
        tables.append(_block_roots(tables[-1], levels))
    return tables


def _witnessed(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    added = StructType.fromDDL(f"witness {WITNESS}, subroot string, root string")
    return (nodes.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "no"))
            .applyInArrow(lambda rows, up: _with_witnesses(rows, up, levels), StructType(nodes.schema.fields + added.fields)))


def proven_rows(rows: DataFrame, group: str, order: Sequence[str], digest: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with witness, subroot and root of the hash tree over their column ``digest``.

    The rows of each ``group`` (null is a group of its own, the first) form a tree in the order
    of the columns ``order``, nulls first; groups follow each other by their bytes. Every 8
    neighbours become the digest of their joined digests, the last run may be shorter, until one
    is left. A witness holds, from the row up to the root, what stands left and right of it in
    its run. ``rows`` should be narrow: a key, the digest, and what else is needed beside them.
    Repeated rows are leaves of their own; an empty table has no tree and gives no rows.
    """
    own = rows.columns
    named = rows.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(digest).alias("digest"))
    numbered = prefix_sums(named, [F.col("row")[c] for c in order] + ["digest"], {"leaf": F.lit(1)}, ["tree"])
    leaves = settle(numbered.select("row", "tree", "digest", F.col("leaf_before").alias("no"), F.col("leaf_total").alias("total")))
    trees = _raised(leaves, block_levels)
    ranked = prefix_sums(trees[-1].select(F.col("tree").alias("member"), "digest"), ["member"], {"tree": F.lit(1)})
    top = _raised(settle(ranked.select("member", F.lit("").alias("tree"), "digest", F.col("tree_before").alias("no"), F.col("tree_total").alias("total"))), block_levels)
    known = top[-1].select("tree", "no", F.array().cast(WITNESS).alias("witness"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for level in reversed(top[:-1]):
        known = _witnessed(level, known, block_levels)
    known = known.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("no"), "witness", F.col("digest").alias("subroot"), "root")
    for level in reversed(trees[:-1]):
        known = _witnessed(level, known, block_levels)
    return known.select(*[F.col("row")[c].alias(c) for c in own], "witness", "subroot", "root")

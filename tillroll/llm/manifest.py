"""A Merkle manifest of a dataset: one digest that changes with any row, and a short proof for every row.

Rows are hashed to leaves, leaves of a group are joined pairwise up to the
group's root, and the groups' roots up to the dataset's.  The tree is cut into
aligned subtrees of a fixed height.  A task grows one subtree; the roots of
all subtrees are the leaves of the next tier, until one subtree is left.

Inside a subtree nodes are stored in van Emde Boas order: the upper half of
the levels comes first, then each tree below it, every part laid out the same
way again.  A path from leaf to root so stays within few stretches of memory
at any size of cache or page.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import written
from tillroll.operators.ranking import rank_rows

#: Levels of a subtree above its leaves; at this height it has at most 1,024 of them.
HEIGHT = 10

_BLOCK = "tree long, block long, size long, nodes binary, root string"
_PATH = "tree long, position long, path array<string>"


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where node ``index`` of a depth (0: the root) is stored in a subtree of ``levels`` levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        # The node lies in one of the trees that hang below the upper half.
        levels, depth = levels - upper, depth - upper
        tree = index >> depth
        at += (1 << upper) - 1 + tree * ((1 << levels) - 1)
        index = index - (tree << depth)
    return at


def _joined(*digests: bytes) -> bytes:
    return sha256(b"".join(digests)).hexdigest().encode()


def grow(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes of a subtree over at most 2**height leaves, in storage order; places without a node are empty."""
    nodes = np.zeros((2 << height) - 1, "S64")
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(leaves)))] = leaves
        leaves = [_joined(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return nodes


def siblings(nodes: np.ndarray, leaves: np.ndarray) -> list[list[str]]:
    """The other node of every pair on the way from each leaf to the root.

    A step is the digest after ``<`` if it stands on the left or ``>`` if on
    the right, and empty where a node has no partner.
    """
    height = len(nodes).bit_length() - 1
    steps = []
    for up in range(height):
        index = leaves >> up
        others = nodes[address(height + 1, height - up, index ^ 1)].tolist()
        steps.append([("<" if odd else ">") + other.decode() if other else "" for odd, other in zip((index & 1).tolist(), others, strict=True)])
    return [list(path) for path in zip(*steps, strict=True)] if steps else [[] for _ in leaves]


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its way up lead to."""
    node = leaf.encode()
    for step in path:
        other = step[1:].encode()
        node = _joined(other, node) if step[:1] == "<" else _joined(node, other)
    return node.decode()


class Tree(NamedTuple):
    """Stored subtrees, one table a tier from the leaves up, the root of every tree (tree, root) and the subtrees' height."""

    tiers: list[DataFrame]
    roots: DataFrame
    height: int


def build_trees(leaves: DataFrame, height: int = HEIGHT) -> Tree:
    """Join leaves pairwise up to one root for each tree.

    ``leaves`` is a written table of tree, position (0, 1, ... in each tree),
    digest and size (the tree's number of leaves).
    """

    def one_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        # A subtree with no other beside it is only as high as its leaves need; its root is stored first.
        nodes = grow([digest.encode() for digest in table["digest"].to_pylist()], min(height, (size - 1).bit_length()))
        rows = [[table["tree"][0].as_py()], [table["position"][0].as_py() >> height], [size], [nodes.tobytes()], [nodes[0].decode()]]
        return pa.table(rows, ["tree", "block", "size", "nodes", "root"])

    tiers, roots = [], []
    while True:
        blocks = leaves.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block").applyInArrow(one_block, _BLOCK)
        tiers.append(written(blocks, "subtrees"))
        alone = F.col("size") <= 1 << height
        roots.append(tiers[-1].where(alone).select("tree", "root"))
        leaves = tiers[-1].where(~alone).select(
            "tree", F.col("block").alias("position"), F.col("root").alias("digest"), F.ceil(F.col("size") / (1 << height)).alias("size")
        )
        if leaves.isEmpty():
            return Tree(tiers, reduce(DataFrame.unionByName, roots), height)


def _with_upper(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Subtrees together with the path from their own root upwards."""
    return blocks.join(above.select("tree", F.col("position").alias("block"), F.col("path").alias("upper")), ["tree", "block"])


def _paths(blocks: DataFrame, height: int) -> DataFrame:
    """The full path of every leaf of some subtrees."""

    def walk(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        nodes = np.frombuffer(row["nodes"], "S64")
        first = row["block"] << height
        count = min(row["size"] - first, 1 << height)
        paths = [path + row["upper"] for path in siblings(nodes, np.arange(count))]
        return pa.table([[row["tree"]] * count, list(range(first, first + count)), pa.array(paths, pa.list_(pa.string()))], ["tree", "position", "path"])

    return blocks.groupBy("tree", "block").applyInArrow(walk, _PATH)


def subtrees_with_paths(tree: Tree, above: DataFrame) -> DataFrame:
    """The lowest subtrees, each with the path from its root to the very top.

    ``above`` has the path from every tree's root upwards (tree, path).
    Tiers are gone down from the top, so only roots of subtrees get a path.
    """
    top = above.select("tree", F.lit(0).cast("long").alias("position"), "path")
    known = None
    for blocks in reversed(tree.tiers):
        # A tree's last subtree is the top one; in lower tiers it has others beside it.
        found = _with_upper(blocks.where(F.col("size") <= 1 << tree.height), top)
        if known is not None:
            found = found.unionByName(_with_upper(blocks.where(F.col("size") > 1 << tree.height), known))
        known = None if blocks is tree.tiers[0] else written(_paths(found, tree.height), "paths")
    return found


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: every value as its byte count, a colon and its text, or ``-`` for null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text]), 256)


def number_leaves(rows: DataFrame) -> DataFrame:
    """Give every row its tree and its place there: adds tree, position and size.

    ``rows`` has group, id and digest.  Groups are ordered by name (null
    first) and numbered from 0; rows of a group ascend by id (null first),
    then by digest, so equal rows are interchangeable.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    groups = rank_rows(sizes, [F.col("group").asc_nulls_first()], "number", running=["size"])
    groups = groups.select(F.col("group").alias("name"), (F.col("number") - 1).alias("tree"), "size", (F.col("running_size") - F.col("size")).alias("before"))
    placed = rank_rows(rows, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest").asc()], "place")
    joined = placed.join(groups, F.col("group").eqNullSafe(F.col("name")))
    return joined.withColumn("position", F.col("place") - F.col("before") - 1).drop("name", "before", "place")


def verify(leaves: DataFrame, tree: Tree, above: DataFrame) -> DataFrame:
    """Fold every row's claimed digest with its siblings: adds proof_sha256 and folded_root.

    ``leaves`` has tree, position and ``claimed``, the digest of the row as
    someone has it now.  The proof's digest covers the siblings from the leaf up.
    """
    height = tree.height
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema)

    def check(table: pa.Table, block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        inside = np.asarray(table["position"]) - (row["number"] << height)
        proofs, folded = [], []
        for claimed, path in zip(table["claimed"].to_pylist(), siblings(np.frombuffer(row["nodes"], "S64"), inside), strict=True):
            path += row["upper"]
            proofs.append(sha256("".join(step[1:] for step in path).encode()).hexdigest())
            folded.append(fold(claimed, path))
        return table.drop_columns("number").append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded))

    blocks = subtrees_with_paths(tree, above).withColumnRenamed("block", "number")
    numbered = leaves.withColumn("number", F.shiftright("position", height))
    pairs = numbered.groupBy("tree", "number").cogroup(blocks.groupBy("tree", "number"))
    return pairs.applyInArrow(check, f"{schema}, proof_sha256 string, folded_root string")


def verify_rows(
    df: DataFrame,
    columns: Sequence[Column],
    claimed: Sequence[Column],
    id_col: str = "doc_id",
    group_col: str = "lang",
    height: int = HEIGHT,
) -> DataFrame:
    """Build the manifest of a table over ``columns`` and check every row's ``claimed`` values against it.

    Returns doc_id, leaf, subroot (of the row's group), root, proof_sha256,
    folded_root and verified (whether the claimed row leads to the root).
    Null groups and ids are groups and ids of their own, and come first; each
    of several equal rows is a leaf.  An empty table gives an empty result.
    """
    digests = [row_digest(columns).alias("digest"), row_digest(claimed).alias("claimed")]
    rows = df.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), *digests)
    leaves = written(number_leaves(rows), "leaves")
    trees = build_trees(leaves, height)
    # The groups' roots are the leaves of one more tree.
    tree, size = F.lit(0).cast("long").alias("tree"), F.lit(trees.roots.count()).cast("long").alias("size")
    tops = written(trees.roots.select(tree, F.col("tree").alias("position"), F.col("root").alias("digest"), size), "subroots")
    whole = build_trees(tops, height)
    start = whole.roots.select("tree", F.array().cast("array<string>").alias("path"))
    above = written(_paths(subtrees_with_paths(whole, start), height).select(F.col("position").alias("tree"), "path"), "paths")
    root = whole.roots.select("root").first()
    checked = verify(leaves.select("tree", "position", "id", "digest", "claimed"), trees, above)
    subroots = tops.select(F.col("position").alias("tree"), F.col("digest").alias("subroot"))
    return checked.join(subroots, "tree").select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root and root[0]).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(root and root[0])).alias("verified"),
    )

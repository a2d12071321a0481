"""A manifest that proves what a dataset holds: a tree of digests over its rows.

Rows of one group, in the order of their ids, are the leaves of a tree in which every
eight neighbouring nodes have one parent, the digest of theirs. The groups' top nodes
are joined by one more tree. Its root stands for the whole dataset, and whoever has a
row, the digests beside its path and the root can check that the row is part of it.

The digits of a leaf's position, in base 8, name the nodes above it. Leaves are dealt
out in blocks of ``8 ** DIGITS`` neighbours. Inside a block, one digit after another is
grouped away, and the children of each node are nested in it, so that a block ends as
one row with its whole subtree. From there the paths to all leaves are spelled out by
transforming and exploding the nested arrays, without a join. The tops of the blocks are
the leaves of a smaller tree, to which the same is done. No task holds more than a block,
whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starblend.llm.storage import sized, stored

DIGITS = 4
BLOCK = 8**DIGITS

# For each node on the way up, the digests of the nodes beside it, joined.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or
    as a dash if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's position in its ``tree`` and the tree's number of nodes.

    The nodes are sorted over all partitions. A position is the one in its partition
    plus what earlier partitions hold of its tree.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of this number are the partition's, the lower 33 count its rows.
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "ordered-leaves")
    parts = ordered.groupBy(F.col("tree").alias("base_tree"), F.col("part").alias("base_part")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    own = W.partitionBy("base_tree")
    earlier = own.orderBy("base_part").rowsBetween(W.unboundedPreceding, -1)
    bases = parts.select(
        "base_tree",
        "base_part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(own).alias("size"),
    )
    same = (F.col("part") == F.col("base_part")) & F.col("tree").eqNullSafe(F.col("base_tree"))
    return ordered.join(sized(stored(bases, "tree-parts"), 64), same).select(
        "tree", (F.col("place") + F.col("shift")).alias("rank"), "size", "digest", "below"
    )


def _paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From (tree, rank, size, digest, below), ``below`` being anything that belongs to
    a node: (tree, root, digest, below, path) for each node, and (tree, digest) for each
    root."""
    # How often eight nodes become one until a single node is left.
    levels = F.when(F.col("size") > 1, F.length(F.conv((F.col("size") - 1).cast("string"), 10, 8))).otherwise(0)
    digits = [F.shiftright("rank", 3 * k).bitwiseAND(7).alias(f"digit{k}") for k in range(DIGITS)]
    above = ["tree", "block", "size", "levels"]
    block = nodes.select("*", F.shiftright("rank", 3 * DIGITS).alias("block"), levels.alias("levels"), *digits)
    block = block.repartition("tree", "block")
    for k in range(DIGITS):
        children = F.sort_array(F.collect_list(F.struct(f"digit{k}", "digest", "below")))
        block = block.groupBy(*above, *(f"digit{j}" for j in range(k + 1, DIGITS))).agg(children.alias("below"))
        # A node that is left alone at the top is the root, and has no parent.
        digest = F.when(F.col("levels") > k, F.sha2(_joined(F.col("below")), 256)).otherwise(F.get("below", F.lit(0))["digest"])
        block = block.withColumn("digest", digest)
    block = stored(block, "tree-blocks")

    if (block.agg(F.max("levels")).first()[0] or 0) > DIGITS:
        tops = block.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.col("block").alias("below"))
        tops, roots = _paths(tops)
        tops = stored(tops.select(F.col("tree").alias("top_tree"), F.col("below").alias("top"), "root", "path"), "block-paths")
        same = (F.col("block") == F.col("top")) & F.col("tree").eqNullSafe(F.col("top_tree"))
        # A path has up to seven digests for each level.
        found = block.join(sized(tops, 4096), same)
    else:
        roots = block.select("tree", "digest")
        found = block.select("*", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))

    for k in reversed(range(DIGITS)):

        def child(node: Column, at: Column) -> Column:
            beside = F.struct(
                _joined(F.slice("below", F.lit(1), at)).alias("left"), _joined(F.slice("below", at + 2, F.lit(8))).alias("right")
            )
            path = F.when(F.col("levels") > k, F.array_prepend("path", beside)).otherwise(F.col("path"))
            return F.struct(node["digest"].alias("digest"), node["below"].alias("below"), path.alias("path"))

        found = found.select("tree", "levels", "root", F.inline(F.transform("below", child)))
    return found.select("tree", "root", "digest", "below", "path"), roots


def manifest(rows: DataFrame, digest_column: str = "digest", group_column: str = "lang", order_column: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a digest.

    ``subroot`` is the top of the group's tree, ``root`` that of the tree over all
    groups in ascending order (null first), and ``path`` leads from the row to the root.
    Rows of a group are in the order of ``order_column`` (null first) and then of their
    digests; equal rows are leaves of their own. All columns of ``rows`` are carried
    through the tree, so they should be short. An empty table gives no rows.
    """
    leaves = rows.select(
        F.col(group_column).alias("tree"), F.col(order_column).alias("position"), F.col(digest_column).alias("digest"), F.struct("*").alias("below")
    )
    # Sorting looks at the rows twice, so what computes their digests is done before.
    found, roots = _paths(_ranked(stored(leaves, "leaves"), "position", "digest"))
    groups = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("position"), "digest", F.struct("tree").alias("below"))
    groups, _ = _paths(_ranked(groups, "position"))
    groups = stored(groups.select(F.col("below.tree").alias("group"), F.col("root").alias("top"), F.col("path").alias("rest")), "group-paths")
    return found.join(sized(groups, 4096), F.col("tree").eqNullSafe(F.col("group"))).select(
        "below.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path")
    )


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and the digests beside its path lead to."""
    return F.aggregate(path, digest, lambda d, beside: F.sha2(F.concat(beside["left"], d, beside["right"]), 256))


def beside_path(path: Column) -> Column:
    """All digests beside a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda b: F.concat(b["left"], b["right"])), "")

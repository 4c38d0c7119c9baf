"""Merkle trees over the rows of a dataset, one per group, stored in blocks.

A node is the hex SHA-256 digest of its children's digests, 16 at most. A tree is
cut into aligned blocks of a few levels. Each block is one array in van Emde Boas
order: the upper half of its levels first, then the subtrees below them one after
another, each laid out in the same way. Blocks' roots are the leaves of the next
tier of blocks. A node's place follows from its level and number alone, for
building a block and for finding the siblings on the way from a leaf to the root,
and whatever part of the array is read at a time, a way through the tree touches
few such parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.session import bounded_broadcast, ship_package

FANOUT = 16
# Levels of nodes in a block, which so has 256 leaves at most.
LEVELS = 3
STEP = "struct<before: string, after: string>"


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@cache
def place(levels: int, depth: int, number: int) -> int:
    """Where the ``number``-th node at ``depth`` stands in a block of ``levels`` levels."""
    at = 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        subtree, number = divmod(number, FANOUT ** (depth - upper))
        at += nodes_in(upper) + subtree * nodes_in(levels - upper)
        levels, depth = levels - upper, depth - upper
    return at


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_for(leaves: int) -> int:
    """Levels of a tree with so many leaves."""
    levels = 1
    while FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build(leaves: list[str], levels: int) -> list[str | None]:
    """A block over ``leaves``; places without a node are null, at the end left out."""
    depth = levels - 1
    nodes: list[str | None] = [None] * (1 + max((place(levels, depth, i) for i in (0, len(leaves) - 1)), default=0))
    row = leaves
    while True:
        for number, node in enumerate(row):
            nodes[place(levels, depth, number)] = node
        if depth == 0:
            return nodes
        row = [digest("".join(row[i : i + FANOUT])) for i in range(0, len(row), FANOUT)]
        depth -= 1


def steps(nodes: list[str | None], levels: int, leaf: int) -> list[tuple[str, str]]:
    """Siblings before and after the way from a leaf to the block's root, joined, from below."""
    found = []
    for depth in range(levels - 1, 0, -1):
        first = leaf - leaf % FANOUT
        run = []
        for number in range(first, first + FANOUT):
            at = place(levels, depth, number)
            if at >= len(nodes) or nodes[at] is None:
                break
            run.append(nodes[at])
        found.append(("".join(run[: leaf - first]), "".join(run[leaf - first + 1 :])))
        leaf //= FANOUT
    return found


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as text, with its length in bytes before it; a null is a hyphen."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


def tree_key(group: Column) -> Column:
    """A group as the key of its tree: never null, and in the groups' order with null first."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit(""))


def numbered(leaves: DataFrame, order: str) -> DataFrame:
    """Adds each leaf's ``position`` in its tree, by ``order`` and then digest, and the tree's ``size``.

    Rows are sorted over all tasks at once, so a tree may span many of them, and so
    may equal rows; only the tasks' counts are added up.
    """
    spread = F.xxhash64(F.monotonically_increasing_id())
    keys = ["tree", order, "digest", "spread"]
    ordered = leaves.withColumn("spread", spread).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("spread")
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    counts = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "task", (F.col("first") - earlier).alias("start"), F.sum("n").over(tree).alias("size"))
    return ordered.join(bounded_broadcast(starts), ["tree", "task"]).withColumn("position", F.col("row") - F.col("start")).drop("row", "task", "start")


def block_levels(size: int, levels: int) -> int:
    """Levels of the blocks of a tree whose tier has ``size`` leaves: one block has no more than it needs."""
    return min(levels, levels_for(size))


def manifest(leaves: DataFrame, order: str, levels: int = LEVELS) -> list[DataFrame]:
    """The blocks of all trees, a written table for each tier.

    ``leaves``: tree, digest, key and the column ``order``; more columns named in
    ``changed`` are kept. Tables hold tree, size, block, nodes and, in the first tier,
    the leaves' keys and changed digests. There is no block if there are no leaves.
    """
    ship_package()
    width = FANOUT ** (levels - 1)
    nodes = numbered(leaves, order)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    schema = "tree string, size bigint, block bigint, keys array<string>, changed array<string>, nodes array<string>"

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sizes = part.column("size").to_pylist()
                blocks = [build(x, block_levels(size, levels)) for x, size in zip(part.column("digests").to_pylist(), sizes)]
                kept = [part.column(name) for name in ("tree", "size", "block", "keys", "changed")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(blocks, pa.list_(pa.string()))], names=["tree", "size", "block", "keys", "changed", "nodes"])

    tiers = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("position", "digest", "key", "changed")))
        grouped = nodes.groupBy("tree", "size", F.floor(F.col("position") / width).alias("block")).agg(members.alias("members"))
        columns = [F.col("members")[name].alias(alias) for name, alias in (("digest", "digests"), ("key", "keys"), ("changed", "changed"))]
        tiers.append(saved(grouped.select("tree", "size", "block", *columns).mapInArrow(built, schema)))
        if largest <= width:
            return tiers
        largest = -(-largest // width)
        none = F.lit(None).cast("string")
        nodes = tiers[-1].select("tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("position"), F.col("nodes")[0].alias("digest"), none.alias("key"), none.alias("changed"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root) of each tree."""
    return tiers[-1].select("tree", F.col("nodes")[0].alias("root"))


def proofs(tiers: list[DataFrame], above: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """The way from each leaf to its root: tree, key, digest, changed, root and ``way``.

    ``way`` lists, level by level, the siblings' digests joined, those before and those
    after the way. ``above`` (tree, way) goes on from each tree's root, if that is a
    leaf of another tree. Ways are handed down from tier to tier, once per block.
    """
    ship_package()
    width = FANOUT ** (levels - 1)
    schema = f"tree string, block bigint, root string, way array<{STEP}>, key string, digest string, changed string"
    step = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def handed_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, size, block, keys, changed, nodes, root, way = (column[i].as_py() for column in batch.columns)
                height, first = block_levels(size, levels), block * width
                leaves = range(min(width, size - first))
                rest = [(s["before"], s["after"]) for s in way]
                ways = [[{"before": b, "after": a} for b, a in steps(nodes, height, leaf) + rest] for leaf in leaves]
                digests = [nodes[place(height, height - 1, leaf)] for leaf in leaves]
                n = len(leaves)
                columns = [pa.array([tree] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array([root] * n, pa.string()), pa.array(ways, step)]
                columns += [pa.array(x, pa.string()) for x in (keys, digests, changed)]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "block", "root", "way", "key", "digest", "changed"])

    ways = roots(tiers)
    ways = ways.join(above, "tree") if above is not None else ways.withColumn("way", F.array().cast(f"array<{STEP}>"))
    ways = ways.withColumn("block", F.lit(0).cast("bigint"))
    for tier in reversed(tiers):
        joined = tier.join(ways.select("tree", "block", "root", "way"), ["tree", "block"])
        ways = joined.select("tree", "size", "block", "keys", "changed", "nodes", "root", "way").mapInArrow(handed_down, schema)
    return ways.drop("block")


def folded_root(leaf: Column, way: Column) -> Column:
    """The root that a leaf leads to with the siblings on its way."""
    return F.aggregate(way, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def document_proofs(docs: DataFrame, group: str, order: str, columns: list[str], changed: Column, levels: int = LEVELS) -> DataFrame:
    """A tree per group, a tree over their roots, and each row's way through both.

    Leaves are digests of ``columns``, in ascending order of ``order`` (an integer
    column, null first). ``changed`` is a digest to check in place of a row's own, null
    for none. Returns key (``order`` as text), digest, changed, subroot, root and way.

    Equal rows have leaves of their own, side by side. Rows without a group form one
    more tree, the first. Other columns are ignored; an empty table gives no rows.
    """
    digest_of = leaf_digest([F.col(name) for name in columns])
    leaves = docs.select(tree_key(F.col(group)).alias("tree"), F.col(order).alias("place"), digest_of.alias("digest"), F.col(order).cast("string").alias("key"), changed.alias("changed"))
    tiers = manifest(leaves, "place", levels)
    subroots = roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"), F.col("tree").alias("key"), F.lit(None).cast("string").alias("changed"))
    upper = manifest(subroots, "place", levels)
    root = roots(upper).first()
    above = proofs(upper, levels=levels).select(F.col("key").alias("tree"), "way")
    found = proofs(tiers, above, levels)
    return found.select("key", "digest", "changed", F.col("root").alias("subroot"), F.lit(root and root["root"]).alias("root"), "way")

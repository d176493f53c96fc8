"""Merkle manifest of a dataset: a digest per row, a tree per source, one root.

Any row can later be checked against the root alone with the siblings on its
path.  Parents hash three children.  A level is worked out with windows over
the leaves: a node's digest stands on its first leaf, so the siblings of a node
are found a fixed number of rows before and after it, where its slot in the
run and the number of nodes allow, and the first child's row hashes the
parent.

Windows cover blocks of 729 leaves, which is six levels.  The tops of the
blocks are the leaves of the next six levels, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import stage

CHILDREN, BLOCK_LEVELS = 3, 6
BLOCK = CHILDREN ** BLOCK_LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each as its byte count, a colon and the value in UTF-8, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, each level left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def merkle_manifest(rows: DataFrame, leaf: Column, *kept: str, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Per row its key, the ``kept`` columns, leaf, path, subroot (of its source) and root.

    Leaves of a source go by key, rows with equal keys by leaf; null keys come
    first.  Subroots go by source, null first, then by its bytes.  A source
    with one row has its leaf as subroot.  An empty table gives an empty
    manifest.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null sorts before empty text
    leaves, largest = _numbered(rows.select(
        group.alias("group"), F.col(key).alias("order"), leaf.alias("digest"),
        F.struct(F.col(key), *kept).alias("kept")))
    trees = stage(_climb(_block_tops(leaves), _blocks_of(largest)), "merkle_sources")
    subroots, sources = _numbered(trees.where("position = 0").select(
        F.lit("").alias("group"), F.col("group").alias("order"), F.col("top").alias("digest"),
        F.struct("group").alias("kept")))
    roots = _climb(subroots, sources).select(
        F.col("kept.group").alias("group"), F.col("path").alias("root_path"), F.col("top").alias("root"))
    above = trees.join(roots, "group").select(
        "group", F.col("position").alias("block"), F.concat("path", "root_path").alias("upper_path"),
        F.col("top").alias("subroot"), "root")
    return _in_blocks(leaves).join(above, ["group", "block"]).select(
        "kept.*", F.col("digest").alias("leaf"), F.concat("path", "upper_path").alias("path"), "subroot", "root")


def _blocks_of(nodes: int) -> int:
    return -(-nodes // BLOCK)


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows with their place and count in each group, by order and digest, and the largest count.

    Sorted ranges are stored with a running number.  A group's place then
    follows from the few (group, range) counts, however large the group is.
    """
    by = ["group", "order", "digest"]
    stored = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                   .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")),
                   "merkle_leaves").drop("order")
    group = Window.partitionBy("group")
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (stored.groupBy("group", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("group", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(group).alias("size")))
    largest = ranges.agg(F.max("size")).first()[0] or 0
    return stored.join(ranges, ["group", "range"]) \
        .withColumn("position", F.col("row") + F.col("shift")).drop("range", "row", "shift"), largest


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with ``block``, and their ``path`` to and ``top`` of the block's six levels."""
    order = Window.partitionBy("group", "block").orderBy("position")
    position, size = F.col("position"), F.col("size")
    nodes = nodes.withColumns({"block": F.floor(position / BLOCK), "node": F.col("digest")})
    for level in range(BLOCK_LEVELS):
        step = CHILDREN ** level  # leaves below a full node
        slot = F.floor(position / step) % CHILDREN
        several = size > step

        def sibling(places: int) -> Column:
            there = (slot + places).between(0, CHILDREN - 1) & (position + places * step < size)
            node = F.lead("node", places * step) if places > 0 else F.lag("node", -places * step)
            return F.when(there, node.over(order)).otherwise("")

        left, right = F.concat(sibling(-2), sibling(-1)), F.concat(sibling(1), sibling(2))
        nodes = nodes.withColumn("around", F.when(F.col("node").isNotNull() & several,
                                                  F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(slot == 0, F.sha2(F.concat("node", "around.right"), 256))
        nodes = nodes.withColumn("node", F.when(several, parent).otherwise(F.col("node"))) \
            .withColumnRenamed("around", f"around_{level}")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    levels = [f"around_{level}" for level in range(BLOCK_LEVELS)]
    return (nodes.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in [*levels, "node"]})
            .withColumn("path", F.array_compact(F.array(*levels)))
            .withColumnRenamed("node", "top").drop(*levels))


def _block_tops(nodes: DataFrame) -> DataFrame:
    """The blocks' tops as nodes of the next levels."""
    return _in_blocks(nodes).where(F.col("position") % BLOCK == 0).select(
        "group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col("top").alias("digest"))


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """Nodes with their ``path`` to and the ``top`` of their whole tree."""
    inside = _in_blocks(nodes)
    if largest <= BLOCK:
        return inside
    above = _climb(stage(_block_tops(nodes), "merkle_blocks"), _blocks_of(largest)).select(
        "group", F.col("position").alias("block"), F.col("path").alias("upper_path"), F.col("top").alias("tree_top"))
    return inside.join(above, ["group", "block"]).withColumns(
        {"path": F.concat("path", "upper_path"), "top": F.col("tree_top")}).drop("upper_path", "tree_top")

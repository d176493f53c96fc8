"""Connected components of a graph that is too large for one machine.

Every round first unites the links that lie in the same task, which replaces
them by stars around the smallest node there.  It then moves each node's links
to the smallest neighbour it knows of (first its larger neighbours, then its
smaller ones), until all links are stars around the smallest node of their
component.  Rounds grow with the logarithm of the graph's diameter.  Once no more
than ``UNITED_LINKS`` links are left, a single task unites them without rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import stage

UNITED_LINKS = 1 << 20  # links that a task holds at once


def smallest_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` numbered nodes, the smallest number it is connected to by links a-b."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], low)
        np.minimum.at(lower, root[b], low)
        while not np.array_equal(lower, lower[lower]):
            lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower


def _stars(links: pa.Table) -> pa.RecordBatch:
    """The links' components, as a link from each node to the smallest of its component, which links to itself."""
    ends = pa.concat_arrays([c for name in ("a", "b") for c in links[name].chunks])
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    numbers = pc.index_in(ends, nodes).to_numpy()
    root = smallest_reached(numbers[:len(links)], numbers[len(links):], len(nodes))
    return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], ["a", "b"])


def _unite(links: DataFrame) -> DataFrame:
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= UNITED_LINKS:
                yield _stars(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            yield _stars(pa.Table.from_batches(waiting))

    return links.mapInArrow(unite, links.schema)


def _is_settled(links: DataFrame) -> bool:
    """Whether every node links to one root that links nowhere else."""
    ends = links.where("a != b").select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(links.where("a != b").select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def _closer(links: DataFrame) -> DataFrame:
    """The links after a round that moves them to smaller nodes; every node keeps a link to itself."""
    apart = links.where("a != b")
    both = apart.union(apart.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) \
        .where("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    joined = large.join(least, "a")
    return joined.select("a", F.col("root").alias("b")) \
        .union(joined.select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))) \
        .union(links.select("a", F.col("a").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is the smallest of its component.

    Links may repeat, point either way or join a node to itself.  Nodes are
    numbers, text or binary, and not null.  The result is stored: ``links``
    are computed once, however often it is read.
    """
    links = stage(_unite(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()),
                  "components")
    while links.count() > UNITED_LINKS:
        if _is_settled(links):
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        links = stage(_unite(_closer(links)), "components")
    return stage(_unite(links.coalesce(1)), "components").withColumnsRenamed({"a": "node", "b": "root"})

"""Exact Jaccard similarity of word shingles within candidate groups.

A group of candidates is cut into blocks, and each pair of blocks is one tile
of bounded size, so a group of any size spreads over the cluster.  A tile
counts common shingles for all its pairs at once and returns a line per text,
never a line per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.buffers import distinct, find_words, flatten, shingle_hashes
from hirelens.session import stage

SHINGLE_WORDS = 5
BLOCK_TEXTS = 1024
JUDGED_TEXTS = 256  # small groups are judged together until they hold so many texts
_RARE = 24


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of a text; all words are one shingle if it has fewer than five."""
    size = min(SHINGLE_WORDS, len(words))
    return distinct(shingle_hashes(words, size)) if size else np.zeros(0, np.uint64)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix with the number of common elements of every two sets."""
    count = len(sets)
    if count == 2:  # most groups are a pair
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]], float)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    held = np.diff(np.append(starts, len(values)))
    common = np.zeros(count * count)
    for size in np.flatnonzero(np.bincount(held, minlength=2)[:_RARE + 1]):
        if size > 1:  # elements of few sets: their pairs, all at once
            members = owner[starts[held == size][:, None] + np.arange(size)]
            left, right = np.triu_indices(size, 1)
            common += np.bincount((members[:, left] * count + members[:, right]).ravel(), minlength=count * count)
    common = common.reshape(count, count)
    common += common.T
    often = np.flatnonzero(held > _RARE)
    for first in range(0, len(often), 2048):  # elements of many sets: a matrix product
        chosen = often[first:first + 2048]
        table = np.zeros((count, len(chosen)), np.float32)
        for column, at in enumerate(chosen):
            table[owner[starts[at]:starts[at] + held[at]], column] = 1
        common += table @ table.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def similar_pairs(common: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix from common counts: which two sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.diag(common)
    both = sizes[:, None] + sizes
    similar = common * (1 + threshold) >= threshold * both - 1e-6
    similar &= both > 0
    np.fill_diagonal(similar, False)
    return similar


def smallest_connected(similar: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Smallest rank among all rows that each row is connected to."""
    left, right = np.nonzero(similar)
    while True:
        lower = rank.copy()
        np.minimum.at(lower, left, rank[right])
        if np.array_equal(lower, rank):
            return rank
        rank = lower


def _judge(rows: pa.Table, threshold: float, chance: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Lines of one or more whole tiles; ``tile`` numbers them."""
    seen: set = set()
    keys = list(zip(rows["tile"].to_pylist(), rows["node"].to_pylist()))
    rows = rows.filter(pa.array([not (k in seen or seen.add(k)) for k in keys]))
    words = find_words(*flatten(rows["text"]))
    sets = [shingle_set(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    common = common_counts(sets)
    similar = similar_pairs(common, threshold)
    tile, own, two = (rows[c].to_numpy() for c in ("tile", "own", "two"))
    # In a tile of two blocks, pairs within one block belong to another tile.
    similar &= (tile[:, None] == tile) & (~two | (own[:, None] != own))
    copies = rows["copies"].to_numpy()
    links = similar @ copies
    left, right = np.nonzero(similar)
    shared = common[left, right]
    met = chance(shared / (common[left, left] + common[right, right] - shared))
    unmet = np.zeros(len(copies))
    np.add.at(unmet, left, (1 / met - 1) * copies[right])
    nodes, kind = rows["node"].to_pylist(), rows.schema.field("node").type
    order = sorted(range(len(nodes)), key=nodes.__getitem__)
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    root = smallest_connected(similar, rank)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, kind), pa.array(links.astype(np.int64)), pa.array([nodes[order[r]] for r in root], kind),
         pa.array(unmet)], ["node", "links", "near", "unmet"])


def verify_groups(items: DataFrame, threshold: float,
                  chance: Callable[[np.ndarray], np.ndarray] = np.ones_like) -> DataFrame:
    """Similar texts within each group: (node, links, near, unmet).

    ``items`` has ``group``, ``node`` (which stands for one text; repeated rows
    count once), ``copies`` and ``text``.  A node has a line per tile: ``links``
    sums the copies of the similar texts there, and ``near`` is the smallest
    node of its component in the tile.  ``chance`` is the probability with
    which texts of a given similarity get into one group; ``unmet`` estimates
    from it how many links like the found ones did not.
    """
    items = stage(items.select("group", "node", F.col("copies").cast("bigint").alias("copies"), "text"), "similar_groups")
    sizes = items.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    tiles = items.join(sizes, "group") \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "node", "copies", "text") \
        .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []  # whole tiles, and the one that is still being read
        last, tile, rows = None, 0, 0
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high"))))
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for start, stop in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != last:
                    if rows >= JUDGED_TEXTS:
                        yield _judge(pa.concat_tables(waiting), threshold, chance)
                        waiting, rows = [], 0
                    last, tile = keys[start], tile + 1
                part = pa.Table.from_batches([batch.slice(start, stop - start)])
                waiting.append(part.select(["own", "node", "copies", "text"])
                               .append_column("tile", pa.array(np.full(len(part), tile)))
                               .append_column("two", pa.array(np.full(len(part), last[1] != last[2]))))
                rows += len(part)
        if waiting:
            yield _judge(pa.concat_tables(waiting), threshold, chance)

    kind = items.schema["node"].dataType.simpleString()
    return tiles.mapInArrow(judge, f"node {kind}, links bigint, near {kind}, unmet double")

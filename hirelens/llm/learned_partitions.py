"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample is cut into equally large parts with
few edges between them.  A small classifier learns in which parts the
neighbours of a vector lie.  It files every vector under its most probable part
and sends each query to several parts, where exact inner products rank what is
found.  How many parts a query needs depends on the data: vectors kept back
from the sample tell, for the recall that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import vectors as v
from hirelens.session import stage

SAMPLE = 12_000  # vectors that the partition is learned from, at most
NEIGHBOURS = 20
KEPT_BACK = 1_000  # of them, at most a sixth, tell how many parts a query needs


@dataclass(frozen=True)
class Router:
    """A softmax classifier with one hidden layer; rows of ``parts`` logits for vectors."""

    hidden: np.ndarray
    output: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _ones(np.maximum(_ones(vectors) @ self.hidden, 0)) @ self.output

    def best(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")[:, :count]


def _ones(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` other vectors with the largest inner product."""
    found = []
    for first in range(0, len(vectors), 1024):
        scores = vectors[first:first + 1024] @ vectors.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, seed: int = 7,
                   passes: int = 25) -> np.ndarray:
    """Part of each node: parts of almost equal size, with few graph edges between them.

    Nodes start with the nearest of some chosen vectors that has room, and then
    move to the part that holds most of their neighbours while it has room.
    """
    rng = np.random.default_rng(seed)
    nodes, room = len(graph), int(np.ceil(len(graph) / parts * 1.1))
    seeds = vectors[rng.choice(nodes, parts, replace=False)]
    sources = np.repeat(np.arange(nodes), graph.shape[1])
    part = np.full(nodes, -1)
    wishes = vectors @ seeds.T
    for turn in range(passes + 1):
        if turn:
            counts = np.zeros((nodes, parts))
            np.add.at(counts, (sources, part[graph.ravel()]), 1)
            np.add.at(counts, (graph.ravel(), part[sources]), 1)
            wishes = counts
        sizes = np.bincount(part[part >= 0], minlength=parts)
        gain = wishes.max(axis=1) - (wishes[np.arange(nodes), part] if turn else 0)
        moved = 0
        for node in np.argsort(-gain, kind="stable"):
            if turn and gain[node] <= 0:
                break
            for wish in np.argsort(-wishes[node], kind="stable"):
                if wish == part[node]:
                    break
                if sizes[wish] < room:
                    if part[node] >= 0:
                        sizes[part[node]] -= 1
                    sizes[wish] += 1
                    part[node] = wish
                    moved += 1
                    break
        if turn and moved < nodes // 500:
            break
    return part


def fit_router(vectors: np.ndarray, shares: np.ndarray, hidden: int = 96, epochs: int = 15,
               seed: int = 7) -> Router:
    """Train the classifier with Adam; ``shares`` has how much of a node's neighbours each part holds."""
    rng = np.random.default_rng(seed)
    scale = np.sqrt((vectors ** 2).mean()) or 1.0
    weights = [rng.normal(0, (2 / vectors.shape[1]) ** 0.5 / scale, (vectors.shape[1] + 1, hidden)),
               rng.normal(0, (1 / hidden) ** 0.5, (hidden + 1, shares.shape[1]))]
    weights[0][-1] = 0
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, rates = 0, (0.01 / scale, 0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            step += 1
            inputs = _ones(vectors[rows])
            middle = np.maximum(inputs @ weights[0], 0)
            logits = _ones(middle) @ weights[1]
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error = (error - shares[rows]) / len(rows)
            slopes = [inputs.T @ (error @ weights[1][:-1].T * (middle > 0)), _ones(middle).T @ error]
            for n, slope in enumerate(slopes):
                first[n] += 0.1 * (slope - first[n])
                second[n] += 0.01 * (slope ** 2 - second[n])
                weights[n] -= rates[n] * (first[n] / (1 - 0.9 ** step)) \
                    / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-9)
    return Router(*weights)


def neighbour_shares(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    counts = np.zeros((len(graph), parts))
    np.add.at(counts, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1)
    return counts / graph.shape[1]


def probes_for(router: Router, queries: np.ndarray, vectors: np.ndarray, recall: float) -> int:
    """Least number of parts in which the queries find that share of their nearest vectors."""
    scores = queries @ vectors.T
    count = min(NEIGHBOURS, len(vectors))
    nearest = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    order = router.best(queries, router.output.shape[1])
    place = np.argsort(order, axis=1)  # place[q, part] = how many parts come before it
    needed = np.take_along_axis(place, router.best(vectors, 1)[nearest, 0], axis=1)
    shares = np.cumsum(np.bincount(needed.ravel(), minlength=order.shape[1])) / needed.size
    return int(np.searchsorted(shares, recall)) + 1


def learn_router(vectors: DataFrame, parts: int, recall: float,
                 sample: int = SAMPLE) -> tuple[dict[int, Router], int]:
    """A router for each vector length, and how many parts a query needs for the ``recall``.

    Fitted on at most ``sample`` vectors, chosen by hash, in one task; what
    comes back has a fixed size.
    """
    chosen = vectors.orderBy(F.xxhash64("vector", "id"), "id").limit(sample).coalesce(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [b for b in batches if b.num_rows]
        for size, _, values in v.matrices(pa.Table.from_batches(given)["vector"]) if given else []:
            kept_back, values = np.split(values, [min(KEPT_BACK, len(values) // 6)])
            count = max(1, min(parts, len(values) // (2 * NEIGHBOURS)))
            router, probes = Router(np.zeros((size + 1, 1)), np.zeros((2, 1))), 1
            if count > 1:
                graph = neighbour_graph(values, NEIGHBOURS)
                shares = neighbour_shares(graph, balanced_parts(graph, values, count), count)
                router = fit_router(values, shares)
                probes = probes_for(router, kept_back, values, recall)
            yield pa.RecordBatch.from_pylist([{
                "size": size, "parts": count, "probes": probes, "hidden": router.hidden.tobytes(),
                "output": router.output.tobytes()}])

    found = chosen.mapInArrow(
        learn, "size bigint, parts bigint, probes bigint, hidden binary, output binary").collect()
    routers = {r["size"]: Router(np.frombuffer(bytes(r["hidden"])).reshape(r["size"] + 1, -1),
                                 np.frombuffer(bytes(r["output"])).reshape(-1, r["parts"])) for r in found}
    return routers, max([r["probes"] for r in found], default=1)


def route(vectors: DataFrame, routers: dict[int, Router], count: int) -> DataFrame:
    """One row per vector and part, for its ``count`` most probable parts."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, values in v.matrices(pa.chunked_array([batch.column("vector")])):
                # Lengths that the sample lacks are rare; they share part 0.
                best = routers[size].best(values, count) if size in routers else np.zeros((len(rows), 1), int)
                taken = batch.take(pa.array(np.repeat(rows, best.shape[1])))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(best.ravel().astype(np.int64))],
                                                 ["id", "vector", "part"])

    return vectors.select("id", "vector").mapInArrow(assign, "id bigint, vector array<double>, part bigint")


def nearest_by_parts(rows: DataFrame, is_query: Column, count: int, key: str = "vec_id",
                     vector: str = "embedding", parts: int = 32, recall: float = 0.95) -> DataFrame:
    """Each query's ``count`` nearest found by inner product: query_id, rank, vec_id, score.

    Every vector is filed under its most probable part; a query looks through
    most probable ones, as many as the ``recall`` takes, however many vectors
    they hold.
    ``is_query`` is a condition on column ``id``, the row's key.  A query is
    not its own candidate; ties go to the smaller id.  Rows with a null key
    take no part, nor do vectors that are null, empty, all zero or hold null or
    non-finite components.  Repeated rows count once; a key with several
    vectors takes part with each.  An empty table gives no rows.
    """
    usable = v.usable_vectors(rows, key, vector).where(F.exists("vector", lambda x: x != 0))
    queries = usable.where(is_query).distinct()
    candidates = stage(v.limit_copies(usable, count + 1), "ann_vectors")
    routers, probes = learn_router(candidates, parts, recall)
    filed = stage(route(candidates, routers, 1), "ann_parts")
    sent = stage(route(queries, routers, probes), "ann_queries")
    largest = filed.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    asked = sent.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    shards, blocks = -(-largest // v.TILE_VECTORS), -(-asked // v.TILE_QUERIES)
    tiled_queries = sent.withColumn("block", v.spread_over(blocks, "id", "vector")) \
        .withColumn("shard", v.numbers_to(shards))
    tiled_vectors = filed.withColumn("shard", v.spread_over(shards, "id", "vector")) \
        .withColumn("block", v.numbers_to(blocks))
    matches = v.score_tiles(tiled_queries, tiled_vectors, ["part", "shard", "block"], count, "double",
                            F.col("part") * shards + F.col("shard"))
    return v.merge_lists(matches, parts * shards, count)

"""Exact top-k search by tiled matrix products.

Queries and vectors are cut into tiles of bounded size.  Each tile takes one
matrix product and keeps a short list per query; the lists are merged in a
tree.  Every query meets every vector exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import vectors as v
from hirelens.session import stage


def whole_numbers(scale: float) -> "callable":
    """Turns a vector into integers: floor(scale * x) of each component."""
    return lambda vector: F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x).cast("bigint"))


def exact_top_k(rows: DataFrame, is_query: Column, count: int, key: str = "vec_id",
                vector: str = "embedding", scale: float | None = None) -> DataFrame:
    """Each query's ``count`` vectors with the largest inner product: query_id, rank, vec_id, score.

    ``is_query`` is a condition on column ``id``, the row's key.  A query is
    not its own candidate; ties go to the smaller id.  With ``scale``, vectors
    are first turned into integers and scores are exact integers (held within
    64 bits).  Rows with a null key take no part, nor do vectors that are null,
    empty or hold null or non-finite components.  Repeated rows count once; a
    key with several vectors takes part with each; vectors of different lengths
    do not meet.  An empty table gives no rows.
    """
    usable = v.usable_vectors(rows, key, vector)
    if scale is not None:
        usable = usable.withColumn("vector", whole_numbers(scale)(F.col("vector")))
    queries = stage(usable.where(is_query).distinct(), "topk_queries")
    candidates = stage(v.limit_copies(usable, count + 1), "topk_vectors")
    blocks = max(1, -(-queries.count() // v.TILE_QUERIES))
    shards = max(1, -(-candidates.count() // v.TILE_VECTORS))
    tiled_queries = queries.withColumn("block", v.spread_over(blocks, "id", "vector")) \
        .withColumn("shard", v.numbers_to(shards))
    tiled_vectors = candidates.withColumn("shard", v.spread_over(shards, "id", "vector")) \
        .withColumn("block", v.numbers_to(blocks))
    matches = v.score_tiles(tiled_queries, tiled_vectors, ["block", "shard"], count,
                            "double" if scale is None else "bigint", F.col("shard"))
    return v.merge_lists(matches, shards, count)

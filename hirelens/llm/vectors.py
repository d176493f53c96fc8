"""Steps that the vector searches share: usable rows, tiles, partial selection and merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_VECTORS, TILE_QUERIES = 1 << 15, 1 << 12
MULTIPLIED_QUERIES = 256  # a matrix of their scores for a full tile takes 64 MB
MERGED_LISTS = 32
_EXACT = 2.0 ** 53
MATCH_DDL = "query_id bigint, vec_id bigint, score {}, list bigint"


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector of doubles) of rows whose id, vector and components are all there and finite."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("bigint").alias("id"),
                       F.col(vector).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite)


def limit_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` rows with the smallest ids of each distinct vector; repeated rows count once.

    Equal vectors score alike and ties go to smaller ids, so no other copy can
    be among the best ``keep`` - 1 of any query.  The limit also applies before
    the shuffle, so a vector that fills a third of the table moves as a few
    rows per task.
    """
    order = Window.partitionBy("vector").orderBy("id")
    return vectors.distinct().withColumn("copy", F.row_number().over(order)) \
        .where(F.col("copy") <= keep).drop("copy")


def spread_over(count: int, *columns: str) -> Column:
    """A number from 0 to ``count`` - 1 by the columns' hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def numbers_to(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def matrices(column: pa.ChunkedArray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(dimension, rows, values) for each vector length among the rows."""
    lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    return [(int(n), rows := np.flatnonzero(sizes == n), values[starts[rows][:, None] + np.arange(n)])
            for n in np.unique(sizes)]


def best_of_tile(query_ids, queries, ids, vectors, count: int):
    """Per query the ``count`` best of the vectors by inner product, ties to smaller ids, not itself.

    Returns (query row, id, score) arrays.  Matrix products rank the tile;
    scores near the last place are then taken again pair by pair, so that
    equal vectors have equal scores wherever they stand.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    whole = vectors.dtype.kind == "i"
    high = np.abs(queries.astype(float)).max(initial=0) * np.abs(vectors.astype(float)).max(initial=0)
    beyond = whole and high * queries.shape[1] >= _EXACT  # exact doubles don't reach: Python integers
    slack = 0 if whole else high * queries.shape[1] * 1e-14
    columns = vectors.T.astype(object if beyond else float)
    own = np.searchsorted(ids, query_ids, "right") - np.searchsorted(ids, query_ids, "left")
    found = []
    for begin in range(0, len(queries), MULTIPLIED_QUERIES):
        products = queries[begin:begin + MULTIPLIED_QUERIES].astype(columns.dtype) @ columns
        if beyond:
            least = np.iinfo(np.int64)
            products = np.clip(products, least.min, least.max).astype(np.int64)
        for row, scores in enumerate(products, begin):
            wanted = min(count + int(own[row]), len(ids))
            last = np.partition(scores, len(ids) - wanted)[len(ids) - wanted]
            near = np.flatnonzero(scores >= last - slack)
            near = near[ids[near] != query_ids[row]]
            exact = scores[near] if whole else (vectors[near] * queries[row]).sum(axis=1)
            top = near[best := np.argsort(-exact, kind="stable")[:count]]
            found.append((np.full(len(top), row), ids[top], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def score_tiles(queries: DataFrame, vectors: DataFrame, tile: list[str], count: int, score_type: str,
                lists: Column) -> DataFrame:
    """Score each tile's queries against its vectors; one short list per query and tile.

    Both sides have ``id``, ``vector`` and the ``tile`` columns; ``lists`` is a
    number of the tile, made of those columns, by which lists are merged.
    """
    number = "list"
    kind = pa.int64() if score_type == "bigint" else pa.float64()
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind), (number, pa.int64())])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        made = []
        if len(left) and len(right):
            at, candidates = left[number][0].as_py(), {n: (r, v) for n, r, v in matrices(right["vector"])}
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            for size, rows, values in matrices(left["vector"]):
                if size in candidates:
                    among, other = candidates[size]
                    row, vec, scores = best_of_tile(query_ids[rows], values, ids[among], other, count)
                    made.append(pa.table([query_ids[rows][row], vec, scores.astype(kind.to_pandas_dtype()),
                                          np.full(len(row), at)], schema=schema))
        return pa.concat_tables(made) if made else schema.empty_table()

    return queries.withColumn(number, lists.cast("bigint")).groupBy(*tile) \
        .cogroup(vectors.groupBy(*tile)).applyInArrow(score, MATCH_DDL.format(score_type))


def merge_lists(matches: DataFrame, lists: int, count: int) -> DataFrame:
    """Merge each query's short lists, MERGED_LISTS at a time, into its best ``count`` with ranks."""
    best = (F.col("score").desc(), F.col("vec_id"))
    while lists > MERGED_LISTS:
        matches = matches.withColumn("list", F.floor(F.col("list") / MERGED_LISTS))
        merged = Window.partitionBy("query_id", "list").orderBy(*best)
        matches = matches.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= count).drop("rank")
        lists = -(-lists // MERGED_LISTS)
    final = Window.partitionBy("query_id").orderBy(*best)
    return matches.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")

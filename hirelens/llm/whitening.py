"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are only ever multiplied: each step takes Xp and Xᵀ(Xp) in
one pass over the stored rows, where a task adds up its own rows.  The steps
build orthonormal vectors v and u with XV = UB and B bidiagonal; the singular
vectors of the small B give the components.

The u are as long as the table, so they are not stored.  Each is Xw for a short
w, and its product with another Xp is (Xᵀu)·p, which earlier passes gave.  So
full reorthogonalisation of both sides needs short vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import stage
from hirelens.llm.vectors import matrices, usable_vectors

CONVERGED = 1e-15  # residual of a singular vector, as a share of the largest singular value
NO_VARIANCE = 1e-12  # singular values below this share count as zero
LARGEST = 2.0 ** 31  # fixed-point entries are clipped here
OUTPUT_DDL = "{} bigint, component int, n bigint, deviation bigint, whitened double, explained double"


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024, shift: int = 0, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Each usable vector's coordinates on the strongest components, with unit variance and no correlation.

    Entries c become whole numbers floor(scale * c) + shift.  Returns per row
    and component: ``key``, component (from 1), n (rows), deviation (n² times the
    squared distance from the mean, exact; null beyond 64 bits), whitened,
    explained (share of the variance) and identity_error (largest difference
    between the result's covariance and the identity).

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out; repeated rows all count.  Shorter vectors are filled up with
    entries of 0.  Directions without variance are no components, so equal rows
    or an empty table give no result rows.
    """
    limit = F.lit(LARGEST)
    fixed = stage(usable_vectors(rows, key, vector).select("id", F.transform(
        "vector", lambda c: F.floor(F.greatest(-limit, F.least(limit, c * scale))) + shift).alias("vector")),
        "whitening_vectors")
    n, dims = fixed.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    def values(batch: pa.RecordBatch) -> np.ndarray:
        filled = np.full((batch.num_rows, dims), shift, np.int64)
        for size, at, some in matrices(pa.chunked_array([batch.column("vector")])):
            filled[at, :size] = some
        return filled

    sums = _summed(fixed, lambda batch: values(batch).sum(axis=0), dims, "bigint")

    def from_mean(batch: pa.RecordBatch) -> np.ndarray:
        """n times each row's exact difference from the mean."""
        x = values(batch)
        return (x if n * LARGEST < 2 ** 62 else x.astype(object)) * n - sums

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return from_mean(batch).astype(float) / n

    def product(p: np.ndarray) -> tuple[float, np.ndarray]:
        def both(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch)
            u = x @ p
            return np.append(u @ x, u @ u)
        result = _summed(fixed, both, dims + 1, "double")
        return np.sqrt(result[-1]), result[:-1]

    strengths, axes = singular_vectors(product, dims, components)
    spread = _summed(fixed, lambda batch: np.square(centred(batch)).sum(axis=0), dims, "double").sum()
    onto = axes * np.sqrt(n) / strengths  # e is the squared singular value over n
    explained = strengths ** 2 / spread if len(strengths) else strengths
    count = len(strengths)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = from_mean(batch)
            small = np.square(whole.astype(float)).sum(axis=1) < 2.0 ** 62
            exact = np.where(small[:, None], whole, 0)
            deviation = np.square(exact).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("id").to_numpy(), count)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(batch.num_rows * count, n)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(~small, count)),
                pa.array((whole.astype(float) / n @ onto).ravel()),
                pa.array(np.tile(explained, batch.num_rows))],
                [key, "component", "n", "deviation", "whitened", "explained"])

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        y = centred(batch) @ onto
        return (y.T @ y).ravel() / n

    error = np.abs(_summed(fixed, covariance, count * count, "double") - np.eye(count).ravel()).max(initial=0.0)
    return fixed.mapInArrow(coordinates, OUTPUT_DDL.format(key)).withColumn("identity_error", F.lit(float(error)))


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], length: int, kind: str) -> np.ndarray:
    """The sum over all batches of an array of ``length`` numbers; every task adds up its own batches first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["place", "value"])

    summed = np.zeros(length, np.int64 if kind == "bigint" else float)
    if length:
        for place, value in rows.mapInArrow(add_up, f"place bigint, value {kind}") \
                .groupBy("place").agg(F.sum("value")).collect():
            summed[place] = value
    return summed


def _without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` made orthogonal to an orthonormal basis; twice, for full precision."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def singular_vectors(product: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int,
                     wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors, as columns.

    ``product(p)`` gives the length of Xp, and Xᵀ(Xp).  Steps go on until the
    wanted vectors have converged, at most once per dimension.  When the vectors
    found so far span all that X does to them, a new direction starts.
    """
    random = np.random.default_rng(0)
    v, shorts, images = [], [], []  # v_j, the w_j with u_j = X w_j, and Xᵀu_j
    bidiagonal = np.zeros((dims, dims + 1))
    strengths, axes, largest = np.zeros(0), np.zeros((dims, 0)), 0.0
    following = random.normal(size=dims)
    for step in range(dims):
        v.append(following / np.linalg.norm(following))
        p = v[step]
        for _ in range(2 if shorts else 0):  # Xp without its parts along earlier u
            p = p - np.array(shorts).T @ (np.array(images) @ p)
        alpha, image = product(p)
        largest = max(largest, alpha)
        if alpha > NO_VARIANCE * largest:
            shorts.append(p / alpha)
            images.append(image / alpha)
            bidiagonal[step, step] = alpha
            following = _without(images[-1] - alpha * v[step], v)
        else:
            following = np.zeros(dims)
        beta = np.linalg.norm(following)
        if beta > NO_VARIANCE * largest:
            bidiagonal[step, step + 1] = beta
        elif step + 1 < dims:
            beta = 0.0
            following = _without(random.normal(size=dims), v)
        left, strengths, right = np.linalg.svd(bidiagonal[:step + 1, :step + 1])
        axes = np.array(v).T @ right.T
        if beta and step + 1 >= wanted and (beta * np.abs(left[-1, :wanted]) <= CONVERGED * strengths[0]).all():
            break
    kept = int((strengths[:wanted] > NO_VARIANCE * largest).sum()) if largest else 0
    return strengths[:kept], axes[:, :kept]

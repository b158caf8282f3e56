"""Whitening of embeddings by a triangular factor of their scatter.

Spark finds the distinct vectors, their sums and their centred scatter; only these
sums, whose size depends on the vectors' length and not on their number, reach the
driver.  There a Cholesky factorisation with pivoting gives a triangular factor, and
Jacobi rotations make its columns orthogonal.  The length of a rotated column is then
the root of an eigenvalue, and its direction the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved
from ordertide.llm.vectors import common_length, matrix, usable

# Scaled entries are kept as 32-bit numbers.
LARGEST = 2.0**30


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """Columns ``g`` with ``g @ g.T == scatter``, largest pivot first, as many as the scatter's rank."""
    rest, columns, used = scatter.copy(), [], []
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    while len(used) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        column[used] = 0
        rest -= np.outer(column, column)
        used.append(pivot)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(rest)).T


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated pair by pair until all are orthogonal.

    Each step of a sweep rotates disjoint pairs at once; after a sweep every column
    has met every other.
    """
    g, count = factor.copy(), factor.shape[1]
    seats = np.arange(count + count % 2)
    for _ in range(most_sweeps if count > 1 else 0):
        worst = 0.0
        for _ in range(len(seats) - 1):
            pairs = np.stack([seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]])
            i, j = pairs[:, pairs.max(axis=0) < count]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            worst = max(worst, (np.abs(ab) / np.sqrt(aa * bb)).max())
            half = (bb - aa) / 2
            tangent = np.where(half < 0, -1.0, 1.0) * ab / np.maximum(np.abs(half) + np.hypot(half, ab), np.finfo(float).tiny)
            cosine = 1 / np.hypot(1, tangent)
            g[:, i], g[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 8 * np.finfo(float).eps:
            break
    return g


@dataclass
class Whitening:
    """What whitening learned: ``count`` distinct vectors, their sums, and the components by falling variance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(count * x - sums) ** 2`` per row, exactly; null where it doesn't fit 64 bits."""
        apart = self.count * x.astype(np.int64) - self.sums
        size = (self.centred(x) ** 2).sum(axis=1) * float(self.count) ** 2
        return pa.array((apart * apart).sum(axis=1), mask=size >= 2.0**63 * (1 - 1e-9))


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum, place by place, of ``of(matrix)`` over all blocks of the only column of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(matrix(batch.column(0), np.int64)).ravel() for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], names=["place", "value"])

    found = vectors.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for row in found:
        out[row["place"]] = row["value"]
    return out


def learned_whitening(vectors: DataFrame, length: int, most: int) -> Whitening:
    """Whitening to at most ``most`` components, learned from all rows of ``vectors``, a single column of whole numbers."""
    total = summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), length + 1, "long")
    count, sums = int(total[-1]), total[:-1]
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((length, 0)), np.zeros(0))
    mean = sums / count

    def scatter(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = summed(vectors, scatter, length**2).reshape(length, length) / count
    rotated = orthogonal_columns(triangular_factor(covariance))
    variances = (rotated**2).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:most]
    learned = Whitening(count, sums, variances[first], rotated[:, first] / np.sqrt(variances[first]), variances[first] / covariance.trace())
    if found := len(first):
        middle = summed(vectors, lambda x: learned.apply(x).sum(axis=0), found) / count

        def spread(x: np.ndarray) -> np.ndarray:
            return (learned.apply(x) - middle).T @ (learned.apply(x) - middle)

        learned.identity_error = float(np.abs(summed(vectors, spread, found**2).reshape(found, found) / count - np.eye(found)).max())
    return learned


def whiten(df: DataFrame, vector: str = "embedding", most: int = 4, scale: int = 256) -> tuple[DataFrame, Whitening]:
    """Add ``whitened``, the vector's first ``most`` whitened components, and ``deviation``; also return what was learned.

    Entries count as ``floor(scale * entry)``, and each distinct vector of these counts
    once, so groups of copies don't draw the components to themselves.  ``deviation``
    is the squared distance from the mean, times the squared number of distinct vectors.

    Rows without a vector, with an entry that is null, not finite or beyond 32 bits when
    scaled, or with another length than most vectors have, are left out.  Repeated rows
    stay.  Where the vectors vary in fewer directions than asked for, ``whitened`` is that
    much shorter; it is empty if all are equal.  An empty table gives no rows.  Columns
    of ``df`` named like the new ones are replaced.
    """
    others = [c for c in df.columns if c not in ("whitened", "deviation", "_scaled")]
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("int"))
    rows = df.where(usable(vector, LARGEST / scale))
    length = common_length(rows, vector)
    rows = rows.where(F.size(vector) == length).select(*others, whole.alias("_scaled"))
    learned = learned_whitening(saved(rows.select("_scaled").distinct(), "distinct-vectors"), length, most)
    value = df.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("_scaled"), np.int64)
                y = value.value.apply(x)
                ends = pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32())
                found = [pa.ListArray.from_arrays(ends, pa.array(y.ravel())), value.value.deviation(x)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *found], names=[*others, "whitened", "deviation"])

    schema = rows.select(*others, F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema
    return rows.mapInArrow(run, schema), learned


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, one per row, with how much of the variance each explains."""
    rows, learned = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(float(e)) for e in learned.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(learned.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_place")).alias("explained"),
        F.lit(learned.identity_error).alias("identity_error"),
    )

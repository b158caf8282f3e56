"""Nearest neighbours by binary codes whose substrings are indexed.

Learned rotations turn each vector into a string of sign bits; near vectors differ in
few of them.  The string is cut into substrings of 16 bits, each with an index of its
own.  If two strings differ in at most r bits, then some substring differs in no more
than its share of r, so looking up all keys within that share finds every code within
r bits.  Their vectors are then compared exactly.

The radius r fits each query: a bounded sample of the table gives an upper bound for
the distance of its neighbours, and how many bits pairs at such a distance differ in.
The table is searched in blocks, each by groups of queries, so no task holds more than
one block and one group, and only a query's best rows leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table
from ordertide.llm.vectors import common_length, matrix, usable

PART = 16
LARGEST = 1e150  # squares of larger entries aren't finite
BLOCK_ROWS = 1 << 16
LEAST_BLOCK_ROWS = 1 << 13
GROUP_QUERIES = 1 << 12

# All changes to a substring, those of the fewest bits first, and how many change at most k bits.
_CHANGES = np.arange(1 << PART, dtype=np.uint16)
_CHANGES = _CHANGES[np.argsort(np.bitwise_count(_CHANGES), kind="stable")]
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(_CHANGES), minlength=PART + 1))


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - query) ** 2).sum(axis=1))


def nearest(ids: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest different ids, ties to the smaller id."""
    order = np.lexsort([ids, found])
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


class Coder:
    """Binary codes learned from a sample of vectors, and the radius that a distance calls for."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, bits: int = 256, share: float = 0.98, steps: int = 30, seed: int = 7) -> None:
        self.ids, self.sample, self.bits = ids, sample, bits
        self.mean = sample.mean(axis=0)
        x = sample - self.mean
        main = np.linalg.svd(x, full_matrices=False)[2][:bits].T
        y, random, turns = x @ main, np.random.default_rng(seed), []
        for _ in range(-(-bits // main.shape[1])):
            turn = np.linalg.qr(random.normal(size=(main.shape[1],) * 2))[0]
            for _ in range(steps):  # bring the vectors as near to their own signs as a rotation can
                u, _, v = np.linalg.svd(y.T @ np.where(y @ turn > 0, 1.0, -1.0))
                turn = u @ v
            turns.append(main @ turn)
        self.turns = np.concatenate(turns, axis=1)[:, :bits]
        self.reach, self.radii = self.measured(share)

    def codes(self, x: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        return np.packbits((x - self.mean) @ self.turns > 0, axis=1).view(np.uint16)

    def measured(self, share: float, bins: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Distances, and the bits within which ``share`` of the pairs at each distance differ.

        The pairs join each vector of the sample with points on the way to another one,
        so near pairs are measured too, however thin the sample.
        """
        a, b = self.sample, np.roll(self.sample, 1, axis=0)
        own, apart, bits = self.codes(a), [], []
        for part in np.linspace(0, 1, 17)[1:]:
            way = a + part * (b - a)
            size = np.linalg.norm(a, axis=1) * (1 - part) + np.linalg.norm(b, axis=1) * part
            way *= (size / np.maximum(np.linalg.norm(way, axis=1), 1e-300))[:, None]
            apart.append(np.linalg.norm(way - a, axis=1))
            bits.append(np.bitwise_count(self.codes(way) ^ own).sum(axis=1))
        apart, bits = np.concatenate(apart), np.concatenate(bits)
        groups = np.array_split(np.argsort(apart, kind="stable"), min(bins, len(apart)))
        return np.array([apart[g].max() for g in groups]), np.maximum.accumulate([np.quantile(bits[g], share) for g in groups])

    def radius(self, distance: float) -> int:
        return int(np.ceil(np.interp(distance, [0, *self.reach], [0, *self.radii])))


class Block:
    """Codes of one block of rows, with an index of each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(part, kind="stable") for part in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << PART))]) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits: all of them, and no others."""
        parts = len(code)
        if radius >= parts * PART:
            return np.arange(len(self.codes))
        share, more = divmod(radius + 1, parts)
        hit = np.zeros(len(self.codes), bool)
        for i in range(parts):
            most = share - (i >= more)
            if most < 0:
                break
            keys = (_CHANGES[: _WITHIN[min(most, PART)]] ^ code[i]).astype(np.int64)
            start, end = self.starts[i][keys], self.starts[i][keys + 1]
            start, size = start[end > start], (end - start)[end > start]
            places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            hit[self.order[i][places]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


_PAIRS = "query_id long, vec_id long, score double"


def _pairs(query: int, ids: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, np.int64)), pa.array(ids), pa.array(found)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(df: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, sample_rows: int = 4096) -> DataFrame:
    """For each query row its ``k`` nearest other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    The codes are learned from ``sample_rows`` rows, chosen by a hash of their id; every
    row is indexed.  The search is approximate: a neighbour whose code differs in unusually
    many bits can be missed.  Ties go to the smaller id.  A query with fewer than ``k`` other
    ids gets all of them.

    Vectors that are null, all zero, of another length than most, or hold null or
    non-finite entries take no part, nor do rows without an id.  An id of several rows
    counts once: as a query by its smallest vector, as a neighbour at its nearest, and never
    as its own neighbour.  An empty table gives no rows; other columns are ignored.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable("vector", LARGEST) & F.exists("vector", lambda c: c != 0))
    length = common_length(rows, "vector")
    rows = rows.where(F.size("vector") == length)
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id", "vector").limit(sample_rows).toArrow()
    coder = spark.sparkContext.broadcast(Coder(sample["id"].to_numpy(), matrix(sample["vector"])))

    # Neighbours within the sample bound the distance of those in the table.
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder.value
        for batch in batches:
            ids, radii, near, scores = batch.column("id").to_numpy(), [], [], []
            for own, query in zip(ids, matrix(batch.column("vector")) if len(ids) else ()):
                found = distances(known.sample, query)
                found[known.ids == own] = np.inf
                best = nearest(known.ids, found, k)
                best = best[np.isfinite(found[best])]
                radii.append(known.radius(found[best[-1]]) if len(best) == k else known.bits)
                near.append(known.ids[best])
                scores.append(found[best])
            columns = [batch.column("id"), batch.column("vector"), pa.array(radii, pa.int32()), pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "radius", "near", "scores"])

    added = {"radius": "int", "near": "array<long>", "scores": "array<double>"}
    bounded = queries.mapInArrow(from_sample, queries.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema)

    blocks = max(-(-total // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // LEAST_BLOCK_ROWS)))
    groups = -(-asking // GROUP_QUERIES)

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Deal rows evenly over ``count`` parts, one copy for each part of the other side."""
        side = side.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(count)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and asked.num_rows:
            known, ids, x = coder.value, block["id"].to_numpy(), matrix(block["vector"])
            index, wanted = Block(known.codes(x)), matrix(asked["vector"])
            for own, query, code, radius in zip(asked["id"].to_pylist(), wanted, known.codes(wanted), asked["radius"].to_pylist()):
                near = index.within(code, radius)
                near = near[ids[near] != own]
                found = distances(x[near], query)
                best = nearest(ids[near], found, k)
                out.append(_pairs(own, ids[near][best], found[best]))
        return pa.Table.from_batches(out, _pairs(0, np.zeros(0, np.int64), np.zeros(0)).schema)

    left = dealt(rows.select("id", "vector"), "block", blocks, "group", groups).groupBy("block", "group")
    right = dealt(bounded.select("id", "vector", "radius"), "group", groups, "block", blocks).groupBy("block", "group")
    found = left.cogroup(right).applyInArrow(search, _PAIRS)
    first = bounded.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("near", "scores")).alias("_n")).select("query_id", "_n.near", "_n.scores")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    merged = found.unionByName(first.toDF("query_id", "vec_id", "score")).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

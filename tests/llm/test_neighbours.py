"""Nearest neighbours against all distances."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm.neighbours import Block, embedding_neighbours, nearest_neighbours


def nearest(rows, query, k=10):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    apart = np.sqrt(((x - x[ids == query][0]) ** 2).sum(axis=1))
    apart[ids == query] = np.inf
    best = np.lexsort([ids, apart])[:k]
    return [(int(ids[i]), float(apart[i])) for i in best if np.isfinite(apart[i])]


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_substring_index_finds_every_code_within_the_radius():
    random = np.random.default_rng(5)
    centre = random.integers(0, 1 << 16, (1, 4))
    flips = random.random((3000, 4, 16)) < random.random((3000, 1, 1)) * 0.5
    codes = (centre ^ (flips << np.arange(16)).sum(axis=2)).astype(np.uint16)
    index, apart = Block(codes), np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in (0, 2, 3, 4, 11, 30, 64):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_matches_all_distances_with_odd_rows(spark):
    random = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(random.normal(size=(300, 6)).round(2).tolist())]
    rows += [(300 + i, rows[7][1]) for i in range(200)]  # a large group of copies
    odd = [(1000, None), (1010, [0.0] * 6), (1020, [None] * 6), (1030, [float("nan")] * 6), (1040, [float("-inf")] * 6), (1050, [1.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd + rows[:20]], "vec_id long, embedding array<float>, score int")
    got = found(nearest_neighbours(df, F.col("vec_id") % 10 == 0, sample_rows=64))
    assert sorted(got) == list(range(0, 500, 10))
    want = {q: nearest(rows, q) for q in got}
    assert np.mean([len(set(got[q]) & set(want[q])) for q in got]) >= 9.5
    assert got[310] == want[310] and all(len(v) == 10 for v in got.values())


def test_small_tables_return_all_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert found(nearest_neighbours(df, F.col("vec_id") == 0)) == {0: [(2, 0.0), (1, 2**0.5)]}
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("vec_id = 0"), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = found(embedding_neighbours(spark, folder))
    assert sorted(got) == sorted(i for i, _ in rows if i % 100 == 0)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in nearest(rows, q)}) for q in got]) >= 9

"""Vector search against brute force; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import vector_search


def brute_force(points, q, k):
    scores = (points * points[q]).sum(1)
    return [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:k]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "LEAST_SHARDS", 2)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 6)).round(2)
    points[100:400] = points[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    odd = [(1000, None, 1), (1010, [0.0] * 6, 1), (1020, [float("nan")] * 6, 1), (None, [1.0] * 6, 1), (1030, [None] * 6, 1),
           (1040, [9.0, 9.0], 1), (1041, [1.0, 2.0], 1)]  # the last two have a dimension of their own
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in vector_search.nearest_by_inner_product(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.pop(1040) == [(1041, 27.0)]
    assert set(got) == set(range(0, 900, 10))
    for q, found in got.items():
        assert [i for i, _ in found] == brute_force(points, q, 7)
    assert vector_search.nearest_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def made_up(kind):
    rng = np.random.default_rng(4)
    if kind == "signs":
        return rng.choice([-1.0, 1.0], (2_000, 12))
    if kind == "grid":
        return rng.integers(-2, 3, (2_000, 5)) + 0.5
    points = rng.normal(size=(2_000, 8))
    if kind == "one very long":
        points[7] *= 1e8
    if kind == "all lengths":
        points *= 10.0 ** rng.integers(-6, 7, (2_000, 1))
    return points


@pytest.mark.parametrize("kind", ["signs", "grid", "one very long", "all lengths"])
def test_ties_and_very_different_lengths_are_exact(kind):
    points, asked = made_up(kind), np.arange(0, 2_000, 20)
    queries, found, _ = vector_search.Shard(np.arange(2_000), points, leaf_rows=64).nearest(asked, points[asked], 20)
    for q in asked:
        assert found[queries == q].tolist() == brute_force(points, q, 20)


def test_tree_search_with_pruning_keeps_recall():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(30, 8)) * 5, 100, 0) + rng.normal(size=(3000, 8))
    points /= np.linalg.norm(points, axis=1)[:, None]  # equally long, so the nearest have the largest product
    shard = vector_search.Shard(np.arange(3000), points, leaf_rows=64)
    for factor, least in ((1.0, 1.0), (1.5, 0.9)):
        queries, found, _ = shard.nearest(np.arange(50), points[:50], 10, factor)
        recall = np.mean([len(set(found[queries == q]) & set(brute_force(points, q, 10))) / 10 for q in range(50)])
        assert recall >= least

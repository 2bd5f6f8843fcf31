"""Exact top-k search against brute force, with ties, copies and odd vectors."""

import math

import numpy as np
import pytest

from loomstat.llm import topk


def brute_force(vectors, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, vectors, queries, k):
    table = spark.createDataFrame([(int(i), [int(x) for x in v]) for i, v in vectors.items()],
                                  "id long, vector array<long>")
    found = topk.top_products(table.where(table.id.isin([int(q) for q in queries])), table, k)
    return {tuple(r) for r in found.collect()}


@pytest.mark.parametrize("case", ["spread lengths", "clusters", "one common vector"])
def test_matches_brute_force(spark, monkeypatch, case):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(900, 8)) * 60
    if case == "spread lengths":
        values *= rng.lognormal(sigma=1.5, size=(900, 1))
    elif case == "clusters":
        values = np.repeat(values[:30] * 4, 30, 0) + rng.normal(size=(900, 8)) * 3
    else:
        values[rng.permutation(900)[:400]] = values[0]
    vectors = dict(enumerate(np.floor(values).astype(int).tolist()))
    monkeypatch.setattr(topk, "QUERIES_PER_PASS", 20)
    monkeypatch.setattr(topk, "BUCKET_ROWS", 64)
    queries = range(0, 900, 20)
    assert search(spark, vectors, queries, 5) == brute_force(vectors, queries, 5)


def test_pruning_by_coordinate_loses_nothing(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, 6)) * 200
    vectors = np.floor(centres[rng.integers(0, 10, 3000)] + rng.normal(size=(3000, 6)) * 5).astype(np.int64)
    ids = np.arange(3000)
    monkeypatch.setattr(topk, "BUCKET_ROWS", 200)
    best = topk.BestScores(ids[:50], vectors[:50], 4)
    for start in range(0, 3000, 500):
        best.add(ids[start:start + 500], vectors[start:start + 500])
    query, candidate, score = best.found
    products = vectors[:50] @ vectors.T
    for q in range(50):
        want = sorted((-int(s), i) for i, s in enumerate(products[q]) if i != q)[:4]
        assert [(-int(s), int(c)) for c, s in zip(candidate[query == q], score[query == q])] == want


def test_clustered_vectors_need_few_products():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(50, 32)) * 100
    vectors = np.floor(centres[rng.integers(0, 50, 40000)] + rng.normal(size=(40000, 32)) * 10).astype(np.int64)
    best = topk.BestScores(np.arange(800), vectors[:800], 5)
    best.add(np.arange(40000), vectors)
    assert best.computed < 0.4 * 800 * 40000
    products = vectors[:800] @ vectors.T
    products[np.arange(800), np.arange(800)] = -2 ** 62
    assert (-np.sort(-products, axis=1)[:, :5] == best.found[2].reshape(800, 5)).all()


def test_scores_beyond_64_bits():
    huge = np.array([[2 ** 62, 2 ** 62], [-2 ** 62, -2 ** 62], [1, 0]])
    best = topk.BestScores(np.array([0]), huge[:1], 2)
    best.add(np.arange(3), huge)
    assert best.found[1].tolist() == [2, 1] and best.found[2].tolist() == [2 ** 62, -2 ** 63]


def test_odd_vectors(spark):
    vectors = {0: [0, 0], 1: [0, 0], 2: [-5, -1], 3: [2 ** 40, 3], 4: [2 ** 20, 2 ** 21], 5: [1, 2, 3], 6: [], 7: []}
    assert search(spark, vectors, vectors, 3) == brute_force(vectors, vectors, 3)
    rows = [(50, None), (100, [0.5, None]), (150, [0.5, math.nan]), (200, [math.inf, 0.0]), (250, [0.5, -0.001]),
            (251, [1.0, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", topk.scaled_components("v").alias("vector"))
    assert {r.id: r.vector for r in table.collect() if r.vector} == {250: [128, -1], 251: [256, 256], None: [256, 256]}
    assert [tuple(r) for r in topk.top_products(table.where("id % 50 = 0"), table).collect()] == [(250, 1, 251, 32512)]
    twice = table.where("id = 250").union(table.where("id = 250"))
    assert [tuple(r) for r in topk.top_products(twice, table).collect()] == [(250, 1, 251, 32512)]
    assert topk.top_products(table.limit(0), table).collect() == []
    assert topk.top_products(table, table.limit(0)).collect() == []

"""Top-k search against all inner products, on made-up vectors."""

import math
import random

import numpy as np

from plinth.llm import nearest


def brute(rows, k=20):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 9)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(i, rows[40][1]) for i in range(600, 660)]  # ties
    rows += [(700, None), (701, []), (720, [0.0] * 8), (740, [1.0, None] * 4), (760, [math.nan] * 8), (780, [math.inf] * 8), (None, [1.0] * 8), (800, [1.0, 2.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    assert sorted(map(tuple, nearest.top_k(frame).collect())) == brute(rows)


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest.top_k(frame).collect())) == [(0, 1, 1, 64 * 128)]
    assert nearest.top_k(frame.limit(0)).collect() == []


def test_bounds_eliminate_candidates():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16)) * 64
    matrix = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(4000, 16)) * 5)
    square = (matrix**2).sum(axis=1).max()
    longer = nearest.lengthened(matrix, square)
    pivots = nearest.choose_pivots(longer[::7])
    queries, ids, none = np.array([5, 900]), np.arange(4000), np.full(2, -np.inf)
    near = nearest.distances(np.c_[matrix[queries], [0, 0]], pivots)
    rows, found, scores, evaluated = nearest.search(matrix[queries], queries, near, none, ids, matrix, nearest.distances(longer, pivots), square, 10)
    for row, query in enumerate(queries):
        exact = np.delete(matrix @ matrix[query], query)
        assert scores[rows == row].tolist() == sorted(exact, reverse=True)[:10] and query not in found[rows == row]
    assert evaluated < 2 * 2000

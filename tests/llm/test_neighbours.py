"""Nearest neighbours against all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspill.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, score double"


def brute_force(rows, k):
    vectors = sorted({(i, tuple(v)) for i, v, *_ in rows
                      if i is not None and v and any(v) and all(x is not None and abs(x) < float("inf") for x in v)})
    found = []
    for q, a in vectors:
        if q % 5 == 0:
            near = []
            for c, b in vectors:
                if c != q and len(a) == len(b):
                    score = 0.0
                    for x, y in zip(a, b):
                        score += x * y
                    near.append((-score, c))
            found += [(q, rank, c, -score) for rank, (score, c) in enumerate(sorted(near)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("most_queries", "most_numbers"), [(2048, 1 << 21), (7, 150)])
def test_nearest_equal_all_pairs(spark, most_queries, most_numbers):
    draw = random.Random(9)

    def vector(n=6):
        return [draw.randint(-8, 8) / 4 + draw.choice([0, 2 ** -12]) for _ in range(n)]

    common, rows = vector(), []
    for i in range(120):
        rows.append((i, common if i % 3 == 0 else vector(), "x", 1.0))
    rows += [rows[4], rows[5], (200, None, None, None), (205, [], None, None), (210, [0.0] * 6, None, None),
             (215, [1.0, None] * 3, None, None), (220, [float("nan")] * 6, None, None),
             (225, [float("inf")] * 6, None, None), (230, vector(3), None, None), (231, vector(3), None, None),
             (235, [1e-44] * 6, None, None), (None, vector(), None, None)]
    vectors = neighbours.usable(spark.createDataFrame(rows, SCHEMA))
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 5 == 0), 7, most_queries, most_numbers)
    as_float = [(r.vec_id, r.vector) for r in vectors.collect()]
    assert len(as_float) == 125
    assert sorted(tuple(r) for r in found.collect()) == brute_force(as_float, 7)


def test_no_vectors_give_no_neighbours(spark):
    vectors = neighbours.usable(spark.createDataFrame([], SCHEMA))
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0


def test_rounding_hides_no_neighbour(monkeypatch):
    """Many vectors nearly alike, in strips, so that only exact scores can tell them apart."""
    monkeypatch.setattr(neighbours, "STRIP", 50)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=8) + draw.normal(size=(700, 8)) * np.where(np.arange(700) % 3 == 0, 1, 1e-5)[:, None]
    ids = np.arange(700)
    found = neighbours.search(ids[::20], vectors[::20], ids, vectors, 20)
    for q in ids[::20]:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert {v for query, v, _ in found if query == q} == set(np.argsort(-scores)[:20])

"""Exact vector search against plain Python, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from marketspark.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def search(spark, rows, k=20):
    vectors = vector_search.whole_components(spark.createDataFrame(rows, SCHEMA))
    found = vector_search.highest_products(vectors, vectors.where("vec_id % 5 = 0"), k)
    return sorted(tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect())


def plain(rows, k=20):
    whole = {}
    for vec_id, x, *_ in rows:
        if vec_id is not None and x and all(c is not None and math.isfinite(c) for c in x):
            v = [math.floor(64 * c) for c in x]
            whole[vec_id] = min(v, whole.get(vec_id, v))
    out = []
    for q, a in whole.items():
        if q % 5 == 0:
            scored = sorted((-sum(i * j for i, j in zip(a, b)), v) for v, b in whole.items() if v != q and len(b) == len(a))
            out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 16_384])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, -0.25, 0.0, 0.5, 2.75]) for _ in range(6)], 0, "x") for i in range(120)]
    rows += [(200 + i, [0.5] * 6, None, None) for i in range(60)]  # a third of all vectors are equal
    assert search(spark, rows) == plain(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], 1, ""), (0, [1.0, 2.0], 1, ""), (5, [-1.0, 0.5], 1, ""), (7, None, 1, ""), (10, [], 1, ""),
            (11, [float("nan"), 1.0], 1, ""), (12, [None, 1.0], 1, ""), (13, [float("inf"), 1.0], 1, ""),
            (None, [1.0, 1.0], 1, ""), (15, [1.0, 2.0, 3.0], 1, ""), (16, [0.0, 0.0], 1, ""), (17, [9e5, -9e5], 1, "")]
    assert search(spark, rows, 3) == plain(rows, 3)
    huge = search(spark, [(0, [3e38], 1, ""), (1, [3e38], 1, ""), (2, [-1.0], 1, "")])
    assert huge == [(0, 1, 1, vector_search.HIGHEST), (0, 2, 2, -vector_search.HIGHEST)]
    assert search(spark, []) == []
    assert search(spark, [(5, [1.0], 1, "")]) == []

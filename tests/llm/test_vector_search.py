"""Top-k search against scores worked out one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logstats.llm import vector_search


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_CANDIDATES_PER_BLOCK", 16)
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 8)
    draw = random.Random(3)
    vectors = {i: [draw.choice([0.0, 0.25, -0.5, draw.uniform(-1, 1)]) for _ in range(6)] for i in range(120)}
    vectors |= {i: [0.5, 0.0, 0.0, 0.0, 0.0, 0.0] for i in range(120, 180)}  # a large group of equal vectors
    odd = {200: None, 201: [1.0, None], 202: [float("nan")] * 6, 203: [float("inf")] * 6, 204: [], 205: [0.5]}
    table = spark.createDataFrame([*(vectors | odd).items()], "vec_id long, embedding array<float>")
    rows = table.select(F.col("vec_id").alias("id"), vector_search.integer_weights(F.col("embedding")).alias("weights"))
    got = sorted(tuple(r) for r in vector_search.top_k(rows.where("id % 5 = 0"), rows, 4).collect())
    single = dict(table.select("vec_id", F.col("embedding").cast("array<double>")).collect())
    whole = {i: [math.floor(256 * x) for x in single[i]] for i in [*vectors, 204, 205]}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)]
    assert got == sorted(want)


def test_fewer_rows_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(1, [2]), (2, [3])], "id long, weights array<long>")
    assert sorted(tuple(r) for r in vector_search.top_k(rows, rows, 5).collect()) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert vector_search.top_k(rows.where("id > 5"), rows, 5).count() == 0
    assert vector_search.top_k(rows, rows.where("id > 5"), 5).count() == 0


def _table(weights: np.ndarray) -> pa.Table:
    return pa.table({"id": np.arange(len(weights)), "weights": pa.array(list(weights))})


def test_scores_of_common_and_rare_terms():
    draw = np.random.default_rng(5)
    held = draw.random((300, 40)) < np.linspace(0, 1, 40)  # from a term that no row holds to one that nearly all do
    weights = np.where(held, draw.integers(-300, 300, held.shape), 0)
    assert (vector_search._scores(_table(weights[:130]), _table(weights[130:])) == weights[:130] @ weights[130:].T).all()


def test_common_terms_are_added_to_whole_rows(monkeypatch):
    weights = np.random.default_rng(6).integers(1, 300, (200, 8))
    weights[np.arange(0, 200, 25), np.arange(8)] = 0  # every term is missing in one row
    want = weights[:100] @ weights[100:].T
    monkeypatch.setattr(vector_search.np, "ix_", None)  # picks single scores
    assert (vector_search._scores(_table(weights[:100]), _table(weights[100:])) == want).all()


def test_scores_are_as_wide_as_their_largest_sum():
    for largest, kind in ((2**14, np.int32), (2**15, np.int64), (2**30, np.int64)):
        weights = np.array([[largest, -largest, 0], [largest, 0, 1], [-largest, largest, 1]])
        scores = vector_search._scores(_table(weights), _table(weights))
        assert scores.dtype == kind and (scores == weights @ weights.T).all()


def test_repeated_ids(spark):
    rows = [(1, [3, 0]), (1, [2, 1]), (2, [1, 1]), (2, [1, 1]), (3, None), (3, [0, 5])]
    table = spark.createDataFrame(rows, "id long, weights array<long>")
    got = sorted(tuple(r) for r in vector_search.top_k(table, table, 3).collect())
    assert got == [  # the smallest vector of an id asks, and every row of another id can be found
        (1, 1, 3, 5), (1, 2, 2, 3), (1, 3, 2, 3),
        (2, 1, 3, 5), (2, 2, 1, 3), (2, 3, 1, 3),
        (3, 1, 1, 5), (3, 2, 2, 5), (3, 3, 2, 5),
    ]

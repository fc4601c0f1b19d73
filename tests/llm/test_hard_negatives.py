"""Hard negatives against scores worked out one by one, and the curve against its defining property."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from logstats.llm import hard_negatives


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    draw = np.random.default_rng(2)
    rows, asking = draw.integers(-50, 50, (40, 6)), draw.integers(-50, 50, (9, 6))
    low, high = hard_negatives.score_bounds(asking, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = asking @ rows.T
    assert (low <= scores).all() and (scores <= high).all()


def brute_force(rows, anchors, positives, negatives):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    out = []
    for anchor, label, weights in anchors:
        ranked = sorted((-score(weights, w), i, lab) for i, lab, w in rows if i != anchor)
        for worst, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(i, -s) for s, i, lab in ranked if lab != label and 30 * -worst <= 100 * -s <= 90 * -worst]
            out += [(anchor, positive, rank, i, -worst, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "_ZONES_AT_ONCE", 8)
    monkeypatch.setattr(hard_negatives, "_BLOCKS_PER_SLICE", 4)
    draw = random.Random(4)
    # Clusters that the zone maps can tell apart, a large group of equal vectors, and short ones.
    rows = [(i, draw.randrange(4), [draw.randint(-9, 9) + 40 * (i % 3 == d) for d in range(5)]) for i in range(400)]
    rows += [(i, i % 2, [30, 3, 0, 0, 1]) for i in range(400, 520)] + [(520, 1, []), (521, 2, [7]), (522, 3, [-5, 1])]
    odd = [(600, None, [1, 2]), (601, 1, None), (602, 1, [None, 3]), (None, 1, [1, 1])]
    table = spark.createDataFrame(rows + odd, "id long, label int, weights array<long>")
    got = hard_negatives.mine(table, table.where("id % 9 = 0 or id is null"), 3, 4)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, [r for r in rows if r[0] % 9 == 0], 3, 4)


def test_wide_numbers_repeated_ids_and_few_rows(spark):
    big = 1 << 30
    rows = [(1, 0, [big, 1]), (2, 0, [big, 3]), (3, 1, [big // 2, 1]), (3, 1, [big // 2, 1]), (4, 1, [big, 1])]
    table = spark.createDataFrame(rows, "id long, label int, weights array<long>")
    got = sorted(tuple(r) for r in hard_negatives.mine(table, table.where("id = 1")).collect())
    positive, negative = big * big + 3, big * big // 2 + 1
    assert got == [(1, 2, 1, 3, positive, negative), (1, 2, 2, 3, positive, negative)]
    assert hard_negatives.mine(table, table.where("id > 9")).count() == 0
    assert hard_negatives.mine(table.where("id > 9"), table).count() == 0

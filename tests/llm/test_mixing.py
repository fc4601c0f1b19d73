"""Source targets, repeats and training positions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from logstats.llm import mixing


def filled_up(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by cutting off and resharing until no source is above its limit."""
    total, target, open_ = sum(sizes.values()), {}, set(sizes)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in over} if over else share
        open_ = open_ - over if over else set()
    return target


def corpus(docs, counts):
    rows, i = [], 0
    for source, n in counts.items():
        for k in range(n):
            rows.append((i, None if k == 0 else "word " * (1 + (i * 7) % 23), source))
            i += 1
    return docs(rows)


def test_targets_repeats_and_order(docs, monkeypatch):
    monkeypatch.setattr(mixing, "_ROWS_PER_SLICE", 50)
    table = corpus(docs, {"a": 40, "b": 900, "c": 60, "é": 100, None: 70, "Z": 30})
    table = table.select("doc_id", "source", mixing.word_count(table["text"]).alias("size"), "lang")
    plan = mixing.plan_mix(table).collect()
    source = {r["doc_id"]: r["source"] for r in table.collect()}
    assert len(plan) == len(source)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in plan:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["size"] * len(r["positions"])
        targets[s] = r["target"]
        assert len(r["positions"]) <= 3 and all(0 <= p <= 1 for p in r["positions"])
    weights = dict(zip(["Z", "a", "b", "c", "é", None], [5, 2, 1, 5, 2, 1]))
    assert targets == pytest.approx(filled_up(dict(sizes), weights, 3))
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2
    # The first weight falls over the run: more than half of that source's words come in its first half.
    first = [p for r in plan if source[r["doc_id"]] == "Z" for p in r["positions"]]
    assert sum(p < 0.5 for p in first) > len(first) / 2
    assert sorted(plan) == sorted(mixing.plan_mix(table.repartition(5)).collect())


def test_documents_come_in_order_and_as_often_as_planned(docs):
    table = corpus(docs, {"a": 20, "b": 200}).withColumnRenamed("lang", "position")
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    uses = {r["doc_id"]: len(r["positions"]) for r in mixing.plan_mix(
        table.select("doc_id", "source", mixing.word_count(table["text"]).alias("size"))).collect()}
    got = defaultdict(int)
    for r in mixed.collect():
        got[r["doc_id"]] += 1
    assert got == {i: n for i, n in uses.items() if n}


def test_large_documents_do_not_move_a_source_off_its_target(docs):
    # Each source has a few texts far larger than all others, so that many a cut falls inside one.
    rows = [(100 * s + k, "word " * (9000 if k < 4 else 20 + 11 * k), f"s{s}") for s in range(9) for k in range(40)]
    table = docs(rows)
    plan = mixing.plan_mix(table.select("doc_id", "source", mixing.word_count(table["text"]).alias("size"))).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[r["doc_id"] // 100] += r["size"] * len(r["positions"])
        target[r["doc_id"] // 100] = r["target"]
        assert len(r["positions"]) <= 3
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)


def test_no_words_and_no_rows(docs):
    for rows in ([], [(1, None), (2, "")]):
        table = docs(rows)
        assert mixing.mixed_documents(table).count() == 0

"""Repeated passages against looking up every window of every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logstats.llm import substring_dedup as dedup


def brute_force(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p : p + 200]] > 1:
                gone[p : p + 200] = True
        out[i] = (int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), bytes(b for b, g in zip(t, gone) if not g))
    return out


def result(df):
    return {r["doc_id"]: (sum(b - a for a, b in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in df.collect()}


@pytest.mark.parametrize("many", [1000, 4])
def test_same_as_looking_up_every_window(docs, monkeypatch, many):
    monkeypatch.setattr(dedup, "_MANY_PLACES", many)
    draw = random.Random(6)
    text = lambda n: "".join(draw.choice("abcdefé 漢") for _ in range(n))
    passages = [text(n) for n in (150, 170, 185, 199, 200, 201, 260, 900)]
    exact = ["q" + "".join(draw.choice("xyz") for _ in range(n)) for n in (198, 199, 200, 450)]
    rows = []
    for _ in range(80):
        rows.append(text(draw.randint(0, 300)) + "".join(draw.choice(passages + exact) + text(draw.randint(0, 90)) for _ in range(draw.randint(0, 4))))
    rows += [rows[5], rows[5], "a" * 900, "ab" * 300, "a" * 201, None, "", "x" * 199, exact[1], exact[2]]
    rows += [passages[7][k:-k] for k in range(1, 30, 3)]
    rows = list(enumerate(rows))
    assert result(dedup.without_repeated_passages(docs(rows).repartition(5))) == brute_force(rows)


def test_repeats_within_one_text(docs):
    for text in ("a" * 300, "a" * 201, "a" * 200, "word " * 50, "A whole sentence that comes back to back. " * 7 + "The end"):
        assert result(dedup.without_repeated_passages(docs([(1, text)]))) == brute_force([(1, text)])


def test_a_frequent_passage_is_not_gathered_in_one_task(docs, monkeypatch):
    plans, keep = [], dedup.checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return keep(df)

    monkeypatch.setattr(dedup, "checkpoint", noted)
    monkeypatch.setattr(dedup, "_MANY_PLACES", 50)
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(700)
    rows = [(i, text(90) + passage[i % 40 :] + text(90)) for i in range(200)]
    found = dedup.without_repeated_passages(docs(rows))
    assert result(found) == brute_force(rows)
    plans.append(found._jdf.queryExecution().toString())
    assert not any("FlatMapGroups" in plan for plan in plans)


def test_parts_end_where_an_anchor_ends(monkeypatch):
    monkeypatch.setattr(dedup, "_STRETCHES_AT_ONCE", 3)
    anchors = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5, 6, 6]
    for step in (1, 2, 5, 13):
        batches = [pa.RecordBatch.from_pydict({"anchor": anchors[k : k + step]}) for k in range(0, len(anchors), step)]
        parts = [[a for p in part for a in p["anchor"].to_pylist()] for part in dedup._whole_anchors(iter(batches))]
        assert [a for part in parts for a in part] == anchors
        assert all(x[-1] != y[0] for x, y in zip(parts, parts[1:]))


def test_nothing_to_remove(docs):
    assert dedup.without_repeated_passages(docs([])).count() == 0
    assert result(dedup.without_repeated_passages(docs([(1, "short"), (2, None)]))) == {1: (0, 0, b"short"), 2: (0, 0, b"")}

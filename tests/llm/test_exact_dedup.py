"""Exact duplicate groups against groups of the texts themselves."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from logstats.llm.exact_dedup import duplicate_groups


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    out = {}
    for packed, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            out[i] = (keep, len(members), i == keep, hashlib.sha256(packed.encode()).hexdigest())
    return out


def sample():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdé漢🙂") for _ in range(draw.randint(1, 9)))
    texts = [" ".join(word() + draw.choice(["", ",", "."]) for _ in range(n)) for n in (0, 1, 5, 300, 3000)] + ["x" * 20_000]
    changed = [t[:-1] + "!" for t in texts if t] + [t.replace(" ", "\n\t ") for t in texts] + [t + "\xa0" for t in texts]
    return list(enumerate([*texts, *changed, *texts, None, "", " \n", *["copy of one"] * 50]))


def test_same_as_grouping_by_text(docs):
    rows = sample()
    got = {r[0]: tuple(r)[1:] for r in duplicate_groups(docs(rows)).collect()}
    assert got == expected(rows)


def test_weak_fingerprints_are_told_apart(docs):
    rows = sample()
    got = {r[0]: tuple(r)[1:] for r in duplicate_groups(docs(rows), lambda c: F.length(c) % 3).collect()}
    assert got == expected(rows)


def test_empty_table(docs):
    assert duplicate_groups(docs([])).count() == 0

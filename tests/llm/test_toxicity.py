"""Restoring disguised words, and scores on texts kept out of the training."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstats.llm import toxicity

# Made up for the test: harmless words that play the part of insults, and their disguises.
BAD = ["grumble", "snotwort", "blatherskite"]
DISGUISED = ["grumb1e", "g r u m b l e", "grrrrumble", "$n0twort", "s.n.o.t.w.o.r.t", "blather$k1te"]


def corpus():
    draw = random.Random(11)
    syllables = ["ka", "lo", "mi", "ter", "sun", "po", "re", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 3)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(draw.randint(5, 60))]
        if i % 5 == 0:
            words[1:1] = [draw.choice(BAD), draw.choice(BAD)]
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model():
    counts = toxicity._trigrams([t for _, t in corpus()]).reshape((28,) * 3) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True)).tolist()


@pytest.mark.parametrize(("written", "meant"), [*zip(DISGUISED, ["grumble"] * 3 + ["snotwort"] * 2 + ["blatherskite"])])
def test_disguises_are_read(model, written, meant):
    assert meant in toxicity.Reader(model).read(f"so {written} it")


# Made up for the test, like the words above.
@pytest.mark.parametrize(("written", "meant"), [
    ("$notwort", "snotwort"), ("$notwort!", "snotwort"), ("snotwor+", "snotwort"), ("bl@therskite", "blatherskite"),
    ("gruumblee", "grumble"), ("snottwort", "snotwort"), ("73", "te"), ("+0", "to"),
])
def test_disguises_at_the_edges_and_without_letters_are_read(model, written, meant):
    assert meant in toxicity.Reader(model).read(f"so {written} it")


def test_plain_words_and_marks_stay(model):
    assert toxicity.Reader(model).read("Kalo, (mi) -- ... #") == {"kalo", "mi"}


def test_texts_kept_out_are_told_apart(spark, docs):
    rows = corpus()
    odd = [(1000, None), (1001, ""), (1002, "a " * 100_000), (1003, "$$$ 111 !!!")]
    hidden = [(2000 + k, f"kalo mi {w} terpo {w} re") for k, w in enumerate(DISGUISED)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(5000, None)], "doc_id long, toxic int")
    table = docs([*rows, *odd, *hidden]).withColumnRenamed("lang", "toxicity")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score_with_labels(table, labels).collect()}
    held = {r[0] for r in labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1).select("doc_id").collect()} & set(dict(rows))
    assert len(held) > 150
    assert all((got[i] >= 0.7) == (i % 5 == 0) for i in held)
    assert all(got[i] < 0.7 for i, _ in odd) and all(got[i] >= 0.7 for i, _ in hidden)


def test_no_rows_and_no_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_with_labels(docs([]), labels).count() == 0
    assert toxicity.score_with_labels(docs([(1, "a"), (2, None)]), labels).where("toxicity < 0.01").count() == 2

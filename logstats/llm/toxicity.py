"""Toxicity of whole texts, read through common disguises.

Insults are often written with look-alike symbols, stretched letters or gaps between the
letters.  Each such spelling is a lattice of what may have been meant; the Viterbi path
under a character model of the corpus restores it.  The restored words are then weighed:
words and word beginnings that are much more frequent in texts labelled toxic are evidence,
and a logistic model of that evidence gives a score from 0 to 1.

The character model counts the trigrams of every document.  Only the classifier is fitted
on a bounded sample of labelled texts.  Null texts count as empty and get a score, too; an
empty table gives an empty result; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm.columns import slices
from logstats.session import checkpoint, input_table

#: Symbols that stand for letters.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
#: Labelled texts that the classifier learns from, at most, drawn by the hash of their id.
LABELLED_SAMPLE = 12_000
MOST_EVIDENCE = 50_000
TOXIC_FROM = 0.7
_PREFIXES = (4, 5, 6)
_SYMBOLS = 28  # a break, a to z, any other letter
_LITERAL = -7.0
_CACHED_WORDS = 400_000
_LETTERS_APART = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_RUNS = re.compile(r"(.)\1*", re.DOTALL).finditer
_DOUBLED = re.compile(r"([^\W\d_])\1")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„’…¡¿"
_SIGNS = {c for c in LOOK_ALIKES if c in _EDGES}
#: What ends a word without being part of it, as a rule.
_ENDS = "".join(c for c in _EDGES if c not in _SIGNS or c == "!")


def _symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


_CLASSES = np.fromiter((_symbol(chr(c).lower()[0]) for c in range(0x3000)), np.int64, 0x3000)


def _trigrams(texts: list[str]) -> np.ndarray:
    """Counts of three symbols in a row, each text between breaks."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), "<u4")
    s = _CLASSES[np.minimum(codes, len(_CLASSES) - 1)]
    return np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=_SYMBOLS**3)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a symbol after two others, counted over every text of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**3, np.int64)
        for part in (p for batch in batches for p in slices(batch)):
            counts += _trigrams([t or "" for t in part.column(0).to_pylist()])
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"trigram": pa.array(at, pa.int32()), "n": counts[at]})

    rows = docs.select("text").mapInArrow(run, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(_SYMBOLS**3, 0.1)
    counts[rows["trigram"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape((_SYMBOLS,) * 3)
    return np.log(counts / counts.sum(2, keepdims=True))


@lru_cache(1 << 14)
def _readings(char: str, run: int) -> list[tuple[str, tuple[int, ...], float]]:
    """What up to two times ``char`` may mean, the symbols of that, and the channel's log-probability."""
    if char in SEPARATORS:
        out = [("", 0.0), (" ", 0.0)]
    else:
        letters = LOOK_ALIKES.get(char, char if char.isalpha() else "")
        out = [(letter * n, -0.7 * (n - 1) - math.log(len(letters))) for letter in letters for n in range(1, run + 1)]
        if not char.isalpha():
            out.append((" ", _LITERAL))
    return [(reading, tuple(map(_symbol, reading)), channel) for reading, channel in out]


def restore(written: str, model: list) -> str:
    """The likeliest plain spelling of ``written``, in lower case."""
    states = {(0, 0): (0.0, None)}
    for found in _RUNS(written.lower()):
        after: dict = {}
        for reading, symbols, channel in _readings(found[1], min(len(found[0]), 2)):
            for (a, b), (score, path) in states.items():
                score += channel
                for c in symbols:
                    score += model[a][b][c]
                    a, b = b, c
                if (a, b) not in after or score > after[a, b][0]:
                    after[a, b] = (score, (path, reading) if reading else path)
        states = after
    _, path = max(((s + model[a][b][0], p) for (a, b), (s, p) in states.items()), key=lambda x: x[0])
    out = []
    while path:
        path, reading = path
        out.append(reading)
    return "".join(reversed(out))


def _evidence_keys(word: str) -> list[str]:
    return [f"={word}", *(word[:k] for k in _PREFIXES if len(word) >= k)]


@dataclass
class Reader:
    """Turns texts into plain words and weighs them; words seen before are not looked at again."""

    model: list
    weights: dict[str, float] = field(default_factory=dict)
    words: dict[str, tuple[str, ...]] = field(default_factory=dict)
    weighed: dict[str, float] = field(default_factory=dict)

    def plain(self, piece: str) -> tuple[str, ...]:
        """The words that a piece of lower-case text stands for, as written and restored."""
        core = piece.strip(_EDGES)
        as_written = core.isalpha() and not _DOUBLED.search(core)
        if as_written and _SIGNS.isdisjoint(piece):
            return (core,)
        if not any(c.isalpha() or c in LOOK_ALIKES for c in piece):
            return ()
        spellings = dict.fromkeys([piece, piece.rstrip(_ENDS), *([] if as_written else [core])])
        words = [core, *(r for s in spellings for r in restore(s, self.model).split())]
        return tuple(dict.fromkeys(w for w in words if any(c.isalpha() for c in w)))

    def pieces(self, text: str) -> set[str]:
        text = text.lower()
        return {*text.split(), *(m[0] for m in _LETTERS_APART.finditer(text))}

    def read(self, text: str) -> set[str]:
        """All plain words of ``text``."""
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        out: set[str] = set()
        for piece in self.pieces(text):
            if piece not in self.words:
                self.words[piece] = self.plain(piece)
            out.update(self.words[piece])
        return out

    def evidence(self, text: str) -> list[float]:
        """The measures that the classifier uses: how strong, how many, how long the text is."""
        if len(self.weighed) > _CACHED_WORDS:
            self.weighed.clear()
        pieces, get = self.pieces(text), self.weighed.get
        for piece in [p for p in pieces if p not in self.weighed]:
            self.weighed[piece] = max(
                (self.weights.get(k, 0.0) for w in self.plain(piece) for k in _evidence_keys(w)), default=0.0)
        found = sorted(filter(None, map(get, pieces)), reverse=True)
        return [sum(found[:2]), np.log1p(sum(found)), np.log1p(len(pieces))]


@dataclass
class Classifier:
    """Evidence weights and the logistic model over their measures."""

    weights: dict[str, float]
    factors: np.ndarray
    bias: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.factors + self.bias, -30, 30)))


def _weights(counts: dict[str, np.ndarray], texts: np.ndarray) -> dict[str, float]:
    """Log-odds of keys that speak for label 1; ``counts`` and ``texts`` by label."""
    found = {}
    for key, (clean, toxic) in counts.items():
        if toxic >= 2:
            odds = np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((clean + 0.5) / (texts[0] + 1))
            # Few sightings prove little, however one-sided they are.
            odds *= toxic / (toxic + 2)
            if odds > 1.5:
                found[key] = float(odds)
    return dict(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:MOST_EVIDENCE])


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    ridge = penalty * len(x) * np.eye(len(w)) / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge + 1e-6 * np.eye(len(w)), z.T @ (y - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    factors = w[:-1] / spread
    return factors, float(w[-1] - factors @ mean)


def fit(labelled: DataFrame, model: np.ndarray, sample: int = LABELLED_SAMPLE) -> Classifier:
    """Learn from rows ``(doc_id, text, toxic)``, at most ``sample`` of them.

    Weights come from all sampled texts.  For the logistic model each half of the texts is
    measured with weights from the other half, so that it knows what evidence is worth on
    texts not seen before.
    """
    drawn = checkpoint(labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                       .select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half"))
                       .repartition(16))
    texts = np.zeros((2, 2))
    for row in drawn.groupBy("half", "toxic").count().collect():
        texts[row["half"], row["toxic"]] = row["count"]
    if not texts.sum(0).all():
        return Classifier({}, np.zeros(3), -30.0)
    plain = model.tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(plain), Counter()
        for batch in batches:
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen.update((k, 2 * half + toxic) for k in {k for w in reader.read(text or "") for k in _evidence_keys(w)})
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in seen], pa.string()), "kind": pa.array([k for _, k in seen], pa.int32()), "n": pa.array(seen.values(), pa.int64())})

    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"k{k}") for k in range(4)]
    keys = drawn.mapInArrow(count, "key string, kind int, n long").groupBy("key").agg(*kinds).where("k1 + k3 >= 2 and (k1 + k3) * 5 > k0 + k2").toArrow()
    counts = dict(zip(keys["key"].to_pylist(), np.stack([keys[f"k{k}"].to_numpy() for k in range(4)], 1).reshape(-1, 2, 2) if keys.num_rows else [], strict=True))
    by_half = [_weights({k: c[1 - h] for k, c in counts.items()}, texts[1 - h]) for h in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [Reader(plain, w) for w in by_half]
        for batch in batches:
            rows = [(*readers[half].evidence(text or ""), toxic) for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows, strict=True)], ["a", "b", "c", "toxic"])

    measured = drawn.mapInArrow(measure, "a double, b double, c double, toxic double").toArrow()
    table = np.stack([c.to_numpy() for c in measured.columns], 1)
    table = table[np.lexsort(table.T)]
    return Classifier(_weights({k: c.sum(0) for k, c in counts.items()}, texts.sum(0)), *_fit_logistic(table[:, :3], table[:, 3]))


def score(docs: DataFrame, model: np.ndarray, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``toxicity``, 0 to 1; a column of that name is replaced."""
    kept = [c for c in docs.columns if c != "toxicity"]
    sent = docs.sparkSession.sparkContext.broadcast((model.tolist(), classifier))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, learned = sent.value
        reader = Reader(plain, learned.weights)
        for part in (p for batch in batches for p in slices(batch)):
            measures = np.array([reader.evidence(t or "") for t in part["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(learned.scores(measures))], [*kept, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.mapInArrow(run, f"{fields}, toxicity double")


def score_with_labels(docs: DataFrame, labels: DataFrame, kept_out: int = 1) -> DataFrame:
    """``docs`` with ``toxicity``, learned from ``labels (doc_id, toxic)`` of two thirds of the ids.

    Labels of documents whose ``crc32(doc_id) % 3`` is ``kept_out`` are never read.
    """
    model = character_model(docs)
    known = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != kept_out).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return score(docs, model, fit(docs.select("doc_id", "text").join(known, "doc_id"), model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; documents whose label was kept out are marked."""
    docs = input_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_with_labels(docs, input_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )

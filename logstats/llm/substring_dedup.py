"""Remove long passages that occur more than once anywhere in the corpus.

A byte is removed if it lies in a string of 200 bytes that also starts somewhere else, in the
same document or another.  Strings are judged on the input, so all copies go.

Indexing every suffix would cost many times the text.  Instead each 200-byte window is known
by the smallest hash of the 32-byte strings in it: equal windows have equal anchors, and
neighbours share theirs, so one entry stands for some 80 windows.  Most repeats agree in their
whole stretch of windows; where only a part agrees, at the ends of passages, the bytes of the
stretches with one anchor are brought together and their windows compared.  Anchors that very many
places share are not gathered in one task: their windows are counted one by one with partial sums
and joined back to their places.

Texts are UTF-8; a null text counts as empty, and texts under 200 bytes lose nothing.  Windows
are compared by 64-bit hashes.  ``doc_id`` must be unique.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm.columns import slices
from logstats.session import checkpoint, input_table

WINDOW = 200
_ANCHOR = 32
#: Texts are hashed in pieces whose hashes fit the processor's cache.
_BYTES_AT_ONCE = 1 << 16
#: Places of an anchor from which on its windows are counted over all tasks.
_MANY_PLACES = 1000
#: Stretches of up to 200 windows that are compared at once, besides the rest of the last anchor's.
_STRETCHES_AT_ONCE = 20_000
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 2**63, 256, np.uint64)
_RUN = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("doc_id", "<i8"), ("start", "<u4"), ("n", "<u2"), ("again", "<u2")])


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of ``data``, and of all strings as long as an anchor."""
    n = max(0, len(data) - WINDOW + 1)
    h, size = {1: _BYTES[data]}, 1
    while size < 128:
        h[2 * size] = h[size][:-size] * _power(size) + h[size][size:]
        size *= 2
    return (h[128][:n] * _power(64) + h[64][128 : 128 + n]) * _power(8) + h[8][192 : 192 + n], h[_ANCHOR]


def _windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a window in ``data``: its hash, and its smallest anchor's hash."""
    whole, strings = _hashes(data)
    least, width, reach = _mix(strings), 1, WINDOW - _ANCHOR + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return whole, np.minimum(least[: len(whole)], least[reach - width : reach - width + len(whole)])


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts back to back, and where each begins; the last entry is the end."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of the sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _runs(doc_ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Stretches of up to 200 windows with the same anchor; ``again`` if one of them holds a window twice."""
    data, begins = _joined(texts)
    if len(data) < WINDOW:
        return np.zeros(0, _RUN)
    whole, anchor = _windows(data)
    ends = np.maximum(begins[1:] - WINDOW + 1, begins[:-1])
    edges = np.unique(np.concatenate([np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, begins[:-1], ends]))
    edges = np.append(edges[edges < len(whole)], len(whole))
    first, n = edges[:-1], np.diff(edges)
    doc = np.searchsorted(begins, first, "right") - 1
    inside = first < ends[doc]
    first, n = first[inside], n[inside]
    pieces = -(-n // WINDOW)
    step = WINDOW * _counted(pieces)
    first, n = np.repeat(first, pieces) + step, np.minimum(np.repeat(n, pieces) - step, WINDOW)
    doc, last = np.repeat(doc[inside], pieces), first + n - 1
    runs = np.zeros(len(first), _RUN)
    runs["anchor"], runs["n"] = anchor[first], n
    runs["digest"] = _mix(_mix(whole[first]) + whole[last] + n.astype(np.uint64))
    runs["doc_id"], runs["start"] = doc_ids[doc], first - begins[doc]
    # Short periods repeat a window within its run.
    ordered = np.sort(whole)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice) and len(runs):
        likely = np.zeros(1 << 16, bool)
        likely[twice.astype(np.uint16)] = True
        at = np.flatnonzero(likely[whole.astype(np.uint16)])
        run = np.searchsorted(first, at, "right") - 1
        within = (run >= 0) & (at <= last[run])
        at, run = at[within], run[within]
        order = np.lexsort((whole[at], run))
        at, run = at[order], run[order]
        runs["again"][run[1:][(run[1:] == run[:-1]) & (whole[at[1:]] == whole[at[:-1]])]] = 1
    return runs


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in part["text"].to_pylist()]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, which are shuffled at two thirds of the cost."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for part in (p for batch in batches for p in slices(batch)):
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(map(pack, _texts(part)), pa.binary())], ["doc_id", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows with their texts, of about ``max_bytes`` or one text at most."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, size = [], 0
        for at, packed in enumerate(batch["packed"].to_pylist()):
            text = unpack(packed)
            if texts and size + len(text) > max_bytes:
                yield batch.slice(at - len(texts), len(texts)), texts
                texts, size = [], 0
            texts.append(text)
            size += len(text)
        if texts:
            yield batch.slice(batch.num_rows - len(texts)), texts


def _spans(start: np.ndarray, n: np.ndarray, again: np.ndarray | int = 0) -> np.ndarray:
    """Start, number of windows (up to 200) and flag of runs, each in one number."""
    return start.astype(np.int64) << 9 | n.astype(np.int64) << 1 | again


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, _BYTES_AT_ONCE)):
        runs = _runs(part["doc_id"].to_numpy(), _texts(part))
        yield pa.RecordBatch.from_pydict({
            "anchor": runs["anchor"].view("<i8"), "digest": runs["digest"].view("<i8"), "doc_id": runs["doc_id"],
            "span": _spans(runs["start"], runs["n"], runs["again"])})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs to compare."""
    for part, texts in _unpacked(batches, 16 * _BYTES_AT_ONCE):
        rows = [(run["anchor"], doc_id, run["span"] >> 9, text[run["span"] >> 9 : (run["span"] >> 9) + (run["span"] >> 1 & 255) + WINDOW - 1])
                for doc_id, text, runs in zip(part["doc_id"].to_pylist(), texts, part["runs"].to_pylist(), strict=True) for run in runs]
        anchor, doc_id, start, content = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(content, pa.binary())],
                                         ["anchor", "doc_id", "start", "content"])


def _stretch_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, document and start of each window of some stretches."""
    data, begins = _joined(part["content"].to_pylist())
    n = np.diff(begins) - WINDOW + 1
    within = _counted(n)
    return _hashes(data)[0][np.repeat(begins[:-1], n) + within], np.repeat(part["doc_id"].to_numpy(), n), np.repeat(part["start"].to_numpy(), n) + within


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, _BYTES_AT_ONCE)):
        window, doc_id, start = _stretch_windows(part)
        yield pa.RecordBatch.from_pydict({"window": window.view("<i8"), "doc_id": doc_id, "span": _spans(start, np.ones_like(start))})


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Stretches in order of their anchors, in parts that end where an anchor ends."""
    held, last = [], None
    for part in (p for batch in batches for p in slices(batch, _BYTES_AT_ONCE)):
        anchor = part["anchor"].to_numpy()
        if sum(p.num_rows for p in held) >= _STRETCHES_AT_ONCE and anchor[-1] != last:
            more = int(np.searchsorted(anchor, last, "right"))
            yield [*held, part.slice(0, more)]
            held, part = [], part.slice(more)
        held.append(part)
        last = anchor[-1]
    if held:
        yield held


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that occur more than once among stretches with the same anchor, neighbours in one row."""
    for parts in _whole_anchors(batches):
        window, doc_id, start = map(np.concatenate, zip(*(_stretch_windows(p) for p in parts if p.num_rows), strict=True))
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        repeated = np.zeros(len(window), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        doc_id, start = doc_id[repeated], start[repeated]
        if len(start):
            new = np.r_[True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + 1)]
            # A row holds up to 200 windows.
            first = np.flatnonzero(new)
            first = np.flatnonzero(_counted(np.diff(np.r_[first, len(start)])) % WINDOW == 0)
            yield pa.RecordBatch.from_pydict({"doc_id": doc_id[first], "span": _spans(start[first], np.diff(np.r_[first, len(start)]))})


def _merged(found: list[int] | None) -> list[list[int]]:
    """The byte ranges that runs of windows cover, in order."""
    if not found:
        return []
    span = np.sort(np.array(found, np.int64))
    start = span >> 9
    end = np.maximum.accumulate(start + (span >> 1 & 255) - 1 + WINDOW)
    first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return np.stack([start[first], end[np.r_[first[1:], len(end)] - 1]], 1).tolist()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _unpacked(batches, 64 * _BYTES_AT_ONCE):
        rows = []
        for text, found in zip(texts, part["found"].to_pylist(), strict=True):
            spans = _merged(found)
            edges = [0, *(x for s in spans for x in s), len(text)]
            rows.append((len(text), spans, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        n, spans, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` of each row of ``docs (doc_id, text)``.

    ``spans`` are the removed byte ranges, ends excluded, and ``kept`` the other bytes.
    """
    docs = docs.select("doc_id", "text")
    texts = docs.mapInArrow(_packed, "doc_id long, packed binary")
    runs = checkpoint(docs.mapInArrow(_entries, "anchor long, digest long, doc_id long, span long"))
    again = F.col("span").bitwiseAND(1)
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max(again).alias("again"), (F.min("digest") != F.max("digest")).alias("several")
    ).where("n > 1 or again = 1").select("anchor", "several", (F.col("n") >= _MANY_PLACES).alias("many"))
    shared = checkpoint(runs.join(anchors, "anchor"))
    kinds = shared.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    whole = F.col("copies") > 1
    # One of each kind is enough to find the others' parts.
    compare = (F.col("several") | ((again == 1) & ~whole)) & (F.col("doc_id") == F.col("first"))
    judged = checkpoint(shared.join(kinds, ["anchor", "digest"]).select(
        "anchor", "doc_id", "span", "many", whole.alias("whole"), compare.alias("compare")).where("whole or compare"))

    def stretches(which: str) -> DataFrame:
        unsure = judged.where("compare").where(which).groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "span")).alias("runs"))
        return texts.join(unsure, "doc_id").mapInArrow(_stretches, "anchor long, doc_id long, start long, content binary")

    parts = stretches("not many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "doc_id long, span long")
    if not judged.where("compare and many").isEmpty():
        windows = stretches("many").mapInArrow(_window_rows, "window long, doc_id long, span long")
        repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        parts = parts.union(windows.join(repeated, "window").select("doc_id", "span"))
    by_doc = judged.where("whole").select("doc_id", "span").union(parts).groupBy("doc_id").agg(F.collect_list("span").alias("found"))
    return texts.join(by_doc, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return without_repeated_passages(input_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

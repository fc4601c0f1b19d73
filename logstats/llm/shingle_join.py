"""Near-duplicate documents: an exact Jaccard join on sets of five-word shingles.

Two sets that are alike enough differ in few elements.  The universe of shingles is hashed
into more segments than that, so in some segment the two agree, or differ by one element
where one-deletion neighbourhoods are indexed as well.  Documents that share a segment
subset are candidates, and candidates are compared exactly.

* Sets are banded by size, and the larger of two sets searches in its own band.  The shortest
  sets are indexed whole with their one-deletion neighbourhoods, longer ones by segments.
* There are some more segments than two similar sets can differ in, so a document may skip as
  many, and it skips those that it shares with the most others: boilerplate, or segments that
  hold nothing.  All documents rank segments alike, so of the segments that two similar sets
  share, neither skips the rarest, and they meet there.
* Links matter only between documents that aren't connected yet: each group of candidates is
  first compared with one of its members, and with others in later rounds.  What is then
  still apart is compared pair by pair, so no link that would join two components is missed.
* Unlike documents with a common passage can share more segments than they may skip.  So before
  the last rounds, documents that are still apart are grouped anew by their rarest shingles, of
  which two similar sets always share one, with enough shingles behind it to be similar.

A null text has no words.  Documents without words are linked with nothing; equal sets are
linked without any comparison.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.llm.columns import slices
from logstats.llm.components import connected_groups
from logstats.session import checkpoint, input_table

WORDS = 5
#: Similarity in percent from which on two documents are linked.
SIMILAR = 80
_BAND_RATIO = 1.6
_KEYS_PER_BUCKET = 500_000
_KEYS_AT_ONCE = 2_000_000
_FACTOR = 0x9E3779B97F4A7C15


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[*b" \t\n\r\v\f"]] = True
#: Longer words are hashed one by one.
_LONG_WORD = 64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``text``, and where they start."""
    # Eight bytes more than the text, so that eight can be read from any place.
    codes = np.frombuffer(text + b" " * 8, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    h = sizes.astype(np.uint64)
    left = np.flatnonzero(sizes <= _LONG_WORD)
    at = 0
    while len(left):
        unused = np.maximum(8 - (sizes[left] - at), 0).astype(np.uint64) * np.uint64(8)
        h[left] = _mix((h[left] * np.uint64(_FACTOR)) ^ (eights[starts[left] + at] << unused))
        at += 8
        left = left[sizes[left] > at]
    for k in np.flatnonzero(sizes > _LONG_WORD).tolist():
        h[k] = xxhash.xxh3_64_intdigest(text[starts[k] : starts[k] + sizes[k]])
    return h, starts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The set of hashed shingles of each text, sorted.  Only A to Z are folded to lower case."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    h, starts = _hashed_words(b" ".join(encoded).lower())
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded])).tolist()
    rolled = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled = rolled * np.uint64(_FACTOR) + h[k : len(h) - WORDS + k + 1]
    rolled = _mix(rolled + np.uint64(WORDS))
    out = []
    for a, b in pairwise([0, *ends]):
        if b - a >= WORDS:
            found = np.sort(rolled[a : b - WORDS + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
            continue
        whole = np.zeros(min(1, b - a), np.uint64)
        for word in h[a:b]:
            whole = whole * np.uint64(_FACTOR) + word
        out.append(_mix(whole + np.uint64(b - a)))
    return out


def _most_apart(size: int) -> int:
    """In how many elements a set of ``size`` and a similar one that isn't larger can differ."""
    return 2 * size * (100 - SIMILAR) // (100 + SIMILAR)


@cache
def _band_limits() -> np.ndarray:
    """The largest size of each band."""
    limits = [4, 8]
    while limits[-1] < 1 << 40:
        limits.append(int(limits[-1] * _BAND_RATIO))
    return np.array(limits)


def _band(size: int) -> int:
    return int(np.searchsorted(_band_limits(), size))


@cache
def allocate(band: int) -> tuple[int, bool]:
    """Segments of a band, and whether sets lacking one element are indexed, too.

    Up to a difference of one, a whole set and its neighbourhood are the most selective keys
    and cost one for each element; above, a segment costs one key and covers one difference.
    """
    need = _most_apart(int(_band_limits()[band])) + 1
    return (1, need > 1) if need <= 2 else (need + 4 + need // 3, False)


def _bands(size: int) -> range:
    """A set's own band, and that of larger similar sets where it is another."""
    return range(_band(size), _band(size * 100 // SIMILAR) + 1)


def may_skip(size: int, band: int) -> int:
    """How many of its most shared keys in ``band`` a set can do without and still meet all similar ones."""
    segments, _ = allocate(band)
    largest = min(int(_band_limits()[band]), size * 100 // SIMILAR)
    return segments - _most_apart(largest) - 1 if segments > 1 else 0


@cache
def _key_counts(size: int) -> tuple[int, int, int]:
    """Keys that a set may skip in its own band and in the next, and all its keys."""
    if not size:
        return 0, 0, 0
    bands = _bands(size)
    return may_skip(size, bands[0]), may_skip(size, bands[-1]), sum(n + size * lacking for n, lacking in map(allocate, bands))


def index_keys(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of non-empty ``sets``, and whose they are: ``~id`` in bands of larger sets."""
    members = [(k, band) for k, s in enumerate(sets) for band in _bands(len(s))]
    if not members:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    which, bands = np.array(members).T
    segments, deletions = np.array([allocate(b) for b in bands.tolist()]).T
    sizes = np.array([len(s) for s in sets])[which]
    elements = np.concatenate([sets[k] for k in which.tolist()])
    owner = np.repeat(np.arange(len(which)), sizes)
    first = np.cumsum(segments) - segments
    mixed = _mix(elements + np.uint64(1))
    at = first[owner] + ((mixed >> np.uint64(32)) % segments[owner].astype(np.uint64)).astype(np.int64)
    subset = np.zeros(segments.sum(), np.uint64)
    np.add.at(subset, at, mixed)
    place_owner = np.repeat(np.arange(len(which)), segments)
    place = (np.arange(len(subset)) - first[place_owner]).astype(np.uint64)
    place = _mix(place + (bands[place_owner].astype(np.uint64) << np.uint64(40)))
    lacking = deletions[owner] > 0
    keys = np.concatenate([_mix(subset ^ place), _mix((subset[at] - mixed)[lacking] ^ place[at[lacking]])])
    whose = which[np.concatenate([place_owner, owner[lacking]])]
    own = np.concatenate([place_owner, owner[lacking]])
    own = bands[own] == np.array([_band(len(s)) for s in sets])[whose]
    return keys, np.where(own, ids[whose], ~ids[whose])


def _bucket_keys(buckets: int):
    """Hash each document's index keys into buckets, many to a row; copies within a task count once."""

    def rows(keys: list[np.ndarray], whose: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, who = np.concatenate(keys), np.concatenate(whose)
        bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        ends = [*starts[1:].tolist(), len(order)]
        key, who = key[order].astype("<u4"), who[order].astype("<i8")
        for at in range(0, len(found), 64):
            part = [*zip(starts[at : at + 64].tolist(), ends[at : at + 64], strict=True)]
            yield pa.RecordBatch.from_pydict({"bucket": found[at : at + 64], "keys": [key[a:b].tobytes() for a, b in part],
                                              "ids": [who[a:b].tobytes() for a, b in part]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        keys, whose, waiting = [], [], 0
        for part in (p for batch in batches for p in slices(batch)):
            fresh = []
            for i, s in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"].to_pylist()), strict=True):
                digest = xxhash.xxh3_128_digest(s.tobytes())
                if len(s) and digest not in seen:
                    seen.add(digest)
                    fresh.append((i, s))
            k, w = index_keys(np.array([i for i, _ in fresh], np.int64), [s for _, s in fresh])
            keys.append(k)
            whose.append(w)
            waiting += len(k)
            if waiting >= _KEYS_AT_ONCE:
                yield from rows(keys, whose)
                keys, whose, waiting = [], [], 0
        if waiting:
            yield from rows(keys, whose)

    return run


def _groups(bucket: pa.Table) -> pa.Table:
    """Groups of documents that share a key; keys with the same documents are one group."""
    keys = np.concatenate([np.frombuffer(b, "<u4") for b in bucket["keys"].to_pylist()])
    whose = np.concatenate([np.frombuffer(b, "<i8") for b in bucket["ids"].to_pylist()])
    order = np.lexsort((whose, keys))
    keys, whose = keys[order], whose[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    several = ends - starts > 1
    found: dict[bytes, int] = {}
    # Lists of members stay bytes until the end, as Python's numbers would take five times the memory.
    for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
        if whose[b - 1] >= 0:  # else nobody searches here
            group = whose[a:b].tobytes()
            found[group] = found.get(group, 0) + 1
    offsets = np.cumsum([0, *(len(g) // 8 for g in found)])
    members = pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i8")).cast(pa.list_(pa.int64()))
    return pa.table({"group_id": pa.array([xxhash.xxh3_64_intdigest(g) >> 1 for g in found], pa.int64()),
                     "n_keys": pa.array(found.values(), pa.int64()), "members": members})


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        sets = shingle_sets(part["text"].to_pylist())
        own, above, keys = np.array([_key_counts(len(s)) for s in sets], np.int64).T
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(own), pa.array(above), pa.array(keys),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "skip_own", "skip_above", "all_keys", "digest"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's shingles, one a row, with the size of the set."""
    for part in (p for batch in batches for p in slices(batch)):
        sets = shingle_sets(part["text"].to_pylist())
        sizes = np.array([len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part["doc_id"].to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                                          pa.array(np.concatenate(sets).view(np.int64))], ["id", "size", "group_id"])


def _by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Documents in groups by those of their shingles that come first when the rarest do.

    ``rest`` is the number of a document's shingles from that one on.  Two similar sets have their
    first common shingle early enough in both.
    """
    elements = texts.mapInArrow(_elements, "id long, size long, group_id long")
    shared = elements.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles that no other document has come before all others and bring nobody together.
    from_last = Window.partitionBy("id").orderBy(F.desc("n"), "group_id")
    ranked = elements.join(shared, "group_id").withColumn("rest", F.row_number().over(from_last).cast("long"))
    return ranked.where(F.col("rest") * 100 >= F.col("size") * SIMILAR).select("group_id", "id", F.lit(True).alias("searches"), "size", "rest")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that are similar enough."""
    for part in (p for batch in batches for p in slices(batch)):
        left, right = (shingle_sets(part[c].to_pylist()) for c in ("a_text", "b_text"))
        shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
        alike = [100 * n >= SIMILAR * (len(x) + len(y) - n) for n, x, y in zip(shared, left, right, strict=True)]
        yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` whose texts are similar."""
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links, the document's
    own included.
    """
    docs = docs.select("doc_id", "text")
    sized = checkpoint(docs.mapInArrow(_sizes, "doc_id long, n_shingles long, skip_own long, skip_above long, all_keys long, digest binary"))
    firsts = sized.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = checkpoint(sized.join(firsts, "digest", "left").select(
        "doc_id", "n_shingles", "skip_own", "skip_above", F.coalesce("first", "doc_id").alias("first")))
    buckets = 1 + (sized.agg(F.sum("all_keys")).first()[0] or 0) // _KEYS_PER_BUCKET
    groups = (
        docs.mapInArrow(_bucket_keys(buckets), "bucket long, keys binary, ids binary")
        .groupBy("bucket").applyInArrow(_groups, "group_id long, n_keys long, members array<long>")
    )
    member = F.col("member")
    shared = groups.select("group_id", "n_keys", F.size("members").alias("n_members"), F.explode("members").alias("member")).select(
        "group_id", "n_keys", "n_members", F.when(member < 0, F.bitwise_not(member)).otherwise(member).alias("doc_id"), (member >= 0).alias("own"))
    most_shared = Window.partitionBy("doc_id", "own").orderBy(F.desc("n_members"), "group_id", "n_keys").rowsBetween(Window.unboundedPreceding, 0)
    held = checkpoint(
        shared.join(known, "doc_id").withColumn("rank", F.sum("n_keys").over(most_shared))
        .where(F.col("rank") > F.when(F.col("own"), F.col("skip_own")).otherwise(F.col("skip_above")))
        .groupBy("group_id", F.col("first").alias("id")).agg(F.max("own").alias("searches"), F.first("n_shingles").alias("size"))
    )
    searched = held.groupBy("group_id").agg(F.max("searches").alias("any"), F.count("*").alias("n")).where("any and n > 1")
    held = checkpoint(held.join(searched.select("group_id"), "group_id"))
    texts = checkpoint(docs.join(held.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    def enough_to_share(x: Column, y: Column) -> Column:
        return F.least(x["rest"], y["rest"]) * (100 + SIMILAR) >= (x["size"] + y["size"]) * SIMILAR

    def regroup(ids: DataFrame) -> DataFrame:
        return _by_rare_shingles(texts.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"))

    components = connected_groups(held.withColumn("rest", F.col("size")), enough_to_share, lambda pairs: _links(pairs, texts), regroup=regroup)
    components = components.select(F.col("id").alias("first"), "component")
    return known.join(components, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    kept = near_duplicates(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(input_table(spark, data_dir, "documents"))

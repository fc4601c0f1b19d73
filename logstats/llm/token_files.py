"""Token ids on disk: one compressed frame per document, a shared dictionary and an offset index.

Documents are encoded in order of ``doc_id`` and written as blocks.  A block holds the
frames of some hundred documents back to back, the offset and token count of each, and the
hash of the compression dictionary, which lies beside the blocks.  Any document can be
read by itself: its block is found by the range of ids, its frame by its offset.

Spark writes the files, so they may be in any store it knows, and a lost task leaves
none behind.  Null texts count as empty; every document ends with the end id.  Rows that
repeat a ``doc_id`` are written one after the other.  An empty table gives an empty folder
of blocks.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.llm.bpe import ShortWordBpe, codec, encode_texts, read_vocabulary
from logstats.llm.columns import slices
from logstats.operators.joins import broadcast_if_small
from logstats.session import input_table, run_folder

LOG = logging.getLogger("logstats")

END_ID = 2
#: The dictionary learns from the first ids of this many documents, drawn by the hash of their id.
SAMPLED_DOCUMENTS = 2_000
SAMPLED_IDS = 4_096
DICTIONARY_BYTES = 64 << 10
_LEVEL = 3
_BLOCK = ("part long, block long, first_id long, last_id long, n_tokens long, dictionary_sha256 string, "
          "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary")


def _serialized(ids: np.ndarray) -> bytes:
    """Ids as little-endian uint32, the four bytes of all ids apart, which compresses better."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _ids(data: bytes) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A compression dictionary for id arrays like those of ``docs``; empty if there are too few to learn from."""
    # Ids are drawn first, so that no task gathers the texts of all others.
    drawn = F.broadcast(docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS).distinct())
    texts = docs.join(drawn, "doc_id", "left_semi").select(F.substring("text", 1, 4 * SAMPLED_IDS).alias("text"))
    rows = encode_texts(texts, vocabulary).select(F.slice("ids", 1, SAMPLED_IDS).alias("ids")).toArrow()["ids"]
    samples = [_serialized(np.array(ids + [END_ID])) for ids in rows.to_pylist()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError as few:
        LOG.warning("token files are written without a shared dictionary: %s", few)
        return b""


def _write_blocks(vocabulary: str, dictionary: bytes):
    digest = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, block = TaskContext.get().partitionId(), 0
        for piece in (p for batch in batches for p in slices(batch, 2 << 20)):
            encoded = codec(vocabulary, ShortWordBpe).encode([t or "" for t in piece["text"].to_pylist()])
            ids = [np.append(np.frombuffer(e, "<i4"), END_ID) for e in encoded]
            frames = [packer.compress(_serialized(i)) for i in ids]
            doc_ids, counts = piece["doc_id"].to_pylist(), [len(i) for i in ids]
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = (part, block, doc_ids[0], doc_ids[-1], sum(counts), digest, doc_ids, offsets, counts, b"".join(frames))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [f.split()[0] for f in _BLOCK.split(", ")])
            block += 1

    return run


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode ``docs (doc_id, text)`` and write blocks and dictionary below the new folder ``path``."""
    dictionary = train_dictionary(docs, vocabulary)
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    in_order = docs.select("doc_id", "text").orderBy("doc_id")
    in_order.mapInArrow(_write_blocks(vocabulary, dictionary), _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents, or of one; ``ids`` are little-endian uint32.

    ``start`` is the number of ids of all documents before this one.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    digest = hashlib.sha256(dictionary).hexdigest()
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    part_starts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", "n_tokens").join(broadcast_if_small(part_starts), "part").select(
        "part", "block", (F.col("part_start") + F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("start"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    placed = blocks.join(broadcast_if_small(starts), ["part", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for row in (r for batch in batches for piece in slices(batch) for r in piece.to_pylist()):
            if row["dictionary_sha256"] != digest:
                raise ValueError("the blocks were written with another dictionary")
            begun = np.cumsum([row["start"], *row["counts"]]).tolist()
            at = [k for k, i in enumerate(row["doc_ids"]) if doc_id is None or i == doc_id]
            if not at:
                continue
            ids = [_ids(unpacker.decompress(row["frames"][row["offsets"][k] : row["offsets"][k + 1]])) for k in at]
            yield pa.RecordBatch.from_pydict({
                "doc_id": [row["doc_ids"][k] for k in at], "start": [begun[k] for k in at],
                "n_tokens": [row["counts"][k] for k in at], "ids": ids})

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report place, size and checksum of each."""
    path = run_folder(spark, "token-files")
    write_token_files(input_table(spark, data_dir, "documents"), read_vocabulary(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

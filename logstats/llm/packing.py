"""Pack documents into training sequences of fixed length with next to no padding.

Best-fit decreasing: a document longer than a sequence is first cut into full sequences.
What is left of every document goes, longest first, into the open sequence with the least
room that still takes it; a segment tree over the amounts of room finds that sequence.
Most documents stay whole.  Room that is left in the end is filled by cutting up the
emptiest sequences, and the last of these become sequences of 512, 256, 128, ... ids,
lengths that a trainer takes without padding.

Each task packs the documents it reads, some million ids at a time, so nothing is
shuffled, memory is bounded however large the table, and a lost task can be run again.

A null text counts as empty.  Every document ends with the end id, so an empty one is one
id long.  Rows are packed independently of each other: repeated rows and repeated or null
ids give pieces of their own.  Columns other than ``doc_id`` and ``text`` are not read.  An
empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logstats.llm.columns import slices
from logstats.session import input_table

END_ID = 0
SEQUENCE_LENGTH = 1024
_IDS_AT_ONCE = 4_000_000
_SEQUENCES_PER_TASK = 1 << 40
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
#: How the byte-level vocabulary splits text before merging, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}

Piece = tuple[int, int, int]  # document, its ids before the piece, ids in the piece


class ByteBpe:
    """Encoder for the byte-level vocabulary, given as the texts of its two files."""

    def __init__(self, ranks: bytes, rules: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._fast = tiktoken.Encoding(
            "byte_bpe", pat_str=_SPLIT, special_tokens=_SPECIAL,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        )
        self._rules, self._complete = rules, None

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space over hundreds of thousands of characters
            self._complete = self._complete or Tokenizer.from_str(self._rules)
            return np.array(self._complete.encode(text, add_special_tokens=False).ids, np.uint32)


def read_byte_vocabulary(folder: str | None = None) -> tuple[bytes, str]:
    """Both files of the byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as rules:
            return ranks.read(), rules.read()


class OpenSequences:
    """Sequences by the room left in them, under a segment tree that counts them."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self._leaves
        while at:
            self._count[at] += change
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        """Note that ``sequence`` has this much room."""
        self._with_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and its room."""
        at = size + self._leaves
        while not self._count[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._count[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._add(room, -1)
        return self._with_room[room].pop(), room


def best_fit(sizes: list[int], length: int = SEQUENCE_LENGTH) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of documents of these ``sizes`` once."""
    full: list[list[Piece]] = []
    rests: list[Piece] = []
    for document, size in enumerate(sizes):
        cut = size - size % length
        full += [[(document, at, length)] for at in range(0, cut, length)]
        if cut < size:
            rests.append((document, cut, size - cut))
    packed: list[list[Piece]] = []
    room_in: list[int] = []
    tree = OpenSequences(length)
    for piece in sorted(rests, key=lambda p: -p[2]):
        found = tree.take_tightest(piece[2])
        if found is None:
            found = len(packed), length
            packed.append([])
            room_in.append(length)
        sequence, room = found
        packed[sequence].append(piece)
        room_in[sequence] = room - piece[2]
        if room_in[sequence]:
            tree.put(sequence, room_in[sequence])
    return full + _without_gaps(packed, room_in, length)


def _without_gaps(packed: list[list[Piece]], room_in: list[int], length: int) -> list[list[Piece]]:
    """The sequences with their room filled from the emptiest of them; the last get lengths that are powers of two."""
    done = [s for s, room in zip(packed, room_in, strict=True) if not room]
    partial = sorted((room, i) for i, room in enumerate(room_in) if room)
    filled, left = divmod(sum(length - room for room, _ in partial), length)
    gaps = [(packed[i], room) for room, i in partial[:filled]]
    gaps += [([], 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    loose = [piece for _, i in partial[filled:] for piece in packed[i]]
    for sequence, room in gaps:
        while room:
            document, at, size = loose.pop()
            taken = min(size, room)
            sequence.append((document, at, taken))
            room -= taken
            if taken < size:
                loose.append((document, at + taken, size - taken))
        done.append(sequence)
    return done


def pack_documents(docs: DataFrame, vocabulary: tuple[bytes, str], length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of all ``docs (doc_id, text)``, each with its place in a sequence of at most ``length`` ids.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids``
    are little-endian unsigned 32-bit integers.
    """
    names = [field.split()[0] for field in _PIECES.split(", ")]

    def pieces_of(doc_ids: list[int], ids: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        rows = []
        sequences = best_fit([len(i) for i in ids], length)
        for sequence, pieces in enumerate(sequences, first_sequence):
            offset = 0
            for document, start, size in pieces:
                cut = ids[document][start : start + size].tobytes()
                rows.append((doc_ids[document], start, size, len(ids[document]), sequence, offset, cut))
                offset += size
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names), first_sequence + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(*vocabulary)
        next_sequence = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        waiting = 0
        for part in (p for batch in batches for p in slices(batch)):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4", copy=False))
                waiting += len(ids[-1])
                if waiting >= _IDS_AT_ONCE:
                    made, next_sequence = pieces_of(doc_ids, ids, next_sequence)
                    yield made
                    doc_ids, ids, waiting = [], [], 0
        if ids:
            yield pieces_of(doc_ids, ids, next_sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and report place, size and checksum of every piece."""
    pieces = pack_documents(input_table(spark, data_dir, "documents"), read_byte_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Packing: every id once, next to no padding, and the ids of the published library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logstats.llm import packing

VOCABULARY = packing.read_byte_vocabulary()
ENCODER = packing.ByteBpe(*VOCABULARY)
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_packed(sizes, sequences, length):
    """Every id lies in one piece, and every sequence needs no padding."""
    pieces = defaultdict(list)
    for sequence in sequences:
        filled = sum(size for _, _, size in sequence)
        assert filled == length or (filled < length and filled & (filled - 1) == 0)
        for document, start, size in sequence:
            assert size > 0
            pieces[document].append((start, size))
    for document, size in enumerate(sizes):
        at = 0
        for start, cut in sorted(pieces[document]):
            assert start == at
            at += cut
        assert at == size


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 70), max_size=60), st.sampled_from([1, 2, 7, 16, 33]))
def test_every_id_once_without_padding(sizes, length):
    check_packed(sizes, packing.best_fit(sizes, length), length)


def test_finds_the_tightest_sequence():
    draw = random.Random(5)
    for length in (1, 2, 3, 16, 1024):
        tree, rooms = packing.OpenSequences(length), []
        for sequence in range(300):
            room = draw.randint(1, length)
            tree.put(sequence, room)
            rooms.append(room)
            size = draw.randint(1, length)
            found = tree.take_tightest(size)
            fitting = [r for r in rooms if r >= size]
            assert (found and found[1]) == (min(fitting) if fitting else None)
            if found:
                rooms.remove(found[1])


def test_documents_that_fit_stay_whole():
    # 5 + 3 and 4 + 4 fill two sequences of 8; the document of 20 gives two full ones and joins the one of 4.
    pieces = [p for s in packing.best_fit([5, 4, 3, 20, 4, 4], 8) for p in s]
    assert sorted(pieces) == [(0, 0, 5), (1, 0, 4), (2, 0, 3), (3, 0, 8), (3, 8, 8), (3, 16, 4), (4, 0, 4), (5, 0, 4)]


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40))
def test_any_text_gives_the_librarys_ids(text):
    assert ENCODER.encode(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_whole_documents_can_be_put_together_again(docs, monkeypatch):
    monkeypatch.setattr(packing, "_IDS_AT_ONCE", 3000)
    # Made up for the test: special tokens, odd signs, a run of line breaks too long for the fast path.
    odd = ["", None, "a<|endoftext|>b", "  two  spaces\n\n", "漢字かな 🙂👍🏽 ½²", "\n" * 1_200_000, "word " * 9000]
    rows = [*enumerate(odd), *((i, f"text {i} " * (i % 300)) for i in range(100, 400)), (100, "again"), (100, "again")]
    table = docs(rows).withColumnRenamed("source", "length").withColumnRenamed("lang", "ids").repartition(3)
    got = packing.pack_documents(table, VOCABULARY).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert len(ids) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at == 1024 or (at < 1024 and at & (at - 1) == 0)
    for doc_id, text in (r for r in rows if r[0] != 100):
        pieces = sorted(whole[doc_id])
        ids = [i for _, piece, _ in pieces for i in piece]
        assert ids == [*LIBRARY.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {p[2] for p in pieces} == {len(ids)}
    assert sum(size for start, ids, size in whole[100] if start == 0) == sum(len(ids) for _, ids, _ in whole[100])


def test_empty_table(docs):
    assert packing.pack_documents(docs([]), VOCABULARY).count() == 0

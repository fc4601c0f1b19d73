"""Encoding and decoding against the published tokenizer LIBRARY."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logstats.llm import bpe

# Made up for the test: scripts, contractions, control characters and special tokens in running text.
ODD_TEXTS = [
    "", "  ", " Hello  World's été 123!\n ΑΣ <|endoftext|>x İ", "a" * 3000 + "b", "\x1c a\x1db\x85c d",
    "don't we'll 're''s ½²Ⅷ १२ 漢字かな 🙂👍🏽", "THEY'VE it’s <|startoftext|><|endoftext|>", "\x00\x01 a\x7f",
]


LIBRARY = Tokenizer.from_file(bpe.vocabulary_path())


def ids_of(text: str) -> list[int]:
    return np.frombuffer(bpe.codec(bpe.read_vocabulary()).encode([text])[0], "<i4").tolist()


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40))
def test_any_text_gives_the_librarys_ids(text):
    assert ids_of(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=3))
def test_short_words_by_tiktoken_give_the_same_ids(texts):
    texts = [*texts, *ODD_TEXTS, "twenty-one " * 9 + "é" * 101]
    got = bpe.codec(bpe.read_vocabulary(), bpe.ShortWordBpe).encode(texts)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in got] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_latin_letter_in_a_word():
    words = [f"{before}{chr(c)}{after}" for c in range(0x21, 0x250) for before, after in (("", ""), ("a", "b"), ("a", "."), ("", "'s"))]
    assert ids_of(" ".join(words)) == LIBRARY.encode(" ".join(words), add_special_tokens=False).ids


def test_short_latin_pieces_are_split_together():
    encoder = bpe.ShortWordBpe(bpe.read_vocabulary())
    encoder.split = None  # the rules engine, which takes one piece at a time
    letters = [c for c in map(chr, range(0x21, 0x250)) if max(c.lower()) < "\u0250"]
    text = " ".join(f"{a}{c}{b}" for c in letters for a, b in (("", ""), ("a", "b"), ("1", "."), ("'", "'s"), ("", "''ll_2")))
    assert np.frombuffer(encoder.encode([text])[0], "<i4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_round_through_ids(docs):
    rows = [*enumerate(ODD_TEXTS), (100, None), (100, None)]
    vocabulary = bpe.read_vocabulary()
    table = docs(rows).withColumnRenamed("lang", "ids")  # a column with the result's name is replaced
    got = bpe.decode_ids(bpe.encode_texts(table, vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        want = LIBRARY.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == LIBRARY.decode(want, skip_special_tokens=False)


def test_few_words_are_remembered():
    encoder = bpe.ShortWordBpe(bpe.read_vocabulary())
    for start in range(0, 600_000, 100_000):
        encoder.encode([" ".join(f"w{k}" for k in range(start, start + 100_000))])
        assert len(encoder.cache) <= 300_000


def test_decoding_needs_no_merges():
    tokens = bpe.WordTokens(bpe.read_vocabulary())
    assert tokens.decode(ids_of("ab 1")) == LIBRARY.decode(ids_of("ab 1"), skip_special_tokens=False)
    assert not hasattr(tokens, "pair_keys")


def test_empty_table(docs):
    assert bpe.encode_texts(docs([]), bpe.read_vocabulary()).count() == 0

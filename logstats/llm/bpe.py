"""Byte-pair encoding of whole texts with a published vocabulary, and the way back.

Every distinct word is merged once: a segment tree over the ranks of its
adjacent symbol pairs has the leftmost lowest-ranked pair at its root, and each
merge updates three leaves and the path above them, until no mergeable pair is
left.  The trees of all new words of a batch advance together as array
operations.  Word results are kept in a bounded cache per Python worker.

Empty tables give empty results.  A null text is encoded like an empty one: no
ids.  Texts of any length are encoded whole; rows are independent of each other,
so repeated rows give repeated results.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from logstats.llm.columns import with_columns_from_python
from logstats.session import input_table

VOCABULARY_FILE = "word_bpe_49k.json"
_NO_PAIR = np.int64(1) << 62
_CACHED_WORDS = 200_000
_CHARS_AT_ONCE = 1_000_000
#: Trees that advance together, small enough for the processor's cache.
_TREE_CELLS = 60_000
#: Longer words are left to the trees, whose time hardly grows with the length of a word.
_SHORT_WORD = 100


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, small enough to travel with the tasks."""
    with open(path or vocabulary_path(), encoding="utf-8") as f:
        return f.read()


class WordTokens:
    """The tokens of one vocabulary, which is all that decoding needs."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))


class WordBpe(WordTokens):
    """Encoder and decoder for one vocabulary with word-end marks."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        spec = json.loads(vocabulary)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        # Ids of the characters that stand for bytes, by code point, inside a word and at its end.
        self.inner, self.final = np.zeros((2, 512), np.int64)
        for c in (c for c in ids if len(c) == 1):
            self.inner[ord(c)], self.final[ord(c)] = ids[c], ids[c + end]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.size = len(self.tokens)
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order.astype(np.int64), merged
        # The published rules for folding and splitting text; merging the split words is done here.
        rules = Tokenizer.from_str(vocabulary)
        self.fold, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol pair, or a number above all ranks."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], _NO_PAIR >> 32)

    def _merge_trees(self, words: list[str], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` characters (a power of two), as little-endian int32."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        row = np.repeat(np.arange(n), lengths)
        column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        # One spare column on either side lets the ends have neighbours that pair with nothing.
        symbol = np.full((n, width + 2), -1, np.int64)
        symbol[row, column + 1] = np.where(column == lengths[row] - 1, self.final[text], self.inner[text])
        after = np.tile(np.minimum(np.arange(1, width + 3), width + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(-1, width + 1), 0), (n, 1))
        bits = width.bit_length()

        def leaf(r: np.ndarray, c: np.ndarray) -> np.ndarray:
            return (self._ranks(symbol[r, c], symbol[r, after[r, c]]) << bits) + c

        none = (_NO_PAIR >> 32) << bits
        tree = np.full((n, 2 * width), _NO_PAIR)
        tree[row, width + column] = leaf(row, column + 1)
        at = width
        while at > 1:
            tree[:, at // 2 : at] = np.minimum(tree[:, at : 2 * at : 2], tree[:, at + 1 : 2 * at : 2])
            at //= 2
        live = np.flatnonzero(tree[:, 1] < none)
        while len(live):
            root = tree[live, 1]
            c = root & ((1 << bits) - 1)
            gone, prior = after[live, c], before[live, c]
            symbol[live, c] = self.merged[root >> bits]
            symbol[live, gone] = -1
            beyond = after[live, gone]
            after[live, c] = beyond
            before[live, beyond] = c
            tree[live, width + gone - 1] = _NO_PAIR
            tree[live, width + c - 1] = leaf(live, c)
            has = prior > 0
            tree[live[has], width + prior[has] - 1] = leaf(live[has], prior[has])
            paths = [(live, width + c - 1), (live, width + gone - 1), (live[has], width + prior[has] - 1)]
            for _ in range(bits - 1):
                paths = [(r, p >> 1) for r, p in paths]
                for r, p in paths:
                    tree[r, p] = np.minimum(tree[r, 2 * p], tree[r, 2 * p + 1])
            live = live[tree[live, 1] < none]
        kept = symbol >= 0
        ids = symbol[kept].astype("<i4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, one character a byte; words of like length share their trees."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_width.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        for width, at in by_width.items():
            step = max(1, _TREE_CELLS // width)
            for k in range(0, len(at), step):
                part = at[k : k + step]
                for i, ids in zip(part, self._merge_trees([words[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Cache the ids of text pieces that hold no white space."""
        split = [self._words(c) for c in chunks]
        distinct = list({w for words in split for w in words})
        ids = dict(zip(distinct, self.encode_words(distinct), strict=True))
        self.cache.update((c, b"".join([ids[w] for w in words])) for c, words in zip(chunks, split, strict=True))

    def _words(self, chunk: str) -> list[str]:
        """The words of a piece of text, a character a byte; plain words, with or without a mark behind them, need no rules."""
        if chunk.isalpha():
            if chunk.isascii():
                return [chunk]
            if not _BEYOND_LATIN(chunk):
                return [_as_bytes(chunk)]
        elif chunk[-1:] in _MARKS and chunk[:-1].isalpha():
            if chunk.isascii():
                return [chunk[:-1], chunk[-1]]
            if not _BEYOND_LATIN(chunk):
                return [_as_bytes(chunk[:-1]), chunk[-1]]
        return [w for w, _ in self.split(chunk)]

    def _pieces(self, text: str) -> list[str]:
        # Within Latin letters Python folds as the vocabulary's rules do, only faster.
        if _BEYOND_LATIN(text):
            return self.fold(text).split(" ")
        return text.lower().split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian int32."""
        out: list[bytes] = []
        pending: list[list[str | int]] = []
        chars = 0

        def flush() -> None:
            nonlocal chars
            used = set().union(*pending)
            if len(self.cache) > _CACHED_WORDS:
                # Frequent words are in most batches, so those of this one are worth keeping.
                self.cache = {c: self.cache[c] for c in used.intersection(self.cache)}
            new = used.difference(self.cache)
            for i in new.intersection(self.special.values()):
                self.cache[i] = np.int32(i).astype("<i4").tobytes()
            self._learn(new.difference(self.special.values()))
            out.extend(b"".join(map(self.cache.__getitem__, pieces)) for pieces in pending)
            pending.clear()
            chars = 0

        for text in texts:
            if "<|" in text and self.specials.search(text):
                parts = self.specials.split(text)
                pending.append([p for k, part in enumerate(parts)
                                for p in ([self.special[part]] if k % 2 else self._pieces(part))])
            else:
                pending.append(self._pieces(text))
            chars += len(text)
            if chars >= _CHARS_AT_ONCE:
                flush()
        flush()
        return out


class ShortWordBpe(WordBpe):
    """The same ids with words of common length merged by tiktoken, for jobs that write many ids."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        spec = json.loads(vocabulary)["model"]
        # A space, which no word holds, stands for the end of a word.  Ids rise in the order of merges.
        end = spec["end_of_word_suffix"]
        ranks = {_bytes_of(token.removesuffix(end)) + b" " * token.endswith(end): i
                 for token, i in spec["vocab"].items() if _SPACE not in token}
        self._short = tiktoken.Encoding("word_bpe", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n "]

    def _learn(self, chunks: set[str]) -> None:
        short = [c for c in chunks if len(c) <= _SHORT_WORD]
        if _BEYOND_LATIN("\n".join(short)):
            short = [c for c in short if not _BEYOND_LATIN(c)]
        super()._learn(chunks.difference(short))
        # All pieces are split and merged as one text, with a line end, which no piece holds, behind each.
        ids = self._short.encode_to_numpy(" ".join([*_LATIN_WORDS("\n".join([*short, ""])), ""]))
        ends = 4 * np.flatnonzero(ids == self._line_end)
        data = ids.astype("<i4").tobytes()
        self.cache.update(zip(short, [data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=False)], strict=True))


_BEYOND_LATIN = re.compile("[^\t-\r\x20-\u024f]").search
_MARKS = frozenset(string.punctuation)
_LATIN = [*map(chr, range(0x250))]
_LETTERS, _NUMBERS = ("".join(filter(kind, _LATIN)) for kind in (str.isalpha, str.isnumeric))
#: The vocabulary's rules for splitting lower-case text, within Latin letters; line ends are words of their own.
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|\n|[^\s{_LETTERS}{_NUMBERS}]+").findall
#: Bytes that are no visible characters are written as those from U+0100 on, in order.
_HIDDEN_BYTES = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
_SHOWN_BYTES = {shown: b for b, shown in _HIDDEN_BYTES.items()}
_SPACE = chr(_HIDDEN_BYTES[32])


def _as_bytes(word: str) -> str:
    """The UTF-8 bytes of ``word`` as the characters that stand for them in the vocabulary."""
    return word.encode().decode("latin-1").translate(_HIDDEN_BYTES)


def _bytes_of(token: str) -> bytes:
    """The bytes that the characters of ``token`` stand for."""
    return token.translate(_SHOWN_BYTES).encode("latin-1")


_CODECS: dict[tuple[int, type[WordTokens]], WordTokens] = {}


def codec(vocabulary: str, kind: type[WordTokens] = WordBpe) -> Any:
    """This process's encoder or decoder for a vocabulary file's text, built once."""
    key = hash(vocabulary), kind
    if key not in _CODECS:
        _CODECS[key] = kind(vocabulary)
    return _CODECS[key]


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` in a new column ``ids`` (array of int)."""

    def encode(column: pa.Array) -> Iterator[pa.Array]:
        encoded = codec(vocabulary).encode([t or "" for t in column.to_pylist()])
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        yield pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32())
        )

    return with_columns_from_python(df, text, {ids: T.ArrayType(T.IntegerType())}, encode)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of token-id column ``ids`` in a new column ``text``; null ids give ''."""

    def decode(column: pa.Array) -> Iterator[pa.Array]:
        bpe = codec(vocabulary, WordTokens)
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        yield pa.array([bpe.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return with_columns_from_python(df, ids, {text: T.StringType()}, decode)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and report the count and both digests per document."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(input_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Token files against the tokenizer library, document by document."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from logstats.llm import bpe, token_files
from logstats.session import run_folder


def expected(rows):
    library, start, out = Tokenizer.from_file(bpe.vocabulary_path()), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def read(df):
    return sorted((r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in df.collect())


def test_files_hold_the_librarys_ids_in_order(spark, docs):
    rows = [(7 * k % 401, None if k == 3 else f"Some words, {k} of them. " * (k % 40)) for k in range(401)] + [(500, "é " * 50_000)]
    path = run_folder(spark, "test")
    token_files.write_token_files(docs(rows).repartition(5), bpe.read_vocabulary(), path)
    want = expected(rows)
    assert read(token_files.read_token_files(spark, path)) == want
    assert read(token_files.read_token_files(spark, path, doc_id=300)) == [w for w in want if w[0] == 300]
    assert len(bytes(spark.read.parquet(f"{path}/dictionary").first()[0])) > 0


def test_few_rows_and_none(spark, docs):
    for rows in ([], [(1, None)], [(1, "a"), (2, "b c")]):
        path = run_folder(spark, "test")
        token_files.write_token_files(docs(rows), bpe.read_vocabulary(), path)
        assert read(token_files.read_token_files(spark, path)) == expected(rows)

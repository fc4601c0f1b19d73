"""Exact top-k search by inner product, term at a time.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task's work: every term of the query block's sparse rows scatters its weighted
postings into a dense score array, the best ``k`` of each row are selected by
partition, and the blocks' winners are merged per query.  No block grows with the
data; only their number does.  Terms that most rows hold are added to whole rows of
the array, which costs far less for each score than picking out the rows that hold them.

Vectors that are null or hold a null or non-finite component take no part.  Vectors
may differ in length; missing terms count as 0.  Rows with the query's own id are
never its results.  Of rows that repeat a query id the smallest vector asks; repeated
candidate rows are results of their own.  Ties go to the smaller id.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.session import checkpoint, input_table

_QUERIES_PER_BLOCK = 2048
_CANDIDATES_PER_BLOCK = 2048
_QUERIES_AT_ONCE = 64  # few enough for their scores to stay in the processor's cache from term to term
_FOUND = "query_id long, vec_id long, score long"


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null if one is missing or not finite."""
    wide = vector.cast("array<double>")
    odd = F.exists(wide, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(wide, lambda x: F.floor(x * scale)))


def _postings(weights: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per term: the rows with a weight other than 0, and their weights."""
    weights = weights.combine_chunks() if isinstance(weights, pa.ChunkedArray) else weights
    lengths = weights.value_lengths().to_numpy(zero_copy_only=False)
    values = weights.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    term = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, term, values = (x[values != 0] for x in (row, term, values))
    if not len(row):
        return {}
    order = np.argsort(term, kind="stable")
    terms, starts = np.unique(term[order], return_index=True)
    return {int(t): (row[at], values[at]) for t, at in zip(terms, np.split(order, starts[1:]), strict=True)}


def _score_type(queries: dict, candidates: dict) -> type:
    """32-bit integers if no sum of products can leave their range, else 64-bit ones."""
    def largest(weights: np.ndarray) -> int:
        return max(int(weights.max()), -int(weights.min()))

    most = sum(largest(queries[t][1]) * largest(candidates[t][1]) for t in queries.keys() & candidates.keys())
    return np.int32 if most <= np.iinfo(np.int32).max else np.int64


def _column(length: int, rows: np.ndarray, weights: np.ndarray, kind: type) -> np.ndarray:
    """A term's weights in all rows, 0 in those without it."""
    column = np.zeros(length, kind)
    column[rows] = weights
    return column


def _scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """The score of every candidate for every query, added up term by term."""
    asked, postings = _postings(queries["weights"]), _postings(candidates["weights"])
    kind = _score_type(asked, postings)
    scores = np.zeros((len(queries), len(candidates)), kind)
    common = []
    for term, (rows, weights) in asked.items():
        if term in postings:
            found, posted = postings[term]
            if 8 * len(rows) * len(found) > scores.size:
                common.append((_column(len(queries), rows, weights, kind), _column(len(candidates), found, posted, kind)))
            else:
                scores[np.ix_(rows, found)] += weights[:, None] * posted
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(at, at + _QUERIES_AT_ONCE)
        for weights, posted in common:
            scores[part] += weights[part, None] * posted
    return scores


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The best ``k`` candidates of the block for each of its queries."""
    candidates = candidates.sort_by("id")
    asks, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    scores = _scores(queries, candidates)
    nothing = np.iinfo(scores.dtype).min
    scores[asks[:, None] == ids] = nothing
    k = min(k, len(ids))
    if k and len(asks):
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        row, at = np.nonzero((scores >= least[:, None]) & (scores != nothing))
    else:
        row = at = np.zeros(0, np.int64)
    order = np.lexsort((at, -scores[row, at], row))  # candidates stand in order of their ids
    row, at = row[order], at[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, at = row[best], at[best]
    return pa.table({"query_id": asks[row], "vec_id": ids[at], "score": scores[row, at].astype(np.int64)})


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``candidates`` for each of ``queries``, both ``(id, weights)``.

    Returns ``(query_id, rank, vec_id, score)``, ranks from 1.
    """
    asking = checkpoint(queries.where("weights is not null").groupBy("id").agg(F.min("weights").alias("weights")))
    known = candidates.where("weights is not null")
    query_blocks = max(1, -(-asking.count() // _QUERIES_PER_BLOCK))
    candidate_blocks = max(1, -(-known.count() // _CANDIDATES_PER_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asking.select("id", "weights", block(query_blocks).alias("q"), every(candidate_blocks).alias("c"))
    right = known.select("id", "weights", every(query_blocks).alias("q"), block(candidate_blocks).alias("c"))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(
        lambda asks, rows: _search_block(k, asks, rows), _FOUND
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose id is divisible by 50."""
    rows = input_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), integer_weights(F.col("embedding")).alias("weights")
    )
    return top_k(rows.where("id % 50 = 0"), rows, 5)

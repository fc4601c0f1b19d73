"""Exact de-duplication of documents by content-defined chunk recipes.

White space is left out and each text is cut where its own content says so, so equal
stretches give equal chunks.  A chunk is known by a short fingerprint, and documents
are compared by their ordered lists of fingerprints (their recipes); long texts are
never moved between machines.  Fingerprints are verified over the whole corpus: where
one stands for chunks of different contents, the recipes that hold it are told apart by
the chunks' SHA-256 digests.

Only built-in column expressions are used.  Null texts count as empty, and all empty
texts are equal.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.session import checkpoint, input_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: From 256 characters on a chunk ends at the next mark of punctuation, after 4,096 in any case.
CHUNK = r"(?s).{255,4095}?[.,;:!?、。]|.{1,4096}"


def _recipes(docs: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """Per document: length, digest of the text without white space, and its chunks' fingerprints and digests."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("packed"),
    ).withColumn("chunks", F.regexp_extract_all("packed", F.lit(CHUNK), F.lit(0))).select(
        "doc_id",
        "n_chars",
        F.sha2("packed", 256).alias("text_sha256"),
        F.transform("chunks", fingerprint).alias("recipe"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    )


def _fingerprint(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def duplicate_groups(docs: DataFrame, fingerprint: Callable[[Column], Column] = _fingerprint) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: which document of its group of equal texts stays.

    The longest original text stays, of equally long ones the smallest ``doc_id``.
    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.
    """
    recipes = checkpoint(_recipes(docs, fingerprint))
    chunks = recipes.select("doc_id", F.explode(F.arrays_zip("recipe", "digests")).alias("c")).select(
        "doc_id", F.col("c.recipe").alias("chunk"), F.col("c.digests").alias("digest")
    )
    disputed = chunks.groupBy("chunk").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b")
    doubtful = chunks.join(disputed.select("chunk"), "chunk", "left_semi").select("doc_id").distinct()
    known = recipes.join(doubtful.withColumn("doubtful", F.lit(True)), "doc_id", "left").select(
        "doc_id", "n_chars", "text_sha256",
        F.struct("recipe", F.when(F.col("doubtful"), F.col("digests")).alias("told_apart_by")).alias("identity"),
    )
    groups = known.groupBy("identity").agg(
        F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return known.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose texts differ in white space only."""
    return duplicate_groups(input_table(spark, data_dir, "documents").select("doc_id", "text"))

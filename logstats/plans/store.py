"""Round trips through the stored fact table: Parquet by day and JSON Lines."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.session import input_table, run_folder
from logstats.sources.files import read_fact_table, write_fact_table, write_json_lines

# Columns handed to the other system by the JSON export.
EXPORT_COLUMNS = ["url", "city", "day"]


def read_facts_by_day(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Store the facts partitioned by day, then read them back with the fixed schema.

    With ``days`` only those day folders are listed and read (partition
    pruning shows as ``PartitionFilters`` in the plan).
    """
    path = f"{run_folder(spark, 'fact_store')}/facts"
    write_fact_table(input_table(spark, data_dir, "access_facts"), path)
    return read_fact_table(spark, path, days)


def export_json(spark: SparkSession, facts: DataFrame, path: str,
                columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Write ``columns`` of ``facts`` as JSON Lines and return the objects read back.

    Null values are left out of the objects; writing into an existing folder
    fails.  Text is written as UTF-8, so non-ASCII values survive unchanged.
    """
    write_json_lines(facts, path, columns)
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).json(path)


def export_fact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts' url, city and day exported as JSON Lines and read back."""
    path = f"{run_folder(spark, 'export_fact_json')}/json"
    return export_json(spark, input_table(spark, data_dir, "access_facts"), path)


# Columns of the copy for partners; a URL's query can hold personal data.
SHARED_COLUMNS = ["visitor", "cms_type", "cms_id", "traffic", "city", "time", "day"]

# Names the secret of the pseudonyms to the session that makes the copy.
SHARE_SECRET = "LOGSTATS_SHARE_SECRET"


def keyed_digest(text: Column, key: DataFrame) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal, under a key from :func:`digest_key`."""
    def sha256(data: Column) -> Column:
        return F.sha2(data, 256)

    inner, outer = (key.select(c).scalar() for c in ("inner", "outer"))
    return sha256(F.concat(outer, F.unhex(sha256(F.concat(inner, F.encode(text, "UTF-8"))))))


def digest_key(spark: SparkSession, secret: str) -> DataFrame:
    """``secret`` as the two blocks that HMAC hashes, in one row, so that no plan or event log shows them."""
    key = secret.encode()
    if len(key) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    if len(key) > 64:
        raise ValueError("the secret may have at most 64 bytes")
    blocks = tuple(bytearray(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    return spark.createDataFrame([blocks], "inner binary, outer binary")


def share_facts(facts: DataFrame, secret: str, path: str) -> DataFrame:
    """Write a copy of ``facts`` with pseudonyms for addresses to the new folder ``path`` and return it.

    An address has the same pseudonym on all days and in all copies made with the same ``secret``.  Without
    it no address can be found, not even by trying all of them.
    """
    spark = facts.sparkSession
    shared = facts.withColumn("visitor", keyed_digest(F.col("ip"), digest_key(spark, secret))).select(*SHARED_COLUMNS)
    write_fact_table(shared, path)
    return spark.read.schema(T.StructType([shared.schema[c] for c in SHARED_COLUMNS])).parquet(path).select(*SHARED_COLUMNS)


def fact_share_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the facts for partners, under the secret in ``$LOGSTATS_SHARE_SECRET`` or one made for this run."""
    secret = os.environ.get(SHARE_SECRET) or secrets.token_hex(32)
    return share_facts(input_table(spark, data_dir, "access_facts"), secret, f"{run_folder(spark, 'shared_facts')}/facts")


# Reference SQL (DuckDB).
STORED_FACTS_SQL = "SELECT * FROM access_facts"
EXPORTED_COLUMNS_SQL = "SELECT url, city, day FROM access_facts"

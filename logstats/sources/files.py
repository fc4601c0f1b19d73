"""Readers and writers for files: text, delimited text, CSV, JSON and Parquet.

Every reader returns a DataFrame and every writer takes one; nothing passes
through the driver.  Delimited text is split with built-in expressions rather
than the CSV reader where empty fields must stay empty strings (the CSV reader
turns them into nulls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.schemas import FACT_SCHEMA

INT_DIGITS = r"^[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line in column ``value``."""
    return spark.read.text(path)


def split_delimited(
    lines: DataFrame, schema: T.StructType, sep: str, line_col: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Type delimited lines by position with ``schema``; return (records, skipped).

    ``sep`` is a literal separator (no quoting).  An empty last field counts
    as a field holding ``''``; fields past the schema are ignored.  Integer
    fields must be an optional sign plus digits within range, double fields a
    number (an empty double field is null); string fields are kept exactly.  A
    line with too few fields or a bad integer is skipped and returned in the
    second frame with its reason.
    """
    import re

    fields = F.split(F.col(line_col), re.escape(sep))
    n = len(schema.fields)
    typed = []
    ok = F.size(fields) >= n
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            value = F.when(raw.rlike(INT_DIGITS), raw.try_cast(f.dataType))
            ok = ok & value.isNotNull()
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            value = F.when(raw != "", raw.try_cast(f.dataType))
        else:
            value = raw.cast(f.dataType)
        typed.append(value.alias(f.name))
    with_flag = lines.select(F.col(line_col), *typed, ok.alias("_ok"))
    records = with_flag.where("_ok").select(*[f.name for f in schema.fields])
    skipped = with_flag.where(~F.col("_ok")).select(
        F.col(line_col).alias("line"),
        F.when(F.size(fields) < n, F.lit("too_few_fields"))
        .otherwise(F.lit("bad_integer"))
        .alias("reason"),
    )
    return records, skipped


def write_json_lines(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write JSON Lines; a null value's key is left out; fails if ``path`` exists."""
    out = df.select(*(columns or df.columns))
    out.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)


def write_fact_table(df: DataFrame, path: str, mode: str = "errorifexists", extra_partitions=()) -> None:
    """Write access facts as Parquet folders partitioned by ``day``.

    ``rebalance`` on the partition column lets adaptive execution split a hot
    day into several evenly sized files instead of one task per day; each task
    then sorts its rows by time so the files carry tight min/max statistics for
    time-range filters.  ``mode="overwrite"`` replaces the whole table;
    with ``extra_partitions`` the write replaces only the partitions present in
    ``df`` (dynamic partition overwrite).
    """
    parts = ["day", *extra_partitions]
    out = df.hint("rebalance", *parts).sortWithinPartitions(*parts, "time")
    writer = out.write.mode(mode)
    if extra_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def read_fact_table(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Read the day-partitioned fact store with its fixed schema.

    The schema keeps ``day`` a string (partition inference would make
    ``20240301`` an integer).  A ``days`` filter prunes the other day folders
    before any file is opened.
    """
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return df.select(*FACT_SCHEMA.fieldNames())


def read_parquet_three_ways(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same Parquet data read by format name, by the default format and by path option."""
    by_name = spark.read.format("parquet").load(path)
    by_default = spark.read.load(path)
    by_option = spark.read.format("parquet").option("path", path).load()
    return by_name, by_default, by_option

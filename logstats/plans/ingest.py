"""Log ingestion: raw lines to formatted lines to day-partitioned access facts.

Each step is a DataFrame transform built from the expressions in
:mod:`logstats.functions.logline`; the whole chain runs as narrow stages over
the input files, with one broadcast (or salted) join for the region and one
rebalance before the partitioned write.  Lines that fail a rule are never
dropped silently: they are set aside with the first reason that applies, so
accepted plus set-aside rows always equal the input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.functions.logline import (
    BAD_TIME,
    SITE_PREFIX,
    SITE_ZONE,
    content_segments,
    format_raw_tokens,
    formatted_fields,
    formatted_line,
    log_time_readable,
    log_time_seconds,
    parse_formatted_fields,
    raw_time_text,
    raw_tokens,
)
from logstats.operators.region import lookup_region, require_valid_ranges
from logstats.schemas import FACT_COLUMNS, FACT_SCHEMA, FORMATTED_COLUMNS
from logstats.session import input_table, run_folder
from logstats.sources.files import read_fact_table

# Marks the fallback time given to lines whose time cannot be read.
UNREADABLE_TIME = "1970-01-01 08:00:00"


# ---------------------------------------------------------------- transforms

BARRIER = "_task"


def _filter_barrier():
    """A column that is not deterministic, placed in the parsing projection.

    The optimizer pushes a filter on ``reject_reason`` below every projection
    it can see through, inlining the whole parse into the filter: the parse
    would then run twice per line and the generated code would pass the JVM's
    64 KB method limit.  A non-deterministic column stops the push at the
    parse, so it runs once.  Consumers select their columns and drop it.
    """
    return F.spark_partition_id().alias(BARRIER)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows without a reject reason (the filter stays above the parse, see above)."""
    return parsed.where(F.col("reject_reason").isNull() & (F.col(BARRIER) >= 0))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows with a reject reason (the filter stays above the parse, see above)."""
    return parsed.where(F.col("reject_reason").isNotNull() & (F.col(BARRIER) >= 0))


def format_lines(lines: DataFrame, line_col: str = "line", zone: str = SITE_ZONE,
                 reject_unreadable_time: bool = False) -> DataFrame:
    """Raw lines with the formatted fields and ``reject_reason`` added.

    The tokens are computed in their own projection and every field reads
    them from there, so the split runs once per line.  By default a time that
    cannot be read becomes the epoch and the line is kept; with
    ``reject_unreadable_time`` such a line is set aside as ``bad_time``.
    """
    tokens = lines.withColumn("_tok", raw_tokens(F.col(line_col)))
    time_text = raw_time_text(F.col("_tok"))
    tokens = tokens.withColumn("_secs", log_time_seconds(time_text, zone))
    formatted = tokens.withColumns(format_raw_tokens(F.col("_tok"), F.col("_secs")))
    if reject_unreadable_time:
        formatted = formatted.withColumn(
            "reject_reason",
            F.coalesce(F.col("reject_reason"), F.when(~log_time_readable(time_text), F.lit(BAD_TIME))),
        )
    return formatted.select(
        *[F.col(c) for c in lines.columns], *FORMATTED_COLUMNS, "reject_reason", _filter_barrier()
    )


def parse_clean(lines: DataFrame, line_col: str = "line", prefix: str = SITE_PREFIX) -> DataFrame:
    """Formatted lines with the fact fields (no city yet) and ``reject_reason`` added."""
    staged = lines.withColumn("_fields", formatted_fields(F.col(line_col)))
    staged = staged.withColumn("_segs", content_segments(F.get(F.col("_fields"), 1), prefix))
    parsed = parse_formatted_fields(F.col("_fields"), F.col("_segs"))
    return staged.select(
        *[F.col(c) for c in lines.columns if c != BARRIER],
        *[c.alias(n) for n, c in parsed.items()],
        _filter_barrier(),
    )


def to_facts(parsed: DataFrame, ranges: DataFrame, ranges_size: int | None = None) -> DataFrame:
    """Accepted rows of :func:`parse_clean` as access facts with their city (``ranges_size``: see :func:`lookup_region`)."""
    accepted = accepted_rows(parsed).select(
        *[c for c in FACT_COLUMNS if c != "city"]
    )
    return lookup_region(accepted, ranges, ranges_size=ranges_size).select(*FACT_COLUMNS)


def rejected(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rows set aside, with the columns in ``keep`` and ``reason``."""
    return rejected_rows(parsed).select(*keep, F.col("reject_reason").alias("reason"))


def clean_lines(lines: DataFrame, ranges: DataFrame, line_col: str = "line",
                prefix: str = SITE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(facts, set-aside lines) of formatted log lines."""
    parsed = parse_clean(lines, line_col, prefix)
    keep = [c for c in lines.columns]
    return to_facts(parsed, ranges), rejected(parsed, keep)


def ingest_parsed(raw: DataFrame, line_col: str = "line", zone: str = SITE_ZONE,
                  prefix: str = SITE_PREFIX, reject_unreadable_time: bool = False) -> DataFrame:
    """Raw lines through both the format and the clean rules.

    A raw line under twelve tokens is set aside as ``too_few_fields``;
    otherwise its formatted fields are joined by tabs and judged by the clean
    rules, exactly as if the format job's output had been read back.
    """
    fmt = format_lines(raw, line_col, zone, reject_unreadable_time)
    staged = fmt.select(
        *[F.col(c) for c in raw.columns if c != BARRIER],
        formatted_line(F.col("time"), F.col("url"), F.col("traffic"), F.col("ip")).alias("_tsv"),
        F.col("reject_reason").alias("_fmt_reason"),
    )
    parsed = parse_clean(staged, "_tsv", prefix)
    return parsed.withColumn(
        "reject_reason", F.coalesce(F.col("_fmt_reason"), F.col("reject_reason"))
    ).drop("_tsv", "_fmt_reason")


def ingest_lines(raw: DataFrame, ranges: DataFrame, line_col: str = "line",
                 zone: str = SITE_ZONE, prefix: str = SITE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(facts, set-aside lines) of raw server lines."""
    parsed = ingest_parsed(raw, line_col, zone, prefix)
    return to_facts(parsed, ranges), rejected(parsed, list(raw.columns))


# ---------------------------------------------------------------- jobs


FORMATTED_OUTCOME = "formatted"


def run_format(lines: DataFrame, path: str, line_col: str = "line", zone: str = SITE_ZONE) -> tuple[str, str]:
    """Write formatted lines as tab-separated text, and the short ones beside them, in one pass.

    Returns both folders of text below ``path``.  A line that was set aside is a JSON object with its input columns and
    ``reason``.
    """
    fmt = format_lines(lines, line_col, zone)
    aside = F.to_json(F.struct(*lines.columns, F.col("reject_reason").alias("reason")))
    good = F.col("reject_reason").isNull()
    text = F.when(good, formatted_line(*(F.col(c) for c in FORMATTED_COLUMNS))).otherwise(aside)
    outcome = F.when(good, F.lit(FORMATTED_OUTCOME)).otherwise(F.lit(REJECTED_OUTCOME))
    fmt.select(text.alias("value"), outcome.alias("outcome")).write.partitionBy("outcome").text(path)
    return f"{path}/outcome={FORMATTED_OUTCOME}", f"{path}/outcome={REJECTED_OUTCOME}"


def read_formatted(spark: SparkSession, path: str) -> DataFrame:
    """The lines written by :func:`run_format` as ``time, url, traffic, ip``; a tab can only be part of the URL."""
    fields = r"(?s)^([^\t]*)\t(.*)\t([^\t]*)\t([^\t]*)\z"
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*(F.regexp_extract("value", fields, i).alias(c) for i, c in enumerate(FORMATTED_COLUMNS, 1)))


FACT_OUTCOME = "fact"
REJECTED_OUTCOME = "rejected"


def clean_outcome(parsed: DataFrame, ranges: DataFrame, keep: list[str]) -> DataFrame:
    """Every parsed row with its city and ``outcome``: ``fact`` or ``rejected``.

    Fact rows carry the eight fact columns; rejected rows carry the input
    columns in ``keep`` and ``reason``.  The other columns are null, so a fact
    file never stores the raw line.  Rejected rows go through the region
    lookup too (their address matches nothing useful); that is far cheaper
    than reading and parsing the input a second time.
    """
    located = lookup_region(parsed.drop(BARRIER), ranges)
    ok = F.col("reject_reason").isNull()
    return located.select(
        *[F.when(ok, F.col(c)).alias(c) for c in FACT_COLUMNS if c != "day"],
        *[F.when(~ok, F.col(c)).alias(c) for c in keep],
        F.col("reject_reason").alias("reason"),
        F.when(ok, F.col("day")).alias("day"),
        F.when(ok, F.lit(FACT_OUTCOME)).otherwise(F.lit(REJECTED_OUTCOME)).alias("outcome"),
    )


class RejectedLinesError(ValueError):
    """Raised by a strict run when lines were set aside."""


def run_clean(parsed: DataFrame, ranges: DataFrame, root: str, keep: list[str],
              mode: str = "errorifexists", strict: bool = False, codec: str = "snappy") -> tuple[str, str]:
    """Store facts by day and the set-aside lines in one pass over the input.

    ``mode="overwrite"`` replaces the store at ``root``; ``codec`` is the
    compression of its Parquet files.

    The rows are written once, partitioned by ``outcome`` and ``day``;
    returns the paths of the fact store (``outcome=fact``, partitioned by day)
    and of the set-aside lines (``outcome=rejected``).  With ``strict`` the
    run raises :class:`RejectedLinesError` when any line was set aside,
    after the write, so the lines can be inspected where they were stored.
    """
    out = clean_outcome(parsed, ranges, keep)
    (out.hint("rebalance", "outcome", "day").sortWithinPartitions("outcome", "day", "time")
     .write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy("outcome", "day").parquet(root, compression=codec))
    facts_path, rejects_path = f"{root}/outcome={FACT_OUTCOME}", f"{root}/outcome={REJECTED_OUTCOME}"
    if strict:
        try:
            reasons = parsed.sparkSession.read.parquet(rejects_path).groupBy("reason").count().collect()
        except AnalysisException:
            reasons = []
        if reasons:
            listed = ", ".join(f"{r['reason']}: {r['count']}" for r in reasons)
            raise RejectedLinesError(f"lines set aside in {rejects_path} ({listed})")
    return facts_path, rejects_path



def read_rejected(spark: SparkSession, path: str, keep: list[str]) -> DataFrame:
    """Set-aside lines written by :func:`run_clean`: the input columns and ``reason``."""
    return spark.read.parquet(path).select(*keep, "reason")


def batch_of(log_file) -> F.Column:
    """The ``yyyyMMdd`` file day inside a log file name, or ``''``."""
    return F.regexp_extract(log_file, r"([0-9]{8})", 1)


# Folder name of the batch of log files without a day in their name.
UNDATED_BATCH = "undated"


def load_batch(lines: DataFrame, ranges: DataFrame, root: str, batch: str,
               line_col: str = "line", prefix: str = SITE_PREFIX) -> None:
    """Load one file-day batch of formatted lines into the store at ``root``.

    Rows are written once, under ``batch=<file day>/outcome=<fact|rejected>/
    day=<access day>``.  A rerun replaces the whole batch, also on days that
    a corrected batch no longer has; other batches stay as they are.  A run
    stopped midway is simply run again.  The batch filter includes a plain
    substring test that the Parquet reader can evaluate while scanning.
    """
    in_batch = F.coalesce(batch_of(F.col("log_file")), F.lit("")) == F.lit(batch)
    if batch:
        in_batch = F.col("log_file").contains(batch) & in_batch
    store_batch(parse_clean(lines.where(in_batch), line_col, prefix), ranges, root, batch, lines.columns)


def store_batch(parsed: DataFrame, ranges: DataFrame, root: str, batch: str, keep: list[str]) -> None:
    """Make the store at ``root`` hold exactly these parsed lines for ``batch``."""
    out = clean_outcome(parsed, ranges, keep)
    (out.hint("rebalance", "outcome", "day").sortWithinPartitions("outcome", "day", "time")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("outcome", "day").parquet(f"{root}/batch={batch or UNDATED_BATCH}"))


def batched_facts(spark: SparkSession, root: str) -> DataFrame:
    """All facts of a batch-loaded store, with the ``batch`` that brought them."""
    parts = [T.StructField("batch", T.StringType()), T.StructField("outcome", T.StringType())]
    stored = spark.read.schema(T.StructType(FACT_SCHEMA.fields + parts)).parquet(root)
    return stored.where(F.col("outcome") == FACT_OUTCOME).select(*FACT_COLUMNS, "batch")


def read_batched_store(spark: SparkSession, root: str) -> DataFrame:
    """All facts of a batch-loaded store, without the batch column."""
    return batched_facts(spark, root).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- queries


def log_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw server lines to the four-field tab-separated form.

    Writes the text folder and the set-aside short lines in a new run folder
    and returns the formatted lines as they were written.
    """
    formatted, _ = run_format(input_table(spark, data_dir, "access_log"), f"{run_folder(spark, 'log_format')}/lines")
    return read_formatted(spark, formatted)


def log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted lines to typed access facts stored by day; returns the stored facts."""
    lines = input_table(spark, data_dir, "access_tsv")
    ranges = require_valid_ranges(input_table(spark, data_dir, "ip_ranges"))
    facts_path, _ = run_clean(parse_clean(lines), ranges, f"{run_folder(spark, 'log_clean')}/store", lines.columns)
    return read_fact_table(spark, facts_path)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines straight to stored access facts in one job; returns the stored facts."""
    raw = input_table(spark, data_dir, "access_log")
    ranges = require_valid_ranges(input_table(spark, data_dir, "ip_ranges"))
    facts_path, _ = run_clean(ingest_parsed(raw), ranges, f"{run_folder(spark, 'log_ingest')}/store", raw.columns)
    return read_fact_table(spark, facts_path)


def log_clean_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load formatted logs one file-day batch at a time; returns the stored facts.

    The lines are split by batch once, so that every load reads only its own
    part.  The list of batches is the set of file days, one small row each;
    every batch is then its own Spark job.
    """
    lines = input_table(spark, data_dir, "access_tsv")
    ranges = require_valid_ranges(input_table(spark, data_dir, "ip_ranges"))
    base = run_folder(spark, "log_clean_incremental")
    batch = F.coalesce(batch_of(F.col("log_file")), F.lit(""))
    folder = F.when(batch == "", UNDATED_BATCH).otherwise(batch)
    (lines.withColumn("_batch", folder).hint("rebalance", "_batch")
     .write.partitionBy("_batch").parquet(f"{base}/lines"))
    split = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField("_batch", T.StringType())])).parquet(f"{base}/lines")
    for name in sorted(r[0] for r in split.select("_batch").distinct().collect()):
        part = split.where(F.col("_batch") == name).select(*lines.columns)
        load_batch(part, ranges, f"{base}/store", "" if name == UNDATED_BATCH else name)
    return read_batched_store(spark, f"{base}/store")


def log_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected formatted lines per log file and reason."""
    lines = input_table(spark, data_dir, "access_tsv")
    parsed = parse_clean(lines)
    return (
        rejected_rows(parsed)
        .groupBy("log_file", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def dedupe_deliveries(raw: DataFrame) -> DataFrame:
    """One row per (log_file, line_no), keeping the smallest line text.

    ``min`` is combined map-side, so a file delivered many times shuffles one
    row per position and task, not every copy.
    """
    return raw.groupBy("log_file", "line_no").agg(F.min("line").alias("line"))


def log_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines with re-delivered copies removed."""
    return dedupe_deliveries(input_table(spark, data_dir, "access_log"))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines that arrived in a later day's file than their own day.

    Lines are filtered to the late ones before the distinct count, so only
    that small share is shuffled.
    """
    raw = input_table(spark, data_dir, "access_log")
    fmt = format_lines(raw)
    days = accepted_rows(fmt).where(F.col("time") != UNREADABLE_TIME).select(
        "log_file",
        "line_no",
        F.substring(F.col("log_file"), -8, 8).alias("file_day"),
        F.replace(F.substring("time", 1, 10), F.lit("-"), F.lit("")).alias("access_day"),
    )
    return (
        days.where(F.col("access_day") < F.col("file_day"))
        .groupBy("file_day", "access_day")
        .agg(F.count_distinct("log_file", "line_no").alias("lines"))
    )


def unknown_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the cleaned accesses whose address found no region."""
    lines = input_table(spark, data_dir, "access_tsv")
    ranges = require_valid_ranges(input_table(spark, data_dir, "ip_ranges"))
    facts, _ = clean_lines(lines, ranges)
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count(F.when(F.col("city") == "unknown", 1)).alias("unknown"),
    ).withColumn("unknown_share", F.col("unknown") / F.col("accesses"))


# Reference SQL (DuckDB) for the formatted lines: the raw line is split the
# same way but parsed with DuckDB's own time functions.
FORMATTED_LINES_SQL = r"""
WITH t AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM access_log
)
SELECT
  coalesce(
    strftime(make_timestamp(CAST(epoch_us(try_strptime(
      regexp_extract(tok[4] || ' ' || tok[5], '^[^\[]*\[(.*)\][^\]]*$', 1),
      '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) + 28800000000), '%Y-%m-%d %H:%M:%S'),
    '1970-01-01 08:00:00') AS time,
  replace(tok[12], '"', '') AS url,
  tok[10] AS traffic,
  tok[1] AS ip
FROM t
WHERE len(tok) >= 12
"""

# Reference SQL (DuckDB): formatted lines judged by the cleaning rules.
_CLEAN_RULES_SQL = r"""
  f AS (
    SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fld FROM {source}
  ),
  g AS (
    SELECT *, fld[1] AS time, fld[2] AS url, fld[3] AS traffic_s, fld[4] AS ip,
           len(fld) AS n_fld,
           strpos(fld[2], 'http://www.example.com/') AS p
    FROM f
  ),
  h AS (
    SELECT *,
      CASE WHEN regexp_full_match(traffic_s, '[+-]?[0-9]+') THEN TRY_CAST(traffic_s AS BIGINT) END AS traffic,
      string_split(regexp_replace(substr(url, p + 23), '/+$', ''), '/') AS segs
    FROM g
  ),
  k AS (
    SELECT *,
      CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END AS cid
    FROM h
  ),
  judged AS (
    SELECT *,
      CASE
        WHEN n_fld < 4 THEN 'too_few_fields'
        WHEN traffic IS NULL THEN 'bad_traffic'
        WHEN p = 0 THEN 'foreign_url'
        WHEN len(segs) >= 2 AND cid IS NULL THEN 'bad_content_id'
        WHEN length(time) < 10 THEN 'bad_time'
      END AS reason,
      CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS cms_type,
      CASE WHEN len(segs) >= 2 THEN cid ELSE 0 END AS cms_id
    FROM k
  ),
  ipn AS (
    SELECT *,
      CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
            AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
            AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
        THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT)
      END AS ip_num
    FROM judged WHERE reason IS NULL
  ),
  facts AS (
    SELECT url, cms_type, cms_id, traffic, ip, coalesce(r.city, 'unknown') AS city, time,
           replace(substr(time, 1, 10), '-', '') AS day
    FROM ipn LEFT JOIN ip_ranges r ON ipn.ip_num BETWEEN r.ip_start AND r.ip_end
  )
"""

CLEANED_FACTS_SQL = "WITH" + _CLEAN_RULES_SQL.replace("{source}", "access_tsv") + "SELECT * FROM facts"

REJECTS_PER_FILE_SQL = (
    "WITH" + _CLEAN_RULES_SQL.replace("{source}", "access_tsv")
    + "SELECT log_file, reason, count(*) AS lines FROM judged WHERE reason IS NOT NULL GROUP BY ALL"
)

UNKNOWN_REGION_SHARE_SQL = (
    "WITH" + _CLEAN_RULES_SQL.replace("{source}", "access_tsv")
    + """SELECT day, count(*) AS accesses, count(*) FILTER (WHERE city = 'unknown') AS unknown,
       count(*) FILTER (WHERE city = 'unknown') / count(*) AS unknown_share
       FROM facts GROUP BY day"""
)

FACTS_WITH_FILE_DAY_SQL = (
    "WITH fmt AS (" + FORMATTED_LINES_SQL.replace("AS tok FROM", "AS tok, right(log_file, 8) AS file_day FROM").replace("AS ip\n", "AS ip, file_day\n")
    + "), tsv AS (SELECT concat_ws(chr(9), time, url, traffic, ip) AS line, file_day FROM fmt),"
    + _CLEAN_RULES_SQL.replace("{source}", "tsv").replace("AS day\n", "AS day, file_day\n") + "SELECT * FROM facts"
)

INGESTED_FACTS_SQL = (
    "WITH fmt AS (" + FORMATTED_LINES_SQL + "), tsv AS (SELECT concat_ws(chr(9), time, url, traffic, ip) AS line FROM fmt),"
    + _CLEAN_RULES_SQL.replace("{source}", "tsv") + "SELECT * FROM facts"
)

DEDUPED_DELIVERIES_SQL = """
SELECT log_file, line_no, min(line) AS line FROM access_log GROUP BY log_file, line_no
"""

LATE_LINES_SQL = r"""
WITH t AS (
  SELECT DISTINCT log_file, line_no, line FROM access_log
), tok AS (
  SELECT log_file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM t
), fmt AS (
  SELECT log_file, line_no,
    coalesce(strftime(make_timestamp(CAST(epoch_us(try_strptime(
      regexp_extract(tok[4] || ' ' || tok[5], '^[^\[]*\[(.*)\][^\]]*$', 1),
      '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) + 28800000000), '%Y-%m-%d %H:%M:%S'),
      '1970-01-01 08:00:00') AS time
  FROM tok WHERE len(tok) >= 12
)
SELECT right(log_file, 8) AS file_day, replace(substr(time, 1, 10), '-', '') AS access_day,
       count(DISTINCT (log_file, line_no)) AS lines
FROM fmt
WHERE time <> '1970-01-01 08:00:00' AND replace(substr(time, 1, 10), '-', '') < right(log_file, 8)
GROUP BY ALL
"""

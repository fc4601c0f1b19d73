"""What the servers' raw lines say about the service: speed, bandwidth, links, and whether all logs came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.functions.logline import (
    MIN_RAW_TOKENS,
    bracketed_time_seconds,
    day_of,
    raw_tokens,
    request_target,
    wall_clock_text,
)
from logstats.plans.ingest import UNREADABLE_TIME, accepted_rows, dedupe_deliveries, format_lines
from logstats.session import input_table

OWN_HOST = "www.example.com"
PERCENTS = (50, 95, 99)

# Length of the intervals that bandwidth is billed by, in seconds.
BILLED_INTERVAL = 300

# A line's first quoted part, the word behind it, and its second quoted part.
_REQUEST = r'^[^"]*"([^"]*)"'
_TWO_PARTS = r'^[^"]*"([^"]*)" *([^" ]*)[^"]*"([^"]*)"'


def endpoint_latency(lines: DataFrame) -> DataFrame:
    """Per day and endpoint: requests, exact percentiles of the response time, and the slowest.

    Equal times are counted before anything is ordered, so the running count that finds the percentiles
    sees each distinct time of an endpoint once, however busy it is.
    """
    whole = F.regexp_replace("line", r" +\z", "")
    path = F.regexp_extract(request_target(F.regexp_extract("line", _REQUEST, 1)), r"^[^?]*", 0)
    read = lines.where(F.size(raw_tokens(F.col("line"))) >= MIN_RAW_TOKENS).select(
        day_of(wall_clock_text(bracketed_time_seconds(F.col("line")))).alias("day"),
        request_target(F.regexp_extract("line", _REQUEST, 1)).alias("target"),
        F.regexp_replace(path, r"(?<![^/])[0-9]+(?![^/])", "{id}").alias("endpoint"),
        F.regexp_extract(whole, r"(?:^| )([0-9]+(?:\.[0-9]+)?)\z", 1).try_cast("double").alias("seconds"),
    ).where("target != '' and seconds is not null")
    counts = read.groupBy("day", "endpoint", "seconds").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("day", "endpoint")
    running = counts.select(
        "*", F.sum("n").over(group.orderBy("seconds")).alias("up_to"), F.sum("n").over(group).alias("requests"))
    return running.groupBy("day", "endpoint").agg(
        F.sum("n").alias("requests"),
        *(F.min(F.when(F.col("up_to") * 100 >= F.col("requests") * p, F.col("seconds"))).alias(f"p{p}") for p in PERCENTS),
        F.max("seconds").alias("slowest"))


def endpoint_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times per day and endpoint, to find what keeps users waiting."""
    return endpoint_latency(input_table(spark, data_dir, "access_log"))


def edge_requests(lines: DataFrame) -> DataFrame:
    """Edge lines with both quoted parts: ``time, target, status, referrer``; the others are left out."""
    return lines.where(F.col("line").rlike(_TWO_PARTS)).select(
        wall_clock_text(bracketed_time_seconds(F.col("line"))).alias("time"),
        request_target(F.regexp_extract("line", _TWO_PARTS, 1)).alias("target"),
        F.regexp_extract("line", _TWO_PARTS, 2).alias("status"),
        F.regexp_extract("line", _TWO_PARTS, 3).alias("referrer"))


def url_host(url: F.Column) -> F.Column:
    """The host of a URL in lower case, without user name and port; ``''`` if it has no scheme or host."""
    authority = F.regexp_extract(url, r"^[A-Za-z0-9+.\-]+://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]+\z", ""))


def referrer_hosts(lines: DataFrame, own_host: str = OWN_HOST) -> DataFrame:
    """Per day, the other hosts that sent video visits, ranked by their number."""
    visits = edge_requests(lines).where(F.col("target").rlike(r"(?s)^/video/[0-9]+(/?\z|\?)")).select(
        day_of(F.col("time")).alias("day"), url_host(F.col("referrer")).alias("host"))
    counts = visits.where(~F.col("host").isin("", own_host)).groupBy("day", "host").agg(F.count(F.lit(1)).alias("visits"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("visits"), "host"))
    return counts.withColumn("host_rank", place)


def referrer_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sites that send the most video visits each day."""
    return referrer_hosts(input_table(spark, data_dir, "edge_log"))


def links_to_missing_pages(lines: DataFrame) -> DataFrame:
    """Paths that answer 'not found' and have not worked since, with the pages that link to them."""
    status = F.col("status").try_cast("int")
    read = edge_requests(dedupe_deliveries(lines)).where("target != ''").select(
        F.regexp_extract("target", r"^[^?]*", 0).alias("path"),
        F.when(F.col("referrer").rlike("(?i)^https?://"), F.regexp_extract("referrer", r"^[^#]*", 0)).alias("link_page"),
        F.when(F.col("status") == "404", F.col("time")).alias("missing_at"),
        F.when(status.between(200, 399), F.col("time")).alias("found_at"))
    # Pages and times of a path are few once equal ones are counted.
    pages = read.groupBy("path", "link_page").agg(
        F.count("missing_at").alias("hits"), F.max("missing_at").alias("last_seen"), F.max("found_at").alias("found_at"))
    path = Window.partitionBy("path")
    judged = pages.withColumns({"_missing": F.max("last_seen").over(path), "_found": F.max("found_at").over(path)})
    return judged.where("hits > 0 and link_page is not null and (_found is null or _found <= _missing)").select(
        "path", "link_page", "hits", "last_seen")


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that are not found, and the pages that still link to them."""
    return links_to_missing_pages(input_table(spark, data_dir, "edge_log"))


def billed_bandwidth(lines: DataFrame, percent: int = 95) -> DataFrame:
    """Per month and server: bytes, and the bandwidth that ``percent`` of all five-minute intervals stay within.

    Intervals without traffic count, too: they come before all others, so only their number is needed.
    """
    formatted = accepted_rows(format_lines(dedupe_deliveries(lines))).where(
        (F.col("time") != UNREADABLE_TIME) & F.col("traffic").rlike(r"^[0-9]+\z"))
    second = F.substring("time", 12, 2).cast("int") * 3600 + F.substring("time", 15, 2).cast("int") * 60
    sums = formatted.groupBy(
        F.regexp_extract("log_file", r"([^/]*)/[^/]*\z", 1).alias("server"),
        F.replace(F.substring("time", 1, 7), F.lit("-"), F.lit("")).alias("month"),
        F.substring("time", 1, 10).alias("date"), F.floor(second / BILLED_INTERVAL).alias("interval"),
    ).agg(F.sum(F.col("traffic").try_cast("bigint")).alias("bytes"))
    days = F.dayofmonth(F.last_day(F.to_date("month", "yyyyMM")))
    intervals = days * (86400 // BILLED_INTERVAL)
    group = Window.partitionBy("month", "server")
    placed = sums.select(
        "month", "server", "bytes", intervals.alias("intervals"),
        (F.row_number().over(group.orderBy("bytes")) + intervals - F.count(F.lit(1)).over(group)).alias("place"))
    within = F.min(F.when(F.col("place") * 100 >= F.col("intervals") * percent, F.col("bytes")))
    silent = F.max("intervals") - F.count(F.lit(1))
    billed = F.when(silent * 100 >= F.max("intervals") * percent, F.lit(0)).otherwise(within).cast("bigint")
    return placed.groupBy("month", "server").agg(F.sum("bytes").alias("bytes"), billed.alias(f"p{percent}_bytes")).withColumn(
        "billed_mbps", F.col(f"p{percent}_bytes") * 8 / BILLED_INTERVAL / 1_000_000)


def server_bandwidth_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's billable bandwidth per month by the 95th percentile rule."""
    return billed_bandwidth(input_table(spark, data_dir, "access_log"))


def delivered_logs(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, log and day: lines that arrived, numbers that never did, and lines that came again.

    Every log is expected daily from its first day to the latest day of its source.
    """
    name, day = (F.regexp_extract("log_file", r"(?s)^(.*)-([0-9]{8})\z", part) for part in (1, 2))
    rows = None
    for source, lines in sources.items():
        part = lines.select(F.lit(source).alias("source"), name.alias("log"), F.try_to_date(
            F.when(day != "", day), "yyyyMMdd").alias("date"), "line_no").where("date is not null")
        rows = part if rows is None else rows.unionAll(part)
    files = rows.groupBy("source", "log", "date", "line_no").agg(F.count(F.lit(1)).alias("n")).groupBy("source", "log", "date").agg(
        F.count(F.lit(1)).alias("lines"), (F.max("line_no") - F.count(F.when(F.col("line_no") > 0, 1))).alias("missing"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"))
    latest = F.max("until").over(Window.partitionBy("source"))
    logs = files.groupBy("source", "log").agg(F.min("date").alias("since"), F.max("date").alias("until"))
    expected = logs.select("source", "log", "since", latest.alias("latest")).select(
        "source", "log", F.explode(F.sequence("since", "latest")).alias("date"))
    return expected.join(files, ["source", "log", "date"], "left").select(
        "source", "log", F.date_format("date", "yyyyMMdd").alias("file_day"), F.coalesce("lines", F.lit(0)).alias("lines"),
        "missing", F.coalesce("repeated", F.lit(0)).alias("repeated"))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every server's log arrived each day and without gaps."""
    return delivered_logs({name: input_table(spark, data_dir, name) for name in ("access_log", "edge_log")})


# Reference SQL (DuckDB).
_TIME_SQL = r"""coalesce(make_timestamp(CAST(epoch_us(try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1),
    '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) + 28800000000), TIMESTAMP '1970-01-01 08:00:00')"""

ENDPOINT_LATENCY_SQL = r"""
WITH r AS (
  SELECT strftime({time}, '%Y%m%d') AS day,
         regexp_extract(regexp_extract(line, '^[^"]*"([^"]*)"', 1), '^ *[^ ]+ +([^ ]+)', 1) AS target,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
  FROM access_log
), e AS (
  SELECT day, CAST(tok[-1] AS DOUBLE) AS s,
         array_to_string(list_transform(string_split(string_split(target, '?')[1], '/'),
           lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{id}' ELSE x END), '/') AS endpoint
  FROM r WHERE len(tok) >= 12 AND target <> '' AND regexp_full_match(tok[-1], '[0-9]+(\.[0-9]+)?')
)
SELECT day, endpoint, count(*) AS requests, quantile_disc(s, 0.5) AS p50, quantile_disc(s, 0.95) AS p95,
       quantile_disc(s, 0.99) AS p99, max(s) AS slowest
FROM e GROUP BY day, endpoint
""".replace("{time}", _TIME_SQL)

_EDGE_SQL = r"""
e AS (
  SELECT {time} AS time, regexp_extract(line, '^[^"]*"([^"]*)"', 1) AS request,
         regexp_extract(line, '^[^"]*"[^"]*" *([^" ]*)', 1) AS status,
         regexp_extract(line, '^[^"]*"[^"]*"[^"]*"([^"]*)"', 1) AS referrer,
         regexp_extract(regexp_extract(line, '^[^"]*"([^"]*)"', 1), '^ *[^ ]+ +([^ ]+)', 1) AS target
  FROM {source} WHERE len(string_split(line, '"')) >= 5
)""".replace("{time}", _TIME_SQL)

REFERRER_HOSTS_SQL = "WITH" + _EDGE_SQL.replace("{source}", "edge_log") + r"""
, h AS (
  SELECT strftime(time, '%Y%m%d') AS day,
         lower(regexp_replace(string_split(regexp_extract(referrer, '^[A-Za-z0-9+.-]+://([^/?#]*)', 1), '@')[-1], ':[0-9]+$', '')) AS host
  FROM e WHERE regexp_matches(target, '^/video/[0-9]+(/?$|\?)')
)
SELECT day, host, count(*) AS visits, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, host) AS host_rank
FROM h WHERE host NOT IN ('', 'www.example.com') GROUP BY day, host
"""

BROKEN_LINKS_SQL = "WITH once AS (SELECT min(line) AS line FROM edge_log GROUP BY log_file, line_no)," + _EDGE_SQL.replace("{source}", "once") + r"""
, p AS (SELECT *, string_split(target, '?')[1] AS path FROM e WHERE target <> ''),
b AS (
  SELECT path FROM p GROUP BY path
  HAVING max(time) FILTER (WHERE status = '404') >=
         coalesce(max(time) FILTER (WHERE TRY_CAST(status AS INTEGER) BETWEEN 200 AND 399), TIMESTAMP '0001-01-01')
)
SELECT path, string_split(referrer, '#')[1] AS link_page, count(*) AS hits, strftime(max(time), '%Y-%m-%d %H:%M:%S') AS last_seen
FROM p JOIN b USING (path) WHERE status = '404' AND regexp_matches(referrer, '^https?://', 'i') GROUP BY ALL
"""

BANDWIDTH_SQL = r"""
WITH once AS (SELECT log_file, min(line) AS line FROM access_log GROUP BY log_file, line_no),
t AS (SELECT log_file, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM once),
f AS (
  SELECT string_split(log_file, '/')[-2] AS server, CAST(tok[10] AS BIGINT) AS bytes,
         make_timestamp(CAST(epoch_us(try_strptime(regexp_extract(tok[4] || ' ' || tok[5], '^[^\[]*\[(.*)\][^\]]*$', 1),
           '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) + 28800000000) AS time
  FROM t WHERE len(tok) >= 12 AND regexp_full_match(tok[10], '[0-9]+')
), i AS (
  SELECT server, date_trunc('month', time) AS month, time_bucket(INTERVAL 5 MINUTE, time) AS slot, sum(bytes) AS bytes
  FROM f WHERE time IS NOT NULL GROUP BY ALL
), slots AS (
  SELECT server, month, unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS slot
  FROM (SELECT DISTINCT server, month FROM i)
)
SELECT strftime(month, '%Y%m') AS month, server, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(quantile_disc(coalesce(bytes, 0), 0.95) AS BIGINT) AS p95_bytes,
       quantile_disc(coalesce(bytes, 0), 0.95) * 8 / 300 / 1000000 AS billed_mbps
FROM slots LEFT JOIN i USING (server, month, slot) GROUP BY month, server
"""

DELIVERED_LOGS_SQL = r"""
WITH r AS (
  SELECT source, regexp_extract(log_file, '^(.*)-[0-9]{8}$', 1) AS log, line_no,
         CAST(try_strptime(regexp_extract(log_file, '-([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS d
  FROM (SELECT 'access_log' AS source, log_file, line_no FROM access_log UNION ALL SELECT 'edge_log', log_file, line_no FROM edge_log)
), ok AS (SELECT * FROM r WHERE d IS NOT NULL),
latest AS (SELECT source, max(d) AS latest FROM ok GROUP BY source),
days AS (
  SELECT source, log, CAST(unnest(generate_series(min(d), any_value(latest), INTERVAL 1 DAY)) AS DATE) AS d
  FROM ok JOIN latest USING (source) GROUP BY source, log
)
SELECT source, log, strftime(d, '%Y%m%d') AS file_day, count(DISTINCT line_no) AS lines,
       max(line_no) - count(DISTINCT line_no) AS missing, count(line_no) - count(DISTINCT line_no) AS repeated
FROM days LEFT JOIN ok USING (source, log, d) GROUP BY source, log, d
"""

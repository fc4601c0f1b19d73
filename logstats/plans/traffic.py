"""Traffic analytics over the stored access facts.

Every query is a group-by with map-side combining, so skew on an address or a
video (a gateway can hold a tenth of all rows) only costs one partial row per
task.  Distinct counts are written as one distinct aggregate per group-by,
which Spark runs as a two-level aggregation keyed by the distinct value too,
so no single task sees a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.functions.logline import day_of, hour_of, raw_tokens
from logstats.operators.ranking import top_k_per_group, video_rows
from logstats.operators.region import lookup_region, require_valid_ranges
from logstats.session import input_table

# Addresses kept per day in the top-traffic report.
TOP_IPS = 10

# Lines per day from one address at which it is flagged for review.
CRAWLER_MIN_HITS = 500

# Log2 of the register count of the distinct-visitor sketch (HLL).
VISITOR_SKETCH_LG_K = 12


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "access_facts")


def hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and bytes per day and hour of the stored local time."""
    facts = _facts(spark, data_dir).withColumn("hour", hour_of(F.col("time")))
    return facts.where(F.col("hour").isNotNull()).groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")
    )


def top_ips_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten addresses that drew the most bytes each day."""
    per_ip = _facts(spark, data_dir).groupBy("day", "ip").agg(
        F.coalesce(F.sum("traffic"), F.lit(0).cast("bigint")).alias("bytes"),
        F.count(F.lit(1)).alias("hits"),
    )
    ranked = top_k_per_group(per_ip, ["day"], [F.desc("bytes"), F.asc("ip")], TOP_IPS, "ip_rank")
    return ranked.select("day", "ip", "bytes", "hits", "ip_rank")


def distinct_visitors_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct addresses and visits per video and day."""
    return video_rows(_facts(spark, data_dir)).groupBy("day", "cms_id").agg(
        F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("visits")
    )


def approx_distinct_visitors_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per video and day with a HyperLogLog sketch.

    The DataSketches HLL sketch is a bounded buffer per group (a few KB at
    ``lg_k`` 12) that merges map-side, so the cost does not grow with the
    number of distinct addresses.  Small groups stay in its exact list and set
    modes, so a video with a handful of visitors gets its exact count; large
    groups have a relative standard error of about 1.6%.
    """
    sketch = F.hll_sketch_agg("ip", VISITOR_SKETCH_LG_K)
    return video_rows(_facts(spark, data_dir)).groupBy("day", "cms_id").agg(
        F.hll_sketch_estimate(sketch).alias("visitors"),
        F.count(F.lit(1)).alias("visits"),
    )


def approx_traffic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of bytes per video request, per day.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose rank
    error is one in ``accuracy``; the values it returns are taken from the data.
    """
    rows = video_rows(_facts(spark, data_dir)).where(F.col("traffic").isNotNull())
    p = F.percentile_approx("traffic", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        "day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def daily_content_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, distinct items, bytes and visit share per day and content type."""
    mix = _facts(spark, data_dir).groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("cms_id").alias("items"),
        F.sum("traffic").alias("traffic"),
    )
    day_total = F.sum("visits").over(Window.partitionBy("day"))
    return mix.withColumn("share", F.col("visits") / day_total)


def city_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, bytes and distinct addresses per day and city."""
    return _facts(spark, data_dir).groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("traffic").alias("traffic"),
        F.count_distinct("ip").alias("visitors"),
    )


def video_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per video and day next to the video's visits on the calendar day before.

    After counting, each video has at most one row per day, so the window per
    video is small whatever the video's popularity.
    """
    counts = video_rows(_facts(spark, data_dir)).groupBy("cms_id", "day").agg(
        F.count(F.lit(1)).alias("times")
    )
    date = F.try_to_date(F.col("day"), "yyyyMMdd")
    prev_day = F.replace(F.date_sub(date, 1).cast("string"), F.lit("-"), F.lit(""))
    w = Window.partitionBy("cms_id").orderBy("day")
    prev = F.when(F.lag("day").over(w) == prev_day, F.lag("times").over(w)).otherwise(F.lit(0).cast("bigint"))
    return counts.withColumn("prev_times", prev).withColumn(
        "change", F.col("times") - F.col("prev_times")
    ).select("cms_id", "day", "times", "prev_times", "change")


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, addresses seen for the first time and addresses that came back."""
    pairs = _facts(spark, data_dir).select("day", "ip").distinct()
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_visitors"),
    ).withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))


def fact_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile per day: volume, repeats, missing values, addresses.

    Rows are first grouped on all eight columns (nulls equal), which gives the
    distinct rows with their multiplicity; everything else is summed from that
    smaller table, including the distinct addresses.
    """
    facts = _facts(spark, data_dir)
    groups = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = groups.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("traffic").isNull(), F.col("n"))), F.lit(0)).alias("null_traffic"),
        F.coalesce(
            F.sum(F.when(F.col("city").isNull() | (F.col("city") == "unknown"), F.col("n"))), F.lit(0)
        ).alias("no_city"),
        F.coalesce(F.sum(F.when(F.col("cms_type") == "", F.col("n"))), F.lit(0)).alias("empty_type"),
    )
    ips = groups.groupBy("day").agg(F.count_distinct("ip").alias("ips"))
    return per_day.join(ips, "day").select(
        "day", "rows", "distinct_rows", "null_traffic", "no_city", "empty_type", "ips"
    )


def province_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, visitors and bytes per day and province, looked up afresh by address."""
    facts = _facts(spark, data_dir).select("day", "ip", "traffic")
    ranges = require_valid_ranges(input_table(spark, data_dir, "ip_ranges"))
    located = lookup_region(facts, ranges, fields={"province": "province"})
    return located.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("ip").alias("visitors"),
        F.sum("traffic").alias("traffic"),
    )


def crawler_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with at least 500 lines on a day, with their breadth and night share."""
    facts = _facts(spark, data_dir)
    hour = hour_of(F.col("time"))
    per_ip = facts.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("cms_type", "cms_id").alias("items"),
        F.count(F.when(hour <= 5, 1)).alias("_night"),
    )
    return per_ip.where(F.col("hits") >= CRAWLER_MIN_HITS).select(
        "day", "ip", "hits", "items", (F.col("_night") / F.col("hits")).alias("night_share")
    )


def sample_access_facts(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 20240301) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of the facts.

    Each row is kept independently with probability ``fraction``; the same
    seed over the same stored files keeps the same rows.
    """
    return _facts(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_top_videos(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Videos with at least ``support`` of all video visits, with their visit count.

    Counting per video is combined map-side, so each task holds one counter
    per video it has seen (a hash aggregate that spills if it must) and the
    shuffle carries one row per task and video.  The counts are exact, which
    meets any error bound a heavy-hitter sketch would promise.
    """
    videos = video_rows(_facts(spark, data_dir))
    counts = videos.groupBy("cms_id").agg(F.count(F.lit(1)).alias("est_visits"))
    total = counts.agg(F.sum("est_visits")).scalar()
    return counts.where(F.col("est_visits") >= F.lit(support) * total)


def status_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct addresses per access day and HTTP status class.

    Reads the raw server lines of twelve or more tokens; the day is that of
    the normalized time (``19700101`` for unreadable times), the class is
    ``2xx`` .. ``5xx`` from the status token or ``other``, and bytes count
    only byte fields that are plain digits.  A rising share of ``5xx`` or
    ``4xx`` lines is the first sign of a failing server or a broken link.
    """
    from logstats.plans.ingest import accepted_rows, format_lines

    fmt = accepted_rows(format_lines(input_table(spark, data_dir, "access_log")))
    tok = raw_tokens(F.col("line"))
    status = F.get(tok, 8)
    rows = fmt.select(
        day_of(F.col("time")).alias("day"),
        F.when(status.rlike(r"^[1-5][0-9][0-9]\z"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
        .otherwise(F.lit("other")).alias("status_class"),
        F.when(F.col("traffic").rlike(r"^[0-9]+\z"), F.col("traffic").try_cast("bigint")).alias("bytes"),
        "ip",
    )
    return rows.groupBy("day", "status_class").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("ip").alias("visitors"),
    )


# Reference SQL (DuckDB).
HOURLY_VISITS_SQL = """
SELECT day, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS visits,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_facts
WHERE regexp_full_match(substr(time, 12, 2), '[0-9]{2}') AND CAST(substr(time, 12, 2) AS INTEGER) <= 23
GROUP BY ALL
"""

TOP_IPS_BY_TRAFFIC_SQL = """
SELECT day, ip, bytes, hits, CAST(ip_rank AS INTEGER) AS ip_rank FROM (
  SELECT day, ip, CAST(coalesce(sum(traffic), 0) AS BIGINT) AS bytes, count(*) AS hits,
         row_number() OVER (PARTITION BY day ORDER BY coalesce(sum(traffic), 0) DESC, ip ASC) AS ip_rank
  FROM access_facts GROUP BY day, ip
) WHERE ip_rank <= 10
"""

DISTINCT_VISITORS_SQL = """
SELECT day, cms_id, count(DISTINCT ip) AS visitors, count(*) AS visits
FROM access_facts WHERE cms_type = 'video' GROUP BY day, cms_id
"""

CONTENT_TYPE_MIX_SQL = """
SELECT day, cms_type, count(*) AS visits, count(DISTINCT cms_id) AS items,
       CAST(sum(traffic) AS BIGINT) AS traffic,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM access_facts GROUP BY day, cms_type
"""

CITY_DAILY_TRAFFIC_SQL = """
SELECT day, city, count(*) AS visits, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT ip) AS visitors
FROM access_facts GROUP BY day, city
"""

VIDEO_DAILY_CHANGE_SQL = """
WITH c AS (
  SELECT cms_id, day, count(*) AS times FROM access_facts WHERE cms_type = 'video' GROUP BY ALL
)
SELECT c.cms_id, c.day, c.times, coalesce(p.times, 0) AS prev_times, c.times - coalesce(p.times, 0) AS change
FROM c LEFT JOIN c AS p
  ON p.cms_id = c.cms_id
 AND p.day = strftime(CAST(try_strptime(c.day, '%Y%m%d') AS DATE) - INTERVAL 1 DAY, '%Y%m%d')
"""

NEW_VS_RETURNING_SQL = """
WITH pairs AS (SELECT DISTINCT day, ip FROM access_facts),
first AS (SELECT ip, min(day) AS first_day FROM pairs GROUP BY ip)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE day = first_day) AS new_visitors,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_visitors
FROM pairs JOIN first USING (ip) GROUP BY day
"""

FACT_DAY_PROFILE_SQL = """
WITH g AS (
  SELECT url, cms_type, cms_id, traffic, ip, city, time, day, count(*) AS n
  FROM access_facts GROUP BY ALL
)
SELECT day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n) FILTER (WHERE traffic IS NULL), 0) AS BIGINT) AS null_traffic,
       CAST(coalesce(sum(n) FILTER (WHERE city IS NULL OR city = 'unknown'), 0) AS BIGINT) AS no_city,
       CAST(coalesce(sum(n) FILTER (WHERE cms_type = ''), 0) AS BIGINT) AS empty_type,
       count(DISTINCT ip) AS ips
FROM g GROUP BY day
"""

PROVINCE_DAILY_VISITS_SQL = r"""
WITH f AS (
  SELECT day, ip, traffic,
    CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
          AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
          AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
      THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT)
    END AS ip_num
  FROM access_facts
)
SELECT day, coalesce(r.province, 'unknown') AS province, count(*) AS visits,
       count(DISTINCT ip) AS visitors, CAST(sum(traffic) AS BIGINT) AS traffic
FROM f LEFT JOIN ip_ranges r ON f.ip_num BETWEEN r.ip_start AND r.ip_end
GROUP BY ALL
"""

CRAWLER_CANDIDATES_SQL = """
SELECT day, ip, count(*) AS hits, count(DISTINCT (cms_type, cms_id)) AS items,
       count(*) FILTER (WHERE regexp_full_match(substr(time, 12, 2), '[0-9]{2}')
                        AND CAST(substr(time, 12, 2) AS INTEGER) <= 5) / count(*) AS night_share
FROM access_facts GROUP BY day, ip HAVING count(*) >= 500
"""

HEAVY_HITTER_VIDEOS_SQL = """
SELECT cms_id, count(*) AS est_visits FROM access_facts WHERE cms_type = 'video'
GROUP BY cms_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM access_facts WHERE cms_type = 'video')
"""

STATUS_DAILY_SUMMARY_SQL = r"""
WITH t AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM access_log
), f AS (
  SELECT tok,
    coalesce(
      strftime(make_timestamp(CAST(epoch_us(try_strptime(
        regexp_extract(tok[4] || ' ' || tok[5], '^[^\[]*\[(.*)\][^\]]*$', 1),
        '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) + 28800000000), '%Y-%m-%d %H:%M:%S'),
      '1970-01-01 08:00:00') AS time
  FROM t WHERE len(tok) >= 12
)
SELECT replace(substr(time, 1, 10), '-', '') AS day,
       CASE WHEN regexp_full_match(tok[9], '[1-5][0-9][0-9]') THEN substr(tok[9], 1, 1) || 'xx' ELSE 'other' END
         AS status_class,
       count(*) AS requests,
       CAST(sum(CASE WHEN regexp_full_match(tok[10], '[0-9]+') THEN TRY_CAST(tok[10] AS BIGINT) END) AS BIGINT) AS bytes,
       count(DISTINCT tok[1]) AS visitors
FROM f GROUP BY ALL
"""

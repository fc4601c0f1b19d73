"""Who comes back, how many are there at once, and what they watch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.functions.logline import wall_clock_seconds, wall_clock_text
from logstats.operators.ranking import top_k_per_group
from logstats.operators.sessions import EPOCH_DAY, sessions, video_steps
from logstats.session import input_table

# Successors listed for each video.
SUGGESTIONS = 5

DAY_SECONDS = 86400


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "access_facts")


def _day_text(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd")


def visitor_days(facts: DataFrame) -> DataFrame:
    """Each visitor once for every calendar day with an access: ``(ip, date)``.

    Rows without a readable time or with an impossible day are left out.
    """
    date = F.when(F.col("day").rlike(r"^[0-9]{8}\z"), F.try_to_date(F.col("day"), "yyyyMMdd"))
    return facts.where(F.col("day") != EPOCH_DAY).select("ip", date.alias("date")).where("date is not null").distinct()


def retention(facts: DataFrame) -> DataFrame:
    """Per first day and days since then: how many of that day's new visitors came.

    An address is reduced to the set of its days first, so its volume does not matter.
    """
    visits = visitor_days(facts).groupBy("ip").agg(F.min("date").alias("first"), F.collect_list("date").alias("dates"))
    later = visits.select("first", F.explode("dates").alias("date")).groupBy(
        "first", F.datediff("date", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # The first day itself has every visitor of the cohort.
    size = F.first("visitors").over(Window.partitionBy("first").orderBy("days_later"))
    return later.select(
        _day_text(F.col("first")).alias("cohort_day"), "days_later", size.alias("cohort_size"), "visitors",
        (F.col("visitors") / size).alias("retention"))


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors who first came on a day return on each later day."""
    return retention(_facts(spark, data_dir))


def active_visitors(facts: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Per calendar day, the distinct visitors of the ``spans`` of days that end with it.

    A visit keeps its visitor active for a span of days, or until the next visit takes over.  So each
    visit adds one on its day and takes it away where its own reach ends, and a running sum over
    the calendar counts every visitor once.
    """
    after = F.lead("date").over(Window.partitionBy("ip").orderBy("date"))
    visits = visitor_days(facts).withColumn("after", after)
    changes = [F.struct(F.col("date").alias("date"), *(F.lit(1).alias(name) for name in spans))]
    for name, days in spans.items():
        ends = F.least(F.date_add("date", days), "after")
        changes.append(F.struct(ends.alias("date"), *(F.lit(-1 if name == n else 0).alias(n) for n in spans)))
    daily = visits.select(F.explode(F.array(*changes)).alias("change")).groupBy("change.date").agg(
        *(F.sum(f"change.{name}").alias(name) for name in spans))
    period = visits.agg(F.min("date").alias("low"), F.max("date").alias("high"))
    calendar = period.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("date"))
    # One row a day from here on.
    running = Window.orderBy("date")
    return calendar.join(daily, "date", "left").select(
        _day_text(F.col("date")).alias("day"),
        *(F.sum(F.coalesce(name, F.lit(0))).over(running).alias(name) for name in spans))


def active_visitors_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors for every day of the period."""
    return active_visitors(_facts(spark, data_dir), {"daily": 1, "weekly": 7, "monthly": 28})


def open_sessions(found: DataFrame) -> DataFrame:
    """Per day: sessions open at any time, the most open in one second, and the first such second.

    Sessions are cut at midnight, so that each day is counted by itself; its changes are summed
    per second before they are ordered.
    """
    start, end = wall_clock_seconds(F.col("session_start")), wall_clock_seconds(F.col("session_end"))
    first, last = (F.floor(s / DAY_SECONDS) for s in (F.col("start"), F.col("end")))
    pieces = found.select(start.alias("start"), end.alias("end")).withColumn("date", F.explode(F.sequence(first, last)))
    opened = F.greatest("start", F.col("date") * DAY_SECONDS)
    closed = F.least(F.col("end") + 1, (F.col("date") + 1) * DAY_SECONDS)
    changes = pieces.select("date", F.explode(F.array(
        F.struct(opened.alias("second"), F.lit(1).alias("change"), F.lit(1).alias("new")),
        F.struct(closed.alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
    )).alias("at")).groupBy("date", "at.second").agg(F.sum("at.change").alias("change"), F.sum("at.new").alias("new"))
    running = changes.withColumn("open", F.sum("change").over(Window.partitionBy("date").orderBy("second")))
    return running.groupBy("date").agg(
        F.sum("new").alias("sessions"), F.max(F.struct("open", (-F.col("second")).alias("second"))).alias("peak")
    ).select(
        F.replace(F.substring(wall_clock_text(F.col("date") * DAY_SECONDS), 1, 10), F.lit("-"), F.lit("")).alias("day"),
        "sessions", F.col("peak.open").alias("peak"), wall_clock_text(-F.col("peak.second")).alias("peak_at"))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of visits going on at the same moment of each day."""
    return open_sessions(sessions(_facts(spark, data_dir)))


def next_videos(facts: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """For each video, the ``k`` videos that most viewers went on to watch next.

    Viewers are counted, not steps, so a crawler or gateway weighs no more than anyone else.
    """
    viewers = video_steps(facts).distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("viewers"))
    ranked = top_k_per_group(viewers, ["src"], [F.desc("viewers"), F.asc("dst")], k, "next_rank")
    return ranked.select(F.col("src").alias("cms_id"), F.col("dst").alias("next_cms_id"), "viewers", "next_rank")


def next_video_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five suggestions for each video, by the number of viewers who took that step."""
    return next_videos(_facts(spark, data_dir))


# Reference SQL (DuckDB).
_VISITOR_DAYS_SQL = """
v AS (
  SELECT DISTINCT ip, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM access_facts
  WHERE day <> '19700101' AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)"""

RETENTION_SQL = "WITH" + _VISITOR_DAYS_SQL + """
, c AS (SELECT ip, min(d) AS first FROM v GROUP BY ip),
s AS (SELECT first, count(*) AS n FROM c GROUP BY first)
SELECT strftime(first, '%Y%m%d') AS cohort_day, CAST(d - first AS INTEGER) AS days_later,
       any_value(n) AS cohort_size, count(*) AS visitors, count(*) / any_value(n) AS retention
FROM v JOIN c USING (ip) JOIN s USING (first) GROUP BY first, d
"""

ACTIVE_VISITORS_SQL = "WITH" + _VISITOR_DAYS_SQL + """
, days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT strftime(day, '%Y%m%d') AS day, count(DISTINCT ip) FILTER (WHERE d = day) AS daily,
       count(DISTINCT ip) FILTER (WHERE d > day - 7) AS weekly, count(DISTINCT ip) AS monthly
FROM days LEFT JOIN v ON d <= day AND d > day - 28 GROUP BY days.day
"""

_SESSIONS_SQL = """
r AS (
  SELECT ip, cms_type, cms_id, CAST(epoch(try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec
  FROM access_facts
  WHERE day <> '19700101' AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY sec RANGE UNBOUNDED PRECEDING) AS sid FROM (
    SELECT *, CASE WHEN sec - lag(sec, 1, -9999) OVER (PARTITION BY ip ORDER BY sec) > 1800 THEN 1 ELSE 0 END AS new
    FROM r WHERE sec IS NOT NULL)
)"""

PEAK_SESSIONS_SQL = "WITH" + _SESSIONS_SQL + """
, o AS (SELECT min(sec) AS a, max(sec) AS b FROM s GROUP BY ip, sid),
d AS (SELECT a, b, unnest(generate_series(a // 86400, b // 86400)) AS date FROM o),
p AS (SELECT DISTINCT date, greatest(a, date * 86400) AS second FROM d),
n AS (SELECT date, second, count(*) AS n FROM p JOIN o ON o.a <= second AND o.b >= second GROUP BY ALL)
SELECT strftime(make_timestamp(date * 86400000000), '%Y%m%d') AS day,
       (SELECT count(*) FROM d WHERE d.date = n.date) AS sessions, max(n) AS peak,
       strftime(make_timestamp(arg_min(second, row(-n, second)) * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_at
FROM n GROUP BY date
"""

NEXT_VIDEOS_SQL = "WITH" + _SESSIONS_SQL + """
, steps AS (
  SELECT ip, cms_id AS a, lead(cms_id) OVER (PARTITION BY ip, sid ORDER BY sec, cms_id) AS b FROM s WHERE cms_type = 'video'
), n AS (SELECT a, b, count(DISTINCT ip) AS viewers FROM steps WHERE a <> b GROUP BY a, b)
SELECT a AS cms_id, b AS next_cms_id, viewers, row_number() OVER (PARTITION BY a ORDER BY viewers DESC, b) AS next_rank
FROM n QUALIFY next_rank <= 5
"""

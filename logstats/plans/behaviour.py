"""Visitor behaviour: sessions, video flow, visit forecasts and crawler scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions.logline import (
    MIN_RAW_TOKENS,
    URL_TOKEN,
    hour_of,
    raw_tokens,
)
from logstats.operators.graph import stationary_rank
from logstats.operators.ranking import video_rows
from logstats.operators.sessions import EPOCH_DAY, session_length_distribution, sessions, video_transitions
from logstats.plans.ingest import format_lines
from logstats.session import checkpoint, input_table

LOG = logging.getLogger("logstats")

# Damping of the video flow rank.
DAMPING = 0.85

# Smoothing factor of the visit forecast.
FORECAST_ALPHA = 0.3


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's sessions (30 minutes of silence ends one): span, hits, videos."""
    return sessions(input_table(spark, data_dir, "access_facts"))


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: number of sessions, quantiles of their length and hits, mean hits."""
    return session_length_distribution(input_table(spark, data_dir, "access_facts"))


def video_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of the video-to-video flow within sessions."""
    edges, vertices = video_transitions(input_table(spark, data_dir, "access_facts"))
    return stationary_rank(edges, vertices, DAMPING)


def visit_forecast(facts: DataFrame, alpha: float = FORECAST_ALPHA,
                   last_day: str | None = None) -> DataFrame:
    """Next-day visits of every video: an exponentially weighted mean of all its days.

    Day ``last_day - k`` gets weight ``alpha * (1 - alpha)**k``, which sums to 1
    over all days; a day without visits counts as zero.  That is one aggregation per video with
    no calendar to fill in.  ``last_day`` defaults to the latest day with
    video visits.  Returns ``cms_id, forecast_day, forecast_visits,
    last_day_visits``.
    """
    rows = video_rows(facts).where(F.col("day") != EPOCH_DAY)
    date = F.try_to_date(F.col("day"), "yyyyMMdd")
    dated = rows.select("cms_id", date.alias("date")).where(F.col("date").isNotNull())
    if last_day is None:
        end = dated.agg(F.max("date")).scalar()
    else:
        end = F.to_date(F.lit(last_day), "yyyyMMdd")
    age = F.datediff(end, F.col("date"))
    recent = dated.where(age >= 0).withColumn("age", age)
    counts = recent.groupBy("cms_id", "age").agg(F.count(F.lit(1)).alias("visits"))
    weight = F.pow(F.lit(1 - alpha), F.col("age"))
    per_video = counts.groupBy("cms_id").agg(
        (F.sum(weight * F.col("visits")) * F.lit(alpha)).alias("forecast_visits"),
        F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("visits"))), F.lit(0)).cast("bigint").alias("last_day_visits"),
    )
    next_day = F.replace(F.date_add(end, 1).cast("string"), F.lit("-"), F.lit(""))
    return per_video.select("cms_id", next_day.alias("forecast_day"), "forecast_visits", "last_day_visits")


def video_visit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each video's visits on the day after the last day in the facts."""
    return visit_forecast(input_table(spark, data_dir, "access_facts"))


# ------------------------------------------------------------- crawler model

# Words that crawlers commonly put in their user agent.
BOT_AGENT_WORDS = r"(?i)(bot|crawl|spider|slurp|scrape|fetch|python|curl|wget|java|go-http|headless)"

FEATURES = [
    "log_hits", "log_hits_per_day", "days", "api_share", "night_share", "distinct_path_share",
    "bot_agent_share", "error_share", "no_referrer_share", "agents", "query_share",
]


def address_features(raw: DataFrame) -> DataFrame:
    """Behaviour features per client address from raw lines of 12 or more tokens."""
    fmt = format_lines(raw)
    tok = raw_tokens(F.col("line"), MIN_RAW_TOKENS + 2)
    rows = fmt.where(F.size(tok) >= MIN_RAW_TOKENS).select(
        "ip",
        F.substring("time", 1, 10).alias("date"),
        hour_of(F.col("time")).alias("hour"),
        F.col("url"),
        F.get(tok, URL_TOKEN).alias("url_token"),
        F.get(tok, 6).alias("path"),
        F.get(tok, 8).alias("status"),
        F.get(tok, 12).alias("params"),
        F.regexp_extract(F.col("line"), r'"([^"]*)" "[^"]*" [^ ]+ [^ ]+ [^ ]+ [^ ]+$', 1).alias("agent"),
    )
    per_ip = rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("date").alias("days"),
        F.avg((F.col("url_token") == '"-"').cast("double")).alias("api_share"),
        F.avg((F.col("hour") <= 5).cast("double")).alias("night_share"),
        F.approx_count_distinct("path", 0.05).alias("paths"),
        F.avg(F.col("agent").rlike(BOT_AGENT_WORDS).cast("double")).alias("bot_agent_share"),
        F.avg((F.col("status").try_cast("int") >= 400).cast("double")).alias("error_share"),
        F.avg((F.col("url") == "-").cast("double")).alias("no_referrer_share"),
        F.approx_count_distinct("agent", 0.05).alias("agents"),
        F.avg((F.col("params") != "-").cast("double")).alias("query_share"),
    )
    return per_ip.select(
        "ip",
        F.log1p("hits").alias("log_hits"),
        F.log1p(F.col("hits") / F.col("days")).alias("log_hits_per_day"),
        F.col("days").cast("double").alias("days"),
        F.coalesce("api_share", F.lit(0.0)).alias("api_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        (F.col("paths") / F.col("hits")).alias("distinct_path_share"),
        F.coalesce("bot_agent_share", F.lit(0.0)).alias("bot_agent_share"),
        F.coalesce("error_share", F.lit(0.0)).alias("error_share"),
        F.coalesce("no_referrer_share", F.lit(0.0)).alias("no_referrer_share"),
        F.log1p("agents").alias("agents"),
        F.coalesce("query_share", F.lit(0.0)).alias("query_share"),
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per address: the latest review wins, a tie goes to crawler (1)."""
    return labels.groupBy("ip").agg(
        F.max(F.struct("labeled_at", "is_crawler")).alias("_l")
    ).select("ip", F.col("_l.is_crawler").cast("double").alias("label"))


def in_holdout(ip) -> F.Column:
    """Addresses kept out of training: crc32 of the address text divisible by 5."""
    return F.crc32(ip) % 5 == 0


def train_and_score(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, float | None]:
    """Fit a logistic regression on labelled addresses outside the holdout; score all.

    Returns ``(ip, score, is_crawler)`` for every address and the area under
    the ROC curve on the labelled holdout (None when it lacks either class).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labelled = features.join(latest_labels(labels), "ip")
    train = labelled.where(~in_holdout(F.col("ip")))
    holdout = labelled.where(in_holdout(F.col("ip")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100),
    ])
    model = pipeline.fit(train)

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("score", vector_to_array("probability")[1])

    auc = None
    classes = {r[0] for r in holdout.select("label").distinct().collect()}
    if classes == {0.0, 1.0}:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC"
        ).evaluate(score(holdout))
    scored = score(features).select(
        "ip", "score", (F.col("score") >= 0.5).cast("int").alias("is_crawler")
    )
    return scored, auc


def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler score for every client address in the raw logs, learned from reviewed labels.

    The features, one row per address, are kept, so the logs are read once for
    training, checking and scoring.
    """
    features = checkpoint(address_features(input_table(spark, data_dir, "access_log")))
    scored, auc = train_and_score(features, input_table(spark, data_dir, "crawler_labels"))
    LOG.info("crawler classifier: holdout area under ROC = %s", auc)
    return scored


# Reference SQL (DuckDB): sessions by a running count of session starts.
VISIT_SESSIONS_SQL = """
WITH r AS (
  SELECT ip, cms_type, cms_id,
         CAST(epoch(try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec
  FROM access_facts
  WHERE day <> '19700101'
    AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), t AS (SELECT * FROM r WHERE sec IS NOT NULL),
s AS (
  SELECT ip, sec,
         CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 1800 THEN 1 ELSE 0 END AS flag
  FROM (SELECT DISTINCT ip, sec FROM t) WINDOW w AS (PARTITION BY ip ORDER BY sec)
), g AS (
  SELECT ip, sec, sum(flag) OVER (PARTITION BY ip ORDER BY sec) AS sid FROM s
)
SELECT t.ip,
       strftime(make_timestamp(min(t.sec) * 1000000), '%Y-%m-%d %H:%M:%S') AS session_start,
       strftime(make_timestamp(max(t.sec) * 1000000), '%Y-%m-%d %H:%M:%S') AS session_end,
       count(*) AS hits,
       count(DISTINCT CASE WHEN t.cms_type = 'video' THEN t.cms_id END) AS videos
FROM t JOIN g ON t.ip = g.ip AND t.sec = g.sec
GROUP BY t.ip, g.sid
"""

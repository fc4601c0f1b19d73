"""Structured Streaming jobs over arriving raw log files.

Every job reads a folder of Parquet files with columns ``log_file``,
``line_no`` and ``line`` as a stream and keeps its progress in a checkpoint
folder, so it can be stopped and restarted at any point:

* the file source records which files each micro-batch took;
* stateful operators (distinct positions, running counts) keep their state in
  the checkpoint's state store;
* outputs are either Spark's exactly-once file sink or ``foreachBatch``
  writes that replace exactly the partition of their own batch id, so a batch
  replayed after a failure overwrites itself instead of adding rows twice.

The jobs return the running :class:`~pyspark.sql.streaming.StreamingQuery`;
``available_now=True`` processes everything present and then stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logstats.functions.logline import SITE_PREFIX, SITE_ZONE, wall_clock_seconds, wall_clock_text, zone_offset_seconds
from logstats.operators.ranking import top_k_per_group
from logstats.operators.region import exploded_size
from logstats.operators.sessions import EPOCH_DAY
from logstats.plans.ingest import ingest_parsed, rejected, to_facts
from logstats.schemas import FACT_COLUMNS, FACT_SCHEMA

RAW_SCHEMA = "log_file string, line_no bigint, line string"


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_facts(raw: DataFrame, ranges: DataFrame, zone: str = SITE_ZONE,
                 prefix: str = SITE_PREFIX) -> DataFrame:
    """Accepted access facts of a raw-line stream (rejected lines dropped)."""
    return to_facts(ingest_parsed(raw, "line", zone, prefix), ranges)


def ingest_stream(spark: SparkSession, source: str, ranges: DataFrame, facts_path: str,
                  rejects_path: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raw lines to day-partitioned facts and set-aside lines, exactly once.

    Each micro-batch is parsed once, cached, and written twice: facts under
    ``day=<day>/epoch=<batch id>`` and rejects under ``epoch=<batch id>``,
    both with dynamic partition overwrite, so a replayed batch replaces its
    own output.  The range table is static, so it is counted once, not in every batch.
    """
    raw = raw_stream(spark, source, max_files_per_trigger)
    ranges_size = exploded_size(ranges)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = ingest_parsed(batch, "line").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            facts = to_facts(parsed, ranges, ranges_size).withColumn("epoch", F.lit(epoch_id))
            (facts.hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "epoch").parquet(facts_path))
            bad = rejected(parsed, ["log_file", "line_no", "line"]).withColumn("epoch", F.lit(epoch_id))
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(rejects_path))
        finally:
            parsed.unpersist()

    return _start(raw.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_streamed_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """Facts written by :func:`ingest_stream`, without the batch column."""
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(facts_path).select(*FACT_COLUMNS)


def dedupe_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each (log_file, line_no) downstream once, however late a copy comes.

    The seen positions live in the state store (use the RocksDB provider for
    large state); the file sink commits each batch exactly once.
    """
    raw = raw_stream(spark, source, max_files_per_trigger)
    unique = raw.dropDuplicates(["log_file", "line_no"])
    writer = unique.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, available_now)


def _overwrite_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def video_visits_stream(spark: SparkSession, source: str, ranges: DataFrame, out_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running visits per (day, video); late lines update their own day.

    The counts are streaming state; each trigger replaces the result table
    with the complete, current counts (one row per day and video).
    """
    facts = stream_facts(raw_stream(spark, source, max_files_per_trigger), ranges)
    counts = facts.where(F.col("cms_type") == "video").groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("times")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out_path))
    return _start(writer, checkpoint, available_now)


def city_top_stream(spark: SparkSession, source: str, ranges: DataFrame, out_path: str,
                    checkpoint: str, k: int = 3, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each city's ``k`` most visited videos per day, kept current as lines arrive.

    Visits per (day, city, video) are streaming state; every trigger ranks the
    complete counts and replaces the result table.
    """
    facts = stream_facts(raw_stream(spark, source, max_files_per_trigger), ranges)
    counts = facts.where(F.col("cms_type") == "video").groupBy("day", "city", "cms_id").agg(
        F.count(F.lit(1)).alias("times")
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        ranked = top_k_per_group(batch, ["day", "city"], [F.desc("times"), F.asc("cms_id")], k, "times_rank")
        ranked.select("day", "city", "cms_id", "times", "times_rank").write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def windowed_visits_stream(spark: SparkSession, source: str, ranges: DataFrame, out_path: str,
                           checkpoint: str, window: str = "10 minutes", watermark: str = "2 hours",
                           zone: str = SITE_ZONE, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Visits per content type in event-time windows, closed by a watermark.

    The event time is the access instant (the local wall clock minus the
    site's offset).  A window is written once, when the watermark passes its
    end; lines arriving after that are dropped.  Lines without a readable time
    belong to no window and are left out.  Output rows carry the window
    bounds as local wall-clock text.
    """
    facts = stream_facts(raw_stream(spark, source, max_files_per_trigger), ranges)
    offset = zone_offset_seconds(zone)
    timed = facts.withColumn(
        "event_time", F.timestamp_seconds(wall_clock_seconds(F.col("time")) - F.lit(offset))
    ).where(F.col("event_time").isNotNull() & (F.col("day") != EPOCH_DAY))
    counts = (
        timed.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window), "cms_type")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    out = counts.select(
        wall_clock_text(F.unix_seconds(F.col("window.start")) + F.lit(offset)).alias("window_start"),
        wall_clock_text(F.unix_seconds(F.col("window.end")) + F.lit(offset)).alias("window_end"),
        "cms_type",
        "visits",
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, available_now)

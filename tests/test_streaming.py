"""Streaming jobs across stops and restarts, on files written by the test."""

from __future__ import annotations

import collections
import os
import tempfile

from pyspark.sql import functions as F
from logstats.operators.ranking import city_top_videos
from logstats.plans import ingest
from logstats.session import input_table
from logstats.streaming import jobs


def arrive(spark, raw, folder, part):
    """Write one delivery of raw lines into the stream folder."""
    raw.write.mode("append").parquet(os.path.join(folder, f"delivery={part}"))


def source_and_parts(spark, data_dir):
    raw = input_table(spark, data_dir, "access_log")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    files = sorted(r[0] for r in raw.select("log_file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = raw.where(F.col("log_file").isin(list(half)))
    second = raw.where(~F.col("log_file").isin(list(half)))
    return raw, folder, first, second


def run(start):
    q = start()
    q.awaitTermination()


def test_ingest_survives_restart_without_loss_or_repeats(spark, sf0001):
    raw, src, first, second = source_and_parts(spark, sf0001)
    ranges = input_table(spark, sf0001, "ip_ranges")
    out = tempfile.mkdtemp(prefix="stream-out-")
    facts_path, rejects_path, ckpt = (os.path.join(out, n) for n in ("facts", "rejected", "ckpt"))
    arrive(spark, first, src, 1)

    def start():
        return jobs.ingest_stream(spark, src + "/*", ranges, facts_path, rejects_path, ckpt, max_files_per_trigger=1)

    run(start)
    run(start)
    arrive(spark, second, src, 2)
    run(start)
    want_facts, want_bad = ingest.ingest_lines(raw, ranges)
    got = collections.Counter(map(tuple, jobs.read_streamed_facts(spark, facts_path).collect()))
    assert got == collections.Counter(map(tuple, want_facts.collect()))
    assert spark.read.parquet(rejects_path).count() == want_bad.count()


def test_dedupe_passes_each_position_once(spark, sf0001):
    raw, src, first, second = source_and_parts(spark, sf0001)
    out = tempfile.mkdtemp(prefix="stream-out-")
    arrive(spark, first, src, 1)
    arrive(spark, first.limit(50), src, 2)

    def start():
        return jobs.dedupe_stream(spark, src + "/*", os.path.join(out, "rows"), os.path.join(out, "ckpt"))

    run(start)
    arrive(spark, second, src, 3)
    arrive(spark, raw.limit(100), src, 4)
    run(start)
    got = collections.Counter(
        map(tuple, spark.read.parquet(os.path.join(out, "rows")).select("log_file", "line_no", "line").collect())
    )
    want = collections.Counter(map(tuple, ingest.dedupe_deliveries(raw).collect()))
    assert got == want


def test_running_counts_and_city_top_after_restart(spark, sf0001):
    raw, src, first, second = source_and_parts(spark, sf0001)
    ranges = input_table(spark, sf0001, "ip_ranges")
    out = tempfile.mkdtemp(prefix="stream-out-")
    arrive(spark, first, src, 1)

    def start_counts():
        return jobs.video_visits_stream(spark, src + "/*", ranges, os.path.join(out, "visits"), os.path.join(out, "c1"))

    def start_top():
        return jobs.city_top_stream(spark, src + "/*", ranges, os.path.join(out, "top"), os.path.join(out, "c2"))

    run(start_counts)
    run(start_top)
    arrive(spark, second, src, 2)
    run(start_counts)
    run(start_top)
    facts, _ = ingest.ingest_lines(raw, ranges)
    want_counts = facts.where("cms_type = 'video'").groupBy("day", "cms_id").count()
    got_counts = spark.read.parquet(os.path.join(out, "visits"))
    assert collections.Counter(map(tuple, got_counts.collect())) == collections.Counter(map(tuple, want_counts.collect()))
    got_top = spark.read.parquet(os.path.join(out, "top"))
    assert collections.Counter(map(tuple, got_top.collect())) == collections.Counter(
        map(tuple, city_top_videos(facts, 3).collect())
    )


def test_windowed_visits_close_windows(spark, sf0001):
    raw, src, first, second = source_and_parts(spark, sf0001)
    ranges = input_table(spark, sf0001, "ip_ranges")
    out = tempfile.mkdtemp(prefix="stream-out-")
    arrive(spark, raw, src, 1)
    jobs.windowed_visits_stream(
        spark, src + "/*", ranges, os.path.join(out, "w"), os.path.join(out, "c"), max_files_per_trigger=1
    ).awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "w")).collect()
    assert rows and all(r.visits > 0 and r.window_start < r.window_end for r in rows)
    assert len({(r.window_start, r.cms_type) for r in rows}) == len(rows)

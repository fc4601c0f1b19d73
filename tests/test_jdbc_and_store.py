"""Day swap in a JDBC table, fact-store round trips and the batch loader.

The database is an embedded Derby database in a temporary folder of the test;
all rows are made up for the test.
"""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logstats.plans import ingest
from logstats.schemas import FACT_SCHEMA
from logstats.session import input_table
from logstats.sources.files import read_fact_table, write_fact_table

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def visits(spark, rows):
    return spark.createDataFrame(rows, "day string, cms_id long, times long")


def test_fact_store_prunes_days_and_keeps_day_text(spark, sf0001):
    store = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    facts = input_table(spark, sf0001, "access_facts")
    write_fact_table(facts, store)
    back = read_fact_table(spark, store)
    assert back.schema == FACT_SCHEMA
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, facts.collect()))
    one = read_fact_table(spark, store, ["20240315"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "20240315" in plan
    assert {r.day for r in one.collect()} <= {"20240315"}


def test_batches_rerun_in_any_order_equal_one_pass(spark, sf0001):
    lines = input_table(spark, sf0001, "access_tsv")
    ranges = input_table(spark, sf0001, "ip_ranges")
    store = os.path.join(tempfile.mkdtemp(prefix="batches-"), "store")
    batches = sorted(r[0] for r in lines.select(ingest.batch_of(F.col("log_file"))).distinct().collect())
    for b in reversed(batches):
        ingest.load_batch(lines, ranges, store, b)
    ingest.load_batch(lines, ranges, store, batches[0])
    ingest.load_batch(lines, ranges, store, batches[-1])
    facts, bad = ingest.clean_lines(lines, ranges)
    got = collections.Counter(map(tuple, ingest.read_batched_store(spark, store).collect()))
    assert got == collections.Counter(map(tuple, facts.collect()))
    assert spark.read.parquet(store).where("outcome = 'rejected'").count() == bad.count()


def test_rerun_of_a_corrected_batch_removes_its_old_rows(spark, sf0001):
    ranges = input_table(spark, sf0001, "ip_ranges")
    store = os.path.join(tempfile.mkdtemp(prefix="batches-"), "store")

    def load(batch, *days):  # made-up lines
        rows = [(f"access_{batch}", f"{day} 10:00:00\thttp://www.example.com/video/7\t5\t1.2.3.4") for day in days]
        ingest.load_batch(spark.createDataFrame(rows, "log_file string, line string"), ranges, store, batch)

    load("20240301", "2024-03-01")
    load("20240302", "2024-03-01", "2024-03-02")
    load("20240302", "2024-03-02")
    assert sorted(r.day for r in ingest.read_batched_store(spark, store).collect()) == ["20240301", "20240302"]


def test_clean_replaces_a_store_with_the_chosen_codec(spark, sf0001):
    lines = input_table(spark, sf0001, "access_tsv")
    ranges = input_table(spark, sf0001, "ip_ranges")
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    ingest.run_clean(ingest.parse_clean(lines), ranges, root, lines.columns)
    part = lines.where(F.col("line").contains("2024-03-1"))
    facts_path, _ = ingest.run_clean(ingest.parse_clean(part), ranges, root, lines.columns, mode="overwrite", codec="gzip")
    facts, _ = ingest.clean_lines(part, ranges)
    assert collections.Counter(read_fact_table(spark, facts_path).collect()) == collections.Counter(facts.collect())
    files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".gz.parquet") for f in files)


def test_accepted_plus_rejected_equals_input(spark, sf001):
    raw = input_table(spark, sf001, "access_log")
    ranges = input_table(spark, sf001, "ip_ranges")
    facts, bad = ingest.ingest_lines(raw, ranges)
    assert facts.count() + bad.count() == raw.count()
    lines = input_table(spark, sf001, "access_tsv")
    facts, bad = ingest.clean_lines(lines, ranges)
    assert facts.count() + bad.count() == lines.count()


def test_one_pass_clean_splits_facts_and_rejects(spark, sf001):
    lines = input_table(spark, sf001, "access_tsv")
    ranges = input_table(spark, sf001, "ip_ranges")
    parsed = ingest.parse_clean(lines)
    plan = ingest.clean_outcome(parsed, ranges, lines.columns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("access_tsv.parquet") == 1
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    facts_path, rejects_path = ingest.run_clean(parsed, ranges, root, lines.columns)
    facts, bad = ingest.clean_lines(lines, ranges)
    got = collections.Counter(map(tuple, read_fact_table(spark, facts_path).collect()))
    assert got == collections.Counter(map(tuple, facts.collect()))
    got_bad = collections.Counter(map(tuple, ingest.read_rejected(spark, rejects_path, lines.columns).collect()))
    assert got_bad == collections.Counter(map(tuple, bad.collect()))


def test_strict_clean_raises_when_lines_are_set_aside(spark, sf0001):
    lines = input_table(spark, sf0001, "access_tsv")
    ranges = input_table(spark, sf0001, "ip_ranges")
    root = os.path.join(tempfile.mkdtemp(prefix="strict-"), "store")
    with pytest.raises(ingest.RejectedLinesError):
        ingest.run_clean(ingest.parse_clean(lines), ranges, root, lines.columns, strict=True)
    clean_only = lines.where(F.col("line").startswith("2024-03-0"))
    good = ingest.accepted_rows(ingest.parse_clean(clean_only)).select(*lines.columns)
    root2 = os.path.join(tempfile.mkdtemp(prefix="strict-"), "store")
    facts_path, _ = ingest.run_clean(ingest.parse_clean(good), ranges, root2, lines.columns, strict=True)
    assert read_fact_table(spark, facts_path).count() == good.count()

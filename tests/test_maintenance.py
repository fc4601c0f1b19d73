"""In-place upkeep of a stored fact table: results, reruns, and runs that stop midway."""

from __future__ import annotations

import collections
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from logstats.plans import ingest, store
from logstats.session import input_table
from logstats.sources.files import write_fact_table

from .conftest import assert_same_rows, duck_for


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.collect())


def data_files(location):
    """Each data file below the day folders with its time of change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, files in os.walk(location) for f in files if f.endswith(".parquet")}


@pytest.fixture()
def facts(spark, odd):
    return input_table(spark, odd, "access_facts")


@pytest.fixture()
def fact_store(facts, tmp_path):
    write_fact_table(facts, f"{tmp_path}/facts")
    return f"{tmp_path}/facts"


def test_shared_copy_hides_addresses(spark, facts, tmp_path):
    secret = "made up for this test"
    shared = store.share_facts(facts, secret, f"{tmp_path}/shared")

    def digest(ip):
        return hmac.new(secret.encode(), ip.encode(), hashlib.sha256).hexdigest()

    kept = ["cms_type", "cms_id", "traffic", "city", "time", "day"]
    assert rows_of(shared) == collections.Counter((digest(r[0]), *r[1:]) for r in facts.select("ip", *kept).collect())
    plan = store.keyed_digest(F.col("ip"), store.digest_key(spark, secret))
    shown = facts.select(plan)._jdf.queryExecution().toString()
    assert secret not in shown and bytes(b ^ 0x36 for b in secret.encode()).hex().upper() not in shown.upper()
    for folder, _, files in os.walk(tmp_path):
        for name in files:
            with open(os.path.join(folder, name), "rb") as f:
                assert secret.encode() not in f.read()
    with pytest.raises(ValueError):
        store.digest_key(spark, "short")


def test_formatted_lines_are_text_that_reads_back(spark, odd, tmp_path):
    raw = input_table(spark, odd, "access_log")
    formatted, aside = ingest.run_format(raw, f"{tmp_path}/lines")
    assert_same_rows(ingest.read_formatted(spark, formatted), duck_for(odd), ingest.FORMATTED_LINES_SQL)
    lines = spark.read.text(formatted)
    assert lines.where("size(split(value, '\t')) != 4").count() == 0
    rejected = spark.read.json(aside, schema="log_file string, line_no long, line string, reason string")
    assert lines.count() + rejected.count() == raw.count()
    assert rejected.where("reason = 'too_few_fields' and line is not null").count() == rejected.count() > 0

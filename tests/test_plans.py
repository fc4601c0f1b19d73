"""Physical plan shape of the main queries, and result order where order is promised."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logstats.operators.ranking import city_top_videos, daily_video_traffic, daily_video_visits
from logstats.plans import ingest, learners, traffic
from logstats.session import input_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
NESTED_LOOPS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_once_per_line(spark, sf0001):
    facts, _ = ingest.ingest_lines(input_table(spark, sf0001, "access_log"), input_table(spark, sf0001, "ip_ranges"))
    optimized = facts._jdf.queryExecution().optimizedPlan().toString()
    assert max(len(line) for line in optimized.split("\n")) < 5000


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    facts = input_table(spark, sf0001, "access_facts")
    plan = plan_of(daily_video_visits(facts, "20240315"))
    assert "PushedFilters: [IsNotNull(day), IsNotNull(cms_type), EqualTo(day,20240315), EqualTo(cms_type,video)]" in plan
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint,day:string>" in plan


def test_rankings_are_ordered(spark, sf001):
    facts = input_table(spark, sf001, "access_facts")
    rows = daily_video_visits(facts, "20240315").collect()
    assert [(-r.times, r.cms_id) for r in rows] == sorted((-r.times, r.cms_id) for r in rows)
    rows = daily_video_traffic(facts, "20240315").collect()
    key = [(r.traffics is None, -(r.traffics or 0), r.cms_id) for r in rows]
    assert key == sorted(key)


def test_learner_sorts(spark, sf001):
    asc = [r.name for r in learners.learners_sorted_by_name(spark, sf001).collect()]
    desc = [r.name for r in learners.learners_sorted_by_name(spark, sf001, descending=True).collect()]
    assert asc == sorted(asc) and desc == sorted(desc, reverse=True)
    rows = learners.learners_sorted_name_id(spark, sf001).collect()
    key = [(r.name, -r.id) for r in rows]
    assert key == sorted(key)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    facts = input_table(spark, sf001, "access_facts")
    base = sorted(map(tuple, city_top_videos(facts, 3).collect()), key=repr)
    spread = sorted(map(tuple, city_top_videos(facts.repartition(37, "ip"), 3).collect()), key=repr)
    assert base == spread


def test_city_counts_sum_to_video_visits(spark, sf001):
    facts = input_table(spark, sf001, "access_facts")
    per_city = facts.where("cms_type = 'video' AND day = '20240315'").groupBy("city", "cms_id").count()
    summed = {r.cms_id: r.total for r in per_city.groupBy("cms_id").agg(F.sum("count").alias("total")).collect()}
    assert summed == {r.cms_id: r.times for r in daily_video_visits(facts, "20240315").collect()}

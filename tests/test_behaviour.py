"""Sessions, video flow rank, forecasts, the crawler model and the approximate queries.

Each is checked against reference SQL, a brute-force computation in plain
Python, or its stated error bound.
"""

from __future__ import annotations

import collections
import datetime
import math
import zlib

import pytest
from pyspark.sql import functions as F

from logstats.operators.graph import stationary_rank
from logstats.plans import behaviour, traffic
from logstats.session import input_table

from .conftest import assert_same_rows, duck_for


def test_visit_sessions_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_same_rows(behaviour.visit_sessions(spark, data), duck_for(data), behaviour.VISIT_SESSIONS_SQL)


def brute_force_edges(rows):
    """Transitions by walking each address's rows in time order, in plain Python."""
    by_ip = collections.defaultdict(list)
    for ip, time, cms_type, cms_id, day in rows:
        if day == "19700101":
            continue
        try:
            t = datetime.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            continue
        by_ip[ip].append((t, cms_type, cms_id))
    edges = collections.Counter()
    vertices = set()
    for items in by_ip.values():
        items.sort(key=lambda x: (x[0], x[2]))
        session, last_t = [], None
        sessions = []
        for t, kind, cid in items:
            if last_t is not None and (t - last_t).total_seconds() > 1800:
                sessions.append(session)
                session = []
            session.append((t, kind, cid))
            last_t = t
        sessions.append(session)
        for s in sessions:
            videos = [cid for t, kind, cid in sorted(s, key=lambda x: (x[0], x[2])) if kind == "video"]
            vertices.update(videos)
            for a, b in zip(videos, videos[1:]):
                if a != b:
                    edges[(a, b)] += 1
    return edges, vertices


def power_rank(edges, vertices, d=0.85, rounds=2000):
    n = len(vertices)
    out = collections.Counter()
    for (s, _), w in edges.items():
        out[s] += w
    r = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        dangling = sum(r[v] for v in vertices if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in vertices}
        for (s, t), w in edges.items():
            new[t] += d * r[s] * w / out[s]
        r = new
    return r


def test_rank_on_made_up_graph(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 1), (4, 1, 2)], "src long, dst long, weight long")
    vertices = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "cms_id long")
    got = {r.cms_id: r.rank for r in stationary_rank(edges, vertices).collect()}
    want = power_rank(collections.Counter({(1, 2): 3, (2, 1): 1, (2, 3): 1, (4, 1): 2}), {1, 2, 3, 4, 5})
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)


def test_forecast_matches_brute_force(spark, sf001):
    facts = input_table(spark, sf001, "access_facts")
    got = {r.cms_id: r for r in behaviour.visit_forecast(facts).collect()}
    rows = facts.where("cms_type = 'video' AND day <> '19700101'").select("cms_id", "day").collect()
    days = collections.Counter((r.cms_id, datetime.datetime.strptime(r.day, "%Y%m%d").date()) for r in rows)
    last = max(d for _, d in days)
    alpha = behaviour.FORECAST_ALPHA
    want = collections.defaultdict(float)
    for (cid, d), c in days.items():
        want[cid] += alpha * (1 - alpha) ** (last - d).days * c
    assert set(got) == set(want) == {cid for cid, _ in days}
    assert any((last - max(d for c, d in days if c == cid)).days >= 21 for cid in got)
    assert all(abs(got[c].forecast_visits - want[c]) < 1e-9 for c in want)
    assert {r.forecast_day for r in got.values()} == {(last + datetime.timedelta(days=1)).strftime("%Y%m%d")}


def test_forecast_beats_flat_average_on_held_out_day(spark, sf01_or_skip):
    facts = input_table(spark, sf01_or_skip, "access_facts").where("day <> '19700101'")
    last = facts.where("cms_type = 'video'").agg(F.max("day")).first()[0]
    prev = (datetime.datetime.strptime(last, "%Y%m%d") - datetime.timedelta(days=1)).strftime("%Y%m%d")
    fc = behaviour.visit_forecast(facts.where(F.col("day") <= prev), last_day=prev)
    actual = facts.where((F.col("day") == last) & (F.col("cms_type") == "video")).groupBy("cms_id").agg(
        F.count(F.lit(1)).alias("actual")
    )
    hist = facts.where((F.col("day") <= prev) & (F.col("cms_type") == "video")).groupBy("cms_id").agg(
        (F.count(F.lit(1)) / F.countDistinct("day")).alias("flat")
    )
    joined = fc.join(actual, "cms_id", "full").join(hist, "cms_id", "left").fillna(0.0)
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast_visits") - F.col("actual"))).alias("ewma"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
    ).first()
    assert errors.ewma <= errors.flat


@pytest.fixture(scope="module")
def sf01_or_skip(data_root):
    import os

    path = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("sf0.1 tables not present")
    return path


def test_crawler_classifier_quality(spark, sf01_or_skip):
    features = behaviour.address_features(input_table(spark, sf01_or_skip, "access_log"))
    labels = input_table(spark, sf01_or_skip, "crawler_labels")
    scored, auc = behaviour.train_and_score(features, labels)
    rows = scored.collect()
    assert len(rows) == len({r.ip for r in rows})
    assert all(0.0 <= r.score <= 1.0 and r.is_crawler == int(r.score >= 0.5) for r in rows)
    holdout = [r for r in behaviour.latest_labels(labels).collect() if zlib.crc32(r.ip.encode()) % 5 == 0]
    if min(sum(r.label == 1 for r in holdout), sum(r.label == 0 for r in holdout)) >= 20:
        assert auc >= 0.85


def test_latest_label_wins_ties_to_crawler(spark):
    # Addresses and review labels made up for the test.
    rows = [
        ("1.1.1.1", 0, datetime.datetime(2024, 4, 1), "a"),
        ("1.1.1.1", 1, datetime.datetime(2024, 4, 2), "a"),
        ("2.2.2.2", 0, datetime.datetime(2024, 4, 3), "a"),
        ("2.2.2.2", 1, datetime.datetime(2024, 4, 3), "b"),
        ("3.3.3.3", 1, datetime.datetime(2024, 4, 5), "a"),
        ("3.3.3.3", 0, datetime.datetime(2024, 4, 6), "b"),
    ]
    df = spark.createDataFrame(rows, "ip string, is_crawler int, labeled_at timestamp, labeler string")
    got = {r.ip: r.label for r in behaviour.latest_labels(df).collect()}
    assert got == {"1.1.1.1": 1.0, "2.2.2.2": 1.0, "3.3.3.3": 0.0}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_visitors_within_bounds(spark, data_root, scale):
    import os

    data = os.path.join(data_root, scale)
    if not os.path.isdir(data):
        pytest.skip(f"{scale} tables not present")
    exact = {(r.day, r.cms_id): (r.visitors, r.visits) for r in traffic.distinct_visitors_per_video(spark, data).collect()}
    approx = {(r.day, r.cms_id): (r.visitors, r.visits) for r in traffic.approx_distinct_visitors_per_video(spark, data).collect()}
    assert set(exact) == set(approx)
    errors = []
    for k, (v, n) in exact.items():
        est, visits = approx[k]
        assert visits == n
        if v == 1:
            assert est == 1
        errors.append(abs(est - v) / v)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_percentiles_within_rank_bound(spark, sf001):
    rows = input_table(spark, sf001, "access_facts").where("cms_type = 'video' AND traffic IS NOT NULL")
    values = collections.defaultdict(list)
    for r in rows.select("day", "traffic").collect():
        values[r.day].append(r.traffic)
    for r in traffic.approx_traffic_percentiles(spark, sf001).collect():
        vs = sorted(values[r.day])
        n = len(vs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vs
            lo = vs.index(got) + 1
            hi = n - vs[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = traffic.sample_access_facts(spark, sf001)
    b = traffic.sample_access_facts(spark, sf001)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    n = input_table(spark, sf001, "access_facts").count()
    assert abs(len(ra) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    full = collections.Counter(tuple(r) for r in input_table(spark, sf001, "access_facts").collect())
    assert not (collections.Counter(ra) - full)


def test_session_length_distribution_within_rank_bound(spark, sf001):
    sessions = behaviour.visit_sessions(spark, sf001).collect()
    per_day = collections.defaultdict(lambda: ([], []))
    fmt = "%Y-%m-%d %H:%M:%S"
    for r in sessions:
        start = datetime.datetime.strptime(r.session_start, fmt)
        end = datetime.datetime.strptime(r.session_end, fmt)
        per_day[start.strftime("%Y%m%d")][0].append(int((end - start).total_seconds()))
        per_day[start.strftime("%Y%m%d")][1].append(r.hits)
    rows = behaviour.session_lengths(spark, sf001).collect()
    assert {r.day for r in rows} == set(per_day)
    for r in rows:
        lengths, hits = (sorted(v) for v in per_day[r.day])
        n = len(lengths)
        assert r.sessions == n and abs(r.avg_hits - sum(hits) / n) < 1e-9
        for values, q, got in ((lengths, 0.5, r.p50_seconds), (lengths, 0.9, r.p90_seconds),
                               (lengths, 0.99, r.p99_seconds), (hits, 0.5, r.p50_hits), (hits, 0.9, r.p90_hits)):
            assert got in values
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1

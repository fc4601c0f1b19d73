"""Parsing rules of raw and formatted log lines, on small rows built here.

The log lines below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logstats.plans.ingest import format_lines, ingest_parsed, parse_clean

P = "http://www.example.com/"


def raw(ip="10.12.200.200", time="[10/Nov/2016:00:01:02 +0800]", size="655", url=f'"{P}video/4500"'):
    t1, t2 = time.split(" ", 1) if " " in time else (time, "")
    return f'{ip} - - {t1} {t2} "GET /x HTTP/1.1" 200 {size} "www.example.com" {url} - "agent a b" "-"'


def formatted(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    return [tuple(r) for r in format_lines(df).select("time", "url", "traffic", "ip", "reject_reason").collect()]


@pytest.mark.parametrize(
    "time,expected",
    [
        ("[10/Nov/2016:00:01:02 +0800]", "2016-11-10 00:01:02"),
        ("[1/Nov/2016:00:01:02 +0800]", "2016-11-01 00:01:02"),
        ("[09/Nov/2016:16:01:02 +0000]", "2016-11-10 00:01:02"),
        ("[10/nov/2016:00:01:02 -0130]", "2016-11-10 09:31:02"),
        ("[31/Nov/2016:00:01:02 +0800]", "1970-01-01 08:00:00"),
        ("[30/Feb/2024:00:01:02 +0800]", "1970-01-01 08:00:00"),
        ("[??/???/????:??:??:?? +0800]", "1970-01-01 08:00:00"),
        ("[10/Nov/2016:00:01:02 GMT]", "1970-01-01 08:00:00"),
        ("[10/Nov/2016:00:01:02 +0800", "1970-01-01 08:00:00"),
        ("[10/Mar/2024:02:30:00 +0800]", "2024-03-10 02:30:00"),
    ],
)
def test_time_normalized_to_site_zone(spark, time, expected):
    assert formatted(spark, [raw(time=time)])[0][0] == expected


def test_time_does_not_depend_on_session_zone(spark):
    lines = [raw(time="[10/Mar/2024:02:30:00 +0800]"), raw(time="[10/Mar/2024:07:30:00 +0000]")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(formatted(spark, lines))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == ["2024-03-10 02:30:00", "2024-03-10 15:30:00"]


def test_format_fields_and_short_lines(spark):
    rows = formatted(spark, [raw(url='"http://a.b/"x"'), "only three tokens", "", raw() + "   "])
    assert rows[0][1:4] == ("http://a.b/x", "655", "10.12.200.200")
    assert rows[1][4] == "too_few_fields" and rows[2][4] == "too_few_fields"
    assert rows[3][4] is None and rows[3][3] == "10.12.200.200"


def clean(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    cols = ["cms_type", "cms_id", "traffic", "ip", "time", "day", "reject_reason"]
    return [tuple(r) for r in parse_clean(df).select(*cols).collect()]


T = "2024-03-01 10:21:50"


@pytest.mark.parametrize(
    "rest,expected",
    [
        ("video/4500", ("video", 4500, None)),
        ("video/45/", ("video", 45, None)),
        ("video/45/x", ("video", 45, None)),
        ("video/-3", ("video", -3, None)),
        ("video", ("", 0, None)),
        ("video/", ("", 0, None)),
        ("", ("", 0, None)),
        ("/12", ("", 12, None)),
        ("video//12", ("video", None, "bad_content_id")),
        ("video/45?a=b", ("video", None, "bad_content_id")),
        ("course/list", ("course", None, "bad_content_id")),
        ("video/x12", ("video", None, "bad_content_id")),
        ("video/99999999999999999999", ("video", None, "bad_content_id")),
    ],
)
def test_content_from_url(spark, rest, expected):
    row = clean(spark, [f"{T}\t{P}{rest}\t10\t1.2.3.4"])[0]
    assert (row[0], row[1], row[6]) == expected


@pytest.mark.parametrize(
    "line,reason",
    [
        (f"{T}\t{P}video/1\t10", "too_few_fields"),
        (f"{T}\t{P}video/1\t10\t", "too_few_fields"),
        (f"{T}\t{P}video/1\t-\t1.2.3.4", "bad_traffic"),
        (f"{T}\t{P}video/1\t1.5\t1.2.3.4", "bad_traffic"),
        (f"{T}\t{P}video/1\t 12 \t1.2.3.4", "bad_traffic"),
        (f"{T}\t{P}video/1\t9223372036854775808\t1.2.3.4", "bad_traffic"),
        (f"{T}\thttp://other.example.org/video/1\t10\t1.2.3.4", "foreign_url"),
        (f"{T}\tHTTP://WWW.EXAMPLE.COM/video/1\t10\t1.2.3.4", "foreign_url"),
        (f"2024-03\t{P}video/1\t10\t1.2.3.4", "bad_time"),
        (f"{T}\t{P}video/x\t-\t1.2.3.4", "bad_traffic"),
        ("", "too_few_fields"),
    ],
)
def test_first_failing_reason(spark, line, reason):
    assert clean(spark, [line])[0][6] == reason


def test_accepted_fields(spark):
    rows = clean(spark, [f"{T}\t{P}video/7\t+12\t1.2.3.4\textra", f"{T}\t{P}code/3\t0\t "])
    assert rows[0] == ("video", 7, 12, "1.2.3.4", T, "20240301", None)
    assert rows[1][3] == " " and rows[1][6] is None


def test_ingest_equals_format_then_clean(spark):
    lines = [raw(), raw(size="-"), raw(url='"-"'), raw(url=f'"{P}video/x"'), raw(time="[bad +0800]"), "a b c"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    direct = [tuple(r) for r in ingest_parsed(df).select("cms_id", "time", "reject_reason").collect()]
    assert [r[2] for r in direct] == [None, "bad_traffic", "foreign_url", "bad_content_id", None, "too_few_fields"]
    assert direct[4][1] == "1970-01-01 08:00:00"
    fmt = format_lines(df).where(F.col("reject_reason").isNull())
    tsv = fmt.select(F.concat_ws("\t", "time", "url", "traffic", "ip").alias("line"))
    via = [tuple(r) for r in parse_clean(tsv).select("cms_id", "time", "reject_reason").collect()]
    assert via == direct[:5]


def test_unreadable_time_can_be_set_aside(spark):
    lines = [raw(), raw(time="[bad +0800]"), raw(time="[30/Feb/2024:00:01:02 +0800]")]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    kept = [r.reject_reason for r in format_lines(df).collect()]
    strict = [r.reject_reason for r in format_lines(df, reject_unreadable_time=True).collect()]
    assert kept == [None, None, None]
    assert strict == [None, "bad_time", "bad_time"]


def test_traffic_sum_overflow_raises(spark):
    from logstats.operators.ranking import daily_video_traffic

    big = 9223372036854775807
    facts = spark.createDataFrame(
        [("u", "video", 1, big, "1.1.1.1", "c", "t", "20240315"), ("u", "video", 1, 1, "1.1.1.1", "c", "t", "20240315")],
        "url string, cms_type string, cms_id long, traffic long, ip string, city string, time string, day string",
    )
    with pytest.raises(Exception, match="(?i)overflow"):
        daily_video_traffic(facts, "20240315").collect()

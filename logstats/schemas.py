"""Schemas of the fact table, the result tables and the example records.

Record definitions are plain dataclasses; :func:`schema_of` turns one into a
Spark ``StructType`` so that a reader can take its schema from the record
definition instead of repeating it.
"""

from __future__ import annotations

import dataclasses
import datetime
import typing

from pyspark.sql import types as T

# The access fact: one accepted log line, partitioned on disk by ``day``.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("cms_type", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("traffic", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The four-field formatted line written by the format job.
FORMATTED_COLUMNS = ["time", "url", "traffic", "ip"]

# Result tables of the daily report.
VISITS_TABLE = "day_video_access_topn_stat"
CITY_TABLE = "day_video_city_access_topn_stat"
TRAFFIC_TABLE = "day_video_traffics_topn_stat"

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("times", T.LongType()),
    ]
)
CITY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("times", T.LongType()),
        T.StructField("times_rank", T.IntegerType()),
    ]
)
TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("traffics", T.LongType()),
    ]
)


@dataclasses.dataclass
class Learner:
    """A learner record from pipe-separated text."""

    id: int
    name: str
    phone: str
    email: str


@dataclasses.dataclass
class Payment:
    """A course payment; ``amountPaid`` is negative for refunds."""

    transactionId: int
    customerId: int
    itemId: int
    amountPaid: float


_PY_TO_SPARK = {
    int: T.IntegerType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    datetime.date: T.DateType(),
    datetime.datetime: T.TimestampType(),
}


def schema_of(record: type) -> T.StructType:
    """StructType of a dataclass, fields in declaration order, all nullable.

    ``int`` maps to a 32-bit integer, as a JVM ``Int`` field would.
    """
    hints = typing.get_type_hints(record)
    fields = []
    for f in dataclasses.fields(record):
        py_type = hints[f.name]
        if py_type not in _PY_TO_SPARK:
            raise TypeError(f"unsupported field type {py_type!r} for {f.name}")
        fields.append(T.StructField(f.name, _PY_TO_SPARK[py_type], True))
    return T.StructType(fields)

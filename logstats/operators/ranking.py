"""Counting and ranking building blocks for the daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1.. within each group by ``order``, keeping numbers <= k.

    ``row_number`` followed by a filter on it lets Spark insert a group limit
    before the shuffle, so each task sends at most ``k`` rows per group and a
    hot group never moves more than that.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def video_rows(facts: DataFrame, day: str | None = None, content_type: str = "video") -> DataFrame:
    """Facts of one content type (exact match), optionally of one day.

    Both predicates reach the Parquet scan: ``day`` prunes partitions of a
    day-partitioned store, ``cms_type`` is pushed into the row-group filter.
    """
    cond = F.col("cms_type") == F.lit(content_type)
    if day is not None:
        cond = (F.col("day") == F.lit(day)) & cond
    return facts.where(cond)


def daily_video_visits(facts: DataFrame, day: str, n: int | None = None) -> DataFrame:
    """Visits (log lines) per video on ``day``, most visited first, ties by id."""
    out = (
        video_rows(facts, day)
        .groupBy("day", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"))
        .orderBy(F.desc("times"), F.asc("cms_id"))
    )
    return out.limit(n) if n else out


def daily_video_traffic(facts: DataFrame, day: str, n: int | None = None) -> DataFrame:
    """Bytes served per video on ``day``, largest first (nulls last), ties by id.

    The sum runs in ANSI mode, so an overflow raises instead of wrapping.
    """
    out = (
        video_rows(facts, day)
        .groupBy("day", "cms_id")
        .agg(F.sum("traffic").alias("traffics"))
        .orderBy(F.desc_nulls_last("traffics"), F.asc("cms_id"))
    )
    return out.limit(n) if n else out


def city_top_videos(facts: DataFrame, k: int = 3, day: str | None = None) -> DataFrame:
    """The ``k`` most visited videos of each (day, city), ranked from 1.

    Counting is combined map-side, so a city with a third of all lines still
    shuffles one row per (task, video); the ranking then sees one row per
    video and the group limit keeps ``k`` of them.
    """
    counts = (
        video_rows(facts, day)
        .groupBy("day", "city", "cms_id")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    ranked = top_k_per_group(
        counts, ["day", "city"], [F.desc("times"), F.asc("cms_id")], k, "times_rank"
    )
    return ranked.select("day", "city", "cms_id", "times", "times_rank")

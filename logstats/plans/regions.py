"""Region table queries: validation, compaction and cities looked up again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators.region import (
    lookup_region,
    merge_adjacent_ranges,
    range_findings,
)
from logstats.schemas import FACT_COLUMNS
from logstats.session import input_table


def ip_ranges_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings that make the region table unfit: inverted, out of space, overlapping.

    The jobs that look regions up call
    :func:`~logstats.operators.region.require_valid_ranges`, which fails the
    run when this report is not empty.
    """
    return range_findings(input_table(spark, data_dir, "ip_ranges"))


def ip_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region table compacted into maximal blocks of equal attributes."""
    return merge_adjacent_ranges(input_table(spark, data_dir, "ip_ranges"))


def refresh_cities(facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Facts with the city looked up again and ``changed`` marking a new value."""
    looked = lookup_region(
        facts.withColumn("_old_city", F.col("city")), ranges, fields={"city": "city"}
    )
    return looked.select(
        *FACT_COLUMNS, (~F.col("city").eqNullSafe(F.col("_old_city"))).alias("changed")
    )


# Reference SQL (DuckDB).
RANGE_FINDINGS_SQL = """
SELECT range_id, 'inverted' AS problem, CAST(NULL AS BIGINT) AS other_range_id FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT range_id, 'out_of_space', NULL FROM ip_ranges
WHERE ip_start < 0 OR ip_start > 4294967295 OR ip_end < 0 OR ip_end > 4294967295
UNION ALL
SELECT a.range_id, 'overlap', b.range_id FROM ip_ranges a JOIN ip_ranges b
  ON a.range_id <> b.range_id AND a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end
 AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
"""

MERGED_RANGES_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(ip_end) OVER w + 1 = ip_start THEN 0 ELSE 1 END AS new_block
  FROM ip_ranges WINDOW w AS (PARTITION BY province, city, isp ORDER BY ip_start, ip_end)
), b AS (
  SELECT *, sum(new_block) OVER (PARTITION BY province, city, isp ORDER BY ip_start, ip_end) AS blk FROM o
)
SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, province, city, isp, count(*) AS ranges
FROM b GROUP BY province, city, isp, blk
"""

REFRESHED_CITIES_SQL = r"""
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
          AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
          AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
      THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT)
    END AS ip_num
  FROM access_facts
)
SELECT url, cms_type, cms_id, traffic, ip, coalesce(r.city, 'unknown') AS city, time, day,
       coalesce(r.city, 'unknown') IS DISTINCT FROM f.city AS changed
FROM f LEFT JOIN ip_ranges r ON f.ip_num BETWEEN r.ip_start AND r.ip_end
"""

"""Learner profiles from JSON Lines with an inferred schema.

Schema inference is a distributed pass over every line (not a sample); the
resulting columns are the union of the keys found, in name order, with whole
numbers as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# View name under which profiles are queried in SQL.
PROFILE_VIEW = "profiles"

# The SQL filter over the profile view.
PROFILES_OVER_30_STATEMENT = "SELECT * FROM profiles WHERE age > 30"


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from JSON Lines files at ``path``, schema inferred from all lines."""
    return spark.read.option("samplingRatio", 1.0).json(path)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The top-level fields of ``df``: name, type in SQL notation and nullability."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "name string, type string, nullable boolean")


def age_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per age; missing and null ages form one group."""
    return profiles.groupBy("age").count()


def age_plus_ten(profiles: DataFrame) -> DataFrame:
    return profiles.select("name", (F.col("age") + 10).alias("age2"))


def older_than(profiles: DataFrame, age: int = 19) -> DataFrame:
    return profiles.where(F.col("age") > age)


def over_30_sql(spark: SparkSession, profiles: DataFrame) -> DataFrame:
    """Profiles over 30, answered by a SQL statement over a named view."""
    profiles.createOrReplaceTempView(PROFILE_VIEW)
    return spark.sql(PROFILES_OVER_30_STATEMENT)


# Reference SQL (DuckDB), reading the JSON text independently.
_PROFILE_FIELDS_SQL = """
SELECT
  json_extract(line, '$.address') IS NOT NULL AND json_type(line, '$.address') = 'OBJECT' AS has_address,
  json_extract_string(line, '$.address.city') AS city,
  json_extract_string(line, '$.address.province') AS province,
  TRY_CAST(json_extract(line, '$.age') AS BIGINT) AS age,
  json_extract_string(line, '$.favorite_color') AS favorite_color,
  TRY_CAST(json_extract(line, '$.learner_id') AS BIGINT) AS learner_id,
  json_extract_string(line, '$.name') AS name,
  json_extract_string(line, '$.note') AS note,
  CAST(json_extract(line, '$.tags') AS VARCHAR[]) AS tags
FROM profile_lines
"""

PROFILE_AGE_COUNTS_SQL = f"SELECT age, count(*) AS count FROM ({_PROFILE_FIELDS_SQL}) GROUP BY age"
PROFILE_AGE_PLUS_TEN_SQL = f"SELECT name, age + 10 AS age2 FROM ({_PROFILE_FIELDS_SQL})"

"""Course payments: comma-separated text typed by position or by header.

Payments join the learner records (who paid) and the access facts (what the
paid item was watched), always aggregating each side on the join key first so
the join moves one row per key.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators.ranking import video_rows
from logstats.schemas import Payment, schema_of
from logstats.session import input_table
from logstats.sources.files import split_delimited

PAYMENT_SCHEMA = schema_of(Payment)

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_payments_by_position(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Payments typed by position with the explicit payment schema; no header.

    Header lines and lines with under four fields or non-integer ids are
    skipped; an empty amount is null.
    """
    records, _ = split_delimited(lines, PAYMENT_SCHEMA, ",", line_col)
    return records


def read_payments_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines typed by position with an explicit schema."""
    return parse_payments_by_position(input_table(spark, data_dir, "payment_lines"), "line")


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payment CSV files whose first line is a header; types inferred from all values.

    Every file's header is checked: reading fails if one names other columns
    or has them in another order.
    """
    return spark.read.csv(path, header=True, inferSchema=True, enforceSchema=False)


def bind_record(df: DataFrame, record: type) -> DataFrame:
    """Bind columns to a record definition by name; raise if a field is missing.

    ``DataFrame.to`` would fill a missing nullable field with nulls, so the
    names are checked first.
    """
    names = [f.name for f in dataclasses.fields(record)]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot bind to {record.__name__}: missing field(s) {missing}")
    return df.to(schema_of(record))


def payment_item_ids(payments: DataFrame) -> DataFrame:
    """Each payment bound to the payment record and mapped to its item id."""
    return bind_record(payments, Payment).select("itemId")


def unique_payments(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Well-formed payments, one per transaction id (the smallest line wins).

    Ids are 64-bit integers and the amount a decimal or empty; anything else,
    header lines included, is skipped.  Amounts stay decimal so sums are exact.
    """
    f = F.split(F.col(line_col), ",")
    ids = [F.get(f, i) for i in range(3)]
    amount = F.get(f, 3)
    ok = F.size(f) >= 4
    for v in ids:
        ok = ok & v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()
    ok = ok & ((amount == "") | amount.rlike(_DECIMAL))
    typed = lines.where(ok).select(
        F.col(line_col).alias("line"),
        ids[0].try_cast("bigint").alias("transaction_id"),
        ids[1].try_cast("bigint").alias("customer_id"),
        ids[2].try_cast("bigint").alias("item_id"),
        F.when(amount != "", amount.try_cast("decimal(38,6)")).alias("amount"),
    )
    first = typed.groupBy("transaction_id").agg(
        F.min(F.struct("line", "customer_id", "item_id", "amount")).alias("p")
    )
    return first.select("transaction_id", "p.customer_id", "p.item_id", "p.amount")


def course_payments_vs_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid item: payments, revenue, video visits and distinct visitors."""
    pays = unique_payments(input_table(spark, data_dir, "payment_lines")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("revenue")
    )
    visits = video_rows(input_table(spark, data_dir, "access_facts")).groupBy(
        F.col("cms_id").alias("item_id")
    ).agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("ip").alias("visitors"))
    return pays.join(visits, "item_id", "left").select(
        "item_id",
        "payments",
        "revenue",
        F.coalesce("visits", F.lit(0).cast("bigint")).alias("visits"),
        F.coalesce("visitors", F.lit(0).cast("bigint")).alias("visitors"),
    )


def learner_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paying customer: name, number of payments and total paid."""
    totals = unique_payments(input_table(spark, data_dir, "payment_lines")).groupBy(
        "customer_id"
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("total_paid"))
    lines = input_table(spark, data_dir, "learner_lines")
    keyed = lines.select(
        "line",
        F.split(F.col("line"), r"\|").alias("f"),
    )
    valid = keyed.where(
        (F.size("f") >= 4) & F.get("f", 0).rlike(_INTEGER) & F.get("f", 0).try_cast("bigint").isNotNull()
    )
    names = valid.groupBy(F.get("f", 0).try_cast("bigint").alias("customer_id")).agg(
        F.min(F.struct("line", F.get("f", 1).alias("name"))).alias("r")
    ).select("customer_id", "r.name")
    return totals.join(names, "customer_id", "left").select(
        "customer_id", "name", "payments", "total_paid"
    )


# Reference SQL (DuckDB).
PAYMENTS_BY_POSITION_SQL = """
WITH s AS (SELECT string_split(line, ',') AS f FROM payment_lines)
SELECT CAST(f[1] AS INTEGER) AS transactionId, CAST(f[2] AS INTEGER) AS customerId,
       CAST(f[3] AS INTEGER) AS itemId, CASE WHEN f[4] <> '' THEN TRY_CAST(f[4] AS DOUBLE) END AS amountPaid
FROM s
WHERE len(f) >= 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

_UNIQUE_PAYMENTS_SQL = """
WITH s AS (SELECT line, string_split(line, ',') AS f FROM payment_lines),
ok AS (
  SELECT line, CAST(f[1] AS BIGINT) AS transaction_id, CAST(f[2] AS BIGINT) AS customer_id,
         CAST(f[3] AS BIGINT) AS item_id, CASE WHEN f[4] <> '' THEN CAST(f[4] AS DECIMAL(38,6)) END AS amount
  FROM s
  WHERE len(f) >= 4
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]+(\\.[0-9]+)?'))
),
pay AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line) = 1)
"""

COURSE_PAYMENTS_VS_VISITS_SQL = _UNIQUE_PAYMENTS_SQL + """
, v AS (SELECT cms_id, count(*) AS visits, count(DISTINCT ip) AS visitors
        FROM access_facts WHERE cms_type = 'video' GROUP BY cms_id)
SELECT item_id, count(*) AS payments, CAST(sum(amount) AS DOUBLE) AS revenue,
       coalesce(any_value(v.visits), 0) AS visits, coalesce(any_value(v.visitors), 0) AS visitors
FROM pay LEFT JOIN v ON v.cms_id = pay.item_id
GROUP BY item_id
"""

LEARNER_PAYMENT_TOTALS_SQL = _UNIQUE_PAYMENTS_SQL + """
, ls AS (SELECT line, string_split(line, '|') AS f FROM learner_lines),
lrn AS (
  SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS name FROM ls
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT) ORDER BY line) = 1
)
SELECT customer_id, any_value(lrn.name) AS name, count(*) AS payments, CAST(sum(amount) AS DOUBLE) AS total_paid
FROM pay LEFT JOIN lrn ON lrn.id = pay.customer_id
GROUP BY customer_id
"""

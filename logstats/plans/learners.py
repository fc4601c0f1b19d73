"""Learner records: pipe-separated text typed by a record definition.

Projections, filters, a self-join, sorts and a repeatable first-n over the
records.  Each query reads the learner lines, types them with the same rules
as :func:`read_learner_records` and applies one DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators.graph import connected_components
from logstats.schemas import Learner, schema_of
from logstats.session import input_table
from logstats.sources.files import read_lines, split_delimited, write_json_lines

LEARNER_SCHEMA = schema_of(Learner)

# Records returned by the first-rows query.
FIRST_ROWS = 10


def parse_learners(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(records, skipped lines) of ``id|name|phone|email`` text.

    The schema comes from the :class:`~logstats.schemas.Learner` record.  A
    line needs four fields (an empty last field counts) and an integer id;
    names, phones and emails are kept exactly, so ``''`` and ``'NULL'`` stay
    strings.
    """
    return split_delimited(lines, LEARNER_SCHEMA, "|", line_col)


def read_learner_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Learner records from text files at ``path``, with the skipped lines."""
    return parse_learners(read_lines(spark, path))


def learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner records typed from the stored learner lines."""
    records, _ = parse_learners(input_table(spark, data_dir, "learner_lines"), "line")
    return records


def learner_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners(spark, data_dir).select("email")


def learner_names_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners(spark, data_dir).select(F.col("name").alias("student_name"))


def learners_empty_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners(spark, data_dir).where(F.col("name") == "")


def learners_blank_or_null_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that are empty or the placeholder text ``NULL`` (a real null matches neither)."""
    return learners(spark, data_dir).where("name = '' OR name = 'NULL'")


def learners_name_starts_m(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners(spark, data_dir).where(F.col("name").startswith("M"))


def learner_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records joined with a second read of themselves on id, both sides kept."""
    left = learners(spark, data_dir)
    right = learners(spark, data_dir)
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    return l.join(r, F.col("l_id") == F.col("r_id"), "inner")


def learners_sorted_by_name(spark: SparkSession, data_dir: str, descending: bool = False) -> DataFrame:
    """All records by name in code-point order (``''`` first, upper case before lower)."""
    key = F.col("name").desc() if descending else F.col("name").asc()
    return learners(spark, data_dir).orderBy(key)


def learners_sorted_name_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners(spark, data_dir).orderBy(F.col("name").asc(), F.col("id").desc())


def learners_first_rows(spark: SparkSession, data_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` records under a total order, so the answer is repeatable."""
    return learners(spark, data_dir).orderBy("id", "name", "phone", "email").limit(n)


def account_groups(records: DataFrame) -> DataFrame:
    """Accounts that belong to one person: ``(id, person_id, accounts)`` for every distinct id.

    Accounts are linked by a shared email (ignoring case and outer spaces) or
    phone (digits only), and a chain of links joins them, too.  Each account is linked to
    the smallest id that has the value, so a value that many share gives one link each,
    not one for each pair.  ``person_id`` is the smallest id of the group.
    """
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contact = F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.when(email != "null", email).alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")),
    ))
    shared = records.select("id", contact.alias("contact")).where("contact.value != ''").distinct()
    first = shared.groupBy("contact").agg(F.min("id").alias("first"))
    links = shared.join(first, "contact").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    people = connected_components(links)
    grouped = records.select("id").distinct().join(people, "id", "left").select(
        "id", F.coalesce("component", "id").alias("person_id"))
    sizes = grouped.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(sizes, "person_id").select("id", "person_id", "accounts")


def learner_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who hold several accounts, found through shared emails and phone numbers."""
    return account_groups(learners(spark, data_dir))


def personal_records(accounts: DataFrame, profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """All that is stored about each learner, one row a learner: lists of accounts, profiles and payments.

    Equal entries appear once, in ascending order with nulls first.  A learner without entries of a kind has
    an empty list; profiles without a learner are left out.
    """
    kinds = {
        "accounts": (accounts, "id", ["name", "phone", "email"]),
        "profiles": (profiles, "learner_id", ["name", "age", "favorite_color", "address", "tags", "note"]),
        "payments": (payments, "customerId", ["transactionId", "itemId", "amountPaid"]),
    }
    rows = None
    for kind, (source, owner, fields) in kinds.items():
        part = source.select(F.col(owner).cast("long").alias("learner_id"), F.struct(*fields).alias(kind)).where("learner_id is not null")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("learner_id").agg(*(F.sort_array(F.collect_set(kind)).alias(kind) for kind in kinds))


def export_personal_records(records: DataFrame, path: str) -> DataFrame:
    """Write :func:`personal_records` as JSON Lines, one learner a line, and return them as written."""
    write_json_lines(records, path)
    return records.sparkSession.read.schema(records.schema).json(path)


# Reference SQL (DuckDB): learner records split and typed independently.
LEARNER_RECORDS_SQL = """
WITH s AS (SELECT string_split(line, '|') AS f FROM learner_lines)
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, f[3] AS phone, f[4] AS email
FROM s
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
"""

LEARNER_EMAILS_SQL = f"SELECT email FROM ({LEARNER_RECORDS_SQL})"
LEARNER_NAMES_RENAMED_SQL = f"SELECT name AS student_name FROM ({LEARNER_RECORDS_SQL})"
LEARNERS_EMPTY_NAME_SQL = f"SELECT * FROM ({LEARNER_RECORDS_SQL}) WHERE name = ''"
LEARNERS_BLANK_OR_NULL_NAME_SQL = f"SELECT * FROM ({LEARNER_RECORDS_SQL}) WHERE name IN ('', 'NULL')"
LEARNERS_NAME_STARTS_M_SQL = f"SELECT * FROM ({LEARNER_RECORDS_SQL}) WHERE left(name, 1) = 'M'"
LEARNER_SELF_JOIN_SQL = f"""
SELECT l.id AS l_id, l.name AS l_name, l.phone AS l_phone, l.email AS l_email,
       r.id AS r_id, r.name AS r_name, r.phone AS r_phone, r.email AS r_email
FROM ({LEARNER_RECORDS_SQL}) l JOIN ({LEARNER_RECORDS_SQL}) r ON l.id = r.id
"""
LEARNERS_FIRST_ROWS_SQL = f"SELECT * FROM ({LEARNER_RECORDS_SQL}) ORDER BY id, name, phone, email LIMIT 10"

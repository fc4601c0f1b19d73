"""Accounts of one person, against a plain union of sets."""

from __future__ import annotations

import re

from logstats.plans import learners


def grouped(records):
    """``{id: (smallest id, size)}`` by merging accounts that share a contact, one record at a time."""
    parent = {r["id"]: r["id"] for r in records}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    owner = {}
    for r in records:
        email, phone = (r["email"] or "").strip(" ").lower(), re.sub("[^0-9]", "", r["phone"] or "")
        for contact in (("email", email if email != "null" else ""), ("phone", phone)):
            if contact[1]:
                a, b = root(r["id"]), root(owner.setdefault(contact, r["id"]))
                parent[max(a, b)] = min(a, b)
    people = {i: root(i) for i in parent}
    sizes = list(people.values())
    return {i: (p, sizes.count(p)) for i, p in people.items()}


def check(spark, records):
    got = learners.account_groups(records).collect()
    assert {r["id"]: (r["person_id"], r["accounts"]) for r in got} == grouped(records.collect())
    assert len({r["id"] for r in got}) == len(got)


def test_given_learners(spark, sf001, odd):
    for data_dir in (sf001, odd):
        check(spark, learners.learners(spark, data_dir))


def test_long_chains_and_popular_values(spark):
    # Made up for the test: a chain of shared emails and phones, a value that many share, and values that link nothing.
    chain = [(i, "a", f"+{i // 2}", f" Mail{(i + 1) // 2}@example.com ") for i in range(100, 160)]
    popular = [(i, "b", "555-0100", None) for i in range(200, 260)] + [(201, "b", None, "MAIL90@EXAMPLE.COM")]
    alone = [(1, "c", "-", "NULL"), (2, "c", "()", " null "), (3, "c", "", ""), (4, "c", None, None), (3, "d", "", "")]
    schema = "id int, name string, phone string, email string"
    check(spark, spark.createDataFrame(chain + popular + alone, schema))
    assert learners.account_groups(spark.createDataFrame([], schema)).count() == 0


def test_everything_about_a_learner_in_one_record(spark, tmp_path):
    # Made up for the test: repeated entries, nulls, and learners known to one source only.
    accounts = spark.createDataFrame(
        [(1, "B", "2", None), (1, "A", "2", "x@example.com"), (1, "B", "2", None), (2, "C", "", "")],
        "id int, name string, phone string, email string")
    profiles = spark.createDataFrame(
        [(3, "P", None, "red", ("X", None), ["b", "a"], None), (3, "P", None, "red", ("X", None), ["b", "a"], None),
         (3, "P", 4, None, None, None, "n"), (None, "Q", 1, None, None, None, None)],
        "learner_id long, name string, age long, favorite_color string, address struct<city:string,province:string>, tags array<string>, note string")
    payments = spark.createDataFrame(
        [(9, 1, 5, 2.5), (8, 1, 5, None), (9, 1, 5, 2.5)], "transactionId int, customerId int, itemId int, amountPaid double")
    records = learners.personal_records(accounts, profiles, payments)
    got = {r["learner_id"]: r.asDict(recursive=True) for r in learners.export_personal_records(records, f"{tmp_path}/out").collect()}
    assert sorted(got) == [1, 2, 3]
    assert [tuple(a.values()) for a in got[1]["accounts"]] == [("A", "2", "x@example.com"), ("B", "2", None)]
    assert [tuple(p.values()) for p in got[1]["payments"]] == [(8, 5, None), (9, 5, 2.5)]
    assert got[2]["profiles"] == [] and got[2]["payments"] == []
    assert [tuple(p.values()) for p in got[3]["profiles"]] == [
        ("P", None, "red", {"city": "X", "province": None}, ["b", "a"], None), ("P", 4, None, None, None, "n")]
    assert spark.read.text(f"{tmp_path}/out").count() == 3

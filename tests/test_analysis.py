"""Approximate jobs against brute force, prediction by held-out accuracy,
matching and outliers on rows built here (names and values are made up)."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orgframe.operators import approx, matching, outliers
from tests.oracle import duck

# Names of the person-matching test that sound like another one there.
SOUNDS = {"anne": "anna", "bergh": "berg", "borg": "berg", "lindquist": "lindqvist"}


def _exact_salaries(data_dir):
    df = duck(data_dir).execute("SELECT employee_department, salary FROM employee WHERE salary IS NOT NULL").df()
    return {d: sorted(float(x) for x in g["salary"]) for d, g in df.groupby("employee_department")}


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_duplicate_person_match_finds_variants(spark):
    # Made-up people: stored rows and feed records with case, accent,
    # spelling and id changes, plus a namesake who is someone else.
    employee = spark.createDataFrame(
        [(10, "José", "Álvarez", 1, 1, "50000", "LEEDS"), (11, "Mary", "Ann-Lee", 1, 10, "42000", "YORK"),
         (12, "Tom", "Smith", 1, 10, "30000", "BATH"), (13, "Tom", "Smith", 1, 11, "91000", "HULL")],
        "employee_id bigint, first_name string, last_name string, employee_department int, boss bigint, salary string, employee_city string",
    ).withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    records = spark.createDataFrame(
        [("f", 2, "110", "JOSE", "alvarez", "OPS", "Leeds", "1", "50000"),
         ("f", 3, "111", "Mary", "Ann Lee", "OPS", "YORK", "10", "42000"),
         ("f", 4, "112", "Tomm", "Smith", "OPS", "BATH", "10", "30000"),
         ("f", 5, "113", "Zed", "Quux", "OPS", "BATH", "10", "30000")],
        "file_name string, line_no bigint, id string, first_name string, last_name string, department string, city string, boss string, salary string",
    )
    got = {(r.line_no, r.employee_id) for r in matching.duplicate_person_match(records, employee).collect()}
    assert got == {(2, 10), (3, 11), (4, 12)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_person_match_in_crowded_blocks_equals_all_pairs(spark):
    # Made-up people of few names, one city, few bosses and salaries, so that every block is crowded; some lack a name.
    pick = random.Random(11)
    names = [["Anna", "Anne", "Hanna", "Bo", "Bob", "", None], ["Berg", "Bergh", "Borg", "Lindqvist", "Lindquist", "", None]]
    people = [
        (i, pick.choice(names[0]), pick.choice(names[1]), pick.choice(["Ulm", "Ulm", "Bonn", None]), pick.choice([1, 2]), pick.choice([100, 200, None]))
        for i in range(240)
    ]
    columns = "first_name string, last_name string, {} string, boss bigint, salary decimal(10,2)"
    people = [(*p[:5], p[5] and Decimal(p[5])) for p in people]
    feed = spark.createDataFrame(people[:120], "line_no bigint, " + columns.format("city"))
    stored = spark.createDataFrame(people[120:], "employee_id bigint, " + columns.format("employee_city"))
    expected = set()
    for a, b in itertools.product(people[:120], people[120:]):
        (first, last, city), (other_first, other_last, other_city) = ([(x or "").lower() for x in p[1:4]] for p in (a, b))
        name, other = f"{first} {last}", f"{other_first} {other_last}"
        if " " in (name, other):
            continue
        alike = 1 - _edits(name, other) / max(len(name), len(other))
        salary, boss, same_city = a[5] is not None and a[5] == b[5], a[4] == b[4], city == other_city
        sounds = first and all(SOUNDS.get(x, x) == SOUNDS.get(y, y) for x, y in ((first, other_first), (last, other_last)))
        together = (
            (first and name == other and salary) or (same_city and salary and ((last and last == other_last) or (first and first == other_first)))
            or (name == other and same_city and boss) or (sounds and same_city and (boss or salary))
        )
        if together and alike >= 0.75 and 0.55 * alike + 0.2 * salary + 0.15 * same_city + 0.1 * boss >= 0.7:
            expected.add((a[0], b[0]))
    got = [(r.line_no, r.employee_id) for r in matching.match_people(feed, stored).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(got) > 200


def test_salary_outliers_flags_extreme_pay(spark):
    # Made-up department of 40 workers around 30,000 and one paid 900,000.
    rows = [(i, 1, "YORK", 1, 30000 + (i % 7) * 500) for i in range(2, 42)] + [(1, 1, "YORK", 1, 60000), (99, 1, "YORK", 1, 900000)]
    employee = spark.createDataFrame(rows, "employee_id bigint, employee_department int, employee_city string, boss bigint, salary int") \
        .withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    flagged = {r.employee_id for r in outliers.salary_outliers(employee).filter("is_outlier").collect()}
    assert 99 in flagged and not (flagged & set(range(2, 42)))


def test_salary_outliers_where_most_earn_the_same(spark):
    # Made-up department in which everyone but one person earns 30,000.
    rows = [(i, 1, "YORK", 1, 30000) for i in range(2, 42)] + [(99, 1, "YORK", 1, 900000)]
    employee = spark.createDataFrame(rows, "employee_id bigint, employee_department int, employee_city string, boss bigint, salary int") \
        .withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    assert [r.employee_id for r in outliers.salary_outliers(employee).filter("is_outlier").collect()] == [99]


def test_only_what_is_compared_goes_through_the_joins(spark):
    # Made-up person who is listed twice, with a note that is not compared.
    people = spark.createDataFrame(
        [("Ann", "Leeds", "YORK", 1, 300, "long note")] * 2, "first_name string, last_name string, city string, boss bigint, salary int, note string"
    )
    employee = people.selectExpr("7L AS employee_id", "upper(first_name) AS first_name", "last_name", "city AS employee_city", "boss", "salary")
    keyed = matching._with_keys(people).selectExpr("*", "1L AS person")
    assert matching._matching_pairs(keyed, employee, "person").columns == ["person", "employee_id", "name_similarity", "score"]
    assert [(r.note, r.employee_id, r.score) for r in matching.match_people(people, employee).collect()] == [("long note", 7, pytest.approx(1))]


def test_duplicate_person_match_with_new_boss(spark):
    # Made-up person whose name is spelt anew and who has another boss.
    employee = spark.createDataFrame(
        [(12, "Thomas", "Smith", 1, 10, "30000", "BATH")],
        "employee_id bigint, first_name string, last_name string, employee_department int, boss bigint, salary string, employee_city string",
    ).withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    records = spark.createDataFrame(
        [("f", 2, "110", "Tomas", "Smyth", "OPS", "Bath", "77", "30000")],
        "file_name string, line_no bigint, id string, first_name string, last_name string, department string, city string, boss string, salary string",
    )
    assert [r.employee_id for r in matching.duplicate_person_match(records, employee).collect()] == [12]

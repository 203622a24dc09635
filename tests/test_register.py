"""Taking in a second register, the strict import of checked feeds, and the way back to city keys."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from orgframe.operators import register
from orgframe.plans import imports
from orgframe.runtime import work_dir
from orgframe.sources.datasets import read_published
from tests.oracle import assert_same

# People, departments and ids below are made up for the tests.
EMPLOYEE = "employee_id long, first_name string, last_name string, employee_department int, boss long, salary decimal(10,2), employee_city string"
STORED = [
    (1, "Ánn", "Møller", 1, 1, 100, "YORK"), (2, "Bob", "Ray", 1, 1, 90, "YORK"), (3, "Bob", "Ray", 1, 1, 90, "BATH"),
    (4, "Cy", None, 2, 1, 80, "YORK"), (5, "Di", "Fox", 1, 1, None, "YORK"),
]
STAFF = [
    "id,first_name,last_name,department,city,boss,salary", "101,ann ,MOLER,OPS,HULL,,100", "102,Bob,Ray,OPS,YORK,101,90",
    "103,Cyd,x,LAB,YORK,101,80", "104,Di,Fox,OPS,YORK,103,0", "105,Eve,Oak,NEW,YORK,104,70",
]


def _feeds(spark, staff):
    lines = [("name,city", 1), ("NEW,Hull", 2), ("OPS,York", 3), ("LAB,Bath", 4)]
    return (
        spark.createDataFrame([(n, t) for t, n in lines], "line_no long, line string"),
        spark.createDataFrame([("a.csv.gz", None, i + 1, t) for i, t in enumerate(staff)], "file_name string, received_at timestamp, line_no long, line string"),
    )


def _stored(spark):
    from decimal import Decimal

    rows = [(*r[:5], r[5] and Decimal(r[5]), r[6]) for r in STORED]
    departments = [(1, "OPS", "YORK"), (2, "LAB", "BATH")]
    return spark.createDataFrame(rows, EMPLOYEE), spark.createDataFrame(departments, "department_id int, department_name string, department_city string")


def test_known_people_keep_their_stored_id(spark):
    target = work_dir(spark, "register-test")
    imports.absorb_register(spark, *_feeds(spark, STAFF), *_stored(spark), target)
    taken = {r.record_id: (r.employee_id, r.boss, r.recognised) for r in read_published(spark, target, "register").collect()}
    assert taken == {
        101: (1, 1, True), 102: (102, 1, False), 103: (4, 1, True), 104: (104, 4, False), 105: (105, 104, False),
    }
    employee = {r.employee_id: r for r in read_published(spark, target, "employee").collect()}
    assert sorted(employee) == [1, 2, 3, 4, 5, 102, 104, 105] and employee[1].first_name == "Ánn"
    departments = {r.department_id: r.department_name for r in read_published(spark, target, "department").collect()}
    assert departments[employee[105].employee_department] == "NEW" and employee[104].employee_department == 1


def test_an_id_that_is_taken_rejects_the_register(spark):
    target = work_dir(spark, "register-test")
    with pytest.raises(imports.ImportRejected, match="already stored"):
        imports.absorb_register(spark, *_feeds(spark, [*STAFF, "5,New,Person,OPS,YORK,,1"]), *_stored(spark), target)


def test_spellings_meet_if_names_are_close(spark):
    names = ["", "a", "b", "ab", "ba", "abc", "abd", "abcd", "acb", "aab", "xabc"]
    got = {r.n: set(r.s) for r in spark.createDataFrame([(n,) for n in names], "n string").select("n", register.spellings("n").alias("s")).collect()}
    for one in names:
        for other in names:
            close = one == other or any(
                one[:i] + one[i + a :] == other[:i] + other[i + b :] for i in range(5) for a in (0, 1) for b in (0, 1)
                if i + a <= len(one) and i + b <= len(other)
            )
            assert not close or got[one] & got[other]


def test_checked_feeds(spark, small_dir):
    assert_same(imports.import_feeds(spark, small_dir), small_dir, imports.IMPORT_FEEDS_SQL)
    assert_same(imports.absorb_staff_register(spark, small_dir), small_dir, imports.ABSORB_STAFF_REGISTER_SQL)


def test_a_long_name_has_few_spellings(spark):
    name = spark.createDataFrame([("wolbrockquemstadt",)], "n string")
    all_lengths, own = name.select(F.size(register.spellings("n")), F.size(register.spellings("n", (0,)))).first()
    assert (all_lengths, own) == (6, 2)

"""A small hand-computed workforce, loaded from CSV files and reported on, plus edge cases.

Every name, city and salary here is made up for the test.  The expected
answers were worked out by hand from the rules of each step.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from orgframe.operators import feed, stats
from orgframe.plans import imports, report
from orgframe.sources import feeds as src
from orgframe.sources.datasets import DatasetExists, read_published

DEPARTMENTS = """department_name,department_city
OPS,Leeds
LEGAL,Leeds
SALES,York
LAB,Bath
"""

STAFF = """id,first_name,last_name,department,city,boss,salary
1,Bob,Ray,OPS,LEEDS,,1000
2,Bob,Ray,OPS,LEEDS,1,900
3,Ann,Lee,OPS,LEEDS,2,950
4,Cat,Ash,OPS,YORK,2,700
5,Dan,Ash,OPS,Leeds,2,600
6,Eve,Ash,OPS,LEEDS,2,500
7,Fay,Ash,OPS,LEEDS,2,400
8,Gus,Ash,OPS,LEEDS,2,300
9,Hal,Ash,OPS,LEEDS,2,200
10,Ida,O'Neil,OPS,LEEDS,2,100
11,Bob,Ray,LEGAL,LEEDS,11,2000
12,Ann,Lee,LEGAL,LEEDS,11,1900
13,Cat,Elm,LEGAL,LEEDS,12,1900
14,Dan,Elm,LEGAL,LEEDS,11,1900
15,Eve,Elm,LEGAL,LEEDS,11,1900
16,Fay,Elm,LEGAL,LEEDS,11,1900
17,Gus,Elm,LEGAL,LEEDS,11,1900
18,Hal,Elm,LEGAL,LEEDS,11,1900
19,Ida,Elm,LEGAL,LEEDS,11,1800
20,Jay,Elm,LEGAL,LEEDS,11,1800
21,Ann,Lee,SALES,YORK,32,3000
22,Cat,Oak,SALES,YORK,31,500
23,Dan,Oak,SALES,YORK,31,500
24,Eve,Oak,SALES,BATH,21,500
25,Fay,Oak,SALES,YORK,21,500
26,Gus,Oak,SALES,YORK,21,500
27,Hal,Oak,SALES,YORK,21,500
28,Ida,Oak,SALES,YORK,21,500
29,Jay,Oak,SALES,YORK,21,500
30,Kim,Oak,SALES,YORK,21,150
31,Lou,Oak,SALES,YORK,21,150
32,Cat,Yew,LAB,BATH,1,5000
33,Dan,Yew,LAB,BATH,32,10
34,Eve,,LAB,BATH,32,10
"""


def _write_feed(folder: str, staff: str = STAFF, departments: str = DEPARTMENTS) -> tuple[str, str]:
    os.makedirs(os.path.join(folder, "staff"), exist_ok=True)
    dept_path = os.path.join(folder, "DEPTS.csv")
    with open(dept_path, "w", encoding="utf-8", newline="") as fh:
        fh.write(departments)
    with gzip.open(os.path.join(folder, "staff", "EMPLOYEE.csv.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write(staff)
    return dept_path, os.path.join(folder, "staff")


def _import(spark, scratch, name, staff=STAFF, departments=DEPARTMENTS):
    dept_path, staff_path = _write_feed(os.path.join(scratch, name + "-in"), staff, departments)
    target = os.path.join(scratch, name)
    imports.import_files(spark, dept_path, staff_path, target)
    return read_published(spark, target, "employee"), read_published(spark, target, "department")


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return _import(spark, scratch, "golden")


def test_department_ids_follow_file_order(golden):
    _, department = golden
    assert {r.department_name: r.department_id for r in department.collect()} == {"OPS": 1, "LEGAL": 2, "SALES": 3, "LAB": 4}
    assert {r.department_city for r in department.collect()} == {"LEEDS", "YORK", "BATH"}


def test_loaded_rows(golden):
    employee, _ = golden
    rows = {r.employee_id: r for r in employee.collect()}
    assert len(rows) == 34
    assert rows[1].boss == 1 and rows[34].last_name == "" and str(rows[10].salary) == "100.00"
    assert rows[10].last_name == "O'Neil" and rows[5].employee_city == "Leeds"


def test_tiers(spark, scratch):
    dept_path, staff_path = _write_feed(os.path.join(scratch, "golden-tiers"))
    records = src.feed_records(src.read_feed_files(spark, staff_path))
    tiers = {r.employee_id: r.tier for r in feed.classify_hierarchy_rows(records).collect()}
    assert {i for i, t in tiers.items() if t == 0} == {1, 11}
    assert {i for i, t in tiers.items() if t == 1} == {2, 12, 21, 31, 32}
    assert sum(1 for t in tiers.values() if t == 2) == 27


def test_report(golden):
    employee, department = golden
    row = report.build_report(employee, department).collect()[0]
    assert row.hw1 == "Ann Lee"
    assert row.hw2 == 3
    assert row.hw3 == 4
    assert row.hw4 == "LAB"
    assert row.hw5 == ["SALES", "OPS"]
    ratios = {r.employee_department: round(r.ratio, 6) for r in stats.pay_gap_all_departments(employee, department).collect()}
    assert ratios == {3: 10.0, 1: 3.333333, 2: 0.555556}
    assert stats.avg_salary_by_department(employee).orderBy(F.desc("mean_salary")).first().employee_department == 2


def test_second_import_is_rejected(spark, scratch, golden):
    dept_path, staff_path = _write_feed(os.path.join(scratch, "golden-again-in"))
    with pytest.raises(DatasetExists):
        imports.import_files(spark, dept_path, staff_path, os.path.join(scratch, "golden"))


def _edit(line_no: int, new_line: str | None) -> str:
    lines = STAFF.splitlines()
    if new_line is None:
        del lines[line_no - 1]
    else:
        lines[line_no - 1] = new_line
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("case,staff", [
    ("eight fields", _edit(4, "3,Ann,Lee,Jr,OPS,LEEDS,2,950")),
    ("six fields", _edit(4, "3,Ann,Lee,OPS,LEEDS,950")),
    ("fractional salary", _edit(4, "3,Ann,Lee,OPS,LEEDS,2,100.50")),
    ("empty salary", _edit(4, "3,Ann,Lee,OPS,LEEDS,2,")),
    ("nine-digit salary", _edit(4, "3,Ann,Lee,OPS,LEEDS,2,100000000")),
    ("long name", _edit(4, "3," + "A" * 256 + ",Lee,OPS,LEEDS,2,950")),
    ("unknown department", _edit(4, "3,Ann,Lee,NOPE,LEEDS,2,950")),
    ("duplicate id", _edit(4, "2,Ann,Lee,OPS,LEEDS,2,950")),
    ("missing boss", _edit(4, "3,Ann,Lee,OPS,LEEDS,99,950")),
])
def test_strict_import_rejects(spark, scratch, case, staff):
    name = "reject-" + case.replace(" ", "-")
    with pytest.raises(Exception) as info:
        _import(spark, scratch, name, staff=staff)
    assert not os.path.exists(os.path.join(scratch, name, "_published"))
    assert info.type.__name__ in ("ImportRejected", "SparkRuntimeException", "PythonException")


def test_crlf_and_missing_final_newline_give_same_tables(spark, scratch, golden):
    staff = STAFF.replace("\n", "\r\n").rstrip("\r\n")
    employee, department = _import(spark, scratch, "golden-crlf", staff=staff)
    want_e, want_d = golden
    assert sorted(map(tuple, employee.collect())) == sorted(map(tuple, want_e.collect()))
    assert sorted(map(tuple, department.collect())) == sorted(map(tuple, want_d.collect()))


def test_mutual_bosses_are_accepted_as_tier_one(spark, scratch):
    staff = _edit(2, "1,Bob,Ray,OPS,LEEDS,2,1000")
    employee, _ = _import(spark, scratch, "mutual", staff=staff)
    assert employee.count() == 34
    records = src.feed_records(src.read_feed_files(spark, os.path.join(scratch, "mutual-in", "staff")))
    tiers = {r.employee_id: r.tier for r in feed.classify_hierarchy_rows(records).collect()}
    assert tiers[1] == 1 and tiers[2] == 1


def test_repeated_department_name(spark, scratch):
    departments = DEPARTMENTS + "OPS,Hull\n"
    lines = src.department_lines(src.read_department_file(spark, _write_feed(os.path.join(scratch, "dup-dept-in"), departments=departments)[0]))
    records = src.feed_records(src.read_feed_files(spark, os.path.join(scratch, "dup-dept-in", "staff")))
    ids = {r.line_no: r.department_id for r in feed.lookup_department(records, lines).collect()}
    assert ids[2] == 5
    with pytest.raises(Exception, match="more than one department"):
        feed.lookup_correlated(records, lines).collect()


def test_unknown_department_in_strict_lookup(spark, scratch):
    folder = os.path.join(scratch, "unknown-dept-in")
    dept_path, staff_path = _write_feed(folder, staff=_edit(4, "3,Ann,Lee,NOPE,LEEDS,2,950"))
    lines = src.department_lines(src.read_department_file(spark, dept_path))
    records = src.feed_records(src.read_feed_files(spark, staff_path))
    assert feed.lookup_department(records, lines).filter(F.col("department_id").isNull()).count() == 1
    with pytest.raises(Exception, match="unknown department"):
        feed.lookup_department(records, lines, strict=True).collect()
    with pytest.raises(Exception, match="without 7 fields"):
        src.feed_records(src.read_feed_files(spark, _write_feed(os.path.join(scratch, "bad-count-in"), staff=_edit(4, "3,Ann"))[1]), strict=True).collect()


def test_name_groups_use_the_joined_text(spark):
    employee = spark.createDataFrame([(1, "Mary Ann", "Lee"), (2, "Mary", "Ann Lee")], "employee_id bigint, first_name string, last_name string")
    assert [(r.full_name, r.n) for r in stats.count_by_name(employee).collect()] == [("Mary Ann Lee", 2)]


def test_null_salary_and_zero_bottom_band(golden):
    employee, department = golden
    nulled = employee.withColumn("salary", F.when(F.col("employee_id") == 10, F.lit(None)).otherwise(F.col("salary")))
    row = report.build_report(nulled, department).collect()[0]
    assert row.hw4 == "OPS" and row.hw5[0] == "OPS"
    zeroed = employee.withColumn("salary", F.when(F.col("employee_id").isin(9, 10), F.lit(0).cast("decimal(10,2)")).otherwise(F.col("salary")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|divide"):
        stats.widest_pay_gap(zeroed, department).collect()

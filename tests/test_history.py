"""Versions of records, month-end payroll, quartile outliers and constraint rules."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orgframe.operators import constraints
from orgframe.operators import history as operators
from orgframe.schemas import DEPARTMENT_1_4, EMPLOYEE_1_4
from orgframe.sources.tables import read_table


def test_payroll_follows_people_who_move(spark):
    # Made-up records: person 1 moves from OPS to HR in March, with no delivery in February.
    rows = [(1, "OPS", 100, datetime.datetime(2024, 1, 5)), (2, "OPS", 50, datetime.datetime(2024, 1, 31, 23, 59)),
            (1, "HR", 120, datetime.datetime(2024, 3, 1))]
    typed = spark.createDataFrame(rows, "employee_id bigint, department string, salary_value int, received_at timestamp").select(
        "*", F.col("salary_value").cast("decimal(10,2)").alias("pay"), F.lit("f").alias("file_name"),
        F.lit(2).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("reason"),
    ).drop("salary_value").withColumnRenamed("pay", "salary_value")
    got = {(r.month.month, r.department_name): (r.headcount, int(r.payroll)) for r in operators.monthly_department_payroll(typed).collect()}
    assert got == {(1, "OPS"): (2, 150), (2, "OPS"): (2, 150), (3, "OPS"): (1, 50), (3, "HR"): (1, 120)}
    assert operators.monthly_department_payroll(typed.limit(0)).collect() == []


def test_constraints_account_for_every_row_and_hold_on_a_second_run(spark, odd_dir):
    employee, department = read_table(spark, odd_dir, "employee"), read_table(spark, odd_dir, "department")
    first = constraints.enforce_constraints(employee, department)
    assert first["employee"].count() + first["employee_set_aside"].count() == employee.distinct().count()
    assert first["department"].count() + first["department_set_aside"].count() == department.distinct().count()
    assert first["employee_set_aside"].filter("reason IS NULL").count() == 0
    second = constraints.enforce_constraints(first["employee"], first["department"])
    assert second["employee_set_aside"].count() == second["department_set_aside"].count() == 0


def test_constraints_follow_bosses_down_and_pass_cycles(spark):
    # Made-up people: 2 and 3 lead each other, 5 reports to 4, whose boss is unknown.
    people = [(1, 1), (2, 3), (3, 2), (4, 99), (5, 4), (6, None)]
    employee = spark.createDataFrame([(i, "A", "", 1, boss, None, "X") for i, boss in people], EMPLOYEE_1_4)
    parts = constraints.enforce_constraints(employee, spark.createDataFrame([(1, "OPS", "X")], DEPARTMENT_1_4))
    assert sorted(r.employee_id for r in parts["employee"].collect()) == [1, 2, 3, 6]
    assert {(r.employee_id, r.reason) for r in parts["employee_set_aside"].collect()} == {(4, constraints.REASON_BOSS), (5, constraints.REASON_BOSS)}

"""Enforcing the 1.4 constraints on rows that were stored without them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.functions.text import too_long
from orgframe.operators import hierarchy
from orgframe.runtime import cut_lineage
from orgframe.schemas import PRIMARY_KEYS, REQUIRED, TEXT_COLUMNS

REASON_VALUE = "required value missing or text longer than 255 characters"
REASON_DEPARTMENT = "department not loaded"
REASON_CONFLICT = "id with differing rows"
REASON_BOSS = "boss not loaded"


def _bad_value(table: str) -> Column:
    missing = [F.col(c).isNull() for c in REQUIRED[table]]
    return reduce(or_, missing + [too_long(c) for c in TEXT_COLUMNS[table]])


def _mark_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Gives every sound row of an id that has several of them the reason for setting it aside."""
    sound = F.when(F.col("reason").isNull(), F.lit(1))
    variants = F.count(sound).over(Window.partitionBy(key))
    marked = F.when(F.col("reason").isNull() & (F.col("variants") > 1), F.lit(REASON_CONFLICT)).otherwise(F.col("reason"))
    return rows.withColumn("variants", variants).withColumn("reason", marked).drop("variants")


def enforce_constraints(employee: DataFrame, department: DataFrame) -> dict[str, DataFrame]:
    """Splits the distinct rows of both tables into rows to load and rows set aside with a reason.

    Values are checked first, then the department, then that an id has one
    row, and last that the boss is loaded: a row set aside for its boss takes
    the rows below it along.  Own bosses and cycles of bosses pass.
    """
    departments = department.distinct().withColumn("reason", F.when(_bad_value("department"), F.lit(REASON_VALUE)))
    departments = cut_lineage(_mark_conflicts(departments, PRIMARY_KEYS["department"]))
    loaded_departments = departments.filter(F.col("reason").isNull()).drop("reason")

    known = loaded_departments.select(F.col("department_id").alias("employee_department"), F.lit(True).alias("known"))
    reason = F.when(_bad_value("employee"), F.lit(REASON_VALUE)).when(F.col("known").isNull(), F.lit(REASON_DEPARTMENT))
    employees = employee.distinct().join(known, "employee_department", "left").select(*employee.columns, reason.alias("reason"))
    employees = cut_lineage(_mark_conflicts(employees, PRIMARY_KEYS["employee"]))
    single = employees.filter(F.col("reason").isNull()).drop("reason")
    orphans = hierarchy.orphans(single.select("employee_id", F.col("boss").alias("boss_id")))
    without_boss = single.join(orphans, "employee_id", "left_semi").withColumn("reason", F.lit(REASON_BOSS))
    return {
        "department": loaded_departments,
        "employee": single.join(orphans, "employee_id", "left_anti").select(*employee.columns),
        "department_set_aside": departments.filter(F.col("reason").isNotNull()),
        "employee_set_aside": employees.filter(F.col("reason").isNotNull()).unionByName(without_boss),
    }

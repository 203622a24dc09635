"""Validation and resolution of staff feed records into employee rows.

Rules, shared by the strict import, the quarantine import and its streaming
form: the id and a non-empty boss are digits (compared as integers); the
salary is digits with optional surrounding spaces and at most eight digits;
names, department and city are at most 255 characters; the department name
matches a department line exactly (a repeated name takes the highest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.functions.text import digits_to_long, is_digits, salary_is_valid, salary_value, too_long
from orgframe.operators import hierarchy
from orgframe.operators.feed import department_lookup
from orgframe.runtime import cut_lineage
from orgframe.schemas import EMPLOYEE_COLUMNS
from orgframe.sources.feeds import STAFF_FIELDS

# Reasons a line is set aside, in the order they are tested.
REASON_FIELD_COUNT = "field count"
REASON_ID = "id not a whole number"
REASON_BOSS = "boss not a whole number"
REASON_SALARY = "salary not a whole number of at most 8 digits"
REASON_TEXT = "text longer than 255 characters"
REASON_DEPARTMENT = "unknown department"
REASON_CONFLICT = "id with differing records"
REASON_ORPHAN = "boss chain leaves the loaded records"
REASON_DUPLICATE_ID = "duplicate id"
REASON_MISSING_BOSS = "boss is no record's id"


def typed_lines(lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Every data line with its typed values and the first rule it breaks (NULL when valid).

    ``lines`` is the output of :func:`orgframe.sources.feeds.data_lines`.
    """
    lookup = department_lookup(department_lines).select(
        F.col("department_name").alias("department"), F.col("department_id").alias("employee_department")
    )
    seven = F.col("n_fields") == len(STAFF_FIELDS)
    rec = lines.select(
        "file_name", "received_at", "line_no", "line", "n_fields",
        *[F.when(seven, F.get(F.col("fields"), i)).alias(n) for i, n in enumerate(STAFF_FIELDS)],
    ).join(lookup, "department", "left")
    boss_ok = (F.col("boss") == "") | is_digits("boss")
    text_ok = ~(too_long("first_name") | too_long("last_name") | too_long("department") | too_long("city"))
    employee_id = digits_to_long("id")
    reason = (
        F.when(~seven, F.lit(REASON_FIELD_COUNT))
        .when(employee_id.isNull(), F.lit(REASON_ID))
        .when(~boss_ok | (digits_to_long("boss").isNull() & (F.col("boss") != "")), F.lit(REASON_BOSS))
        .when(~salary_is_valid("salary"), F.lit(REASON_SALARY))
        .when(~text_ok, F.lit(REASON_TEXT))
        .when(F.col("employee_department").isNull(), F.lit(REASON_DEPARTMENT))
    )
    return rec.select(
        "file_name", "received_at", "line_no", "line", *STAFF_FIELDS,
        employee_id.alias("employee_id"),
        F.when(F.col("boss") == "", employee_id).otherwise(digits_to_long("boss")).alias("boss_id"),
        salary_value("salary").alias("salary_value"),
        F.col("employee_department").cast("int").alias("employee_department"),
        reason.alias("reason"),
    )


def employee_rows(valid: DataFrame) -> DataFrame:
    """Typed valid lines in employee table order (boss is the own id when empty)."""
    return valid.select(
        "employee_id", "first_name", "last_name", "employee_department",
        F.col("boss_id").alias("boss"), F.col("salary_value").alias("salary"),
        F.col("city").alias("employee_city"),
    )


def strict_violations(typed: DataFrame) -> DataFrame:
    """One row of counts per rule for the all-or-nothing import.

    Invalid lines, ids on more than one record, and non-empty bosses that are
    no record's id.  Every count is computed with aggregates over distinct
    ids, never by collecting records.
    """
    valid = typed.filter(F.col("reason").isNull())
    ids = valid.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    dup = ids.filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    bosses = valid.filter(F.col("boss") != "").select(F.col("boss_id").alias("employee_id")).distinct()
    missing = bosses.join(ids, "employee_id", "left_anti").agg(F.count(F.lit(1)).alias("missing_bosses"))
    bad = typed.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).filter(F.col("reason").isNotNull())
    per_reason = bad.agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("invalid_lines"))
    return per_reason.select(
        "invalid_lines", dup.scalar().alias("duplicate_ids"), missing.scalar().alias("missing_bosses")
    )


def records_by_id(valid: DataFrame) -> DataFrame:
    """One row for each id of valid typed lines, and whether it is ``conflicted``: its lines hold differing records.

    A single aggregate finds the least and the greatest record of each id;
    repeated lines are reduced before they are moved.
    """
    record = F.struct(*STAFF_FIELDS, "boss_id", "salary_value", "employee_department")
    ends = valid.groupBy("employee_id").agg(F.min(record).alias("least"), F.max(record).alias("greatest"))
    return ends.select("employee_id", "least.*", (F.col("least") != F.col("greatest")).alias("conflicted"))


def resolve_quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into loaded employee rows and quarantined lines with a reason.

    Identical records (same seven fields) count once; an id with differing
    records is set aside whole; then records whose boss chain leaves the
    remaining records are set aside as orphans.
    """
    valid = typed.filter(F.col("reason").isNull())
    people = cut_lineage(records_by_id(valid))
    single = people.where("NOT conflicted")
    orphan_ids = hierarchy.orphans(single.select("employee_id", "boss_id"))
    loaded = single.join(orphan_ids, "employee_id", "left_anti")
    set_aside = people.where("conflicted").select("employee_id", F.lit(REASON_CONFLICT).alias("why")).unionByName(
        orphan_ids.select("employee_id", F.lit(REASON_ORPHAN).alias("why"))
    )
    return employee_rows(loaded).select(*EMPLOYEE_COLUMNS), quarantined_lines(typed, set_aside)


def quarantined_lines(typed: DataFrame, set_aside: DataFrame) -> DataFrame:
    """Lines that break a rule themselves, and valid lines of the ids in ``set_aside`` with the reason ``why``."""
    columns = ("file_name", "line_no", "line")
    valid = typed.where("reason IS NULL")
    return typed.where("reason IS NOT NULL").select(*columns, "reason").unionByName(
        valid.join(set_aside, "employee_id").select(*columns, F.col("why").alias("reason"))
    )

"""Employee records over time: versions of each record and month-end payroll.

Both read valid feed lines as typed by :func:`orgframe.operators.loading.typed_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE = ("first_name", "last_name", "department_name", "boss", "salary", "city")
SECONDS_A_DAY = 86_400


def _stored_variants(employee: DataFrame) -> DataFrame:
    """Smallest and largest stored row of each id; they are equal if all its rows are."""
    row = F.struct(*[c for c in employee.columns if c != "employee_id"])
    known = employee.filter(F.col("employee_id").isNotNull())
    return known.groupBy("employee_id").agg(F.min(row).alias("row"), F.max(row).alias("other"))


def conflicting_ids(employee: DataFrame) -> DataFrame:
    """Ids stored with differing rows."""
    return _stored_variants(employee).filter(~F.col("row").eqNullSafe(F.col("other"))).select("employee_id")


def employee_history(employee: DataFrame, department: DataFrame, typed: DataFrame) -> DataFrame:
    """Every version of each employee's record with the time it held.

    The stored row comes first, then the valid feed records in order of
    arrival.  A record equal to the one before it adds no version, and an id
    stored with differing rows starts with its first feed record.
    """
    names = department.groupBy(F.col("department_id").alias("employee_department")).agg(
        F.min("department_name").alias("department_name")
    )
    stored = _stored_variants(employee).filter(F.col("row").eqNullSafe(F.col("other"))).select("employee_id", "row.*")
    stored = stored.join(names, "employee_department", "left").withColumnRenamed("employee_city", "city")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("received_at", "timestamp"), ("file_name", "string"), ("line_no", "bigint"))]
    records = typed.filter(F.col("reason").isNull()).select(
        "employee_id", "first_name", "last_name", F.col("department").alias("department_name"),
        F.col("boss_id").alias("boss"), F.col("salary_value").alias("salary"), "city", "received_at", "file_name", "line_no",
    )
    states = stored.select("employee_id", *STATE, *nothing).unionByName(records)
    # NULL sorts first, so the stored row precedes every record.
    arrival = Window.partitionBy("employee_id").orderBy("received_at", "file_name", "line_no")
    state = F.struct(*STATE)
    changed = states.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(arrival))).filter("changed")
    return changed.select(
        "employee_id", F.row_number().over(arrival).alias("version"), *STATE,
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrival).alias("valid_to"),
    )


def utc_month(moment: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / SECONDS_A_DAY).cast("int"))
    return F.trunc(day, "month")


def monthly_department_payroll(typed: DataFrame) -> DataFrame:
    """Headcount and payroll of every department at the end of each month.

    Each id is reduced to its last record of a month.  That record adds the
    person to its department in that month and takes them out again in the
    month of the next record, so only changes are summed: people are never
    multiplied by months.
    """
    valid = typed.filter(F.col("reason").isNull())
    last = F.max(F.struct("received_at", "file_name", "line_no", "department", F.col("salary_value").alias("salary")))
    by_month = valid.groupBy("employee_id", utc_month("received_at").alias("month")).agg(last.alias("record"))
    until = F.lead("month").over(Window.partitionBy("employee_id").orderBy("month"))
    pay = F.col("record.salary")
    joins = F.struct(F.col("month"), F.lit(1).alias("people"), pay.alias("pay"))
    leaves = F.struct(F.col("until").alias("month"), F.lit(-1).alias("people"), (-pay).alias("pay"))
    changes = by_month.withColumn("until", until).select(
        F.col("record.department").alias("department_name"), F.explode(F.array(joins, leaves)).alias("change")
    ).filter(F.col("change.month").isNotNull())
    per_month = changes.groupBy("department_name", F.col("change.month").alias("month")).agg(
        F.sum("change.people").alias("people"), F.sum("change.pay").alias("pay")
    )
    # From here on there is at most one row per department and month.
    months = Window.partitionBy("department_name").orderBy("month")
    totals = per_month.select(
        "department_name", "month", F.lead("month").over(months).alias("next"),
        F.sum("people").over(months).alias("headcount"), F.sum("pay").over(months).cast("decimal(20,2)").alias("payroll"),
    ).filter("headcount > 0")
    final = valid.agg(F.max(utc_month("received_at")).alias("final")).scalar()
    end = F.coalesce(F.add_months("next", -1), final)
    return totals.select(
        F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))).alias("month"), "department_name", "headcount", "payroll"
    )

"""Jobs on employee records over time."""

from __future__ import annotations

from orgframe.operators import history
from orgframe.operators.loading import typed_lines
from orgframe.plans.tables import FEED_CTE
from orgframe.runtime import work_dir
from orgframe.sources import feeds as src
from orgframe.sources.datasets import publish, read_published
from orgframe.sources.tables import read_table


def _typed_feed(spark, data_dir):
    departments = src.department_lines(read_table(spark, data_dir, "department_feed"))
    return typed_lines(src.data_lines(read_table(spark, data_dir, "staff_feed")), departments)


def employee_history(spark, data_dir):
    """Publishes all versions of each record beside the ids stored with differing rows; returns the versions."""
    employee = read_table(spark, data_dir, "employee")
    versions = history.employee_history(employee, read_table(spark, data_dir, "department"), _typed_feed(spark, data_dir))
    target = work_dir(spark, "employee-history")
    publish(spark, target, {"history": versions, "conflicting_ids": history.conflicting_ids(employee)})
    return read_published(spark, target, "history")


def monthly_department_payroll(spark, data_dir):
    return history.monthly_department_payroll(_typed_feed(spark, data_dir))


# ----------------------------------------------------- reference SQL (DuckDB)

EMPLOYEE_HISTORY_SQL = f"""WITH {FEED_CTE},
stored AS (SELECT DISTINCT * FROM employee WHERE employee_id IS NOT NULL),
names AS (SELECT department_id, min(department_name) AS department_name FROM department GROUP BY 1),
states AS (
  SELECT employee_id, first_name, last_name, department_name, boss, salary, employee_city AS city,
         NULL AS received_at, NULL AS file_name, NULL AS line_no
  FROM stored LEFT JOIN names ON employee_department = department_id
  WHERE employee_id IN (SELECT employee_id FROM stored GROUP BY 1 HAVING count(*) = 1)
  UNION ALL
  SELECT employee_id, first_name, last_name, department, boss_id, salary_value, city, received_at, file_name, line_no FROM valid),
numbered AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY received_at NULLS FIRST, file_name, line_no) AS n FROM states),
versions AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.employee_id = b.employee_id AND b.n = a.n - 1
  WHERE b.n IS NULL OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
     OR a.department_name IS DISTINCT FROM b.department_name OR a.boss IS DISTINCT FROM b.boss
     OR a.salary IS DISTINCT FROM b.salary OR a.city IS DISTINCT FROM b.city)
SELECT employee_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, department_name, boss, salary, city,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY employee_id ORDER BY n)
"""

MONTHLY_DEPARTMENT_PAYROLL_SQL = f"""WITH {FEED_CTE},
dated AS (SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS received_month FROM valid),
months AS (
  SELECT CAST(unnest(generate_series(min(received_month), max(received_month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
latest AS (
  SELECT month, employee_id, arg_max(struct_pack(d := department, s := salary_value), (received_at, file_name, line_no)) AS r
  FROM months JOIN dated ON received_month <= month GROUP BY month, employee_id)
SELECT month, r.d AS department_name, count(*) AS headcount, CAST(sum(r.s) AS DECIMAL(20,2)) AS payroll FROM latest GROUP BY 1, 2
"""

"""The workforce report: five statistics as one row and as one JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.operators import stats
from orgframe.operators.sizing import is_small
from orgframe.runtime import work_dir
from orgframe.sources.tables import read_table

REPORT_KEYS = ("hw1", "hw2", "hw3", "hw4", "hw5")
REPORT_SCHEMA = "hw1 STRING, hw2 BIGINT, hw3 BIGINT, hw4 STRING, hw5 ARRAY<STRING>"


def build_report(employee: DataFrame, department: DataFrame) -> DataFrame:
    """One row ``hw1 .. hw5``.

    Each value is a scalar subquery of one small aggregate, so Spark plans the
    five statistics as independent jobs and returns one row; nothing is
    cross-joined and no table is collected.
    """
    spark = employee.sparkSession
    # One size check of the department table serves both joins against it.
    small = is_small(department)
    hw5 = stats.widest_pay_gap(employee, department, department_small=small).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "department_name"))), lambda s: s["department_name"])
    )
    return spark.range(1).select(
        stats.most_common_name(employee).select("hw1").scalar().alias("hw1"),
        stats.outside_department_city(employee, department, small).select("hw2").scalar().cast("bigint").alias("hw2"),
        stats.paid_above_boss_count(employee).scalar().cast("bigint").alias("hw3"),
        stats.top_salary_department(employee, department).select("hw4").scalar().alias("hw4"),
        F.coalesce(hw5.scalar(), F.array().cast("array<string>")).alias("hw5"),
    )


def report_as_json(report: DataFrame) -> DataFrame:
    """The report row as one compact JSON object, keys sorted, NULL values kept."""
    ordered = F.struct(*[F.col(k) for k in sorted(REPORT_KEYS)])
    return report.select(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("json"))


def write_report_json(report_json: DataFrame, path: str) -> None:
    """Write the single JSON line as a text dataset (one file, one line)."""
    report_json.coalesce(1).write.mode("errorifexists").text(path)


# ------------------------------------------------------------------ jobs

def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "employee"), read_table(spark, data_dir, "department")


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report row, written as one JSON object (sorted keys, nulls kept) and read back from it."""
    employee, department = _tables(spark, data_dir)
    out = work_dir(spark, "report")
    write_report_json(report_as_json(build_report(employee, department)), out)
    return spark.read.schema(REPORT_SCHEMA).json(out)


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report JSON to a fresh folder and return it as read back."""
    employee, department = _tables(spark, data_dir)
    out = work_dir(spark, "report-json")
    write_report_json(report_as_json(build_report(employee, department)), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


def most_common_name(spark, data_dir):
    return stats.most_common_name(read_table(spark, data_dir, "employee"))


def outside_department_city(spark, data_dir):
    return stats.outside_department_city(*_tables(spark, data_dir))


def paid_above_boss(spark, data_dir):
    return stats.paid_above_boss(read_table(spark, data_dir, "employee"))


def top_salary_department(spark, data_dir):
    return stats.top_salary_department(*_tables(spark, data_dir))


def widest_pay_gap(spark, data_dir):
    return stats.widest_pay_gap(*_tables(spark, data_dir))


def pay_gap_all_departments(spark, data_dir):
    return stats.pay_gap_all_departments(*_tables(spark, data_dir))


def count_by_name(spark, data_dir):
    return stats.count_by_name(read_table(spark, data_dir, "employee"))


def top_names(spark, data_dir):
    return stats.top_names(read_table(spark, data_dir, "employee"))


def avg_salary_by_department(spark, data_dir):
    return stats.avg_salary_by_department(read_table(spark, data_dir, "employee"))


def sum_salary_bands(spark, data_dir):
    return stats.sum_salary_bands(read_table(spark, data_dir, "employee"))


def salary_rank_bands(spark, data_dir):
    return stats.salary_rank_bands(read_table(spark, data_dir, "employee"))


def department_size(spark, data_dir):
    return stats.department_size(read_table(spark, data_dir, "employee"))


def department_salary_summary(spark, data_dir):
    return stats.department_salary_summary(*_tables(spark, data_dir))


def salary_histogram(spark, data_dir):
    return stats.salary_histogram(read_table(spark, data_dir, "employee"))


def top_earners_per_department(spark, data_dir):
    return stats.top_earners_per_department(read_table(spark, data_dir, "employee"))


def outside_city_by_department(spark, data_dir):
    return stats.outside_city_by_department(*_tables(spark, data_dir))


def paid_above_boss_pairs(spark, data_dir):
    return stats.paid_above_boss_pairs(read_table(spark, data_dir, "employee"))


def join_department(spark, data_dir):
    return stats.join_department(*_tables(spark, data_dir))


def join_boss(spark, data_dir):
    return stats.join_boss(read_table(spark, data_dir, "employee"))


# ----------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what each job returns, over views named like the
# stored tables.  Tests run them in DuckDB and compare with the Spark jobs.

FULL_NAME_SQL_EXPR = "coalesce(first_name, '') || ' ' || coalesce(last_name, '')"

COUNT_BY_NAME_SQL = f"""
SELECT {FULL_NAME_SQL_EXPR} AS full_name, count(*) AS n FROM employee GROUP BY 1
"""

MOST_COMMON_NAME_SQL = f"""
SELECT (SELECT full_name FROM ({COUNT_BY_NAME_SQL}) ORDER BY n DESC, full_name LIMIT 1) AS hw1
"""

TOP_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, full_name) AS INTEGER) AS rank, full_name, n
FROM ({COUNT_BY_NAME_SQL}) ORDER BY n DESC, full_name LIMIT 10
"""

OUTSIDE_DEPARTMENT_CITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS hw2 FROM employee JOIN department ON employee_department = department_id
WHERE employee_city <> department_city
"""

OUTSIDE_CITY_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS n, count(*) FILTER (WHERE employee_city <> department_city) AS outside
FROM employee JOIN department ON employee_department = department_id GROUP BY department_id
"""

PAID_ABOVE_BOSS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS hw3 FROM employee w JOIN employee b ON w.boss = b.employee_id
WHERE w.salary > b.salary AND w.employee_id <> w.boss
"""

PAID_ABOVE_BOSS_PAIRS_SQL = """
SELECT w.employee_id AS worker_id, b.employee_id AS boss_id, w.salary AS worker_salary, b.salary AS boss_salary,
       w.salary - b.salary AS gap
FROM employee w JOIN employee b ON w.boss = b.employee_id
WHERE w.salary > b.salary AND w.employee_id <> b.employee_id
"""

TOP_SALARY_DEPARTMENT_SQL = """
SELECT (SELECT min(department_name) FROM department WHERE department_id = (
    SELECT employee_department FROM employee GROUP BY employee_id, employee_department
    ORDER BY avg(salary) DESC NULLS FIRST, employee_department LIMIT 1)) AS hw4
"""

AVG_SALARY_BY_DEPARTMENT_SQL = """
SELECT employee_department, CAST(avg(salary) AS DOUBLE) AS mean_salary, count(*) AS n
FROM employee GROUP BY employee_department
"""

SUM_SALARY_BANDS_SQL = """
WITH r AS (
  SELECT employee_department, salary,
         row_number() OVER (PARTITION BY employee_department ORDER BY salary DESC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY employee_department) AS n
  FROM employee)
SELECT employee_department, max(n) AS n,
       count(*) FILTER (WHERE rn * 10 <= n) AS top_rows,
       count(*) FILTER (WHERE rn * 10 >= 9 * n) AS bottom_rows,
       sum(salary) FILTER (WHERE rn * 10 <= n) AS top_sum,
       sum(salary) FILTER (WHERE rn * 10 >= 9 * n) AS bottom_sum
FROM r GROUP BY employee_department
"""

PAY_GAP_ALL_DEPARTMENTS_SQL = f"""
WITH b AS ({SUM_SALARY_BANDS_SQL}),
g AS (SELECT employee_department, CAST(top_sum AS DOUBLE) / CAST(bottom_sum AS DOUBLE) AS ratio FROM b WHERE n >= 10),
names AS (SELECT department_id, min(department_name) AS department_name FROM department GROUP BY department_id)
SELECT row_number() OVER (ORDER BY ratio DESC NULLS FIRST, employee_department) AS rank,
       employee_department, department_name, ratio
FROM g LEFT JOIN names ON employee_department = department_id
"""

WIDEST_PAY_GAP_SQL = f"""
WITH b AS ({SUM_SALARY_BANDS_SQL}),
g AS (SELECT employee_department, CAST(top_sum AS DOUBLE) / CAST(bottom_sum AS DOUBLE) AS ratio FROM b WHERE n >= 10),
t AS (SELECT CAST(row_number() OVER (ORDER BY ratio DESC NULLS FIRST, employee_department) AS INTEGER) AS rank,
             employee_department, ratio FROM g ORDER BY rank LIMIT 2)
SELECT rank, department_id, department_name, ratio FROM t JOIN department ON employee_department = department_id
"""

STATS_REPORT_SQL = f"""
SELECT ({MOST_COMMON_NAME_SQL}) AS hw1, ({OUTSIDE_DEPARTMENT_CITY_SQL}) AS hw2, ({PAID_ABOVE_BOSS_SQL}) AS hw3,
       ({TOP_SALARY_DEPARTMENT_SQL}) AS hw4,
       coalesce((SELECT list(department_name ORDER BY rank) FROM ({WIDEST_PAY_GAP_SQL})), []) AS hw5
"""

SALARY_RANK_BANDS_SQL = """
WITH r AS (
  SELECT employee_id, employee_department, salary,
         row_number() OVER (PARTITION BY employee_department ORDER BY salary DESC NULLS FIRST, employee_id) AS rn,
         count(*) OVER (PARTITION BY employee_department) AS n
  FROM employee)
SELECT employee_id, employee_department, salary, rn, n,
       CASE WHEN rn * 10 <= n THEN 'top' WHEN rn * 10 >= 9 * n THEN 'bottom' END AS band
FROM r
"""

DEPARTMENT_SIZE_SQL = """
SELECT employee_id, employee_department, count(*) OVER (PARTITION BY employee_department) AS n FROM employee
"""

DEPARTMENT_SALARY_SUMMARY_SQL = """
WITH s AS (
  SELECT employee_department, count(*) AS n, count(salary) AS salaried, sum(salary) AS total,
         min(salary) AS min_salary, max(salary) AS max_salary, CAST(avg(salary) AS DOUBLE) AS mean_salary
  FROM employee GROUP BY employee_department),
names AS (SELECT department_id, min(department_name) AS department_name FROM department GROUP BY department_id)
SELECT employee_department, department_name, n, salaried, total, min_salary, max_salary, mean_salary
FROM s LEFT JOIN names ON employee_department = department_id
"""

SALARY_HISTOGRAM_SQL = """
SELECT employee_department, salary, count(*) AS n FROM employee GROUP BY employee_department, salary
"""

TOP_EARNERS_PER_DEPARTMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM employee WHERE salary IS NOT NULL),
r AS (SELECT employee_department, employee_id, salary,
             CAST(rank() OVER (PARTITION BY employee_department ORDER BY salary DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 3
"""

JOIN_DEPARTMENT_SQL = """
SELECT employee_id, employee_city, department_id, department_name, department_city
FROM employee JOIN department ON employee_department = department_id
"""

JOIN_BOSS_SQL = """
SELECT w.employee_id AS worker_id, w.salary AS worker_salary, b.employee_id AS boss_id, b.salary AS boss_salary
FROM employee w JOIN employee b ON w.boss = b.employee_id
"""

REPORT_JSON_SQL = f"""
SELECT to_json({{'hw1': hw1, 'hw2': hw2, 'hw3': hw3, 'hw4': hw4, 'hw5': hw5}})::VARCHAR AS json FROM ({STATS_REPORT_SQL})
"""


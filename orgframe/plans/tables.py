"""Jobs that check, migrate, write and change the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.operators import constraints, feed, quality, tables
from orgframe.operators.loading import employee_rows, typed_lines
from orgframe.runtime import work_dir
from orgframe.schemas import (
    CITY_1_3, DEPARTMENT_1_3, DEPARTMENT_1_4, EMPLOYEE_1_3, EMPLOYEE_1_4, EMPLOYEE_COLUMNS, OLDER_VERSION, SCHEMA_VERSION, conform,
)
from orgframe.sources import feeds as src
from orgframe.sources.datasets import publish, read_published
from orgframe.sources.tables import read_table


def _both(spark, data_dir) -> dict[str, DataFrame]:
    return {"employee": read_table(spark, data_dir, "employee"), "department": read_table(spark, data_dir, "department")}


# ------------------------------------------------------------------ checks

def check_unique(spark, data_dir):
    return quality.check_unique(_both(spark, data_dir))


def check_not_null(spark, data_dir):
    return quality.check_not_null(_both(spark, data_dir))


def check_bounds(spark, data_dir):
    return quality.check_bounds(_both(spark, data_dir))


def check_foreign_key(spark, data_dir):
    t = _both(spark, data_dir)
    return quality.check_foreign_key(t["employee"], t["department"])


def legacy_check_city_keys(spark, data_dir):
    return quality.legacy_check_city_keys(
        read_table(spark, data_dir, "legacy_employee"), read_table(spark, data_dir, "legacy_department"), read_table(spark, data_dir, "city")
    )


def city_case_collisions(spark, data_dir):
    return quality.city_case_collisions(read_table(spark, data_dir, "city"))


def department_drift(spark, data_dir):
    feed_departments = src.department_lines(read_table(spark, data_dir, "department_feed"))
    return quality.department_drift(read_table(spark, data_dir, "department"), feed_departments)


# ------------------------------------------------------------- set joins

def semi_join_bosses(spark, data_dir):
    return tables.semi_join_bosses(read_table(spark, data_dir, "employee"))


def anti_join_bosses(spark, data_dir):
    return tables.anti_join_bosses(read_table(spark, data_dir, "employee"))


def delete_matching(spark, data_dir):
    """Write the employee table without boss rows as a new version and read it back."""
    out = work_dir(spark, "employee-without-bosses")
    tables.delete_matching(read_table(spark, data_dir, "employee")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def full_name(spark, data_dir):
    return tables.with_full_name(read_table(spark, data_dir, "employee"))


def normalize_city(spark, data_dir):
    return tables.normalized_department_city(read_table(spark, data_dir, "department"))


# -------------------------------------------------------------- migration

def migrate_department_city(spark, data_dir):
    return tables.migrate_department(read_table(spark, data_dir, "legacy_department"), read_table(spark, data_dir, "city"))


def migrate_tables(spark: SparkSession, legacy_employee: DataFrame, legacy_department: DataFrame, city: DataFrame, target: str) -> str:
    """Publish the 1.3 tables as a 1.4 dataset: city names inline, no city table, version 1.4."""
    return publish(
        spark,
        target,
        {
            "department": conform(tables.migrate_department(legacy_department, city), DEPARTMENT_1_4),
            "employee": conform(tables.migrate_employee(legacy_employee, city), EMPLOYEE_1_4),
        },
        version=SCHEMA_VERSION,
    )


def migrate_inline_city(spark, data_dir):
    target = work_dir(spark, "migrated-1.4")
    migrate_tables(
        spark, read_table(spark, data_dir, "legacy_employee"), read_table(spark, data_dir, "legacy_department"),
        read_table(spark, data_dir, "city"), target,
    )
    return read_published(spark, target, "employee")


def restore_city_table(spark: SparkSession, employee: DataFrame, department: DataFrame, city: DataFrame, target: str) -> str:
    """Publish the 1.4 tables as a 1.3 dataset: a city table and its ids in place of names, version 1.3."""
    named = employee.select(F.col("employee_city").alias("city_name")).unionByName(department.select(F.col("department_city").alias("city_name")))
    keys = tables.city_table(named, city)
    return publish(
        spark,
        target,
        {
            "city": conform(keys, CITY_1_3),
            "department": conform(tables.with_city_keys(department, keys, "department_city"), DEPARTMENT_1_3),
            "employee": conform(tables.with_city_keys(employee, keys, "employee_city"), EMPLOYEE_1_3),
        },
        version=OLDER_VERSION,
    )


def roll_back_city_names(spark, data_dir):
    """The stored tables taken back to 1.3; returns the employees with the name that the city table has for their key."""
    target = work_dir(spark, "rolled-back-1.3")
    restore_city_table(spark, *_both(spark, data_dir).values(), read_table(spark, data_dir, "city"), target)
    names = read_published(spark, target, "city").withColumnRenamed("city_id", "employee_city")
    employee = read_published(spark, target, "employee")
    return employee.join(names, "employee_city", "left").select(*employee.columns, "city_name")


# ---------------------------------------------------------------- writing

def materialize(spark: SparkSession, employee: DataFrame, department: DataFrame, target: str) -> str:
    """Write both tables under the declared 1.4 schemas with the version row; refuses an existing target."""
    return publish(
        spark, target, {"department": conform(department, DEPARTMENT_1_4), "employee": conform(employee, EMPLOYEE_1_4)},
        version=SCHEMA_VERSION,
    )


def materialize_tables(spark, data_dir):
    target = work_dir(spark, "tables-1.4")
    t = _both(spark, data_dir)
    materialize(spark, t["employee"], t["department"], target)
    return read_published(spark, target, "employee")


def enforce_table_constraints(spark, data_dir):
    """Publishes the rows that keep every constraint beside those that do not; returns the loaded employees."""
    t = _both(spark, data_dir)
    target = work_dir(spark, "constrained-1.4")
    publish(spark, target, constraints.enforce_constraints(t["employee"], t["department"]), version=SCHEMA_VERSION)
    return read_published(spark, target, "employee")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_empty_table(spark: SparkSession, schema, location: str, prefix: str) -> str:
    """Create a catalog table over ``location`` with ``schema``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
    return name


def bulk_load(rows: DataFrame, table: str) -> None:
    """Append rows by column position; a value that does not fit its column fails."""
    rows.write.insertInto(table)


def bulk_load_employee(spark, data_dir):
    table = create_empty_table(spark, EMPLOYEE_1_4, work_dir(spark, "bulk-employee"), "employee_bulk")
    bulk_load(read_table(spark, data_dir, "employee"), table)
    return spark.table(table)


def insert_by_name(spark, data_dir):
    """Insert department rows into a table declared with its columns in another order, matching by name."""
    reordered = DEPARTMENT_1_4.__class__([DEPARTMENT_1_4["department_city"], DEPARTMENT_1_4["department_id"], DEPARTMENT_1_4["department_name"]])
    table = create_empty_table(spark, reordered, work_dir(spark, "department-by-name"), "department_by_name")
    view = f"department_rows_{uuid.uuid4().hex[:10]}"
    read_table(spark, data_dir, "department").createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} BY NAME SELECT department_id, department_name, department_city FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table).select("department_id", "department_name", "department_city")


def merge_feed(spark: SparkSession, employee: DataFrame, department_feed: DataFrame, staff_feed: DataFrame, target: str) -> str:
    """Upsert the latest valid feed record of each id into a new version of the employee table."""
    typed = typed_lines(src.data_lines(staff_feed), src.department_lines(department_feed))
    valid = typed.filter(F.col("reason").isNull())
    latest = feed.latest_by(valid, "employee_id", *[c for c in valid.columns if c not in ("received_at", "file_name", "line_no")])
    latest = employee_rows(latest.drop("employee_id").withColumnRenamed("_key", "employee_id"))
    merged = tables.merge_latest(employee.select(*EMPLOYEE_COLUMNS), latest)
    return publish(spark, target, {"employee": conform(merged, EMPLOYEE_1_4)})


def merge_feed_into_employee(spark, data_dir):
    target = work_dir(spark, "employee-merged")
    merge_feed(
        spark, read_table(spark, data_dir, "employee"), read_table(spark, data_dir, "department_feed"),
        read_table(spark, data_dir, "staff_feed"), target,
    )
    return read_published(spark, target, "employee")


# ----------------------------------------------------- reference SQL (DuckDB)

CHECK_UNIQUE_SQL = """
SELECT 'employee' AS table_name, employee_id AS key_value, count(*) AS n FROM employee GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'department', department_id, count(*) FROM department GROUP BY department_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'employee' AS table_name, employee_id AS key_value, 'employee_id' AS column_name FROM employee WHERE employee_id IS NULL
UNION ALL SELECT 'employee', employee_id, 'first_name' FROM employee WHERE first_name IS NULL
UNION ALL SELECT 'employee', employee_id, 'last_name' FROM employee WHERE last_name IS NULL
UNION ALL SELECT 'employee', employee_id, 'employee_department' FROM employee WHERE employee_department IS NULL
UNION ALL SELECT 'employee', employee_id, 'employee_city' FROM employee WHERE employee_city IS NULL
UNION ALL SELECT 'department', department_id, 'department_id' FROM department WHERE department_id IS NULL
UNION ALL SELECT 'department', department_id, 'department_name' FROM department WHERE department_name IS NULL
UNION ALL SELECT 'department', department_id, 'department_city' FROM department WHERE department_city IS NULL
"""

CHECK_BOUNDS_SQL = """
SELECT 'employee' AS table_name, employee_id AS key_value, 'first_name' AS column_name FROM employee WHERE length(first_name) > 255
UNION ALL SELECT 'employee', employee_id, 'last_name' FROM employee WHERE length(last_name) > 255
UNION ALL SELECT 'employee', employee_id, 'employee_city' FROM employee WHERE length(employee_city) > 255
UNION ALL SELECT 'employee', employee_id, 'salary' FROM employee WHERE abs(salary) >= 100000000
UNION ALL SELECT 'department', department_id, 'department_name' FROM department WHERE length(department_name) > 255
UNION ALL SELECT 'department', department_id, 'department_city' FROM department WHERE length(department_city) > 255
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT employee_id, 'department' AS ref, CAST(employee_department AS BIGINT) AS value FROM employee
WHERE employee_department NOT IN (SELECT department_id FROM department)
UNION ALL
SELECT employee_id, 'boss', boss FROM employee
WHERE boss IS NOT NULL AND boss NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
"""

LEGACY_CHECK_CITY_KEYS_SQL = """
SELECT 'legacy_employee' AS table_name, employee_id AS key_value, employee_city AS city_id FROM legacy_employee
WHERE employee_city IS NOT NULL AND employee_city NOT IN (SELECT city_id FROM city)
UNION ALL
SELECT 'legacy_department', department_id, department_city FROM legacy_department
WHERE department_city IS NOT NULL AND department_city NOT IN (SELECT city_id FROM city)
"""

SEMI_JOIN_BOSSES_SQL = "SELECT * FROM employee WHERE employee_id IN (SELECT boss FROM employee WHERE boss IS NOT NULL)"

ANTI_JOIN_BOSSES_SQL = "SELECT * FROM employee WHERE employee_id NOT IN (SELECT boss FROM employee WHERE boss IS NOT NULL)"

DELETE_MATCHING_SQL = ANTI_JOIN_BOSSES_SQL

FULL_NAME_SQL = "SELECT employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name FROM employee"

NORMALIZE_CITY_SQL = "SELECT department_id, upper(trim(department_city, chr(10))) AS department_city FROM department"

MIGRATE_DEPARTMENT_CITY_SQL = """
SELECT department_id, department_name, city_name AS department_city
FROM legacy_department LEFT JOIN city ON department_city = city_id
"""

MIGRATE_INLINE_CITY_SQL = """
SELECT employee_id, first_name, last_name, employee_department, boss, salary, city_name AS employee_city
FROM legacy_employee LEFT JOIN city ON employee_city = city_id
"""

MATERIALIZE_TABLES_SQL = "SELECT employee_id, first_name, last_name, employee_department, boss, salary, employee_city FROM employee"

BULK_LOAD_EMPLOYEE_SQL = MATERIALIZE_TABLES_SQL

INSERT_BY_NAME_SQL = "SELECT department_id, department_name, department_city FROM department"

FEED_CTE = """
lines AS (SELECT file_name, received_at, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM staff_feed),
data AS (SELECT *, string_split(text, ',') AS f FROM lines WHERE line_no > 1 AND text <> ''),
records AS (
  SELECT file_name, received_at, line_no, line, f[1] AS id, f[2] AS first_name, f[3] AS last_name,
         f[4] AS department, f[5] AS city, f[6] AS boss, f[7] AS salary
  FROM data WHERE len(f) = 7),
dlines AS (
  SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM department_feed WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
depts AS (SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS department_id, f[1] AS department_name FROM dlines),
dept_lookup AS (SELECT department_name, max(department_id) AS department_id FROM depts GROUP BY department_name),
valid AS (
  SELECT records.*, TRY_CAST(id AS BIGINT) AS employee_id, dept_lookup.department_id AS employee_department,
         CASE WHEN boss = '' THEN TRY_CAST(id AS BIGINT) ELSE TRY_CAST(boss AS BIGINT) END AS boss_id,
         CAST(TRY_CAST(trim(salary) AS BIGINT) AS DECIMAL(10,2)) AS salary_value
  FROM records JOIN dept_lookup ON department = department_name
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
    AND (boss = '' OR (regexp_full_match(boss, '[0-9]+') AND TRY_CAST(boss AS BIGINT) IS NOT NULL))
    AND regexp_full_match(salary, ' *[0-9]+ *') AND length(trim(salary)) <= 8
    AND length(first_name) <= 255 AND length(last_name) <= 255 AND length(department) <= 255 AND length(city) <= 255)
"""

MERGE_FEED_INTO_EMPLOYEE_SQL = f"""WITH {FEED_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
                          FROM valid) WHERE rn = 1)
SELECT employee_id, first_name, last_name, employee_department, boss_id AS boss, salary_value AS salary, city AS employee_city FROM latest
UNION ALL
SELECT employee_id, first_name, last_name, employee_department, boss, salary, employee_city FROM employee
WHERE employee_id NOT IN (SELECT employee_id FROM latest)
"""

IMPORT_FEEDS_QUARANTINE_SQL = f"""WITH RECURSIVE {FEED_CTE},
variants AS (SELECT employee_id, count(DISTINCT [id, first_name, last_name, department, city, boss, salary]) AS v FROM valid GROUP BY employee_id),
single AS (
  SELECT DISTINCT employee_id, first_name, last_name, employee_department, boss_id, salary_value, city FROM valid
  WHERE employee_id IN (SELECT employee_id FROM variants WHERE v = 1)),
orphan(employee_id) AS (
  SELECT employee_id FROM single WHERE boss_id <> employee_id AND boss_id NOT IN (SELECT employee_id FROM single)
  UNION
  SELECT s.employee_id FROM single s JOIN orphan o ON s.boss_id = o.employee_id WHERE s.boss_id <> s.employee_id)
SELECT employee_id, first_name, last_name, employee_department, boss_id AS boss, salary_value AS salary, city AS employee_city
FROM single WHERE employee_id NOT IN (SELECT employee_id FROM orphan)
"""

# The quarantining import's tables as CTEs named like the stored tables, so a
# statement over ``employee`` and ``department`` can run on freshly loaded data.
IMPORTED_TABLES_CTE = f"""RECURSIVE {FEED_CTE},
variants AS (SELECT employee_id, count(DISTINCT [id, first_name, last_name, department, city, boss, salary]) AS v FROM valid GROUP BY employee_id),
single AS (
  SELECT DISTINCT employee_id, first_name, last_name, employee_department, boss_id, salary_value, city FROM valid
  WHERE employee_id IN (SELECT employee_id FROM variants WHERE v = 1)),
orphan(employee_id) AS (
  SELECT employee_id FROM single WHERE boss_id <> employee_id AND boss_id NOT IN (SELECT employee_id FROM single)
  UNION
  SELECT s.employee_id FROM single s JOIN orphan o ON s.boss_id = o.employee_id WHERE s.boss_id <> s.employee_id),
employee AS (
  SELECT employee_id, first_name, last_name, employee_department, boss_id AS boss, salary_value AS salary, city AS employee_city
  FROM single WHERE employee_id NOT IN (SELECT employee_id FROM orphan)),
department AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS department_id, f[1] AS department_name,
         upper(trim(f[2], chr(10))) AS department_city FROM dlines)"""

ENFORCE_TABLE_CONSTRAINTS_SQL = """
WITH RECURSIVE sound_departments AS (
  SELECT DISTINCT * FROM department WHERE department_id IS NOT NULL AND length(department_name) <= 255 AND length(department_city) <= 255),
departments AS (SELECT department_id FROM sound_departments GROUP BY 1 HAVING count(*) = 1),
sound AS (
  SELECT DISTINCT * FROM employee
  WHERE employee_id IS NOT NULL AND length(first_name) <= 255 AND length(last_name) <= 255 AND length(employee_city) <= 255
    AND employee_department IN (SELECT department_id FROM departments)),
single AS (SELECT * FROM sound WHERE employee_id IN (SELECT employee_id FROM sound GROUP BY 1 HAVING count(*) = 1)),
orphan(employee_id) AS (
  SELECT employee_id FROM single WHERE boss IS NOT NULL AND boss NOT IN (SELECT employee_id FROM single)
  UNION
  SELECT s.employee_id FROM single s JOIN orphan o ON s.boss = o.employee_id)
SELECT employee_id, first_name, last_name, employee_department, boss, salary, employee_city
FROM single WHERE employee_id NOT IN (SELECT employee_id FROM orphan)
"""

CITY_CASE_COLLISIONS_SQL = """
WITH v AS (SELECT upper(city_name) AS k, count(DISTINCT city_name) AS variants FROM city GROUP BY 1)
SELECT city_id, city_name, variants FROM city JOIN v ON upper(city_name) = v.k WHERE variants > 1
"""

DEPARTMENT_DRIFT_SQL = """
WITH dlines AS (
  SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM department_feed WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
fed AS (SELECT f[1] AS department_name, list_sort(list(DISTINCT upper(trim(f[2], chr(10))))) AS feed_cities FROM dlines GROUP BY 1),
stored AS (SELECT department_name, list_sort(list(DISTINCT upper(trim(department_city, chr(10))))) AS stored_cities
           FROM department GROUP BY 1)
SELECT coalesce(stored.department_name, fed.department_name) AS department_name, stored_cities, feed_cities,
       CASE WHEN feed_cities IS NULL THEN 'missing in feed'
            WHEN stored_cities IS NULL THEN 'new in feed'
            WHEN stored_cities = feed_cities THEN 'same'
            ELSE 'city changed' END AS status
FROM stored FULL OUTER JOIN fed ON stored.department_name = fed.department_name
"""

"""Importing the feeds into department and employee tables.

Two modes:

* :func:`import_feed_tables` -- all or nothing.  Any invalid line, repeated
  id or boss that is no record's id rejects the whole import and nothing is
  published.
* :func:`import_feed_tables_quarantine` -- loads what is sound and sets the
  rest aside with a reason, so every non-blank data line is either loaded or
  quarantined.

Both scan the raw feed once into a typed staging table (gzip files cannot be
split, so re-reading them would repeat the slowest step), validate from it
and publish department and employee together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.operators import register
from orgframe.operators.feed import departments_from_lines
from orgframe.operators.loading import employee_rows, resolve_quarantine, strict_violations, typed_lines
from orgframe.operators.sizing import broadcast_if_small
from orgframe.runtime import cut_lineage, work_dir
from orgframe.schemas import DEPARTMENT_1_4, EMPLOYEE_1_4, EMPLOYEE_COLUMNS, SCHEMA_VERSION, conform
from orgframe.sources import feeds as src
from orgframe.sources.datasets import _remove_own, publish, read_published
from orgframe.sources.tables import read_table


class ImportRejected(RuntimeError):
    """The feed breaks a loading rule; nothing was published."""


def stage_typed(spark: SparkSession, staff_feed: DataFrame, dept_lines: DataFrame) -> tuple[DataFrame, str]:
    """Parse, type and validate every data line once, writing a staging table."""
    path = work_dir(spark, "typed-staging")
    typed = typed_lines(src.data_lines(staff_feed), dept_lines)
    typed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def reject_violations(staged: DataFrame) -> None:
    """Raises :class:`ImportRejected` unless every staged line keeps all loading rules."""
    v = strict_violations(staged).collect()[0]
    invalid = dict(v["invalid_lines"] or {})
    if invalid or v["duplicate_ids"] or v["missing_bosses"]:
        raise ImportRejected(
            f"import rejected: invalid lines {invalid}, duplicate ids {v['duplicate_ids']}, "
            f"bosses without a record {v['missing_bosses']}"
        )


def import_feed_tables(spark: SparkSession, department_feed: DataFrame, staff_feed: DataFrame, target: str) -> str:
    dept_lines = src.department_lines(department_feed, skip_blank=False)
    staged, staging_path = stage_typed(spark, staff_feed, dept_lines)
    try:
        reject_violations(staged)
        tables = {
            "department": departments_from_lines(dept_lines),
            "employee": employee_rows(staged.filter("reason IS NULL")).select(*EMPLOYEE_COLUMNS),
        }
        return publish(spark, target, tables, version=SCHEMA_VERSION)
    finally:
        _remove_own(spark, staging_path)


def import_feed_tables_quarantine(spark: SparkSession, department_feed: DataFrame, staff_feed: DataFrame, target: str) -> str:
    dept_lines = src.department_lines(department_feed, skip_blank=True)
    staged, staging_path = stage_typed(spark, staff_feed, dept_lines)
    try:
        employee, quarantine = resolve_quarantine(staged)
        tables = {"department": departments_from_lines(dept_lines), "employee": employee, "quarantine": quarantine}
        return publish(spark, target, tables, version=SCHEMA_VERSION)
    finally:
        _remove_own(spark, staging_path)


def absorb_register(
    spark: SparkSession, department_feed: DataFrame, staff_feed: DataFrame, employee: DataFrame, department: DataFrame, target: str
) -> str:
    """Take a second register's staff into the stored tables and publish both as a new dataset, or nothing.

    People who are stored under another id are recognised and not added
    again; stored rows stay as they are.  Departments whose name is not
    stored yet are added.  The ``register`` table tells which id every record
    took.  Any violation of the loading rules, and any unrecognised record
    whose id is already taken, rejects the whole register.
    """
    dept_lines = src.department_lines(department_feed, skip_blank=False)
    staged, staging_path = stage_typed(spark, staff_feed, dept_lines)
    try:
        reject_violations(staged)
        records = staged.withColumnRenamed("employee_id", "record_id").drop("salary").withColumnRenamed("salary_value", "salary")
        people = cut_lineage(register.recognise(records, employee, department))
        taken = people.where("NOT recognised").join(employee, "employee_id", "left_semi").count()
        if taken:
            raise ImportRejected(f"register rejected: {taken} unrecognised people have ids that are already stored")

        last_id = department.agg(F.coalesce(F.max("department_id"), F.lit(0))).first()[0]
        added = departments_from_lines(dept_lines).join(department, "department_name", "left_anti")
        # The feed numbers departments itself, so they keep their distances above the stored ids.
        departments = conform(department, DEPARTMENT_1_4).unionByName(
            conform(added.withColumn("department_id", F.col("department_id") + last_id), DEPARTMENT_1_4)
        )
        by_name = departments.groupBy(F.col("department_name").alias("department")).agg(F.max("department_id").alias("home"))
        bosses = people.select(F.col("record_id").alias("boss_id"), F.col("employee_id").alias("boss_employee"))
        placed = records.drop("employee_department").join(people, "record_id").join(bosses, "boss_id").join(broadcast_if_small(by_name), "department")
        new_people = placed.where("NOT recognised").select(
            "employee_id", "first_name", "last_name", F.col("home").alias("employee_department"),
            F.col("boss_employee").alias("boss"), "salary", F.col("city").alias("employee_city"),
        )
        tables = {
            "department": departments,
            "employee": conform(employee, EMPLOYEE_1_4).unionByName(conform(new_people, EMPLOYEE_1_4)),
            "register": placed.select("record_id", "employee_id", F.col("boss_employee").alias("boss"), "recognised"),
        }
        return publish(spark, target, tables, version=SCHEMA_VERSION)
    finally:
        _remove_own(spark, staging_path)


def import_feeds(spark, data_dir):
    """All-or-nothing import of the checked feeds; returns the published employee table."""
    target = work_dir(spark, "import")
    import_feed_tables(spark, read_table(spark, data_dir, "clean_department_feed"), read_table(spark, data_dir, "clean_staff_feed"), target)
    return read_published(spark, target, "employee")


def absorb_staff_register(spark, data_dir):
    """Takes the checked feeds into the stored tables; returns the id that every record of the register took."""
    target = work_dir(spark, "absorbed-register")
    feeds = (read_table(spark, data_dir, t) for t in ("clean_department_feed", "clean_staff_feed", "employee", "department"))
    absorb_register(spark, *feeds, target)
    return read_published(spark, target, "register")


def import_feeds_quarantine(spark, data_dir):
    """Quarantining import of the stored feeds; returns the published employee table."""
    target = work_dir(spark, "import-quarantine")
    import_feed_tables_quarantine(spark, read_table(spark, data_dir, "department_feed"), read_table(spark, data_dir, "staff_feed"), target)
    return read_published(spark, target, "employee")


def import_outcome(spark, data_dir):
    """Lines per outcome of the quarantining import: 'loaded' or the reason a line was set aside.

    Every non-blank data line has exactly one outcome; repeats of a loaded
    record count as loaded.
    """
    staff = read_table(spark, data_dir, "staff_feed")
    target = work_dir(spark, "import-outcome")
    import_feed_tables_quarantine(spark, read_table(spark, data_dir, "department_feed"), staff, target)
    quarantined = read_published(spark, target, "quarantine")
    lines = src.data_lines(staff).select("file_name", "line_no")
    loaded = lines.join(quarantined.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    outcomes = loaded.select(F.lit("loaded").alias("outcome")).unionByName(quarantined.select(F.col("reason").alias("outcome")))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def feed_report(spark, data_dir):
    """Load the stored feeds with the quarantining import, then report on what was loaded.

    This is the loader-then-report flow end to end: the five statistics are
    computed from the freshly published department and employee tables.
    """
    from orgframe.plans.report import build_report

    target = work_dir(spark, "feed-report")
    import_feed_tables_quarantine(spark, read_table(spark, data_dir, "department_feed"), read_table(spark, data_dir, "staff_feed"), target)
    return build_report(read_published(spark, target, "employee"), read_published(spark, target, "department"))


def import_files(spark: SparkSession, department_csv: str, staff_csv: str, target: str, quarantine: bool = False) -> str:
    """Import from CSV files (plain or ``.gz``) instead of stored line tables."""
    dept = src.read_department_file(spark, department_csv)
    staff = src.read_feed_files(spark, staff_csv)
    run = import_feed_tables_quarantine if quarantine else import_feed_tables
    return run(spark, dept, staff, target)


# ----------------------------------------------------- reference SQL (DuckDB)

def _feed_report_sql() -> str:
    from orgframe.plans.report import STATS_REPORT_SQL
    from orgframe.plans.tables import IMPORTED_TABLES_CTE

    return f"WITH {IMPORTED_TABLES_CTE}\n{STATS_REPORT_SQL}"


FEED_REPORT_SQL = _feed_report_sql()


def _checked_feeds_sql(statement: str) -> str:
    return statement.replace("FROM staff_feed", "FROM clean_staff_feed").replace("FROM department_feed", "FROM clean_department_feed")


def _import_feeds_sql() -> str:
    from orgframe.plans.tables import FEED_CTE

    return _checked_feeds_sql(f"""WITH {FEED_CTE}
SELECT employee_id, first_name, last_name, employee_department, boss_id AS boss, salary_value AS salary, city AS employee_city FROM valid""")


IMPORT_FEEDS_SQL = _import_feeds_sql()


def _absorb_staff_register_sql() -> str:
    from orgframe.plans.tables import FEED_CTE

    def plain(name: str) -> str:
        return f"replace(lower(strip_accents(trim(coalesce({name}, '')))), 'ø', 'o')"

    return _checked_feeds_sql(f"""WITH {FEED_CTE},
fits AS (
  SELECT DISTINCT v.employee_id AS record_id, e.employee_id FROM valid v
  JOIN department d ON d.department_name = v.department
  JOIN employee e ON e.employee_department = d.department_id AND e.salary = v.salary_value
  WHERE levenshtein({plain("v.first_name")}, {plain("e.first_name")}) <= 1
    AND levenshtein({plain("v.last_name")}, {plain("e.last_name")}) <= 1),
known AS (
  SELECT record_id, employee_id FROM fits
  WHERE record_id IN (SELECT record_id FROM fits GROUP BY 1 HAVING count(*) = 1)
    AND employee_id IN (SELECT employee_id FROM fits GROUP BY 1 HAVING count(*) = 1)),
people AS (
  SELECT v.employee_id AS record_id, coalesce(k.employee_id, v.employee_id) AS employee_id, k.employee_id IS NOT NULL AS recognised, v.boss_id
  FROM valid v LEFT JOIN known k ON k.record_id = v.employee_id)
SELECT p.record_id, p.employee_id, b.employee_id AS boss, p.recognised FROM people p JOIN people b ON b.record_id = p.boss_id""")


ABSORB_STAFF_REGISTER_SQL = _absorb_staff_register_sql()

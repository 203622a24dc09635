"""Jobs over the department and staff feeds (stored as line tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.operators import feed
from orgframe.runtime import work_dir
from orgframe.sources import feeds as src
from orgframe.sources.sinks import write_headerless_csv
from orgframe.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return src.feed_records(read_table(spark, data_dir, "staff_feed"), strict=strict)


def _dept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.department_lines(read_table(spark, data_dir, "department_feed"))


def scan_department_feed(spark, data_dir):
    return _dept_lines(spark, data_dir).select("line_no", "department_name", "department_city")


def scan_employee_feed(spark, data_dir):
    """Seven-field records; lines with another field count are reported by :func:`feed_field_errors`."""
    return _records(spark, data_dir).select("file_name", "line_no", *src.STAFF_FIELDS)


def feed_field_errors(spark, data_dir):
    """Data lines whose field count is not seven: file_name, line_no, n_fields, line."""
    out = src.bad_field_lines(read_table(spark, data_dir, "staff_feed"))
    return out.select("file_name", "line_no", F.col("n_fields").cast("int"), "line")


def fill_missing_boss(spark, data_dir):
    return feed.fill_missing_boss(_records(spark, data_dir))


def filter_roots(spark, data_dir):
    return feed.filter_roots(_records(spark, data_dir))


def classify_hierarchy(spark, data_dir):
    return feed.classify_hierarchy_rows(_records(spark, data_dir))


def union_tiers(spark, data_dir):
    return feed.union_tiers(_records(spark, data_dir))


def lookup_department(spark, data_dir):
    out = feed.lookup_department(_records(spark, data_dir), _dept_lines(spark, data_dir))
    return out.select("file_name", "line_no", "department", F.col("department_id").cast("int"))


def lookup_correlated(spark, data_dir):
    """Department ids by the checked department list, in which no name may stand twice."""
    departments = src.department_lines(read_table(spark, data_dir, "clean_department_feed"))
    return feed.lookup_correlated(_records(spark, data_dir), departments)


def distinct_boss_ids(spark, data_dir):
    return feed.distinct_boss_ids(_records(spark, data_dir))


def except_roots(spark, data_dir):
    return feed.except_roots(_records(spark, data_dir))


def load_summary(spark, data_dir):
    return feed.load_summary(_records(spark, data_dir))


def cast_columns(spark, data_dir):
    """The second register's records with table types; any value that is no whole number fails the job."""
    return feed.cast_columns(src.feed_records(read_table(spark, data_dir, "clean_staff_feed")))


def project_employee(spark, data_dir):
    return feed.project_employee(_records(spark, data_dir))


def update_where(spark, data_dir):
    return feed.update_where(_records(spark, data_dir))


def dedupe_feed_records(spark, data_dir):
    return feed.dedupe_feed_records(_records(spark, data_dir))


def reconcile_feed_with_table(spark, data_dir):
    return feed.reconcile_feed_with_table(_records(spark, data_dir), read_table(spark, data_dir, "employee"))


def feed_file_profile(spark, data_dir):
    return feed.feed_file_profile(src.feed_lines(read_table(spark, data_dir, "staff_feed")))


def load_departments(spark, data_dir):
    """Number the department lines, normalise cities, write the table and read it back."""
    departments = feed.departments_from_lines(_dept_lines(spark, data_dir))
    out = work_dir(spark, "department")
    departments.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def stage_feed(spark, data_dir):
    """Write every data line once as text fields, partitioned by delivered file, and read it back."""
    staged = feed.stage_rows(src.feed_lines(read_table(spark, data_dir, "staff_feed")))
    out = work_dir(spark, "staging")
    src.spread_by_file(staged).write.mode("errorifexists").partitionBy("file_name").parquet(out)
    back = spark.read.parquet(out)
    return back.select("file_name", "line_no", "n_fields", *[f"f{i}" for i in range(1, 8)])


def export_tiered_csv(spark, data_dir):
    """Write valid records as headerless CSV in tier order (bosses first) and return the rows."""
    rows = feed.export_rows(_records(spark, data_dir), _dept_lines(spark, data_dir))
    staged = work_dir(spark, "export-staged")
    rows.write.mode("errorifexists").parquet(staged)
    ordered = feed.order_bosses_first(spark.read.parquet(staged))
    write_headerless_csv(ordered.drop("tier"), work_dir(spark, "export-csv"))
    return ordered


# ----------------------------------------------------- reference SQL (DuckDB)

FEED_RECORDS_CTE = """
lines AS (SELECT file_name, received_at, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM staff_feed),
data AS (SELECT *, string_split(text, ',') AS f FROM lines WHERE line_no > 1 AND text <> ''),
records AS (
  SELECT file_name, received_at, line_no, line, f[1] AS id, f[2] AS first_name, f[3] AS last_name,
         f[4] AS department, f[5] AS city, f[6] AS boss, f[7] AS salary
  FROM data WHERE len(f) = 7)
"""

DEPARTMENT_LINES_CTE = """
dlines AS (
  SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM department_feed WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
depts AS (
  SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS department_id,
         f[1] AS department_name, f[2] AS department_city FROM dlines),
dept_lookup AS (SELECT department_name, max(department_id) AS department_id FROM depts GROUP BY department_name)
"""

KEPT_TIERS_CTE = """
kept AS (SELECT *, CAST(id AS BIGINT) AS employee_id FROM records WHERE regexp_full_match(id, '[0-9]+')),
bosses AS (SELECT DISTINCT TRY_CAST(boss AS BIGINT) AS b FROM kept WHERE regexp_full_match(boss, '[0-9]+')),
tiers AS (
  SELECT kept.*, CAST(CASE WHEN boss = '' OR TRY_CAST(boss AS BIGINT) = employee_id THEN 0
                           WHEN employee_id IN (SELECT b FROM bosses) THEN 1 ELSE 2 END AS INTEGER) AS tier
  FROM kept)
"""

SCAN_DEPARTMENT_FEED_SQL = f"WITH {DEPARTMENT_LINES_CTE} SELECT line_no, department_name, department_city FROM depts"

SCAN_EMPLOYEE_FEED_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT file_name, line_no, id, first_name, last_name, department, city, boss, salary FROM records"""

FILL_MISSING_BOSS_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT file_name, line_no, id, CASE WHEN boss = '' THEN id ELSE boss END AS boss FROM records"""

UPDATE_WHERE_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT file_name, line_no, id, CASE WHEN boss = '' THEN id ELSE boss END AS boss, salary FROM records"""

FILTER_ROOTS_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT file_name, line_no, id, boss FROM records
WHERE regexp_full_match(id, '[0-9]+')
  AND (boss = '' OR (regexp_full_match(boss, '[0-9]+') AND TRY_CAST(boss AS BIGINT) = TRY_CAST(id AS BIGINT)))"""

CLASSIFY_HIERARCHY_SQL = f"""WITH {FEED_RECORDS_CTE}, {KEPT_TIERS_CTE}
SELECT file_name, line_no, employee_id, tier FROM tiers"""

UNION_TIERS_SQL = f"""WITH {FEED_RECORDS_CTE}, {KEPT_TIERS_CTE}
SELECT file_name, line_no, tier FROM tiers"""

LOOKUP_DEPARTMENT_SQL = f"""WITH {FEED_RECORDS_CTE}, {DEPARTMENT_LINES_CTE}
SELECT file_name, line_no, department, department_id FROM records LEFT JOIN dept_lookup ON department = department_name"""

LOOKUP_CORRELATED_SQL = f"""WITH {FEED_RECORDS_CTE}, {DEPARTMENT_LINES_CTE}
SELECT file_name, line_no, (SELECT department_id FROM depts WHERE department_name = records.department) AS department_id
FROM records"""

DISTINCT_BOSS_IDS_SQL = f"""WITH {FEED_RECORDS_CTE} SELECT DISTINCT boss FROM records WHERE boss <> ''"""

EXCEPT_ROOTS_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT boss FROM records WHERE boss <> ''
EXCEPT
SELECT id FROM records WHERE boss = '' OR boss = id"""

LOAD_SUMMARY_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT count(*) FILTER (WHERE boss = '' OR boss = id) AS roots,
       count(*) FILTER (WHERE NOT (boss = '' OR boss = id)) AS subordinates,
       count(*) AS records FROM records"""

PROJECT_EMPLOYEE_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT id AS employee_id, first_name, last_name, department, boss, salary, city AS employee_city FROM records"""

DEDUPE_FEED_RECORDS_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT id, file_name, line_no, received_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM records)
WHERE rn = 1"""

RECONCILE_FEED_WITH_TABLE_SQL = f"""WITH {FEED_RECORDS_CTE},
kept AS (SELECT *, TRY_CAST(id AS BIGINT) AS employee_id FROM records WHERE regexp_full_match(id, '[0-9]+')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
                 FROM kept WHERE employee_id IS NOT NULL) WHERE rn = 1),
cmp AS (
  SELECT l.employee_id,
         bool_or(e.employee_id IS NOT NULL) AS known,
         bool_or(coalesce(e.first_name = l.first_name AND e.last_name = l.last_name AND e.employee_city = l.city
             AND e.boss = CASE WHEN l.boss = '' THEN l.employee_id
                               WHEN regexp_full_match(l.boss, '[0-9]+') THEN TRY_CAST(l.boss AS BIGINT) END
             AND e.salary = CASE WHEN regexp_full_match(l.salary, ' *[0-9]+ *') AND length(trim(l.salary)) <= 8
                                 THEN CAST(TRY_CAST(trim(l.salary) AS BIGINT) AS DECIMAL(10,2)) END, false)) AS same
  FROM latest l LEFT JOIN employee e ON e.employee_id = l.employee_id GROUP BY l.employee_id)
SELECT employee_id, CASE WHEN NOT known THEN 'new' WHEN same THEN 'same' ELSE 'changed' END AS status FROM cmp"""

FEED_FILE_PROFILE_SQL = """
WITH l AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM staff_feed)
SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE line_no > 1 AND text = '') AS blank,
       count(*) FILTER (WHERE line_no > 1 AND text <> '' AND len(string_split(text, ',')) <> 7) AS bad,
       count(*) FILTER (WHERE line_no > 1 AND text <> '' AND len(string_split(text, ',')) = 7) AS records,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf,
       CAST(floor(epoch(max(received_at)) / 86400)
            - date_diff('day', DATE '1970-01-01', strptime(regexp_extract(file_name, 'staff_([0-9]{8})', 1), '%Y%m%d')::DATE)
            AS INTEGER) AS delay_days
FROM l GROUP BY file_name"""

LOAD_DEPARTMENTS_SQL = f"""WITH {DEPARTMENT_LINES_CTE}
SELECT department_id, department_name, upper(trim(department_city, chr(10))) AS department_city FROM depts"""

STAGE_FEED_SQL = """
WITH l AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM staff_feed),
d AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM l WHERE line_no > 1 AND text <> '')
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4,
       f[5] AS f5, f[6] AS f6, f[7] AS f7 FROM d"""

EXPORT_TIERED_CSV_SQL = f"""WITH {FEED_RECORDS_CTE}, {DEPARTMENT_LINES_CTE},
valid AS (
  SELECT records.*, dept_lookup.department_id AS employee_department FROM records
  JOIN dept_lookup ON department = department_name
  WHERE regexp_full_match(id, '[0-9]+') AND regexp_full_match(salary, ' *[0-9]+ *') AND length(trim(salary)) <= 8),
kept AS (SELECT *, CAST(id AS BIGINT) AS employee_id FROM valid),
bosses AS (SELECT DISTINCT TRY_CAST(boss AS BIGINT) AS b FROM kept WHERE regexp_full_match(boss, '[0-9]+'))
SELECT CAST(CASE WHEN boss = '' OR TRY_CAST(boss AS BIGINT) = employee_id THEN 0
                 WHEN employee_id IN (SELECT b FROM bosses) THEN 1 ELSE 2 END AS INTEGER) AS tier,
       employee_id, first_name, last_name, employee_department,
       CASE WHEN boss = '' THEN employee_id WHEN regexp_full_match(boss, '[0-9]+') THEN TRY_CAST(boss AS BIGINT) END AS boss,
       CAST(CAST(trim(salary) AS BIGINT) AS DECIMAL(10,2)) AS salary, city AS employee_city
FROM kept ORDER BY tier, employee_id"""

LOOKUP_CORRELATED_SQL = f"""WITH {FEED_RECORDS_CTE},
{DEPARTMENT_LINES_CTE.replace("department_feed", "clean_department_feed")}
SELECT file_name, line_no, (SELECT d.department_id FROM depts d WHERE d.department_name = records.department) AS department_id
FROM records"""

CAST_COLUMNS_SQL = f"""WITH {FEED_RECORDS_CTE.replace("staff_feed", "clean_staff_feed")}
SELECT file_name, line_no, CAST(trim(id) AS BIGINT) AS employee_id,
       CAST(trim(CASE WHEN boss = '' THEN id ELSE boss END) AS BIGINT) AS boss,
       CAST(CAST(trim(salary) AS BIGINT) AS DECIMAL(10,2)) AS salary
FROM records"""

FEED_FIELD_ERRORS_SQL = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM staff_feed)
SELECT file_name, line_no, CAST(len(string_split(text, ',')) AS INTEGER) AS n_fields, line FROM l
WHERE line_no > 1 AND text <> '' AND len(string_split(text, ',')) <> 7
"""

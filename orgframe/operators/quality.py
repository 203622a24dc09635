"""Integrity checks of the 1.4 tables, returned as violation rows.

Parquet tables accept duplicate keys, NULLs and dangling references, so each
declared constraint becomes a job whose output lists the violations; a clean
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.functions.text import too_long
from orgframe.operators.sizing import broadcast_if_small, computed_side
from orgframe.schemas import PRIMARY_KEYS, REQUIRED, TEXT_COLUMNS

# Smallest salary magnitude DECIMAL(10,2) cannot hold (eight integer digits).
SALARY_LIMIT = 100_000_000


def _violations(df: DataFrame, table: str, flags: dict) -> DataFrame:
    """One row per (row, column) whose flag is true: table_name, key_value, column_name."""
    key = PRIMARY_KEYS[table]
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return df.select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), F.explode(names).alias("column_name")
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys that occur in more than one row (exact repeats included)."""
    parts = [
        df.groupBy(F.col(PRIMARY_KEYS[name]).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns; empty strings pass."""
    parts = [_violations(df, name, {c: F.col(c).isNull() for c in REQUIRED[name]}) for name, df in tables.items()]
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text over 255 characters, and salaries of 100,000,000 or more in magnitude."""
    parts = []
    for name, df in tables.items():
        flags = {c: too_long(c) for c in TEXT_COLUMNS[name]}
        if name == "employee":
            flags["salary"] = F.coalesce(F.abs(F.col("salary")) >= SALARY_LIMIT, F.lit(False))
        parts.append(_violations(df, name, flags))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def check_foreign_key(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Employee rows whose department is unknown, or whose non-NULL boss is no employee.

    Distinct referenced values are checked first, so the anti-join never
    shuffles every report of a popular boss; only the few missing values
    are then matched back to the rows.
    """
    dept_ids = broadcast_if_small(department.select(F.col("department_id").alias("ref_id")).distinct())
    bad_dept = (
        employee.select(F.col("employee_department").alias("ref_id")).distinct().join(dept_ids, "ref_id", "left_anti")
    )
    bad_dept = computed_side(bad_dept)
    dept_rows = employee.join(bad_dept, employee["employee_department"] == bad_dept["ref_id"]).select(
        "employee_id", F.lit("department").alias("ref"), F.col("employee_department").cast("bigint").alias("value")
    )
    ids = employee.select(F.col("employee_id").alias("ref_id")).distinct()
    bad_boss = employee.filter(F.col("boss").isNotNull()).select(F.col("boss").alias("ref_id")).distinct().join(ids, "ref_id", "left_anti")
    bad_boss = computed_side(bad_boss)
    boss_rows = employee.join(bad_boss, employee["boss"] == bad_boss["ref_id"]).select(
        "employee_id", F.lit("boss").alias("ref"), F.col("boss").cast("bigint").alias("value")
    )
    return dept_rows.unionByName(boss_rows)


def legacy_check_city_keys(legacy_employee: DataFrame, legacy_department: DataFrame, city: DataFrame) -> DataFrame:
    """Legacy rows whose non-NULL city id is not in the city table."""
    cities = broadcast_if_small(city.select(F.col("city_id")).distinct())
    emp = legacy_employee.filter(F.col("employee_city").isNotNull()).join(
        cities, legacy_employee["employee_city"] == cities["city_id"], "left_anti"
    ).select(F.lit("legacy_employee").alias("table_name"), F.col("employee_id").cast("bigint").alias("key_value"), F.col("employee_city").cast("int").alias("city_id"))
    dept = legacy_department.filter(F.col("department_city").isNotNull()).join(
        cities, legacy_department["department_city"] == cities["city_id"], "left_anti"
    ).select(F.lit("legacy_department").alias("table_name"), F.col("department_id").cast("bigint").alias("key_value"), F.col("department_city").cast("int").alias("city_id"))
    return emp.unionByName(dept)


def city_case_collisions(city: DataFrame) -> DataFrame:
    """City names that differ only in letter case (the unique constraint is case-sensitive).

    One row per colliding name: city_id, city_name, variants = spellings of the
    same upper-cased name.
    """
    keyed = city.withColumn("_key", F.upper("city_name"))
    variants = keyed.groupBy("_key").agg(F.count_distinct("city_name").alias("variants"))
    return keyed.join(variants.filter(F.col("variants") > 1), "_key").select("city_id", "city_name", "variants")


def department_drift(department: DataFrame, feed_departments: DataFrame) -> DataFrame:
    """Stored departments compared by name with the current department feed.

    The name is the key the loader resolves by (ids follow the file order of
    whichever feed loaded the table).  Cities are normalised on both sides
    (newlines stripped at the ends, upper-cased) and compared as sets, since
    a name may be listed more than once.  Status: 'same', 'city changed',
    'missing in feed' or 'new in feed'.
    """
    from orgframe.functions.text import normalize_city

    def cities(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("department_name").agg(F.array_sort(F.collect_set(normalize_city("department_city"))).alias(name))

    both = cities(department, "stored_cities").join(cities(feed_departments, "feed_cities"), "department_name", "full_outer")
    status = (
        F.when(F.col("feed_cities").isNull(), F.lit("missing in feed"))
        .when(F.col("stored_cities").isNull(), F.lit("new in feed"))
        .when(F.col("stored_cities") == F.col("feed_cities"), F.lit("same"))
        .otherwise(F.lit("city changed"))
    )
    return both.select("department_name", "stored_cities", "feed_cities", status.alias("status"))

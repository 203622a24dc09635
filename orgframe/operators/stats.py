"""The five workforce statistics and the pieces they are built from.

Semantics, all over the employee table with repeated rows counted:

* most common full name, ties to the name first in code-point order;
* rows whose city differs (exact text) from their department's city;
* (worker row, boss row) pairs where the worker earns strictly more;
* the department of the (employee_id, employee_department) group with the
  highest mean salary, an all-NULL mean first, ties to the lowest department;
* the departments with the largest ratio of top-decile to bottom-decile
  salary sums, using row numbers by salary descending with NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.functions.text import full_name
from orgframe.operators.ranking import row_numbers
from orgframe.operators.sizing import broadcast_if_small, computed_side

DEPT = "employee_department"
# Band rule of the pay-gap question: rank * 10 <= n is the top band and
# rank * 10 >= 9 * n the bottom band; departments under 10 rows drop out.
BAND_DIVISOR = 10
MIN_DEPARTMENT_ROWS = 10


def _one_row(spark, **values: Column) -> DataFrame:
    """A single-row frame of scalar subqueries (NULL when a subquery is empty)."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


# ---------------------------------------------------------------- full names

def with_full_name(employee: DataFrame) -> DataFrame:
    return employee.withColumn("full_name", full_name())


def count_by_name(employee: DataFrame) -> DataFrame:
    """Rows per full name (case, spaces and accents count)."""
    return with_full_name(employee).groupBy("full_name").agg(F.count(F.lit(1)).alias("n"))


def top_names(employee: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent full names, by count then code-point order.

    The name counts are pre-aggregated map-side; the final top-k keeps only
    ``k`` rows per task before a single merge (TakeOrderedAndProject).
    """
    ranked = count_by_name(employee).orderBy(F.desc("n"), F.asc("full_name")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("full_name"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "full_name", "n")


def most_common_name(employee: DataFrame) -> DataFrame:
    """hw1: one row with the most frequent full name, NULL for an empty table."""
    top = count_by_name(employee).orderBy(F.desc("n"), F.asc("full_name")).limit(1).select("full_name")
    return _one_row(employee.sparkSession, hw1=top.scalar())


# ------------------------------------------------------- department cities

def join_department(employee: DataFrame, department: DataFrame, department_small: bool | None = None) -> DataFrame:
    """Employee rows paired with their department (inner match on the id).

    ``department_small`` is an earlier size check of ``department``, if any.
    """
    dept = broadcast_if_small(department.select("department_id", "department_name", "department_city"), small=department_small)
    return employee.join(dept, employee[DEPT] == dept["department_id"], "inner").select(
        "employee_id", "employee_city", "department_id", "department_name", "department_city"
    )


def outside_city_rows(employee: DataFrame, department: DataFrame, department_small: bool | None = None) -> DataFrame:
    joined = join_department(employee.select("employee_id", DEPT, "employee_city"), department, department_small)
    return joined.filter(F.col("employee_city") != F.col("department_city"))


def outside_department_city(employee: DataFrame, department: DataFrame, department_small: bool | None = None) -> DataFrame:
    """hw2: employee rows whose city differs from their department's city."""
    n = outside_city_rows(employee, department, department_small).agg(F.count(F.lit(1)))
    return _one_row(employee.sparkSession, hw2=n.scalar())


def outside_city_by_department(employee: DataFrame, department: DataFrame) -> DataFrame:
    joined = join_department(employee.select("employee_id", DEPT, "employee_city"), department)
    return joined.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("employee_city") != F.col("department_city")).alias("outside"),
    )


# ---------------------------------------------------------------- bosses

def join_boss(employee: DataFrame) -> DataFrame:
    """(worker row, boss row) pairs on worker.boss = boss.employee_id."""
    w = employee.select(F.col("employee_id").alias("worker_id"), F.col("salary").alias("worker_salary"), F.col("boss").alias("boss_id"))
    b = employee.select(F.col("employee_id").alias("boss_id"), F.col("salary").alias("boss_salary"))
    return w.join(b, "boss_id", "inner").select("worker_id", "worker_salary", "boss_id", "boss_salary")


def paid_above_boss_count(employee: DataFrame, own_boss: bool = True) -> DataFrame:
    """Number of (worker row, boss row) pairs where the worker earns strictly more.

    ``own_boss`` says whether rows of one root, stored with several salaries, may pair up.

    Both sides are first reduced to (id, salary, rows) histograms, so a boss
    with thousands of reports joins a handful of salary groups rather than
    every report row, and the pair count is the product of the group sizes.
    """
    counted = F.lit(own_boss) | (F.col("employee_id") != F.col("boss"))
    workers = (
        employee.filter(F.col("boss").isNotNull() & F.col("salary").isNotNull() & counted)
        .groupBy(F.col("boss").alias("boss_id"), F.col("salary").alias("worker_salary"))
        .agg(F.count(F.lit(1)).alias("w_rows"))
    )
    bosses = (
        employee.filter(F.col("salary").isNotNull())
        .groupBy(F.col("employee_id").alias("boss_id"), F.col("salary").alias("boss_salary"))
        .agg(F.count(F.lit(1)).alias("b_rows"))
    )
    pairs = workers.join(bosses, "boss_id").filter(F.col("worker_salary") > F.col("boss_salary"))
    return pairs.agg(F.coalesce(F.sum(F.col("w_rows") * F.col("b_rows")), F.lit(0)).cast("bigint").alias("hw3"))


def paid_above_boss(employee: DataFrame) -> DataFrame:
    """hw3 as a one-row frame, without people who are their own boss."""
    return _one_row(employee.sparkSession, hw3=paid_above_boss_count(employee, own_boss=False).scalar())


def paid_above_boss_pairs(employee: DataFrame) -> DataFrame:
    """Worker rows earning more than their direct boss row, with the gap; self-pairs excluded."""
    pairs = join_boss(employee).filter(
        (F.col("worker_salary") > F.col("boss_salary")) & (F.col("worker_id") != F.col("boss_id"))
    )
    return pairs.select(
        "worker_id", "boss_id", "worker_salary", "boss_salary",
        (F.col("worker_salary") - F.col("boss_salary")).cast("decimal(11,2)").alias("gap"),
    )


# ---------------------------------------------------------- top department

def top_salary_department_id(employee: DataFrame) -> DataFrame:
    """The department id of the (employee_id, department) group with the highest mean salary.

    One aggregate over the table and a top-1; a group of NULL salaries only ranks first.
    """
    groups = employee.groupBy("employee_id", DEPT).agg(F.avg("salary").alias("mean_salary"))
    return groups.orderBy(F.desc_nulls_first("mean_salary"), F.asc(DEPT)).limit(1).select(DEPT)


def top_salary_department(employee: DataFrame, department: DataFrame) -> DataFrame:
    """hw4: name of that department; NULL for an empty table or an unknown id."""
    dept_id = top_salary_department_id(employee).scalar()
    name = department.filter(F.col("department_id") == dept_id).agg(F.min("department_name"))
    return _one_row(employee.sparkSession, hw4=name.scalar())


def avg_salary_by_department(employee: DataFrame) -> DataFrame:
    return employee.groupBy(DEPT).agg(
        F.avg(F.col("salary").cast("double")).alias("mean_salary"), F.count(F.lit(1)).alias("n")
    )


# ----------------------------------------------------------- salary bands

def salary_histogram(employee: DataFrame) -> DataFrame:
    """Rows per (department, exact salary); NULL salary is its own group."""
    return employee.groupBy(DEPT, "salary").agg(F.count(F.lit(1)).alias("n"))


def _ranked_histogram(employee: DataFrame) -> DataFrame:
    """The salary histogram with each group's row-number span inside its department.

    Rows are numbered by salary descending with NULL first; a salary group
    with ``c`` rows covers numbers ``lo + 1 .. hi``.  The window runs over
    distinct salaries only, never over employee rows, so a department holding
    a large share of all rows still costs only its number of salary values.
    """
    hist = employee.groupBy(DEPT, "salary").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(DEPT).orderBy(F.desc_nulls_first("salary")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(DEPT)
    return (
        hist.withColumn("hi", F.sum("c").over(running))
        .withColumn("n", F.sum("c").over(whole))
        .withColumn("lo", F.col("hi") - F.col("c"))
    )


def sum_salary_bands(employee: DataFrame) -> DataFrame:
    """Per department: rows, rows and salary sums of the top and bottom bands.

    With ``k = n div 10`` the top band is numbers ``1..k`` and the bottom band
    ``n-k..n``.  A salary group contributes its overlap with each band.  Sums
    skip NULL salaries and stay NULL when a band holds no salary.
    """
    h = _ranked_histogram(employee)
    k = F.floor(F.col("n") / BAND_DIVISOR)
    top_w = F.greatest(F.lit(0), F.least(F.col("hi"), k) - F.col("lo"))
    bottom_w = F.greatest(F.lit(0), F.col("hi") - F.greatest(F.col("lo"), F.col("n") - k - 1))
    h = h.withColumn("top_w", top_w.cast("bigint")).withColumn("bottom_w", bottom_w.cast("bigint"))
    return h.groupBy(DEPT).agg(
        F.first("n").alias("n"),
        F.sum("top_w").cast("bigint").alias("top_rows"),
        F.sum("bottom_w").cast("bigint").alias("bottom_rows"),
        F.sum(F.when(F.col("top_w") > 0, F.col("salary") * F.col("top_w"))).cast("decimal(20,2)").alias("top_sum"),
        F.sum(F.when(F.col("bottom_w") > 0, F.col("salary") * F.col("bottom_w"))).cast("decimal(20,2)").alias("bottom_sum"),
    )


def pay_gap_ratios(employee: DataFrame) -> DataFrame:
    """Departments with at least 10 rows and their top-sum / bottom-sum ratio.

    A zero bottom sum makes the division fail the job (ANSI decimal division).
    """
    bands = sum_salary_bands(employee).filter(F.col("n") >= MIN_DEPARTMENT_ROWS)
    return bands.select(DEPT, (F.col("top_sum") / F.col("bottom_sum")).cast("double").alias("ratio"))


def _gap_order() -> Window:
    return Window.orderBy(F.desc_nulls_first("ratio"), F.asc(DEPT))


def pay_gap_all_departments(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Every department with at least 10 rows, ranked by ratio (NULL first, ties lowest id).

    The ranking window has no partition key; it runs over one row per
    department, which grows only with the number of departments.
    """
    ranked = pay_gap_ratios(employee).withColumn("rank", F.row_number().over(_gap_order()).cast("bigint"))
    names = department.groupBy("department_id").agg(F.min("department_name").alias("department_name"))
    names = broadcast_if_small(names)
    return ranked.join(names, ranked[DEPT] == names["department_id"], "left").select(
        "rank", DEPT, "department_name", "ratio"
    )


def widest_pay_gap(employee: DataFrame, department: DataFrame, k: int = 2, department_small: bool | None = None) -> DataFrame:
    """hw5 rows: the first ``k`` departments by ratio that have a department row."""
    top = pay_gap_ratios(employee).orderBy(F.desc_nulls_first("ratio"), F.asc(DEPT)).limit(k)
    top = top.withColumn("rank", F.row_number().over(_gap_order()).cast("int"))
    dept = broadcast_if_small(department.select("department_id", "department_name"), small=department_small)
    return top.join(dept, top[DEPT] == dept["department_id"], "inner").select(
        "rank", "department_id", "department_name", "ratio"
    )


def salary_rank_bands(employee: DataFrame) -> DataFrame:
    """Each employee row with its salary rank in the department, the department size and band.

    Ranks order salary descending (NULL first), then employee_id; exact
    repeats of a row take consecutive numbers.  Numbering goes through
    :func:`orgframe.operators.ranking.row_numbers`, which splits a large
    department over many tasks instead of windowing it in one.
    """
    rows = employee.select("employee_id", DEPT, "salary")
    numbered = row_numbers(rows, DEPT, [F.desc_nulls_first("salary"), F.asc("employee_id")], rn="rn", size="n")
    band = (
        F.when(F.col("rn") * BAND_DIVISOR <= F.col("n"), F.lit("top"))
        .when(F.col("rn") * BAND_DIVISOR >= F.col("n") * (BAND_DIVISOR - 1), F.lit("bottom"))
    )
    return numbered.select("employee_id", DEPT, "salary", "rn", F.col("n").cast("bigint"), band.alias("band"))


def department_size(employee: DataFrame) -> DataFrame:
    """Each employee row with its department's row count.

    Counts are aggregated per department and broadcast back (one row per
    department), so rows are never shuffled by a skewed department key.
    """
    sizes = computed_side(employee.groupBy(DEPT).agg(F.count(F.lit(1)).alias("n")))
    return employee.select("employee_id", DEPT).join(sizes, DEPT).select("employee_id", DEPT, "n")


def department_salary_summary(employee: DataFrame, department: DataFrame) -> DataFrame:
    stats = employee.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("salary").alias("salaried"),
        F.sum("salary").cast("decimal(20,2)").alias("total"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg(F.col("salary").cast("double")).alias("mean_salary"),
    )
    names = broadcast_if_small(
        department.groupBy("department_id").agg(F.min("department_name").alias("department_name"))
    )
    return stats.join(names, stats[DEPT] == names["department_id"], "left").select(
        DEPT, "department_name", "n", "salaried", "total", "min_salary", "max_salary", "mean_salary"
    )


def top_earners_per_department(employee: DataFrame, k: int = 3) -> DataFrame:
    """Per department the distinct rows ranked 1..k by salary (equal salaries share a rank).

    A rank is 1 + the number of distinct rows paid more, so it is computed on
    the (department, salary) histogram; only the few qualifying salaries per
    department are then matched back to the rows.
    """
    distinct_rows = employee.filter(F.col("salary").isNotNull()).distinct()
    hist = distinct_rows.groupBy(DEPT, "salary").agg(F.count(F.lit(1)).alias("c"))
    above = Window.partitionBy(DEPT).orderBy(F.desc("salary")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("rank", (F.coalesce(F.sum("c").over(above), F.lit(0)) + 1).cast("int")).filter(F.col("rank") <= k)
    kept = computed_side(hist.select(DEPT, "salary", "rank"))
    return distinct_rows.join(kept, [DEPT, "salary"]).select(DEPT, "employee_id", "salary", "rank")

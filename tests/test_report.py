"""The report statistics and their building blocks against plain SQL."""

from __future__ import annotations

import json

import pytest

from orgframe.plans import report
from tests.oracle import assert_same, duck_rows

CASES = [
    (report.most_common_name, report.MOST_COMMON_NAME_SQL),
    (report.outside_department_city, report.OUTSIDE_DEPARTMENT_CITY_SQL),
    (report.paid_above_boss, report.PAID_ABOVE_BOSS_SQL),
    (report.top_salary_department, report.TOP_SALARY_DEPARTMENT_SQL),
    (report.widest_pay_gap, report.WIDEST_PAY_GAP_SQL),
    (report.pay_gap_all_departments, report.PAY_GAP_ALL_DEPARTMENTS_SQL),
    (report.count_by_name, report.COUNT_BY_NAME_SQL),
    (report.top_names, report.TOP_NAMES_SQL),
    (report.avg_salary_by_department, report.AVG_SALARY_BY_DEPARTMENT_SQL),
    (report.sum_salary_bands, report.SUM_SALARY_BANDS_SQL),
    (report.salary_rank_bands, report.SALARY_RANK_BANDS_SQL),
    (report.department_size, report.DEPARTMENT_SIZE_SQL),
    (report.department_salary_summary, report.DEPARTMENT_SALARY_SUMMARY_SQL),
    (report.salary_histogram, report.SALARY_HISTOGRAM_SQL),
    (report.top_earners_per_department, report.TOP_EARNERS_PER_DEPARTMENT_SQL),
    (report.outside_city_by_department, report.OUTSIDE_CITY_BY_DEPARTMENT_SQL),
    (report.paid_above_boss_pairs, report.PAID_ABOVE_BOSS_PAIRS_SQL),
    (report.join_department, report.JOIN_DEPARTMENT_SQL),
    (report.join_boss, report.JOIN_BOSS_SQL),
    (report.stats_report, report.STATS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_report_json_keeps_keys_and_nulls(spark, small_dir):
    text = report.report_json(spark, small_dir).collect()[0]["json"]
    got = json.loads(text)
    assert list(got) == ["hw1", "hw2", "hw3", "hw4", "hw5"]
    want = json.loads(duck_rows(small_dir, report.REPORT_JSON_SQL)[0][0])
    assert got == want


def test_empty_employee_table(spark, small_dir):
    from orgframe.sources.tables import read_table

    employee = read_table(spark, small_dir, "employee").limit(0)
    department = read_table(spark, small_dir, "department")
    row = report.build_report(employee, department).collect()[0]
    assert (row.hw1, row.hw2, row.hw3, row.hw4, row.hw5) == (None, 0, 0, None, [])
    text = report.report_as_json(report.build_report(employee, department)).collect()[0][0]
    assert json.loads(text) == {"hw1": None, "hw2": 0, "hw3": 0, "hw4": None, "hw5": []}


def _groups_frame(spark, rows):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "employee_id bigint, employee_department int, salary int")
    return df.withColumn("salary", F.col("salary").cast("decimal(10,2)"))


def _brute_force_top_department(rows):
    groups = {}
    for eid, dept, sal in rows:
        groups.setdefault((eid, dept), []).append(sal)
    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None
    ranked = sorted(groups.items(), key=lambda kv: (mean(kv[1]) is not None, -(mean(kv[1]) or 0), kv[0][1]))
    return ranked[0][0][1]


def test_top_department_pruning_matches_brute_force(spark):
    from orgframe.operators import stats

    # Made-up groups: the top earner (id 1) shares an id with a low repeat, so
    # another group (id 2) has the best mean although its top salary is lower.
    cases = [
        [(1, 5, 100), (1, 5, 10), (2, 3, 60), (3, 4, 59), (4, 2, 20)],
        [(1, 5, 100), (1, 5, 10), (2, 3, 60), (7, 9, None), (7, 9, None)],
        [(1, 5, 100), (2, 3, 100), (3, 4, 90)],
        [(1, 5, None), (2, 3, None)],
    ]
    for rows in cases:
        got = stats.top_salary_department_id(_groups_frame(spark, rows)).collect()[0][0]
        assert got == _brute_force_top_department(rows), rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_band_sums_agree_with_per_row_ranks(spark, request, which):
    from pyspark.sql import functions as F

    from orgframe.operators import stats
    from orgframe.sources.tables import read_table

    employee = read_table(spark, request.getfixturevalue(which), "employee")
    rows = stats.salary_rank_bands(employee)
    per_row = rows.groupBy("employee_department").agg(
        F.max("n").alias("n"),
        F.count_if(F.col("band") == "top").alias("top_rows"),
        F.count_if(F.col("band") == "bottom").alias("bottom_rows"),
        F.sum(F.when(F.col("band") == "top", F.col("salary"))).cast("decimal(20,2)").alias("top_sum"),
        F.sum(F.when(F.col("band") == "bottom", F.col("salary"))).cast("decimal(20,2)").alias("bottom_sum"),
    )
    histogram = stats.sum_salary_bands(employee)
    cols = ["employee_department", "n", "top_rows", "bottom_rows", "top_sum", "bottom_sum"]
    a = sorted(tuple(r) for r in per_row.select(cols).collect())
    b = sorted(tuple(r) for r in histogram.select(cols).collect())
    assert a == b

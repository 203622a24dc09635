"""Skew-proof row numbering against a brute-force ranking.

The rows are made up: one department holds most of them, many with the same
salary, so the group spans several partitions of the global sort.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orgframe.operators.ranking import row_numbers


def test_row_numbers_match_brute_force_on_a_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        dept = 1 if i % 10 else rnd.randint(2, 6)
        salary = None if i % 97 == 0 else (500 if i % 3 == 0 else rnd.randint(1, 400))
        rows.append((rnd.randint(1, 10_000), dept, salary))
    rows += rows[:25]  # exact repeats
    df = spark.createDataFrame(rows, "employee_id bigint, employee_department int, salary int").repartition(7)
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        numbered = row_numbers(df, "employee_department", [F.desc_nulls_first("salary"), F.asc("employee_id")])
        spans = numbered.filter("employee_department = 1").select(F.spark_partition_id().alias("p")).distinct().count()
        got = numbered.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spans > 1

    expected = {}
    by_dept = {}
    for eid, dept, sal in rows:
        by_dept.setdefault(dept, []).append((eid, sal))
    for dept, items in by_dept.items():
        items.sort(key=lambda t: (t[1] is not None, -(t[1] or 0), t[0]))
        for pos, (eid, sal) in enumerate(items, start=1):
            expected.setdefault((dept, eid, sal), []).append(pos)
    actual = {}
    for r in got:
        actual.setdefault((r.employee_department, r.employee_id, r.salary), []).append(r.rn)
        assert r.n == len(by_dept[r.employee_department])
    assert {k: sorted(v) for k, v in actual.items()} == {k: sorted(v) for k, v in expected.items()}

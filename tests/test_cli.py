"""The command-line entry point lists jobs and runs one."""

from __future__ import annotations

import os

from orgframe import cli


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-out")
    assert cli.main(["stats_report", small_dir, "--out", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row.hw1 is not None and isinstance(row.hw5, list)


def test_import_files_command(spark, scratch):
    import gzip

    from orgframe.sources.datasets import read_published

    folder = os.path.join(scratch, "cli-import-in")
    os.makedirs(os.path.join(folder, "staff"), exist_ok=True)
    # Made-up departments and staff.
    with open(os.path.join(folder, "DEPTS.csv"), "w", encoding="utf-8") as fh:
        fh.write("department_name,department_city\nOPS,Leeds\n")
    with gzip.open(os.path.join(folder, "staff", "staff_20250101_x.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write("id,first_name,last_name,department,city,boss,salary\n1,Ann,Lee,OPS,LEEDS,,100\n2,Bob,Ray,OPS,YORK,1,90\n")
    target = os.path.join(scratch, "cli-import-out")
    assert cli.main(["import-files", os.path.join(folder, "DEPTS.csv"), os.path.join(folder, "staff"), target]) == 0
    assert sorted(r.employee_id for r in read_published(spark, target, "employee").collect()) == [1, 2]

"""Reading feed files (plain and gzipped CSV) gives the same lines and tables as the stored line tables.

All names and values are made up for the test.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from orgframe.plans import imports
from orgframe.sources import datasets
from orgframe.sources import feeds as src
from orgframe.sources.datasets import read_published

DEPARTMENTS = "department_name,department_city\nOPS,Leeds\nR&D \"Blue\",york\r\nLAB,Bath\n"
STAFF_A = "id,first_name,last_name,department,city,boss,salary\r\n1,Ann,Lee,OPS,LEEDS,,1000\r\n2,Bob,O'Neil,OPS,YORK,1,900\r\n\r\n3,Cat, Ash ,LAB,BATH,2, 950\r\n"
STAFF_B = "id,first_name,last_name,department,city,boss,salary\n4,Dan,Ré,R&D \"Blue\",YORK,1,700\n5,Eve,Elm, Jr,OPS,YORK,1,10\n6,Fay,Oak,LAB,BATH,9,5"


def _write(folder):
    os.makedirs(os.path.join(folder, "staff"), exist_ok=True)
    with open(os.path.join(folder, "DEPTS.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(DEPARTMENTS)
    with gzip.open(os.path.join(folder, "staff", "staff_20250101_a.csv.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write(STAFF_A)
    with open(os.path.join(folder, "staff", "staff_20250102_b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(STAFF_B)


def test_file_lines_keep_order_and_carriage_returns(spark, scratch):
    folder = os.path.join(scratch, "feed-files")
    _write(folder)
    lines = {(r.file_name, r.line_no): r.line for r in src.read_feed_files(spark, os.path.join(folder, "staff")).collect()}
    assert lines[("staff_20250101_a.csv.gz", 1)].endswith("\r")
    assert lines[("staff_20250101_a.csv.gz", 4)] == "\r"
    assert lines[("staff_20250101_a.csv.gz", 5)] == "3,Cat, Ash ,LAB,BATH,2, 950\r"
    assert lines[("staff_20250102_b.csv", 4)] == "6,Fay,Oak,LAB,BATH,9,5"
    assert len(lines) == 9
    depts = src.department_lines(src.read_department_file(spark, os.path.join(folder, "DEPTS.csv"))).collect()
    assert [(d.department_id, d.department_name) for d in depts] == [(1, "OPS"), (2, 'R&D "Blue"'), (3, "LAB")]


def test_import_from_files(spark, scratch):
    folder = os.path.join(scratch, "feed-files-import")
    _write(folder)
    target = os.path.join(scratch, "imported-from-files")
    imports.import_files(spark, os.path.join(folder, "DEPTS.csv"), os.path.join(folder, "staff"), target, quarantine=True)
    emp = {r.employee_id: r for r in read_published(spark, target, "employee").collect()}
    assert sorted(emp) == [1, 2, 3, 4]
    assert emp[1].boss == 1 and emp[3].first_name == "Cat" and emp[3].last_name == " Ash " and str(emp[3].salary) == "950.00"
    assert emp[4].employee_department == 2 and emp[4].last_name == "Ré"
    dept = {r.department_id: r.department_city for r in read_published(spark, target, "department").collect()}
    assert dept == {1: "LEEDS", 2: "YORK", 3: "BATH"}
    reasons = {r.line_no: r.reason for r in read_published(spark, target, "quarantine").collect()}
    assert reasons == {3: "field count", 4: "boss chain leaves the loaded records"}


def test_headerless_csv_keeps_quotes_and_spaces(spark, scratch):
    import glob

    from orgframe.sources.sinks import write_headerless_csv

    # Made-up values with quotes, apostrophes and surrounding spaces.
    rows = spark.createDataFrame(
        [(1, 'R&D "Blue"', " Ash ", "O'Neil"), (2, "", "x", None)], "id int, a string, b string, c string"
    ).coalesce(1)
    out = os.path.join(scratch, "csv-plain")
    write_headerless_csv(rows, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.splitlines() == ['1,R&D "Blue", Ash ,O\'Neil', "2,,x,"]


def test_line_numbers_across_splits_of_a_plain_file(spark, scratch):
    folder = os.path.join(scratch, "split-file")
    os.makedirs(folder, exist_ok=True)
    # Made-up rows; the file is cut into many small splits below.
    lines = ["id,first_name,last_name,department,city,boss,salary"] + [f"{i},N{i},L{i},OPS,YORK,1,{i}" for i in range(1, 401)]
    with open(os.path.join(folder, "staff_20250101_big.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = src.read_feed_files(spark, folder)
        splits = df.select(F.spark_partition_id()).distinct().count()
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 1
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_second_writer_leaves_the_first_dataset(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "raced", "v1")
    datasets.publish(spark, target, {"t": spark.range(3)})
    monkeypatch.setattr(datasets, "path_exists", lambda *_: False)  # the second writer looked before the first was done
    with pytest.raises(Exception):
        datasets.publish(spark, target, {"t": spark.range(5)})
    assert spark.read.parquet(f"{target}/t").count() == 3
    assert os.listdir(os.path.dirname(target)) == ["v1"]


def test_long_delivery_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(src, "LINES_A_TASK", 10)
    lines = spark.range(1, 101).select(F.lit("one.csv").alias("file_name"), F.col("id").alias("line_no"))
    tasks = src.spread_by_file(lines).select(F.spark_partition_id().alias("task")).distinct()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert tasks.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)

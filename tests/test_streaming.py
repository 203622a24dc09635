"""Streaming jobs on small deliveries built here, including a restart mid-stream.

All names, ids and cities below are made up for the test.
"""

from __future__ import annotations

import datetime
import os

from orgframe.operators.loading import resolve_quarantine, typed_lines
from orgframe.sources import feeds as src
from orgframe.streaming import feed_stream as fs

HEADER = "id,first_name,last_name,department,city,boss,salary"
DEPARTMENTS = ["department_name,department_city", "OPS,Leeds", "LAB,bath\r", "OPS,York"]

DELIVERIES = [
    ("staff_20250101_a.csv.gz", [HEADER, "1,Ann,Lee,OPS,YORK,,1000", "2,Bob,Ray,OPS,LEEDS,1,900",
                                 "3,Cat,Ash,LAB,BATH,7,800\r", "", "4,Dan,O'Neil,OPS,YORK,2,12.50",
                                 "5,Eve,Elm, Jr,OPS,YORK,1,700"]),
    ("staff_20250102_b.csv.gz", [HEADER, "2,Bob,Ray,OPS,LEEDS,1,900", "6,Fay,Oak,NOPE,YORK,1,10",
                                 "8,Gus,Ash,LAB,BATH,6,5"]),
    ("staff_20250103_c.csv.gz", [HEADER, "7,Hal,Yew,LAB,BATH,1,1500", "9,Ida,Yew,LAB,bath,09,20"]),
]


def _lines(spark, deliveries):
    rows = []
    for i, (name, lines) in enumerate(deliveries):
        at = datetime.datetime(2025, 1, 1 + i, 6, 0, 0)
        rows += [(at, n + 1, line, name) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, fs.LINE_SCHEMA)


def _land(spark, folder, deliveries, first_stamp):
    _lines(spark, deliveries).coalesce(1).write.mode("append").partitionBy("file_name").parquet(folder)
    for i, (name, _) in enumerate(deliveries):
        part_dir = os.path.join(folder, f"file_name={name}")
        for f in os.listdir(part_dir):
            os.utime(os.path.join(part_dir, f), (first_stamp + i * 60, first_stamp + i * 60))


def _departments(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(DEPARTMENTS)], "line_no bigint, line string")


def test_import_stream_resumes_and_matches_batch(spark, scratch):
    root = os.path.join(scratch, "stream-import")
    landing, ck = os.path.join(root, "landing"), os.path.join(root, "ck")
    _land(spark, landing, DELIVERIES[:2], 1_000_000_000)
    fs.import_stream(spark, fs.read_deliveries(spark, landing, 1), _departments(spark), f"{root}/out", ck)
    before = {r.employee_id for r in fs.latest_import(spark, f"{root}/out").collect()}
    assert 3 not in before  # waits for boss 7, which has not arrived
    _land(spark, landing, DELIVERIES[2:], 1_000_001_000)
    fs.import_stream(spark, fs.read_deliveries(spark, landing, 1), _departments(spark), f"{root}/out", ck)
    got = sorted(tuple(r) for r in fs.latest_import(spark, f"{root}/out").collect())

    typed = typed_lines(src.data_lines(_lines(spark, DELIVERIES)), src.department_lines(_departments(spark)))
    want_df, quarantine = resolve_quarantine(typed)
    want = sorted(tuple(r) for r in want_df.collect())
    assert got == want
    ids = [r[0] for r in got]
    assert sorted(ids) == [1, 2, 3, 5, 7, 9] or sorted(ids) == [1, 2, 3, 7, 9]
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons[("staff_20250101_a.csv.gz", 6)].startswith("salary")
    assert reasons[("staff_20250102_b.csv.gz", 3)] == "unknown department"
    assert reasons[("staff_20250102_b.csv.gz", 4)].startswith("boss chain")


def _deliver(rows):
    """Made-up deliveries of (id, boss, salary) records."""
    return [HEADER, *(f"{i},P{i},Q,OPS,YORK,{b},{s}" for i, b, s in rows)]


def test_import_stream_writes_only_changes(spark, scratch):
    root = os.path.join(scratch, "stream-changes")
    # 3 waits for 2; 5 and 6 are each other's boss; then 2 arrives, later 2 turns out to have two records and all below it fall.
    steps = [
        [(1, "", 9), (3, 2, 1), (4, 3, 1), (5, 6, 1), (7, 1, 1)], [(2, 1, 5), (6, 5, 1), (7, 1, 1)],
        [(2, 1, 6), (8, 4, 1), (9, 8, 1)], [(8, 4, 2), (1, "", 9), (10, 7, 3)],
    ]
    deliveries = [(f"staff_{i}.csv.gz", _deliver(rows)) for i, rows in enumerate(steps)]
    standings = []
    for i, delivery in enumerate(deliveries):
        _land(spark, f"{root}/landing", [delivery], 1_000_000_000 + i * 1000)
        fs.import_stream(spark, fs.read_deliveries(spark, f"{root}/landing", 1), _departments(spark), f"{root}/out", f"{root}/ck")
        changed = spark.read.parquet(f"{root}/out/people").where(f"batch = {i}").collect()
        standings.append({r.employee_id: r.standing for r in changed})
        typed = typed_lines(src.data_lines(_lines(spark, deliveries[: i + 1])), src.department_lines(_departments(spark)))
        for table, want in zip(("employee", "quarantine"), resolve_quarantine(typed), strict=True):
            got = fs.latest_import(spark, f"{root}/out", table)
            assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert standings == [
        {1: "loaded", 3: "waiting", 4: "waiting", 5: "waiting", 7: "loaded"},
        {2: "loaded", 3: "loaded", 4: "loaded", 5: "loaded", 6: "loaded"},
        {2: "conflicted", 3: "waiting", 4: "waiting", 8: "waiting", 9: "waiting"},
        {8: "conflicted", 10: "loaded"},
    ]


def test_import_stream_stores_each_record_once(spark, scratch):
    root = os.path.join(scratch, "stream-narrow")
    _land(spark, f"{root}/landing", DELIVERIES[:1], 1_000_000_000)
    fs.import_stream(spark, fs.read_deliveries(spark, f"{root}/landing", 1), _departments(spark), f"{root}/out", f"{root}/ck")
    # What is read again in every batch holds no texts of the records.
    assert set(spark.read.parquet(f"{root}/out/people").columns) == {"employee_id", "boss_id", "standing", "batch"}


def test_headcount_and_quarantine_survive_restart(spark, scratch):
    root = os.path.join(scratch, "stream-counts")
    landing = os.path.join(root, "landing")
    _land(spark, landing, DELIVERIES[:1], 1_000_000_000)
    for _ in range(2):
        fs.department_headcount(fs.read_deliveries(spark, landing, 1), f"{root}/hc", f"{root}/hc-ck")
        fs.quarantine_lines(fs.read_deliveries(spark, landing, 1), f"{root}/q", f"{root}/q-ck")
    _land(spark, landing, DELIVERIES[1:], 1_000_001_000)
    fs.department_headcount(fs.read_deliveries(spark, landing, 1), f"{root}/hc", f"{root}/hc-ck")
    fs.quarantine_lines(fs.read_deliveries(spark, landing, 1), f"{root}/q", f"{root}/q-ck")
    hc = {r.department: (r.records, r.distinct_ids) for r in fs.read_headcount(spark, f"{root}/hc").collect()}
    assert hc == {"OPS": (4, 3), "LAB": (4, 4), "NOPE": (1, 1)}
    q = sorted((r.file_name, r.line_no, r.n_fields) for r in spark.read.parquet(f"{root}/q").collect())
    assert q == [("staff_20250101_a.csv.gz", 7, 8)]


def test_headcount_keeps_no_state_between_batches(spark, scratch):
    root = os.path.join(scratch, "stream-stateless")
    _land(spark, f"{root}/landing", DELIVERIES, 1_000_000_000)
    fs.department_headcount(fs.read_deliveries(spark, f"{root}/landing", 1), f"{root}/hc", f"{root}/ck")
    assert len(fs.read_headcount(spark, f"{root}/hc").collect()) == 3
    assert not os.path.exists(f"{root}/ck/state")


def test_outside_city_count(spark, scratch):
    root = os.path.join(scratch, "stream-outside")
    landing = os.path.join(root, "landing")
    _land(spark, landing, DELIVERIES, 1_000_000_000)
    fs.outside_city_count(fs.read_deliveries(spark, landing, 1), _departments(spark), f"{root}/out", f"{root}/ck")
    # OPS resolves to the later line (York), so both LEEDS records count; LAB's
    # city is normalised to BATH, so only the lower-case "bath" record counts.
    assert fs.read_outside_count(spark, f"{root}/out").collect()[0].outside == 3

"""Checks, migrations, writes and imports against plain SQL, plus publish rules."""

from __future__ import annotations

import pytest

from orgframe.plans import imports, tables
from orgframe.sources.datasets import DatasetExists, path_exists
from tests.oracle import assert_same

CASES = [
    (tables.check_unique, tables.CHECK_UNIQUE_SQL),
    (tables.check_not_null, tables.CHECK_NOT_NULL_SQL),
    (tables.check_bounds, tables.CHECK_BOUNDS_SQL),
    (tables.check_foreign_key, tables.CHECK_FOREIGN_KEY_SQL),
    (tables.legacy_check_city_keys, tables.LEGACY_CHECK_CITY_KEYS_SQL),
    (tables.semi_join_bosses, tables.SEMI_JOIN_BOSSES_SQL),
    (tables.anti_join_bosses, tables.ANTI_JOIN_BOSSES_SQL),
    (tables.delete_matching, tables.DELETE_MATCHING_SQL),
    (tables.full_name, tables.FULL_NAME_SQL),
    (tables.normalize_city, tables.NORMALIZE_CITY_SQL),
    (tables.migrate_department_city, tables.MIGRATE_DEPARTMENT_CITY_SQL),
    (tables.migrate_inline_city, tables.MIGRATE_INLINE_CITY_SQL),
    (tables.materialize_tables, tables.MATERIALIZE_TABLES_SQL),
    (tables.bulk_load_employee, tables.BULK_LOAD_EMPLOYEE_SQL),
    (tables.insert_by_name, tables.INSERT_BY_NAME_SQL),
    (tables.merge_feed_into_employee, tables.MERGE_FEED_INTO_EMPLOYEE_SQL),
    (imports.import_feeds_quarantine, tables.IMPORT_FEEDS_QUARANTINE_SQL),
    (imports.feed_report, imports.FEED_REPORT_SQL),
    (tables.city_case_collisions, tables.CITY_CASE_COLLISIONS_SQL),
    (tables.department_drift, tables.DEPARTMENT_DRIFT_SQL),
    (tables.enforce_table_constraints, tables.ENFORCE_TABLE_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_strict_import_rejects_dirty_feed_and_publishes_nothing(spark, small_dir, scratch):
    from orgframe.sources.tables import read_table

    target = f"{scratch}/strict-import-target"
    with pytest.raises(imports.ImportRejected):
        imports.import_feed_tables(spark, read_table(spark, small_dir, "department_feed"), read_table(spark, small_dir, "staff_feed"), target)
    assert not path_exists(spark, target)


def test_publish_refuses_existing_target(spark, small_dir, scratch):
    from orgframe.sources.tables import read_table

    target = f"{scratch}/materialized-twice"
    emp, dept = read_table(spark, small_dir, "employee"), read_table(spark, small_dir, "department")
    tables.materialize(spark, emp, dept, target)
    with pytest.raises(DatasetExists):
        tables.materialize(spark, emp, dept, target)
    version = spark.read.parquet(f"{target}/schema_version").collect()[0]
    assert version.db_version == "1.4" and version.upgraded_on is not None


def test_bulk_load_rejects_value_that_does_not_fit(spark, scratch):
    from orgframe.runtime import work_dir
    from orgframe.schemas import EMPLOYEE_1_4

    table = tables.create_empty_table(spark, EMPLOYEE_1_4, work_dir(spark, "bulk-bad"), "employee_bad")
    bad = spark.createDataFrame([(1, "A", "B", 1, 1, "not a number", "X")],
                                "a bigint, b string, c string, d int, e bigint, f string, g string")
    with pytest.raises(Exception):
        tables.bulk_load(bad, table)
        spark.table(table).collect()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_import_outcome_accounts_for_every_line(spark, request, which):
    from orgframe.operators import loading
    from tests.oracle import duck

    data_dir = request.getfixturevalue(which)
    got = {r.outcome: r.lines for r in imports.import_outcome(spark, data_dir).collect()}
    data_lines = duck(data_dir).execute(
        "SELECT count(*) FROM staff_feed WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''").fetchone()[0]
    assert sum(got.values()) == data_lines
    known = {loading.REASON_FIELD_COUNT, loading.REASON_ID, loading.REASON_BOSS, loading.REASON_SALARY,
             loading.REASON_TEXT, loading.REASON_DEPARTMENT, loading.REASON_CONFLICT, loading.REASON_ORPHAN, "loaded"}
    assert set(got) <= known
    loaded_ids = len(duck(data_dir).execute(tables.IMPORT_FEEDS_QUARANTINE_SQL).fetchall())
    assert got["loaded"] >= loaded_ids

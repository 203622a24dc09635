"""Feed parsing and loader steps against plain SQL."""

from __future__ import annotations

import pytest

from orgframe.operators import feed
from orgframe.plans import feeds
from orgframe.sources import feeds as src
from orgframe.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (feeds.scan_department_feed, feeds.SCAN_DEPARTMENT_FEED_SQL),
    (feeds.scan_employee_feed, feeds.SCAN_EMPLOYEE_FEED_SQL),
    (feeds.feed_field_errors, feeds.FEED_FIELD_ERRORS_SQL),
    (feeds.fill_missing_boss, feeds.FILL_MISSING_BOSS_SQL),
    (feeds.update_where, feeds.UPDATE_WHERE_SQL),
    (feeds.filter_roots, feeds.FILTER_ROOTS_SQL),
    (feeds.classify_hierarchy, feeds.CLASSIFY_HIERARCHY_SQL),
    (feeds.union_tiers, feeds.UNION_TIERS_SQL),
    (feeds.lookup_department, feeds.LOOKUP_DEPARTMENT_SQL),
    (feeds.distinct_boss_ids, feeds.DISTINCT_BOSS_IDS_SQL),
    (feeds.except_roots, feeds.EXCEPT_ROOTS_SQL),
    (feeds.load_summary, feeds.LOAD_SUMMARY_SQL),
    (feeds.project_employee, feeds.PROJECT_EMPLOYEE_SQL),
    (feeds.dedupe_feed_records, feeds.DEDUPE_FEED_RECORDS_SQL),
    (feeds.reconcile_feed_with_table, feeds.RECONCILE_FEED_WITH_TABLE_SQL),
    (feeds.feed_file_profile, feeds.FEED_FILE_PROFILE_SQL),
    (feeds.load_departments, feeds.LOAD_DEPARTMENTS_SQL),
    (feeds.stage_feed, feeds.STAGE_FEED_SQL),
    (feeds.export_tiered_csv, feeds.EXPORT_TIERED_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_cast_columns_on_clean_feed(spark, small_dir):
    assert_same(feeds.cast_columns(spark, small_dir), small_dir, feeds.CAST_COLUMNS_SQL)


def test_lookup_in_a_checked_department_list(spark, small_dir):
    assert_same(feeds.lookup_correlated(spark, small_dir), small_dir, feeds.LOOKUP_CORRELATED_SQL)


def test_cast_columns_rejects_fractional_salary(spark, odd_dir):
    with pytest.raises(Exception, match="salary is not a whole number"):
        feed.cast_columns(src.feed_records(read_table(spark, odd_dir, "staff_feed"))).collect()


def test_export_csv_is_in_tier_order(spark, small_dir, scratch):
    import glob
    import os

    spark.conf.set("orgframe.work.dir", os.path.join(scratch, "export-order"))
    try:
        rows = feeds.export_tiered_csv(spark, small_dir).collect()
    finally:
        spark.conf.set("orgframe.work.dir", os.path.join(scratch, "work"))
    folder = glob.glob(os.path.join(scratch, "export-order", "export-csv-*"))[0]
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert len(lines) == len(rows)
    by_id_tier = {}
    for r in rows:
        by_id_tier.setdefault(str(r.employee_id), r.tier)
    tiers = [by_id_tier[line.split(",")[0]] for line in lines]
    assert tiers == sorted(tiers)
    assert [int(line.split(",")[0]) for line in lines if by_id_tier[line.split(",")[0]] == 0] == sorted(
        int(line.split(",")[0]) for line in lines if by_id_tier[line.split(",")[0]] == 0)


def test_cast_columns_rejects_bad_values_whatever_is_read(spark, odd_dir):
    with pytest.raises(Exception, match="not a whole number"):
        feed.cast_columns(src.feed_records(read_table(spark, odd_dir, "staff_feed"))).count()

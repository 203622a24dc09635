"""Hierarchy jobs against recursive SQL, plus hand-built graphs with cycles."""

from __future__ import annotations

import random

import duckdb
import pytest

from orgframe import runtime
from orgframe.operators import hierarchy as H
from orgframe.plans import hierarchy
from tests.oracle import assert_same

CASES = [
    (hierarchy.org_depth, hierarchy.ORG_DEPTH_SQL),
    (hierarchy.reporting_chain, hierarchy.REPORTING_CHAIN_SQL),
    (hierarchy.headcount_under_manager, hierarchy.HEADCOUNT_UNDER_MANAGER_SQL),
    (hierarchy.salary_under_manager, hierarchy.SALARY_UNDER_MANAGER_SQL),
    (hierarchy.boss_cycles, hierarchy.BOSS_CYCLES_SQL),
    (hierarchy.org_root, hierarchy.ORG_ROOT_SQL),
    (hierarchy.span_of_control, hierarchy.SPAN_OF_CONTROL_SQL),
    (hierarchy.raise_underpaid_bosses, hierarchy.RAISE_UNDERPAID_BOSSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_sql_reaches_every_level():
    con = duckdb.connect()
    con.execute("CREATE TABLE employee AS SELECT i AS employee_id, greatest(i - 1, 0) AS boss, 1 AS salary FROM range(100) t(i)")
    assert dict(con.execute(hierarchy.ORG_DEPTH_SQL).fetchall()) == {i: i for i in range(100)}
    chain = con.execute(hierarchy.REPORTING_CHAIN_SQL).fetchall()
    assert sorted(chain) == [(i, j, i - j) for i in range(100) for j in range(i)]


def _graph(spark, pairs):
    df = spark.createDataFrame(pairs, "employee_id bigint, boss bigint, salary int")
    return df.withColumn("salary", df["salary"].cast("decimal(10,2)"))


def test_small_graph(spark):
    # 1 root; 2,3 under 1; 4 under 3; 5<->6 a two-person cycle; 7 under 6;
    # 8 has two bosses (2 and 5); 9 reports to a missing id; 10 has no boss.
    g = _graph(spark, [
        (1, 1, 10), (2, 1, 5), (3, 1, 6), (4, 3, 1), (5, 6, 2), (6, 5, 3), (7, 6, 4),
        (8, 2, 7), (8, 5, 7), (9, 99, 1), (10, None, 1), (4, 3, 1),
    ])
    depth = dict(H.org_depth(g).collect())
    assert depth == {1: 0, 2: 1, 3: 1, 4: 2, 5: None, 6: None, 7: None, 8: 2, 9: None, 10: None}
    root = dict(H.org_root(g).collect())
    assert root == {1: 1, 2: 1, 3: 1, 4: 1, 5: None, 6: None, 7: None, 8: 1, 9: None, 10: None}
    cycles = dict(H.boss_cycles(g).collect())
    assert cycles == {5: 2, 6: 2}
    chain = {(r.employee_id, r.ancestor): r.levels for r in H.reporting_chain(g).collect()}
    assert chain[(4, 1)] == 2 and chain[(8, 1)] == 2 and chain[(8, 6)] == 2 and chain[(7, 5)] == 2
    assert (5, 5) not in chain and (1, 1) not in chain
    heads = dict(H.headcount_under_manager(g).collect())
    assert heads[1] == 4 and heads[5] == 3 and heads[6] == 3
    orphan_input = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, 3), (5, 6), (6, 5), (7, None)], "employee_id bigint, boss_id bigint")
    assert sorted(r[0] for r in H.orphans(orphan_input).collect()) == [3, 4]


def test_single_boss_graph_with_cycles_and_tails(spark):
    # Every id has one boss: a tree under root 1, a three-person cycle 20-21-22
    # with a tail 23 -> 22 and 24 -> 23, and a chain 30 -> 31 -> missing 99.
    g = _graph(spark, [
        (1, 1, 10), (2, 1, 5), (3, 2, 6), (4, 3, 1), (5, 2, 2),
        (20, 21, 1), (21, 22, 1), (22, 20, 1), (23, 22, 1), (24, 23, 1),
        (30, 31, 1), (31, 99, 1), (3, 2, 6),
    ])
    chain = {(r.employee_id, r.ancestor): r.levels for r in H.reporting_chain(g).collect()}
    expected = {
        (2, 1): 1, (3, 2): 1, (3, 1): 2, (4, 3): 1, (4, 2): 2, (4, 1): 3, (5, 2): 1, (5, 1): 2,
        (20, 21): 1, (20, 22): 2, (21, 22): 1, (21, 20): 2, (22, 20): 1, (22, 21): 2,
        (23, 22): 1, (23, 20): 2, (23, 21): 3, (24, 23): 1, (24, 22): 2, (24, 20): 3, (24, 21): 4,
        (30, 31): 1, (30, 99): 2, (31, 99): 1,
    }
    assert chain == expected
    assert dict(H.boss_cycles(g).collect()) == {20: 3, 21: 3, 22: 3}
    heads = dict(H.headcount_under_manager(g).collect())
    assert heads[1] == 4 and heads[2] == 3 and heads[22] == 4 and heads[99] == 2


def test_root_passes_on_the_roots_above_it(spark):
    rows = [(5, 5), (5, 1), (1, 1), (7, 5)]
    employee = spark.createDataFrame(rows, "employee_id bigint, boss bigint")
    assert {tuple(r) for r in H.org_root(employee).collect()} == {(1, 1), (5, 5), (7, 1)}


@pytest.mark.parametrize("people,several", [(40, 0.2), (25, 0.8)])
def test_tangled_graphs_match_brute_force(spark, people, several):
    pick = random.Random(people + several)
    pairs = {(i, pick.randrange(people + 3)) for i in range(people) for _ in range(1 + (pick.random() < several))}
    salary = {i: pick.choice([None, *range(1, 9)]) for i in range(people)}
    bosses = {i: {b for j, b in pairs if j == i and b != i} for i in range(people + 3)}
    above = {i: set(bosses[i]) for i in bosses}
    while any(len(above[i]) < len(above[i].union(*(above[b] for b in above[i]))) for i in above):
        above = {i: above[i].union(*(above[b] for b in above[i])) for i in above}
    below = {m: {i for i in range(people) if m in above[i] and i != m} for m in above}
    g = _graph(spark, [(i, b, salary[i]) for i, b in pairs])

    assert dict(H.headcount_under_manager(g).collect()) == {m: len(b) for m, b in below.items() if b}
    totals = {r.manager: (r.people, r.total) for r in H.salary_under_manager(g).collect()}
    paid = {m: [salary[i] for i in b if salary[i] is not None] for m, b in below.items()}
    assert totals == {m: (len(b), sum(paid[m]) if paid[m] else None) for m, b in below.items() if b}
    assert dict(H.boss_cycles(g).collect()) == {i: sum(i in above[j] for j in above[i]) for i in above if i in above[i]}
    assert {(r.employee_id, r.ancestor) for r in H.reporting_chain(g).collect()} == {(i, m) for m, b in below.items() for i in b}


def test_a_long_chain_and_a_long_cycle_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(H, "_cut", lambda df, cut=H._cut: rounds.append(1) or cut(df))
    chain = _graph(spark, [(i, max(i - 1, 0), 1) for i in range(500)])
    heads = {r.manager: r.headcount for r in H.headcount_under_manager(chain).collect()}
    assert heads == {i: 499 - i for i in range(499)} and len(rounds) < 40


def _deep_company():
    """Boss of each of 60 people: three below everyone, all under person 0."""
    return {i: (i - 1) // 3 if i else 0 for i in range(60)}


def _below(boss):
    below = {}
    for i in boss:
        above = i
        while above != boss[above]:
            above = boss[above]
            below.setdefault(above, []).append(i)
    return below


def test_headcounts_where_many_point_to_the_same_boss(spark, monkeypatch):
    monkeypatch.setattr(H, "CROWD", 4)
    boss = _deep_company()
    heads = dict(H.headcount_under_manager(_graph(spark, [(i, b, 1) for i, b in boss.items()])).collect())
    assert heads == {m: len(people) for m, people in _below(boss).items()}


def test_salaries_where_many_point_to_the_same_boss(spark, monkeypatch):
    monkeypatch.setattr(H, "CROWD", 4)
    boss = _deep_company()
    totals = {r.manager: (r.people, int(r.total)) for r in H.salary_under_manager(_graph(spark, [(i, b, i) for i, b in boss.items()])).collect()}
    assert totals == {m: (len(people), sum(people)) for m, people in _below(boss).items()}


def test_raises_stop_once_paid(spark):
    # 4 earns more than 3, 3 is below 2 without a salary, 5 and 6 lead each other.
    g = _graph(spark, [(1, 1, 5), (2, 1, None), (3, 2, 4), (4, 3, 7), (5, 6, 3), (6, 5, 8), (7, 5, 9), (7, 1, 9)])
    raised = {r.employee_id: int(r.new_salary) for r in H.raises_to_boss_level(g).collect()}
    assert raised == {1: 9, 3: 7, 5: 9, 6: 9}
    after = _graph(spark, [(1, 1, 9), (2, 1, None), (3, 2, 7), (4, 3, 7), (5, 6, 9), (6, 5, 9), (7, 5, 9), (7, 1, 9)])
    assert H.raises_to_boss_level(after).collect() == []


def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    partitions, setting = [], "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(runtime, "ROWS_A_TASK", 4)
    monkeypatch.setattr(H, "cut_lineage", lambda df, cut=H.cut_lineage: partitions.append(spark.conf.get(setting, None)) or cut(df))
    H.salary_under_manager(_graph(spark, [(i, b, i) for i, b in _deep_company().items()]))
    assert set(partitions) == {"15"} and spark.conf.get(setting, None) is None

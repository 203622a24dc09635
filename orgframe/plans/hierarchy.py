"""Jobs over the reporting hierarchy of the employee table."""

from __future__ import annotations

from pyspark.sql import functions as F

from orgframe.operators import hierarchy
from orgframe.runtime import work_dir
from orgframe.sources.datasets import publish, read_published
from orgframe.sources.tables import read_table


def _employee(spark, data_dir):
    return read_table(spark, data_dir, "employee").select("employee_id", "boss", "salary")


def org_depth(spark, data_dir):
    return hierarchy.org_depth(_employee(spark, data_dir))


def reporting_chain(spark, data_dir):
    return hierarchy.reporting_chain(_employee(spark, data_dir))


def headcount_under_manager(spark, data_dir):
    return hierarchy.headcount_under_manager(_employee(spark, data_dir))


def salary_under_manager(spark, data_dir):
    return hierarchy.salary_under_manager(_employee(spark, data_dir))


def boss_cycles(spark, data_dir):
    return hierarchy.boss_cycles(_employee(spark, data_dir))


def org_root(spark, data_dir):
    return hierarchy.org_root(_employee(spark, data_dir))


def span_of_control(spark, data_dir):
    return hierarchy.span_of_control(_employee(spark, data_dir))


def raise_underpaid_bosses(spark, data_dir):
    """Publishes the raises that bosses need to earn no less than their people, and what all of them cost; returns the raises."""
    raises, target = hierarchy.raises_to_boss_level(_employee(spark, data_dir)), work_dir(spark, "raises")
    cost = raises.agg(F.count(F.lit(1)).alias("people"), F.coalesce(F.sum(F.col("new_salary") - F.col("salary")), F.lit(0)).alias("total"))
    publish(spark, target, {"salary_raise": raises, "raise_cost": cost})
    return read_published(spark, target, "salary_raise")


# ----------------------------------------------------- reference SQL (DuckDB)

EDGES_CTE = "edges AS (SELECT DISTINCT employee_id, boss FROM employee WHERE boss IS NOT NULL)"

CHAIN_CTE = f"""{EDGES_CTE},
chain(employee_id, ancestor, levels) USING KEY (employee_id, ancestor) AS (
  SELECT employee_id, boss, 1 FROM edges WHERE employee_id <> boss
  UNION
  SELECT w.employee_id, e.boss, w.levels + 1 FROM chain w JOIN edges e ON e.employee_id = w.ancestor
  LEFT JOIN recurring.chain known ON known.employee_id = w.employee_id AND known.ancestor = e.boss
  WHERE e.employee_id <> e.boss AND known.employee_id IS NULL)"""

REPORTING_CHAIN_SQL = f"""WITH RECURSIVE {CHAIN_CTE}
SELECT employee_id, ancestor, CAST(levels AS INTEGER) AS levels FROM chain WHERE employee_id <> ancestor"""

HEADCOUNT_UNDER_MANAGER_SQL = f"""WITH RECURSIVE {CHAIN_CTE}
SELECT ancestor AS manager, count(DISTINCT employee_id) AS headcount FROM chain WHERE employee_id <> ancestor GROUP BY ancestor"""

SALARY_UNDER_MANAGER_SQL = f"""WITH RECURSIVE {CHAIN_CTE},
pay AS (SELECT employee_id, max(salary) AS salary FROM employee GROUP BY employee_id)
SELECT ancestor AS manager, count(*) AS people, sum(pay.salary) AS total
FROM chain JOIN pay USING (employee_id) WHERE chain.employee_id <> ancestor GROUP BY ancestor"""

BOSS_CYCLES_SQL = f"""WITH RECURSIVE {CHAIN_CTE},
members AS (SELECT employee_id FROM chain WHERE employee_id = ancestor)
SELECT c.employee_id, CAST(count(*) AS INTEGER) AS cycle_size FROM chain c
JOIN chain r ON r.employee_id = c.ancestor AND r.ancestor = c.employee_id
WHERE c.employee_id IN (SELECT employee_id FROM members) GROUP BY c.employee_id"""

ORG_ROOT_SQL = f"""WITH RECURSIVE {CHAIN_CTE},
roots AS (SELECT DISTINCT employee_id FROM edges WHERE employee_id = boss),
ids AS (SELECT DISTINCT employee_id FROM employee)
SELECT ids.employee_id,
       CASE WHEN ids.employee_id IN (SELECT employee_id FROM roots) THEN ids.employee_id
            ELSE (SELECT min(ancestor) FROM chain WHERE chain.employee_id = ids.employee_id
                  AND ancestor IN (SELECT employee_id FROM roots)) END AS root
FROM ids"""

ORG_DEPTH_SQL = f"""WITH RECURSIVE {EDGES_CTE},
bfs(employee_id, depth) USING KEY (employee_id) AS (
  SELECT employee_id, 0 FROM edges WHERE employee_id = boss
  UNION
  SELECT e.employee_id, b.depth + 1 FROM bfs b JOIN edges e ON e.boss = b.employee_id
  LEFT JOIN recurring.bfs known ON known.employee_id = e.employee_id
  WHERE e.employee_id <> e.boss AND known.employee_id IS NULL),
ids AS (SELECT DISTINCT employee_id FROM employee)
SELECT ids.employee_id, CAST((SELECT min(depth) FROM bfs WHERE bfs.employee_id = ids.employee_id) AS INTEGER) AS depth
FROM ids"""

SPAN_OF_CONTROL_SQL = f"""WITH {EDGES_CTE}
SELECT boss, count(*) AS direct_reports FROM edges WHERE employee_id <> boss GROUP BY boss"""

RAISE_UNDERPAID_BOSSES_SQL = f"""WITH RECURSIVE pay AS (
  SELECT employee_id, max(salary) AS salary FROM employee GROUP BY employee_id HAVING max(salary) IS NOT NULL),
{CHAIN_CTE.replace("WHERE boss IS NOT NULL", "WHERE boss IN (FROM pay SELECT employee_id) AND employee_id IN (FROM pay SELECT employee_id)")}
SELECT boss.employee_id, boss.salary, max(below.salary) AS new_salary
FROM chain JOIN pay below ON below.employee_id = chain.employee_id JOIN pay boss ON boss.employee_id = ancestor
GROUP BY ALL HAVING max(below.salary) > boss.salary"""

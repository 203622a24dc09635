"""Approximate aggregates over employee rows.

Sketches keep the shuffle small: HyperLogLog++ registers for distinct names,
quantile summaries per department for salary percentiles, and a frequent-items
sketch for heavy-hitter names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.functions.text import full_name

# HyperLogLog++ relative standard deviation: 0.8% keeps the estimate within
# 2% of the exact count at about 95% confidence.
DISTINCT_RSD = 0.008
# Quantile summary accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
# Heavy hitters: report names above 0.1% of rows, of which there are fewer than
# 1,000.  The sketch tracks enough names to keep counts within 0.02% of the rows.
HEAVY_SHARE = 0.001
MOST_HEAVY = 1_000
TRACKED_NAMES = 32_768


def approx_distinct_full_names(employee: DataFrame) -> DataFrame:
    return employee.select(F.approx_count_distinct(full_name(), DISTINCT_RSD).cast("bigint").alias("names"))


def approx_salary_quantiles(employee: DataFrame) -> DataFrame:
    q = F.percentile_approx("salary", list(QUANTILES), QUANTILE_ACCURACY)
    out = employee.filter(F.col("salary").isNotNull()).groupBy("employee_department").agg(q.alias("q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.select("employee_department", *[F.col("q").getItem(i).cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def approx_pay_gap(employee: DataFrame, min_salaries: int = 10) -> DataFrame:
    """Per department with enough salaries: approximate p90 / p10."""
    q = F.percentile_approx("salary", [0.9, 0.1], QUANTILE_ACCURACY)
    out = employee.filter(F.col("salary").isNotNull()).groupBy("employee_department").agg(
        q.alias("q"), F.count(F.lit(1)).alias("n")
    )
    out = out.filter(F.col("n") >= min_salaries)
    return out.select("employee_department", (F.col("q").getItem(0) / F.col("q").getItem(1)).cast("double").alias("ratio"))


def approx_top_names(employee: DataFrame) -> DataFrame:
    """Full names above 0.1% of rows, with estimated row counts, from one frequent-items sketch over all rows."""
    top = employee.select(full_name().alias("full_name")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(full_name, {MOST_HEAVY}, {TRACKED_NAMES})").alias("top")
    )
    names = top.select("total", F.explode("top").alias("t")).filter(F.col("t.count") > HEAVY_SHARE * F.col("total"))
    return names.select(F.col("t.item").alias("full_name"), F.col("t.count").alias("n_est"))

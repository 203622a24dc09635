"""Salaries unusual for their department, city and level.

Robust z-score against the median and the median absolute deviation (MAD)
of the peer group (department, city, level).  Each group's figures are blended
with those of the department and level, and these with the department's, by
group size: a few peers say little, many speak for themselves.  Where most
peers earn the same, the mean absolute deviation takes the place of the MAD.
Quantiles are approximate (rank error n / 10000), computed per group with
partial aggregation, so no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.operators.levels import MANAGER, ROOT, WORKER, with_level
from orgframe.operators.sizing import broadcast_if_small
from orgframe.runtime import cut_lineage

# 1.4826 * MAD and 1.2533 * mean absolute deviation both estimate the standard
# deviation of normal data; 3.5 is the usual cut-off for the modified z-score.
MAD_SCALE = 1.4826
MEAN_DEVIATION_SCALE = 1.2533
Z_CUTOFF = 3.5
WIDER_GROUP_WEIGHT = 8.0  # peers that the wider group counts as
ACCURACY = 10_000


def _group_stats(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Median, spread (an estimate of the standard deviation) and size of each peer group."""
    middle = cut_lineage(rows.groupBy(*keys).agg(
        F.percentile_approx("salary", 0.5, ACCURACY).alias("median"), F.count(F.lit(1)).alias("peers")
    ))
    # One row per peer group: broadcast back to the rows (after a size check)
    # so a large department is never gathered into one task by the join.
    dev = rows.join(broadcast_if_small(middle), keys).withColumn("dev", F.abs(F.col("salary") - F.col("median")))
    mad = MAD_SCALE * F.percentile_approx("dev", 0.5, ACCURACY).cast("double")
    spread = F.when(mad > 0, mad).otherwise(MEAN_DEVIATION_SCALE * F.avg("dev").cast("double"))
    stats = dev.groupBy(*keys).agg(
        F.first("median").cast("double").alias(f"{prefix}_median"), spread.alias(f"{prefix}_spread"),
        F.first("peers").alias(f"{prefix}_peers"),
    )
    return broadcast_if_small(cut_lineage(stats))


def salary_outliers(employee: DataFrame) -> DataFrame:
    rows = with_level(employee).filter(F.col("salary").isNotNull())
    rows = cut_lineage(rows.select("employee_id", "employee_department", "employee_city", "level", "salary"))
    joined = rows
    for prefix, keys in (
        ("own", ["employee_department", "employee_city", "level"]),
        ("level", ["employee_department", "level"]),
        ("department", ["employee_department"]),
    ):
        joined = joined.join(_group_stats(rows, keys, prefix), keys, "left")

    def blend(name: str) -> Column:
        value = F.col(f"department_{name}")
        for prefix in ("level", "own"):
            peers = F.coalesce(F.col(f"{prefix}_peers"), F.lit(0))
            own = F.coalesce(F.col(f"{prefix}_{name}"), F.lit(0.0))
            value = (peers * own + WIDER_GROUP_WEIGHT * value) / (peers + WIDER_GROUP_WEIGHT)
        return value

    median, spread = blend("median"), blend("spread")
    z = F.when(spread > 0, (F.col("salary").cast("double") - median) / spread)
    out = joined.select(
        "employee_id", "employee_department", "employee_city", "level", "salary",
        median.cast("decimal(10,2)").alias("peer_median"), spread.cast("decimal(10,2)").alias("peer_spread"),
        F.col("own_peers").alias("peers"), z.alias("robust_z"),
    )
    return out.withColumn("is_outlier", F.coalesce(F.abs(F.col("robust_z")) > Z_CUTOFF, F.lit(False)))


QUARTILE_FENCE = 1.5  # quartile distances beyond the quartiles at which a salary is an outlier


def quartile_outliers(employee: DataFrame) -> DataFrame:
    """Salaries far outside the quartiles of their department, city and level.

    Quartiles are exact: they are read from each peer group's count per
    salary, so a large group is reduced before it reaches one task.  City names
    are compared upper-cased and without spaces at either end.  Someone whose
    only report is themselves is no manager here.
    """
    peers = ["peer_department", "peer_city", "level"]
    bosses = employee.filter(F.col("boss") != F.col("employee_id")).select(F.col("boss").alias("employee_id")).distinct()
    level = (
        F.when(F.col("boss").isNull() | (F.col("boss") == F.col("employee_id")), F.lit(ROOT))
        .when(F.col("is_boss"), F.lit(MANAGER)).otherwise(F.lit(WORKER))
    )
    paid = employee.filter(F.col("salary").isNotNull()).join(bosses.withColumn("is_boss", F.lit(True)), "employee_id", "left")
    rows = paid.select(
        "employee_id", "employee_department", "employee_city", level.alias("level"), "salary",
        F.coalesce(F.col("employee_department").cast("string"), F.lit("")).alias("peer_department"),
        F.upper(F.trim("employee_city")).alias("peer_city"),
    ).fillna("", ["peer_city"])
    group = Window.partitionBy(*peers)
    counts = rows.groupBy(*peers, "salary").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("upto", F.sum("n").over(group.orderBy("salary"))).withColumn("size", F.sum("n").over(group))
    quartiles = cut_lineage(ranked.groupBy(*peers).agg(
        F.min(F.when(F.col("upto") * 4 >= F.col("size"), F.col("salary"))).alias("lower_quartile"),
        F.min(F.when(F.col("upto") * 4 >= F.col("size") * 3, F.col("salary"))).alias("upper_quartile"),
    ))
    fence = F.lit(QUARTILE_FENCE).cast("decimal(2,1)") * (F.col("upper_quartile") - F.col("lower_quartile"))
    outside = (F.col("salary") < F.col("lower_quartile") - fence) | (F.col("salary") > F.col("upper_quartile") + fence)
    return rows.join(broadcast_if_small(quartiles), peers).filter(outside).select(
        "employee_id", "employee_department", "employee_city", "level", "salary", "lower_quartile", "upper_quartile"
    )

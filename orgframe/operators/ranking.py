"""Exact row numbers within groups that stay balanced when one group is huge.

A window partitioned by the group key sends each group to one task, so a
group holding a third of all rows becomes a third of the job in one task.
Here the rows are instead sorted globally (range partitioning samples the
sort key, so a large group is split across many tasks), the sorted result is
checkpointed so every partition's contents and order are fixed, and each row
is numbered from its position inside its partition plus the number of rows
of its group in earlier partitions.  Those per-(partition, group) counts form
a small table: at most a few rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.operators.sizing import broadcast_if_small
from orgframe.runtime import cut_lineage

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def row_numbers(df: DataFrame, group: str, order: list[Column], rn: str = "rn", size: str = "n") -> DataFrame:
    """Adds ``rn`` (1-based position within ``group`` by ``order``) and ``size`` (rows in the group)."""
    fixed = cut_lineage(df.orderBy(F.col(group).asc_nulls_first(), *order))
    located = fixed.withColumn("_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_id"), _POSITION_BITS).alias("_part"),
        F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    pieces = located.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    pieces = pieces.select(
        F.col("_part").alias("_p"), F.col(group).alias("_g"), "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias(size),
    )
    pieces = broadcast_if_small(pieces)
    joined = located.join(pieces, (located["_part"] == pieces["_p"]) & located[group].eqNullSafe(pieces["_g"]))
    numbered = joined.withColumn(rn, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return numbered.drop("_id", "_part", "_pos", "_p", "_g", "_first", "_before")

"""Connected components of a link table, by alternating star contractions.

Each round makes every node point at the smallest node it can see: first
larger neighbours are handed to the smallest neighbour, then smaller ones.
Long chains shrink by a constant factor or better, the table never grows
beyond its first size, and no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node in ``links`` (columns ``a``, ``b``)."""
    pairs = cut_lineage(_downward(links))
    state = _state(pairs)
    while True:
        pairs = cut_lineage(_smaller_star(_larger_star(pairs)))
        if (after := _state(pairs)) == state:
            break
        state = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _larger_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # A node's larger neighbours join its smallest one; those are the pairs in which it is the smaller side.
    onward = pairs.select(F.col("b").alias("a"), F.col("a").alias("far")).join(smallest, "a")
    return _downward(onward.select(F.col("far").alias("a"), F.col("m").alias("b")))


def _smaller_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
    onward = pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(onward.unionByName(smallest.select("a", F.col("m").alias("b"))))


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal tables."""
    sums = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    return tuple(sums.first())
